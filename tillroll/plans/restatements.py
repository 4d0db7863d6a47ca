"""How late sales lines change revenue that has already been reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import money_sum
from tillroll.plans.sales import lines_with_region
from tillroll.sources.tables import read_table


def first_report(sales_date: Column, loaded_at: Column) -> Column:
    """Day of the first monthly report that holds a line.

    Reports are made at midnight on the second day of each month, and hold
    complete months only.  A line loaded at that very instant waits for the
    next one.
    """
    closed = F.greatest(F.trunc(sales_date, "month"), F.trunc(F.date_sub(F.to_date(loaded_at), 1), "month"))
    return F.date_add(F.add_months(closed, 1), 1)


def monthly_revenue_restatements(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Lines and revenue that each monthly report adds to a region's month, and the month's total as it then stands.

    Lines of unknown stores are left out; a NULL region is a group.  The
    running total goes over one row per report, not over lines.
    """
    month = F.trunc("sales_date", "month").alias("sales_month")
    added = (
        lines_with_region(sales, shops, "sales_date", "s_sum", "loaded_at").where("matched")
        .groupBy("store_region", month, first_report(F.col("sales_date"), F.col("loaded_at")).alias("report_date"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.coalesce(money_sum(F.col("s_sum")), F.lit(0)).cast("decimal(28,2)").alias("change"))
    )
    so_far = Window.partitionBy("store_region", "sales_month").orderBy("report_date")
    return added.withColumn("total_sales", F.sum("change").over(so_far).cast("decimal(28,2)"))


def run_monthly_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_restatements(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops"))


# -- DuckDB SQL of the expected result ---------------------------------------------------

# Tries every report against every distinct pair of month and loading time.
MONTHLY_REVENUE_RESTATEMENTS_SQL = """
WITH reports AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', least(min(sales_date), min(loaded_at))),
                                     date_trunc('month', greatest(max(sales_date), max(loaded_at))) + INTERVAL 2 MONTH,
                                     INTERVAL 1 MONTH)) + INTERVAL 1 DAY AS TIMESTAMP) AS report FROM receipt_lines),
keys AS (SELECT DISTINCT CAST(date_trunc('month', sales_date) AS DATE) AS sales_month, loaded_at FROM receipt_lines),
entered AS (
  SELECT sales_month, loaded_at, min(report) AS report FROM keys JOIN reports
    ON report > loaded_at AND report >= sales_month + INTERVAL 1 MONTH GROUP BY ALL),
added AS (
  SELECT store_region, e.sales_month, CAST(report AS DATE) AS report_date, count(*) AS n_lines, coalesce(sum(s_sum), 0) AS change
  FROM receipt_lines l JOIN shops USING (store_id)
  JOIN entered e ON e.sales_month = date_trunc('month', l.sales_date) AND e.loaded_at = l.loaded_at GROUP BY ALL)
SELECT store_region, sales_month, report_date, n_lines, CAST(change AS DECIMAL(28,2)) AS change,
       CAST(sum(change) OVER (PARTITION BY store_region, sales_month ORDER BY report_date) AS DECIMAL(28,2)) AS total_sales
FROM added
"""
