"""Monthly sales reports for the regions, one file each, in reading order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import money_sum, percent_of
from tillroll.plans.expected_sql import pct_sql
from tillroll.plans.loads import accepted
from tillroll.plans.publish import PUBLISH_CLEAN_SALES_SQL, clean_sales
from tillroll.session import ensure_checkpoint_dir, run_folder
from tillroll.sources.sinks import CSV_OPTIONS
from tillroll.sources.tables import read_table

REPORT = ["store_region", "sales_year", "sales_month"]


def monthly_region_reports(clean: DataFrame, best: int = 3) -> DataFrame:
    """The numbered lines of every region's monthly report: its revenue, its ``best`` products, then all its stores.

    ``clean`` holds published sales lines; those without a region are left
    out.  Products and stores stand by falling revenue, unknown revenue first.
    A report has one line per store, so it is put in order as a whole, but
    only after its products were cut.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    month = [F.year("sales_date").alias("sales_year"), F.month("sales_date").alias("sales_month")]
    totals = (
        clean.where("store_region is not null")
        .groupBy("store_region", *month, "store_id", "product_name")
        .agg(money_sum(F.col("s_sum")).alias("amount"))
        .checkpoint()
    )
    total = F.sum("amount").cast("decimal(28,2)").alias("total_sales")
    by_sales = F.col("total_sales").desc_nulls_first()
    place = F.row_number().over(Window.partitionBy(*REPORT).orderBy(by_sales, F.col("product_name").asc_nulls_last()))
    products = totals.groupBy(*REPORT, "product_name").agg(total).withColumn("place", place).where(F.col("place") <= best)
    section = lambda rows, part, place, label: rows.select(
        *REPORT, F.lit(part).alias("part"), F.col(place).cast("long").alias("place"), F.col(label).cast("string").alias("label"), "total_sales"
    )
    lines = (
        section(totals.groupBy(*REPORT).agg(total), 1, "sales_month", "store_region")
        .union(section(products, 2, "place", "product_name"))
        .union(section(totals.groupBy(*REPORT, "store_id").agg(total), 3, "store_id", "store_id"))
    )
    report = Window.partitionBy(*REPORT)
    # Products come with their place; stores are placed here, by revenue and then by number.
    reading = report.orderBy("part", F.when(F.col("part") == 2, F.col("place")), by_sales, "place")
    whole = F.max(F.when(F.col("part") == 1, F.col("total_sales"))).over(report)
    return lines.select(
        *REPORT,
        F.row_number().over(reading).alias("line_no"),
        F.element_at(F.array(F.lit("region"), F.lit("product"), F.lit("store")), F.col("part")).alias("section"),
        "label",
        "total_sales",
        percent_of(F.col("total_sales"), whole).alias("pct_region_month"),
    )


def write_region_files(reports: DataFrame, path: str) -> None:
    """Write one CSV file with a header per region, in a folder ``region=<name>``, sorted by month and line."""
    (
        reports.withColumn("region", F.col("store_region"))
        .repartition("region")
        .sortWithinPartitions("region", "sales_year", "sales_month", "line_no")
        .write.options(**CSV_OPTIONS)
        .option("header", "true")
        .partitionBy("region")
        .csv(path)
    )


def run_monthly_region_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports of all regions to a fresh folder and return their lines."""
    clean = accepted(clean_sales(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops")))
    reports = monthly_region_reports(clean).checkpoint()
    write_region_files(reports, run_folder(spark, "monthly_region_reports"))
    return reports


# -- DuckDB SQL of the expected result ---------------------------------------------------

MONTHLY_REGION_REPORTS_SQL = f"""
WITH c AS (
  SELECT *, CAST(year(sales_date) AS INTEGER) AS y, CAST(month(sales_date) AS INTEGER) AS m
  FROM ({PUBLISH_CLEAN_SALES_SQL}) WHERE store_region IS NOT NULL),
r AS (SELECT store_region, y, m, sum(s_sum) AS whole FROM c GROUP BY ALL),
p AS (
  SELECT store_region, y, m, product_name, sum(s_sum) AS total FROM c GROUP BY store_region, y, m, product_name
  QUALIFY row_number() OVER (PARTITION BY store_region, y, m ORDER BY sum(s_sum) DESC NULLS FIRST, encode(product_name) NULLS LAST) <= 3),
s AS (SELECT store_region, y, m, store_id, sum(s_sum) AS total FROM c GROUP BY ALL),
l AS (
  SELECT store_region, y, m, 1 AS part, 'region' AS section, store_region AS label, whole AS total, NULL AS store_id FROM r
  UNION ALL SELECT store_region, y, m, 2, 'product', product_name, total, NULL FROM p
  UNION ALL SELECT store_region, y, m, 3, 'store', CAST(store_id AS VARCHAR), total, store_id FROM s)
SELECT store_region, y AS sales_year, m AS sales_month,
       CAST(row_number() OVER (PARTITION BY store_region, y, m ORDER BY part, total DESC NULLS FIRST, store_id, encode(label) NULLS LAST) AS INTEGER) AS line_no,
       section, label, CAST(total AS DECIMAL(28,2)) AS total_sales, {pct_sql('total', 'whole')} AS pct_region_month
FROM l JOIN r USING (store_region, y, m)
"""
