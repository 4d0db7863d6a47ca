"""What drives a region's revenue: product classes, discounts, and yearly changes.

Each job aggregates the sales fact once, to a table whose size depends on
regions or stores, products and periods, and works on that table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import money_sum, percent_of
from tillroll.operators.running import rank_with_sum_before
from tillroll.plans.expected_sql import pct_sql
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table


def product_abc_xyz_classes(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Each region's products by revenue weight (A, B, C) and steadiness of demand (X, Y, Z), per year.

    A: the products that sell better have together less than 80 % of the
    region's revenue; B: less than 95 %.  X: the standard deviation of the
    monthly units is at most half their mean; Y: at most the mean.  Products
    without units sold in balance are Z.  Limits are compared in whole numbers,
    so nothing is rounded.  Lines without region or product are left out.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    lines = (
        sales.where(F.col("good_name").isNotNull())
        .join(shops.where(F.col("store_region").isNotNull()).select("store_id", "store_region"), "store_id")
    )
    year, month = F.year("sales_date").alias("sales_year"), F.month("sales_date").alias("month")
    monthly = lines.groupBy("store_region", year, "good_name", month).agg(
        money_sum(F.col("s_sum")).alias("month_sales"), F.coalesce(F.sum("s_count"), F.lit(0)).alias("month_units")
    )
    products = (
        monthly.groupBy("store_region", "sales_year", "good_name")
        .agg(
            F.coalesce(F.sum("month_sales"), F.lit(0)).cast("decimal(28,2)").alias("total_sales"),
            F.sum("month_units").cast("long").alias("units"),
            F.sum(F.col("month_units").cast("decimal(19,0)") * F.col("month_units").cast("decimal(19,0)")).alias("squares"),
        )
        .checkpoint()
    )
    region_year = ["store_region", "sales_year"]
    totals = products.groupBy(*region_year).agg(F.sum("total_sales").alias("region_sales"))
    ranked = rank_with_sum_before(products, region_year, [F.desc("total_sales"), F.asc("good_name")], "total_sales")
    share_below = lambda percent: 100 * F.col("sum_before") < percent * F.col("region_sales")
    # 12 months: the variance is squares / 12 - (units / 12) ** 2.
    square = F.col("units").cast("decimal(19,0)") * F.col("units").cast("decimal(19,0)")
    spread = 12 * F.col("squares").cast("decimal(36,0)") - square
    return ranked.join(totals, region_year).select(
        *region_year,
        "good_name",
        "total_sales",
        "units",
        F.when(share_below(80), "A").when(share_below(95), "B").otherwise("C").alias("abc"),
        F.when(F.col("units") <= 0, "Z").when(4 * spread <= square, "X").when(spread <= square, "Y").otherwise("Z").alias("xyz"),
    )


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(38,0)")


def discounts_by_store_month(sales: DataFrame) -> DataFrame:
    """What each store gives away by selling below the usual price, per month.

    A product's usual price is the unit price that most lines of all stores
    have in that month; ties take the highest.  Returns, lines without count,
    store or product, and negative amounts are left out.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    counted = sales.where("s_count > 0 and s_sum >= 0 and store_id is not null and good_name is not null")
    price = F.call_function("div", 2 * _cents(F.col("s_sum")) + F.col("s_count"), 2 * F.col("s_count").cast("decimal(20,0)"))
    month = ["sales_year", "sales_month"]
    cells = (
        counted.groupBy(
            "store_id", F.year("sales_date").alias("sales_year"), F.month("sales_date").alias("sales_month"), "good_name", price.alias("price")
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("s_count").alias("units"), money_sum(F.col("s_sum")).alias("sales"))
        .checkpoint()
    )
    usual = (
        cells.groupBy("good_name", *month, "price").agg(F.sum("n").alias("n"))
        .groupBy("good_name", *month).agg(F.max(F.struct("n", "price"))["price"].alias("usual"))
    )
    at_usual = (F.col("usual").cast("decimal(18,0)") * F.col("units").cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)")
    below = F.col("price") < F.col("usual")
    months = (
        cells.join(usual, ["good_name", *month])
        .groupBy("store_id", *month)
        .agg(
            F.sum("n").alias("n_lines"),
            F.sum(F.when(below, F.col("n")).otherwise(0)).alias("n_discounted"),
            F.sum(at_usual).cast("decimal(28,2)").alias("usual_sales"),
            F.sum(F.when(below, at_usual - F.col("sales")).otherwise(0)).cast("decimal(28,2)").alias("discount_sum"),
        )
    )
    return months.withColumn("discount_pct", percent_of(F.col("discount_sum"), F.col("usual_sales")).cast("decimal(5,2)"))


def revenue_change_drivers(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Each region's change in revenue from one year to the next, split into price, volume and assortment.

    Products sold in both years change by volume (at the earlier price) and
    price (at the later volume); all others count as assortment.  The three
    add up to the whole change.  Lines without amount or count and lines of
    unknown stores are left out; lines without a product are one product.
    """
    lines = sales.where("s_sum is not null and s_count is not null").join(shops.select("store_id", "store_region"), "store_id")
    yearly = lines.groupBy("store_region", F.year("sales_date").alias("year"), "good_name").agg(
        money_sum(F.col("s_sum")).alias("sales"), F.sum("s_count").alias("units")
    )
    # Every year's figures also go to the year after it, so both years meet in one group.
    now_and_next = yearly.select(
        "store_region", "good_name", "sales", "units", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"), (F.col("year") + F.col("later")).alias("sales_year")
    )
    of = lambda later, name: F.sum(F.when(F.col("later") == later, F.col(name)))
    products = now_and_next.groupBy("store_region", "sales_year", "good_name").agg(
        of(0, "sales").alias("sales"), of(0, "units").alias("units"), of(1, "sales").alias("sales_before"), of(1, "units").alias("units_before")
    )
    both = F.coalesce((F.col("units") > 0) & (F.col("units_before") > 0), F.lit(False))
    amount = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("decimal(28,2)")
    old_price = F.col("sales_before").cast("double") / F.col("units_before")
    effect = lambda value: F.coalesce(F.sum(F.when(both, value)), F.lit(0.0))
    return (
        products.groupBy("store_region", "sales_year")
        .agg(
            F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
            F.sum("sales_before").cast("decimal(28,2)").alias("prev_year_sales"),
            effect(F.col("sales").cast("double") - F.col("units") * old_price).alias("price_effect"),
            effect((F.col("units") - F.col("units_before")) * old_price).alias("volume_effect"),
            F.sum(F.when(both, 0).otherwise(amount("sales") - amount("sales_before"))).cast("decimal(28,2)").alias("assortment_effect"),
        )
        .where("total_sales is not null and prev_year_sales is not null")
    )


def _sales_shops(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops")


def run_product_abc_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_abc_xyz_classes(*_sales_shops(spark, data_dir))


def run_discounts_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts_by_store_month(read_table(spark, data_dir, "receipt_lines"))


def run_revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_change_drivers(*_sales_shops(spark, data_dir))


# -- DuckDB SQL of the expected result ---------------------------------------------------

PRODUCT_ABC_XYZ_CLASSES_SQL = """
WITH m AS (
  SELECT store_region, CAST(year(sales_date) AS INTEGER) AS sales_year, good_name, month(sales_date) AS month,
         coalesce(sum(s_sum), 0) AS sales, coalesce(sum(s_count), 0) AS units
  FROM receipt_lines JOIN shops USING (store_id)
  WHERE store_region IS NOT NULL AND good_name IS NOT NULL GROUP BY ALL),
p AS (
  SELECT store_region, sales_year, good_name, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales,
         CAST(sum(units) AS BIGINT) AS units, CAST(sum(units * units) AS HUGEINT) AS squares
  FROM m GROUP BY ALL),
r AS (
  SELECT *, sum(total_sales) OVER (PARTITION BY store_region, sales_year) AS region_sales,
         coalesce(sum(total_sales) OVER (PARTITION BY store_region, sales_year ORDER BY total_sales DESC, good_name
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM p)
SELECT store_region, sales_year, good_name, total_sales, units,
       CASE WHEN before * 100 < region_sales * 80 THEN 'A' WHEN before * 100 < region_sales * 95 THEN 'B' ELSE 'C' END AS abc,
       CASE WHEN units <= 0 THEN 'Z'
            WHEN 4 * (12 * squares - CAST(units AS HUGEINT) * units) <= CAST(units AS HUGEINT) * units THEN 'X'
            WHEN 12 * squares - CAST(units AS HUGEINT) * units <= CAST(units AS HUGEINT) * units THEN 'Y' ELSE 'Z' END AS xyz
FROM r
"""

DISCOUNTS_BY_STORE_MONTH_SQL = f"""
WITH l AS (
  SELECT store_id, good_name, CAST(year(sales_date) AS INTEGER) AS sales_year, CAST(month(sales_date) AS INTEGER) AS sales_month,
         s_count, s_sum, (2 * CAST(s_sum * 100 AS HUGEINT) + s_count) // (2 * s_count) AS price
  FROM receipt_lines WHERE s_count > 0 AND s_sum >= 0 AND store_id IS NOT NULL AND good_name IS NOT NULL),
u AS (
  SELECT good_name, sales_year, sales_month, price AS usual FROM l GROUP BY good_name, sales_year, sales_month, price
  QUALIFY row_number() OVER (PARTITION BY good_name, sales_year, sales_month ORDER BY count(*) DESC, price DESC) = 1),
s AS (
  SELECT store_id, sales_year, sales_month, count(*) AS n_lines, count(*) FILTER (price < usual) AS n_discounted,
         CAST(sum(usual * s_count) * 0.01 AS DECIMAL(28,2)) AS usual_sales,
         CAST(coalesce(sum(CAST(usual * s_count * 0.01 AS DECIMAL(28,2)) - s_sum) FILTER (price < usual), 0) AS DECIMAL(28,2)) AS discount_sum
  FROM l JOIN u USING (good_name, sales_year, sales_month) GROUP BY ALL)
SELECT *, CAST({pct_sql('discount_sum', 'usual_sales')} AS DECIMAL(5,2)) AS discount_pct FROM s
"""

REVENUE_CHANGE_DRIVERS_SQL = """
WITH y AS (
  SELECT store_region, CAST(year(sales_date) AS INTEGER) AS y, good_name, sum(s_sum) AS r, sum(s_count) AS q
  FROM receipt_lines JOIN shops USING (store_id) WHERE s_sum IS NOT NULL AND s_count IS NOT NULL GROUP BY ALL),
b AS (
  SELECT coalesce(n.store_region, p.store_region) AS store_region, coalesce(n.y, p.y + 1) AS sales_year,
         coalesce(n.r, 0) AS r, coalesce(n.q, 0) AS q, coalesce(p.r, 0) AS r0, coalesce(p.q, 0) AS q0,
         n.y IS NOT NULL AS now, p.y IS NOT NULL AS before
  FROM y n FULL JOIN y p ON n.store_region IS NOT DISTINCT FROM p.store_region
    AND n.good_name IS NOT DISTINCT FROM p.good_name AND n.y = p.y + 1)
SELECT store_region, sales_year, CAST(sum(r) AS DECIMAL(28,2)) AS total_sales, CAST(sum(r0) AS DECIMAL(28,2)) AS prev_year_sales,
       coalesce(sum((CAST(r AS DOUBLE) / q - CAST(r0 AS DOUBLE) / q0) * q) FILTER (q > 0 AND q0 > 0), 0.0) AS price_effect,
       coalesce(sum((q - q0) * CAST(r0 AS DOUBLE) / q0) FILTER (q > 0 AND q0 > 0), 0.0) AS volume_effect,
       CAST(coalesce(sum(r - r0) FILTER (NOT (q > 0 AND q0 > 0)), 0) AS DECIMAL(28,2)) AS assortment_effect
FROM b GROUP BY ALL HAVING bool_or(now) AND bool_or(before)
"""
