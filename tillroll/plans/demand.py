"""Demand per store and product: gaps that look like empty shelves, and a forecast of units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table

# How much a week counts against the week after it, in the candidate models.
FADINGS = (0.8, 0.9, 0.95, 0.98, 1.0)

HORIZON_WEEKS = 4


def probable_stockouts(sales: DataFrame, least_expected: int = 5) -> DataFrame:
    """Gaps in which a store sold none of a product although ``least_expected`` sale days were to be expected.

    Days are counted on each store's own calendar of days with sales, which
    are numbered once, so closed days make no gap.  The expectation is the
    product's share of sale days since it was first sold there.
    """
    days = sales.where("s_count > 0 and store_id is not null and good_name is not null").select("store_id", "good_name", "sales_date").distinct()
    in_store = Window.partitionBy("store_id")
    calendar = (
        days.select("store_id", "sales_date").distinct()
        .withColumn("day", F.row_number().over(in_store.orderBy("sales_date")))
        .withColumn("last_day", F.count(F.lit(1)).over(in_store))
    )
    product = Window.partitionBy("store_id", "good_name")
    by_day = product.orderBy("day")
    gaps = (
        days.join(calendar, ["store_id", "sales_date"])
        .withColumn("sale_days", F.count(F.lit(1)).over(product))
        .withColumn("span", F.col("last_day") - F.min("day").over(product) + 1)
        .withColumn("next_sold", F.lead("sales_date").over(by_day))
        .withColumn("missed_days", F.coalesce(F.lead("day").over(by_day), F.col("last_day") + 1) - F.col("day") - 1)
    )
    return gaps.where(F.col("missed_days") * F.col("sale_days") >= least_expected * F.col("span")).select(
        "store_id",
        "good_name",
        F.col("sales_date").alias("last_sold"),
        "next_sold",
        F.col("missed_days").cast("long").alias("missed_days"),
        (F.col("missed_days") * F.col("sale_days") / F.col("span")).alias("expected_sale_days"),
    )


def _rate(fading: float, cutoff: int) -> Column:
    """Units a week, by lines at least ``cutoff`` weeks old; older weeks count less."""
    age = F.col("age") - cutoff
    known = F.col("first_age") - cutoff + 1
    weight = (1 - F.pow(F.lit(fading), known)) / (1 - fading) if fading < 1 else known
    faded = F.sum(F.when(age >= 0, F.col("units") * F.pow(F.lit(fading), age)))
    return F.greatest(F.coalesce(F.when(F.max(known) > 0, faded / F.max(weight)), F.lit(0.0)), F.lit(0.0))


def product_demand_forecast(sales: DataFrame) -> DataFrame:
    """Units that each store sells of each product a week: four known weeks, forecast from older lines, and the next four.

    Demand is mostly sparse, so a pair's forecast is its weekly rate since it
    was first sold, with older weeks fading.  How fast they fade is chosen per
    product: the fading that would have forecast the four weeks before the
    forecast best, over all stores.  A pair without older lines gets 0.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    lines = sales.where("store_id is not null and good_name is not null")
    last = sales.agg(F.max("sales_date").alias("last_date"))
    pair = ["store_id", "good_name"]
    weekly = (
        lines.groupBy(*pair, "sales_date").agg(F.coalesce(F.sum("s_count"), F.lit(0)).alias("units"))
        .join(F.broadcast(last))  # one row
        .groupBy(*pair, "last_date", F.floor(F.datediff("last_date", "sales_date") / 7).cast("int").alias("age"))
        .agg(F.sum("units").alias("units"))
        .withColumn("first_age", F.max("age").over(Window.partitionBy(*pair)))
    )
    recent = F.map_from_entries(F.collect_list(F.when(F.col("age") < 2 * HORIZON_WEEKS, F.struct("age", "units"))))
    rates = [_rate(fading, cutoff).alias(f"rate_{n}_{cutoff}") for n, fading in enumerate(FADINGS) for cutoff in (0, 4, 8)]
    pairs = weekly.groupBy(*pair, "last_date").agg(recent.alias("recent"), *rates).checkpoint()

    def choice(cutoff: int) -> Column:
        """The number of the fading with the least squared error in the four weeks before ``cutoff``, fitted without them."""
        actual = [F.coalesce(F.col("recent")[cutoff + week], F.lit(0)) for week in range(HORIZON_WEEKS)]
        errors = [
            F.struct(F.sum(sum((units - F.col(f"rate_{n}_{cutoff + 4}")) ** 2 for units in actual)).alias("error"), F.lit(n).alias("n"))
            for n in range(len(FADINGS))
        ]
        return F.least(*errors)["n"]

    chosen = pairs.groupBy("good_name").agg(choice(0).alias("for_next"), choice(4).alias("for_known"))
    picked = lambda number, cutoff: F.array(*[F.col(f"rate_{n}_{cutoff}") for n in range(len(FADINGS))])[F.col(number)]
    week = F.explode(F.sequence(F.lit(-HORIZON_WEEKS), F.lit(HORIZON_WEEKS - 1)))
    known = F.col("week") < 0
    return (
        pairs.join(chosen, "good_name")
        .select(*pair, "last_date", "recent", picked("for_next", 0).alias("next"), picked("for_known", 4).alias("known"), week.alias("week"))
        .select(
            *pair,
            F.date_add("last_date", 7 * F.col("week") + 1).alias("week_start"),
            F.when(known, F.coalesce(F.col("recent")[-1 - F.col("week")], F.lit(0))).cast("long").alias("actual_units"),
            F.when(known, F.col("known")).otherwise(F.col("next")).alias("expected_units"),
        )
    )


def run_probable_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return probable_stockouts(read_table(spark, data_dir, "receipt_lines"))


def run_product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_demand_forecast(read_table(spark, data_dir, "receipt_lines"))


# -- DuckDB SQL of the expected result ---------------------------------------------------

PROBABLE_STOCKOUTS_SQL = """
WITH l AS (SELECT DISTINCT store_id, good_name, sales_date FROM receipt_lines
           WHERE s_count > 0 AND store_id IS NOT NULL AND good_name IS NOT NULL),
o AS (SELECT DISTINCT store_id, sales_date FROM l),
s AS (SELECT l.*, lead(sales_date) OVER w AS next_sold, min(sales_date) OVER p AS first_sold, count(*) OVER p AS sale_days
      FROM l WINDOW p AS (PARTITION BY store_id, good_name), w AS (PARTITION BY store_id, good_name ORDER BY sales_date)),
g AS (SELECT s.store_id, s.good_name, s.sales_date AS last_sold, s.next_sold, any_value(sale_days) AS sale_days,
             count(*) FILTER (o.sales_date > s.sales_date AND (s.next_sold IS NULL OR o.sales_date < s.next_sold)) AS missed_days,
             count(*) FILTER (o.sales_date >= s.first_sold) AS span
      FROM s JOIN o USING (store_id) GROUP BY ALL)
SELECT store_id, good_name, last_sold, next_sold, missed_days, missed_days * sale_days / span AS expected_sale_days
FROM g WHERE missed_days * sale_days >= 5 * span
"""
