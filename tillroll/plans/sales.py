"""Revenue reports over the sales fact and the store dimension.

Design for scale: the fact is joined to the store dimension first (Spark
broadcasts the dimension when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise), then
aggregated once at the finest grain the report needs.  Partial aggregation
runs before the shuffle, so what crosses the network is one row per group per
task, not one row per line.  Shares, totals and ranks are taken from that
aggregate, whose size depends on regions, months and products, not on the
number of receipt lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import keyed_uniform, money_sum, percent_of
from tillroll.operators.running import rank_with_sum_before
from tillroll.plans.expected_sql import pct_sql
from tillroll.session import ensure_checkpoint_dir, run_folder
from tillroll.sources.tables import read_table


def _year(c: str = "sales_date") -> Column:
    return F.year(c).alias("sales_year")


def _month(c: str = "sales_date") -> Column:
    return F.month(c).alias("sales_month")


def lines_with_region(sales: DataFrame, shops: DataFrame, *cols: str) -> DataFrame:
    """Sales lines with their store's region, keeping lines without a store.

    ``matched`` tells a store found in the dimension (whose region may still
    be NULL) from a line whose store is missing or NULL.
    """
    dim = shops.select("store_id", "store_region", F.lit(True).alias("matched"))
    keep = list(dict.fromkeys(["store_id", *cols]))
    return (
        sales.select(*keep)
        .join(dim, "store_id", "left")
        .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))
    )


def region_product_month_totals(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue, lines and units per region, year, month and product.

    Lines of unknown stores are kept with ``matched = false`` so that product
    totals over all stores can be taken from the same aggregate.
    """
    lines = lines_with_region(sales, shops, "sales_date", "good_name", "s_sum", "s_count")
    return lines.groupBy("matched", "store_region", _year(), _month(), "good_name").agg(
        money_sum(F.col("s_sum")).alias("total_sales"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("s_count").alias("units"),
    )


def _rank_by_sales(partition: list[str], tie: str) -> Column:
    w = Window.partitionBy(*partition).orderBy(
        F.col("total_sales").desc_nulls_first(), F.col(tie).asc_nulls_last()
    )
    return F.row_number().over(w)


REGION_YEAR = ["store_region", "sales_year"]
REGION_MONTH = [*REGION_YEAR, "sales_month"]


def _top_with_totals(sales: DataFrame, shops: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """The best ``n`` products per region and month with the totals for their shares, and the region-month totals.

    The cut comes first, and the totals are joined to what is left, so no task
    holds all products of a region.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    base = region_product_month_totals(sales, shops).drop("n_lines", "units").checkpoint()
    known = base.where(F.col("matched") & F.col("store_region").isNotNull()).drop("matched")
    total = lambda keys, name: known.groupBy(*keys).agg(F.sum("total_sales").alias(name))
    # The product share uses every line, whatever its store.
    products = base.groupBy(F.col("good_name").alias("product")).agg(F.sum("total_sales").alias("product_total"))
    months = total(REGION_MONTH, "region_month_total")
    top = known.withColumn("rank", _rank_by_sales(REGION_MONTH, "good_name")).where(F.col("rank") <= n)
    return (
        top.join(total(REGION_YEAR, "region_year_total"), REGION_YEAR)
        .join(products, F.col("good_name").eqNullSafe(F.col("product"))),
        months,
    )


def top_products_by_region(
    sales: DataFrame, shops: DataFrame, n: int = 3, as_written: bool = False
) -> DataFrame:
    """Monthly top ``n`` products per region by revenue, with three shares, in the order of region, month and rank.

    Shares (percent, two decimals, half away from zero) of the region's year,
    of the product's revenue over all stores and all time, and of the region's
    month.  Ties rank by product name; a NULL total ranks first.  Stores with a
    NULL region take part in the product totals only.
    ``as_written`` gives ``top_products_by_region_as_written``.
    """
    if as_written:
        return top_products_by_region_as_written(sales, shops, n)
    top, months = _top_with_totals(sales, shops, n)
    return top.join(months, REGION_MONTH).orderBy(*REGION_MONTH, "rank").select(
        *REGION_MONTH,
        "rank",
        "good_name",
        F.col("total_sales").cast("decimal(28,2)").alias("total_sales"),
        percent_of(F.col("total_sales"), F.col("region_year_total")).alias("pct_region_year"),
        percent_of(F.col("total_sales"), F.col("product_total")).alias("pct_product"),
        percent_of(F.col("total_sales"), F.col("region_month_total")).alias("pct_region_month"),
    )


def top_products_by_region_as_written(sales: DataFrame, shops: DataFrame, n: int = 3) -> DataFrame:
    """The top-products report with region-month totals joined without the year.

    Each ranked row pairs with the month total of every year in which its
    region has sales in that calendar month; ``total_year`` names the year.
    """
    top, months = _top_with_totals(sales, shops, n)
    paired = top.join(months.withColumnRenamed("sales_year", "total_year"), ["store_region", "sales_month"])
    return paired.orderBy(*REGION_MONTH, "rank", "total_year").select(
        *REGION_MONTH,
        "rank",
        "total_year",
        "good_name",
        F.col("total_sales").cast("decimal(28,2)").alias("total_sales"),
        percent_of(F.col("total_sales"), F.col("region_year_total")).alias("pct_region_year"),
        percent_of(F.col("total_sales"), F.col("product_total")).alias("pct_product"),
        percent_of(F.col("total_sales"), F.col("region_month_total")).alias("pct_region_month"),
    )


def monthly_revenue_by_region_product(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue, lines and units per region, year, month and product."""
    return (
        region_product_month_totals(sales, shops)
        .where("matched")
        .select(
            "store_region",
            "sales_year",
            "sales_month",
            "good_name",
            "total_sales",
            "n_lines",
            F.col("units").cast("long").alias("units"),
        )
    )


def revenue_totals_by_grain(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue at three grains in one result: region-year, region-month, product.

    One aggregate at the finest grain is rolled up with grouping sets, so the
    fact is scanned and shuffled once; the rollup expands only that small
    aggregate.
    """
    base = region_product_month_totals(sales, shops)
    keys = ["matched", "store_region", "sales_year", "sales_month", "good_name"]
    sets = [
        ["matched", "store_region", "sales_year"],
        ["matched", "store_region", "sales_year", "sales_month"],
        ["good_name"],
    ]
    rolled = base.groupingSets(sets, *keys).agg(
        F.sum("total_sales").alias("total_sales"), F.grouping_id().alias("gid")
    )
    # grouping_id has one bit per key, in key order, set when the key is rolled up.
    grain = (
        F.when(F.col("gid") == 0b00011, F.lit("region_year"))
        .when(F.col("gid") == 0b00001, F.lit("region_month"))
        .when(F.col("gid") == 0b11110, F.lit("product"))
    )
    return rolled.where((F.col("gid") == 0b11110) | F.col("matched")).select(
        grain.alias("grain"),
        "store_region",
        "sales_year",
        "sales_month",
        "good_name",
        F.col("total_sales").cast("decimal(28,2)").alias("total_sales"),
    )


def rank_products_by_region_month(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Every product ranked within its region and month by revenue, without a cut."""
    base = region_product_month_totals(sales, shops).where(
        F.col("matched") & F.col("store_region").isNotNull()
    )
    by_sales = [F.desc_nulls_first("total_sales"), F.asc_nulls_last("good_name")]
    ranked = rank_with_sum_before(base.select(*REGION_MONTH, "good_name", "total_sales"), REGION_MONTH, by_sales, "total_sales")
    return ranked.select(*REGION_MONTH, "rank", "good_name", "total_sales")


def top_products_by_region_year(sales: DataFrame, shops: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` products per region and calendar year, with their share of the year."""
    ensure_checkpoint_dir(sales.sparkSession)
    lines = lines_with_region(sales, shops, "sales_date", "good_name", "s_sum").where(
        F.col("matched") & F.col("store_region").isNotNull()
    )
    agg = lines.groupBy("store_region", _year(), "good_name").agg(money_sum(F.col("s_sum")).alias("total_sales")).checkpoint()
    totals = agg.groupBy(*REGION_YEAR).agg(F.sum("total_sales").alias("year_total"))
    top = agg.withColumn("rank", _rank_by_sales(REGION_YEAR, "good_name")).where(F.col("rank") <= n)
    return top.join(totals, REGION_YEAR).select(
        *REGION_YEAR,
        "rank",
        "good_name",
        "total_sales",
        percent_of(F.col("total_sales"), F.col("year_total")).alias("pct_region_year"),
    )


def monthly_revenue_by_region(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue and receipts per region and month, with the share of the region's year."""
    lines = lines_with_region(sales, shops, "check_num", "sales_date", "s_sum").where("matched")
    agg = lines.groupBy("store_region", _year(), _month()).agg(
        money_sum(F.col("s_sum")).alias("total_sales"),
        F.countDistinct("check_num").alias("n_receipts"),
    )
    year_total = F.sum("total_sales").over(Window.partitionBy("store_region", "sales_year"))
    return agg.select(
        "store_region",
        "sales_year",
        "sales_month",
        "total_sales",
        "n_receipts",
        percent_of(F.col("total_sales"), year_total).alias("pct_of_year"),
    )


def region_revenue_year_over_year(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Monthly regional revenue against the same month one year earlier."""
    lines = lines_with_region(sales, shops, "sales_date", "s_sum").where("matched")
    agg = lines.groupBy("store_region", _year(), _month()).agg(money_sum(F.col("s_sum")).alias("total_sales"))
    # A frame of exactly one year back on the year value: NULL when that
    # month has no lines, even if an older year has.
    w = Window.partitionBy("store_region", "sales_month").orderBy("sales_year").rangeBetween(-1, -1)
    with_prev = agg.withColumn("prev_year_sales", F.max("total_sales").over(w))
    return with_prev.select(
        "store_region",
        "sales_year",
        "sales_month",
        "total_sales",
        "prev_year_sales",
        percent_of(F.col("total_sales") - F.col("prev_year_sales"), F.col("prev_year_sales")).alias(
            "growth_pct"
        ),
    )


def store_rank_in_region(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Stores ranked by yearly revenue within their region, with their share."""
    lines = lines_with_region(sales, shops, "sales_date", "s_sum").where(
        F.col("matched") & F.col("store_region").isNotNull()
    )
    agg = lines.groupBy("store_region", _year(), "store_id").agg(money_sum(F.col("s_sum")).alias("total_sales"))
    region_year = ["store_region", "sales_year"]
    ranked = agg.withColumn(
        "region_total", F.sum("total_sales").over(Window.partitionBy(*region_year))
    ).withColumn("rank", _rank_by_sales(region_year, "store_id"))
    return ranked.select(
        *region_year,
        "rank",
        "store_id",
        "total_sales",
        percent_of(F.col("total_sales"), F.col("region_total")).alias("pct_of_region"),
    )


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, lines, receipts and returns per store and day."""
    return sales.groupBy("store_id", "sales_date").agg(
        money_sum(F.col("s_sum")).alias("total_sales"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("check_num").alias("n_receipts"),
        F.coalesce(
            money_sum(F.when(F.col("s_sum") < 0, F.col("s_sum"))), F.lit(0).cast("decimal(28,2)")
        ).alias("returns_sum"),
    )


def store_revenue_running_total(sales: DataFrame) -> DataFrame:
    """Cumulative revenue per store over the days it has sales.

    The window runs over the per-day aggregate, so a store's partition holds
    at most one row per calendar day, however many lines it sells.
    """
    daily = sales.groupBy("store_id", "sales_date").agg(money_sum(F.col("s_sum")).alias("day_sales"))
    w = Window.partitionBy("store_id").orderBy("sales_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "store_id",
        "sales_date",
        "day_sales",
        F.sum("day_sales").over(w).cast("decimal(38,2)").alias("running_sales"),
    )


def returns_by_store_month(sales: DataFrame) -> DataFrame:
    """Return lines (negative amount or quantity) per store and month."""
    returns = sales.where((F.col("s_sum") < 0) | (F.col("s_count") < 0))
    return returns.groupBy("store_id", _year(), _month()).agg(
        F.count(F.lit(1)).alias("n_returns"),
        money_sum(F.col("s_sum")).alias("returned_sum"),
        F.sum("s_count").cast("long").alias("returned_units"),
    )


RECEIPT_KEY = ["check_num", "sales_date", "store_id"]


def receipt_totals(sales: DataFrame) -> DataFrame:
    """One row per receipt (check number, day and store): lines, products, units, amount.

    A product counts at the first of its lines in the receipt.  Most lines are
    the only one of their product, so lines are moved as they are: adding them
    up before would hold nearly all of a task's lines in memory and save none.
    """
    product = Window.partitionBy(*RECEIPT_KEY, "good_name").orderBy("good_name")
    lines = sales.withColumn("first_of_product", F.col("good_name").isNotNull() & (F.row_number().over(product) == 1))
    return lines.groupBy(*RECEIPT_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("first_of_product").alias("n_products"),
        F.sum("s_count").cast("long").alias("units"),
        money_sum(F.col("s_sum")).alias("total_sales"),
    )


def basket_size_histogram(sales: DataFrame) -> DataFrame:
    """Receipts and their revenue by receipt size in lines."""
    receipts = sales.groupBy(*RECEIPT_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), money_sum(F.col("s_sum")).alias("total_sales")
    )
    return receipts.groupBy("n_lines").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"),
    )


def product_returns_rate(sales: DataFrame) -> DataFrame:
    """Per product and month: lines, return lines (negative amount or quantity) and their share."""
    is_return = (F.col("s_sum") < 0) | (F.col("s_count") < 0)
    agg = sales.where(F.col("good_name").isNotNull()).groupBy("good_name", _year(), _month()).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_return).alias("n_returns"),
        money_sum(F.when(~is_return | is_return.isNull(), F.col("s_sum"))).alias("sold_sum"),
        money_sum(F.when(is_return, F.col("s_sum"))).alias("returned_sum"),
    )
    return agg.withColumn("return_rate", F.col("n_returns") / F.col("n_lines"))


def store_days_without_sales(
    sales: DataFrame, shops: DataFrame, first: str = "2022-01-01", last: str = "2024-12-31"
) -> DataFrame:
    """Store and day pairs of a period with no sales line at all.

    The day spine is generated per store with ``sequence`` (no cartesian join),
    and the sold pairs are de-duplicated map-side before the anti-join.
    """
    days = F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    grid = shops.select("store_id", days.alias("sales_date"))
    sold = sales.select("store_id", "sales_date").where(
        F.col("sales_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))
    ).distinct()
    return grid.join(sold, ["store_id", "sales_date"], "left_anti").select(
        "store_id", "sales_date", (F.weekday("sales_date") + 1).alias("weekday")
    )


def enrich_receipt_lines(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Every sales line with its store's name and region, year and month."""
    dim = shops.select("store_id", "store_name", "store_region")
    return sales.join(dim, "store_id", "left").select(
        "check_num", "sales_date", "store_id", "good_name", "s_count", "s_sum", "loaded_at",
        "store_name", "store_region", _year(), _month(),
    )


def publish_enriched_sales(enriched: DataFrame, path: str) -> None:
    """Write enriched lines partitioned by day, replacing only the days present.

    ``rebalance`` lets adaptive execution split a hot day over several
    writers and merge small days, instead of every task writing a file into
    every day's folder.
    """
    (
        enriched.hint("rebalance", "sales_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sales_date")
        .parquet(path)
    )


def sample_receipts_by_region(
    sales: DataFrame, shops: DataFrame, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """A Bernoulli sample of whole receipts, drawn independently per receipt.

    The draw is a hash of the seed and the receipt key, so all lines of a
    receipt share it and no shuffle is needed to keep receipts whole; every
    region is sampled at the same rate.
    """
    chosen = sales.where(keyed_uniform(seed, *[F.col(c) for c in RECEIPT_KEY]) < fraction)
    dim = shops.select("store_id", "store_region")
    return chosen.join(dim, "store_id").select(
        "store_region", "check_num", "sales_date", "store_id", "good_name", "s_count", "s_sum",
        "loaded_at",
    )


# -- runners: read the tables under data_dir and run one job ---------------


def _sales_shops(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops")


def run_top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_region(*_sales_shops(spark, data_dir))


def run_top_products_by_region_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_region_as_written(*_sales_shops(spark, data_dir))


def run_monthly_revenue_by_region_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_by_region_product(*_sales_shops(spark, data_dir))


def run_revenue_totals_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_totals_by_grain(*_sales_shops(spark, data_dir))


def run_rank_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_products_by_region_month(*_sales_shops(spark, data_dir))


def run_top_products_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_region_year(*_sales_shops(spark, data_dir))


def run_monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_by_region(*_sales_shops(spark, data_dir))


def run_region_revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_revenue_year_over_year(*_sales_shops(spark, data_dir))


def run_store_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_rank_in_region(*_sales_shops(spark, data_dir))


def run_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_store_revenue(read_table(spark, data_dir, "receipt_lines"))


def run_store_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_revenue_running_total(read_table(spark, data_dir, "receipt_lines"))


def run_returns_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_by_store_month(read_table(spark, data_dir, "receipt_lines"))


def run_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipt_totals(read_table(spark, data_dir, "receipt_lines"))


def run_basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_size_histogram(read_table(spark, data_dir, "receipt_lines"))


def run_product_returns_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_returns_rate(read_table(spark, data_dir, "receipt_lines"))


def run_store_days_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_days_without_sales(*_sales_shops(spark, data_dir))


def run_enrich_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched lines to a fresh table partitioned by day; returns what it holds."""
    enriched = enrich_receipt_lines(*_sales_shops(spark, data_dir))
    folder = run_folder(spark, "enrich_receipt_lines")
    publish_enriched_sales(enriched, folder)
    return spark.read.schema(enriched.schema).parquet(folder).select(*enriched.columns)


def run_sample_receipts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_receipts_by_region(*_sales_shops(spark, data_dir))


# -- DuckDB SQL of the expected result ---------------------------------------------------

_REGION_LINES = """
  SELECT s.store_region, CAST(year(r.sales_date) AS INTEGER) AS sales_year,
         CAST(month(r.sales_date) AS INTEGER) AS sales_month, r.*
  FROM receipt_lines r JOIN shops s ON r.store_id = s.store_id
"""

_TOP_PRODUCTS_RANKED = f"""
  WITH g AS (
    SELECT store_region, sales_year, sales_month, good_name, sum(s_sum) AS total_sales
    FROM ({_REGION_LINES}) l GROUP BY ALL
  ), ry AS (
    SELECT store_region, sales_year, sum(s_sum) AS t FROM ({_REGION_LINES}) l GROUP BY ALL
  ), rm AS (
    SELECT store_region, sales_year, sales_month, sum(s_sum) AS t FROM ({_REGION_LINES}) l GROUP BY ALL
  ), p AS (
    SELECT good_name, sum(s_sum) AS t FROM receipt_lines GROUP BY ALL
  ), r AS (
    SELECT g.*, CAST(row_number() OVER (PARTITION BY store_region, sales_year, sales_month
                 ORDER BY total_sales DESC NULLS FIRST, good_name ASC NULLS LAST) AS INTEGER) AS rank
    FROM g
  )
  SELECT r.*, ry.t AS ry_t, rm.t AS rm_t, p.t AS p_t
  FROM r
  JOIN ry ON r.store_region IS NOT DISTINCT FROM ry.store_region AND r.sales_year = ry.sales_year
  JOIN rm ON r.store_region IS NOT DISTINCT FROM rm.store_region AND r.sales_year = rm.sales_year
         AND r.sales_month = rm.sales_month
  JOIN p ON r.good_name IS NOT DISTINCT FROM p.good_name
  WHERE r.rank <= 3
"""

TOP_PRODUCTS_BY_REGION_SQL = f"""
SELECT store_region, sales_year, sales_month, rank, good_name,
       CAST(total_sales AS DECIMAL(28,2)) AS total_sales,
       {pct_sql('total_sales', 'ry_t')} AS pct_region_year,
       {pct_sql('total_sales', 'p_t')} AS pct_product,
       {pct_sql('total_sales', 'rm_t')} AS pct_region_month
FROM ({_TOP_PRODUCTS_RANKED}) x
WHERE store_region IS NOT NULL
"""

TOP_PRODUCTS_BY_REGION_AS_WRITTEN_SQL = f"""
WITH m AS (
  SELECT store_region, sales_year AS total_year, sales_month, sum(s_sum) AS t
  FROM ({_REGION_LINES}) l GROUP BY ALL
)
SELECT x.store_region, x.sales_year, x.sales_month, x.rank, m.total_year, x.good_name,
       CAST(x.total_sales AS DECIMAL(28,2)) AS total_sales,
       {pct_sql('x.total_sales', 'x.ry_t')} AS pct_region_year,
       {pct_sql('x.total_sales', 'x.p_t')} AS pct_product,
       {pct_sql('x.total_sales', 'm.t')} AS pct_region_month
FROM ({_TOP_PRODUCTS_RANKED}) x
JOIN m ON x.store_region = m.store_region AND x.sales_month = m.sales_month
"""

MONTHLY_REVENUE_BY_REGION_PRODUCT_SQL = f"""
SELECT store_region, sales_year, sales_month, good_name,
       CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales, count(*) AS n_lines,
       CAST(sum(s_count) AS BIGINT) AS units
FROM ({_REGION_LINES}) l GROUP BY ALL
"""

REVENUE_TOTALS_BY_GRAIN_SQL = f"""
SELECT 'region_year' AS grain, store_region, sales_year, CAST(NULL AS INTEGER) AS sales_month,
       CAST(NULL AS VARCHAR) AS good_name, CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales
FROM ({_REGION_LINES}) l GROUP BY store_region, sales_year
UNION ALL
SELECT 'region_month', store_region, sales_year, sales_month, NULL, CAST(sum(s_sum) AS DECIMAL(28,2))
FROM ({_REGION_LINES}) l GROUP BY store_region, sales_year, sales_month
UNION ALL
SELECT 'product', NULL, NULL, NULL, good_name, CAST(sum(s_sum) AS DECIMAL(28,2))
FROM receipt_lines GROUP BY good_name
"""

RANK_PRODUCTS_BY_REGION_MONTH_SQL = f"""
SELECT store_region, sales_year, sales_month,
       CAST(row_number() OVER (PARTITION BY store_region, sales_year, sales_month
            ORDER BY total_sales DESC NULLS FIRST, good_name ASC NULLS LAST) AS INTEGER) AS rank,
       good_name, total_sales
FROM (SELECT store_region, sales_year, sales_month, good_name,
             CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales
      FROM ({_REGION_LINES}) l WHERE store_region IS NOT NULL GROUP BY ALL) g
"""

TOP_PRODUCTS_BY_REGION_YEAR_SQL = f"""
WITH g AS (
  SELECT store_region, sales_year, good_name, CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales
  FROM ({_REGION_LINES}) l WHERE store_region IS NOT NULL GROUP BY ALL
), t AS (
  SELECT store_region, sales_year, sum(total_sales) AS t FROM g GROUP BY ALL
), r AS (
  SELECT g.*, CAST(row_number() OVER (PARTITION BY store_region, sales_year
              ORDER BY total_sales DESC NULLS FIRST, good_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM g
)
SELECT r.store_region, r.sales_year, r.rank, r.good_name, r.total_sales,
       {pct_sql('r.total_sales', 't.t')} AS pct_region_year
FROM r JOIN t USING (store_region, sales_year)
WHERE r.rank <= 5
"""

MONTHLY_REVENUE_BY_REGION_SQL = f"""
WITH g AS (
  SELECT store_region, sales_year, sales_month, CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales,
         count(DISTINCT check_num) AS n_receipts
  FROM ({_REGION_LINES}) l GROUP BY ALL
), y AS (
  SELECT store_region, sales_year, sum(total_sales) AS t FROM g GROUP BY ALL
)
SELECT g.store_region, g.sales_year, g.sales_month, g.total_sales, g.n_receipts,
       {pct_sql('g.total_sales', 'y.t')} AS pct_of_year
FROM g JOIN y ON g.store_region IS NOT DISTINCT FROM y.store_region AND g.sales_year = y.sales_year
"""

REGION_REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH g AS (
  SELECT store_region, sales_year, sales_month, CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales
  FROM ({_REGION_LINES}) l GROUP BY ALL
)
SELECT g.store_region, g.sales_year, g.sales_month, g.total_sales, p.total_sales AS prev_year_sales,
       {pct_sql('g.total_sales - p.total_sales', 'p.total_sales')} AS growth_pct
FROM g LEFT JOIN g p ON g.store_region IS NOT DISTINCT FROM p.store_region
  AND p.sales_year = g.sales_year - 1 AND p.sales_month = g.sales_month
"""

STORE_RANK_IN_REGION_SQL = f"""
WITH g AS (
  SELECT store_region, sales_year, store_id, CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales
  FROM ({_REGION_LINES}) l WHERE store_region IS NOT NULL GROUP BY ALL
), t AS (SELECT store_region, sales_year, sum(total_sales) AS t FROM g GROUP BY ALL)
SELECT g.store_region, g.sales_year,
       CAST(row_number() OVER (PARTITION BY g.store_region, g.sales_year
            ORDER BY g.total_sales DESC NULLS FIRST, g.store_id) AS INTEGER) AS rank,
       g.store_id, g.total_sales, {pct_sql('g.total_sales', 't.t')} AS pct_of_region
FROM g JOIN t USING (store_region, sales_year)
"""

DAILY_STORE_REVENUE_SQL = """
SELECT store_id, sales_date, CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales, count(*) AS n_lines,
       count(DISTINCT check_num) AS n_receipts,
       CAST(coalesce(sum(s_sum) FILTER (WHERE s_sum < 0), 0) AS DECIMAL(28,2)) AS returns_sum
FROM receipt_lines GROUP BY ALL
"""

STORE_REVENUE_RUNNING_TOTAL_SQL = """
WITH d AS (
  SELECT store_id, sales_date, CAST(sum(s_sum) AS DECIMAL(28,2)) AS day_sales
  FROM receipt_lines GROUP BY ALL
)
SELECT a.store_id, a.sales_date, a.day_sales,
       (SELECT CAST(sum(b.day_sales) AS DECIMAL(38,2)) FROM d b
        WHERE b.store_id IS NOT DISTINCT FROM a.store_id AND b.sales_date <= a.sales_date) AS running_sales
FROM d a
"""

RETURNS_BY_STORE_MONTH_SQL = """
SELECT store_id, CAST(year(sales_date) AS INTEGER) AS sales_year,
       CAST(month(sales_date) AS INTEGER) AS sales_month, count(*) AS n_returns,
       CAST(sum(s_sum) AS DECIMAL(28,2)) AS returned_sum, CAST(sum(s_count) AS BIGINT) AS returned_units
FROM receipt_lines WHERE s_sum < 0 OR s_count < 0 GROUP BY ALL
"""

RECEIPT_TOTALS_SQL = """
SELECT check_num, sales_date, store_id, count(*) AS n_lines, count(DISTINCT good_name) AS n_products,
       CAST(sum(s_count) AS BIGINT) AS units, CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales
FROM receipt_lines GROUP BY ALL
"""

BASKET_SIZE_HISTOGRAM_SQL = """
SELECT n_lines, count(*) AS n_receipts, CAST(sum(t) AS DECIMAL(38,2)) AS total_sales
FROM (SELECT count(*) AS n_lines, sum(s_sum) AS t FROM receipt_lines
      GROUP BY check_num, sales_date, store_id) r
GROUP BY n_lines
"""

STORE_DAYS_WITHOUT_SALES_SQL = """
SELECT s.store_id, CAST(d.day AS DATE) AS sales_date, CAST(isodow(d.day) AS INTEGER) AS weekday
FROM shops s, generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) d(day)
WHERE NOT EXISTS (SELECT 1 FROM receipt_lines r
                  WHERE r.store_id = s.store_id AND r.sales_date = CAST(d.day AS DATE))
"""

ENRICH_RECEIPT_LINES_SQL = """
SELECT r.check_num, r.sales_date, r.store_id, r.good_name, r.s_count, r.s_sum, r.loaded_at,
       s.store_name, s.store_region, CAST(year(r.sales_date) AS INTEGER) AS sales_year,
       CAST(month(r.sales_date) AS INTEGER) AS sales_month
FROM receipt_lines r LEFT JOIN shops s ON r.store_id = s.store_id
"""

PRODUCT_RETURNS_RATE_SQL = """
SELECT good_name, CAST(year(sales_date) AS INTEGER) AS sales_year, CAST(month(sales_date) AS INTEGER) AS sales_month,
       count(*) AS n_lines,
       count(*) FILTER (WHERE s_sum < 0 OR s_count < 0) AS n_returns,
       CAST(sum(s_sum) FILTER (WHERE (s_sum < 0 OR s_count < 0) IS NOT TRUE) AS DECIMAL(28,2)) AS sold_sum,
       CAST(sum(s_sum) FILTER (WHERE s_sum < 0 OR s_count < 0) AS DECIMAL(28,2)) AS returned_sum,
       count(*) FILTER (WHERE s_sum < 0 OR s_count < 0) / count(*) AS return_rate
FROM receipt_lines WHERE good_name IS NOT NULL GROUP BY ALL
"""
