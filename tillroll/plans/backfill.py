"""Dimension building and gap-filling loads for the sales fact.

``backfill_sales`` adds a row for every day, store and product of a recent
period that has no sales yet.  Days are generated per store with
``sequence``; for each store and day the missing products are the product
catalogue less the products that store sold that day, so only the new rows
are produced.  They get receipt numbers that continue densely after the
highest existing one.  Quantities
and amounts are hashes of the seed and the row key, so a re-run produces the
same rows whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import keyed_int
from tillroll.session import ensure_checkpoint_dir, run_folder
from tillroll.sources.tables import read_table

BACKFILL_AS_OF = "2024-12-31"

# Products of the catalogue that are compared with a store's day at a time.
CHUNK_PRODUCTS = 4_096

# Labels of the default store dimension: a prefix and a zero-padded number.
REGION_LABEL = "Region "
STORE_LABEL = "Store "


def label_series(spark: SparkSession, prefix: str, n: int, number_col: str, label_col: str) -> DataFrame:
    """Rows ``(number, label)`` for 1..n, the label being the prefix and a two-digit number."""
    return spark.range(1, n + 1).select(
        F.col("id").alias(number_col), F.format_string("%s%02d", F.lit(prefix), F.col("id")).alias(label_col)
    )


def build_store_dimension(
    spark: SparkSession, regions: int = 5, stores_per_region: int = 3,
    region_label: str = REGION_LABEL, store_label: str = STORE_LABEL,
) -> DataFrame:
    """Every region and store-name pair with a dense key.

    The key is ``(region_no - 1) * stores_per_region + store_no``, computed
    by arithmetic, so no global numbering is needed.  Store names repeat
    across regions.
    """
    region_rows = label_series(spark, region_label, regions, "region_no", "store_region")
    return region_rows.select(
        "region_no",
        "store_region",
        F.explode(F.sequence(F.lit(1), F.lit(stores_per_region))).alias("store_no"),
    ).select(
        ((F.col("region_no") - 1) * stores_per_region + F.col("store_no")).cast("long").alias("store_id"),
        F.format_string("%s%02d", F.lit(store_label), F.col("store_no")).alias("store_name"),
        "store_region",
    )


def backfill_sales(
    sales: DataFrame, shops: DataFrame, as_of: str | dt.date = BACKFILL_AS_OF, months: int = 3, seed: int = 0
) -> DataFrame:
    """New sales rows for the day, store and product combinations not yet present.

    Days run from ``as_of`` minus ``months`` months to ``as_of``, inclusive.
    The catalogue is split into chunks by a hash of the name.  How many
    products of a chunk a store's day lacks is the chunk's size less the
    products sold, so receipt numbers, dense from the highest existing number
    plus one, follow from counts: offsets per day, per store and chunk within
    a day, and the product's position among the missing ones.
    """
    end = F.to_date(F.lit(str(as_of)))
    start = F.add_months(end, -months)
    # Products and the highest receipt number come from one aggregate, one
    # row per product, checkpointed so the fact is scanned once for both.
    ensure_checkpoint_dir(sales.sparkSession)
    per_product = sales.groupBy("good_name").agg(F.max("check_num").alias("top")).checkpoint()
    n_products, top = per_product.agg(F.count("good_name"), F.coalesce(F.max("top"), F.lit(0))).first()
    n_chunks = max(1, -(-n_products // CHUNK_PRODUCTS))
    chunk = F.pmod(F.xxhash64("good_name"), F.lit(n_chunks)).cast("int").alias("chunk")
    catalogue = (
        per_product.where(F.col("good_name").isNotNull())
        .groupBy(chunk)
        .agg(F.array_sort(F.collect_list("good_name")).alias("products"))
    )
    keys = ["sales_date", "store_id", "chunk"]
    # Read twice, for the counts and for the rows.
    sold = (
        sales.where(F.col("sales_date").between(start, end) & F.col("good_name").isNotNull())
        .groupBy("sales_date", "store_id", chunk)
        .agg(F.collect_set("good_name").alias("sold"))
        .checkpoint()
    )
    store_days = (
        shops.where(F.col("store_id").isNotNull())
        .select("store_id")
        .distinct()
        .select("store_id", F.explode(F.sequence(start, end)).alias("sales_date"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("chunk"))
    )
    missing = (
        store_days.join(catalogue.select("chunk", F.size("products").alias("n_products")), "chunk")
        .join(sold.select(*keys, F.size("sold").alias("n_sold")), keys, "left")
        .select(*keys, (F.col("n_products") - F.coalesce("n_sold", F.lit(0))).alias("n"))
    )
    by_day = Window.orderBy("sales_date").rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = (
        missing.groupBy("sales_date")
        .agg(F.sum("n").alias("n_day"))
        .select("sales_date", F.coalesce(F.sum("n_day").over(by_day), F.lit(0)).alias("day_offset"))
    )
    in_day = Window.partitionBy("sales_date").orderBy("store_id", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = missing.select(*keys, F.coalesce(F.sum("n").over(in_day), F.lit(0)).alias("store_offset")).join(
        day_offsets, "sales_date"
    )
    nothing = F.array().cast("array<string>")
    rows = (
        offsets.join(sold, keys, "left")
        .join(catalogue, "chunk")
        .select(
            "sales_date",
            "store_id",
            (top + 1 + F.col("day_offset") + F.col("store_offset")).alias("first_num"),
            F.posexplode(F.array_except("products", F.coalesce("sold", nothing))).alias("position", "good_name"),
        )
    )
    key = [F.col("sales_date"), F.col("store_id"), F.col("good_name")]
    return rows.select(
        (F.col("first_num") + F.col("position")).cast("long").alias("check_num"),
        "sales_date",
        "store_id",
        "good_name",
        keyed_int(seed, "s_count", 5, 16, *key).alias("s_count"),
        (keyed_int(seed, "s_sum", 1, 100, *key).cast("decimal(10,0)") * F.lit(Decimal("1.33")))
        .cast("decimal(18,2)")
        .alias("s_sum"),
    )


def append_sales(new_rows: DataFrame, table_path: str) -> None:
    """Append rows to a Parquet sales table."""
    new_rows.write.mode("append").parquet(table_path)


def run_backfill_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the missing sales to a fresh table; returns what it holds."""
    folder = run_folder(spark, "backfill_sales")
    append_sales(backfill_sales(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops")), folder)
    return spark.read.parquet(folder)
