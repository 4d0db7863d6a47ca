"""The sales fact as reports need it: every line once, one spelling for each label, unknown stores set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.audits import text_length
from tillroll.plans.loads import NAME_LIMIT, REASON, accepted, rejected
from tillroll.session import ensure_checkpoint_dir, run_folder
from tillroll.sources.tables import RECEIPT_LINES, read_table
from tillroll.sources.versions import current_folder, publish_tables

# Spellings of products up to which every task gets them all.
BROADCAST_SPELLINGS = 100_000


def cleaned(text: Column) -> Column:
    """A label without white space at its ends, each run inside turned into one blank; no-break blanks included."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def usual_spellings(rows: DataFrame, column: str) -> DataFrame:
    """(spelling, label): for every text in ``column``, the cleaned spelling that most rows of its label have.

    Cleaned texts that are equal in lower case are one label.  Ties take the
    spelling that comes last in code-point order.
    """
    votes = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    votes = votes.withColumn("label", cleaned(F.col("spelling"))).withColumn("key", F.lower("label"))
    votes = votes.withColumn("n", F.sum("n").over(Window.partitionBy("key", "label")))
    usual = F.max(F.struct("n", "label")).over(Window.partitionBy("key"))["label"]
    return votes.select("spelling", usual.alias("label"))


def clean_sales(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Every distinct sales line with its product's and region's usual spelling and a reject reason, NULL for good lines.

    Lines equal in every column are copies and count once.  Rejected: lines of
    unknown stores, and product labels of more than 50 characters.  The reason
    is known before copies are looked for, so a reader of the good or the
    rejected lines moves only those.  Few lines have copies, so lines are moved
    first and copies dropped afterwards: looking for copies before would hold
    nearly all of a task's lines in memory and save next to nothing.  Copies
    have the same ``product_name``, so it is no key; as a text that is carried
    along, it makes Spark sort the lines and drop copies as they pass, without
    a hash table of them all.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    products = usual_spellings(sales, "good_name").select(F.col("spelling").alias("good_name"), F.col("label").alias("product_name")).checkpoint()
    if products.count() <= BROADCAST_SPELLINGS:
        products = F.broadcast(products)
    regions = usual_spellings(shops, "store_region").withColumnRenamed("spelling", "store_region")
    stores = shops.select("store_id", "store_region").join(regions, "store_region", "left").select("store_id", F.col("label").alias("store_region"))
    known = shops.select("store_id", F.lit(True).alias("known")).distinct()
    reason = F.when(F.col("known").isNull(), "unknown_store").when(text_length(F.col("product_name")) > NAME_LIMIT, "good_name_too_long")
    return (
        sales.select(*RECEIPT_LINES.fieldNames())
        .join(products, "good_name", "left")
        .join(known, "store_id", "left")
        .select(*RECEIPT_LINES.fieldNames(), "product_name", reason.alias(REASON))
        .repartition(*RECEIPT_LINES.fieldNames())
        .dropDuplicates([*RECEIPT_LINES.fieldNames(), REASON])
        .join(stores, "store_id", "left")
        .select("check_num", "sales_date", "store_id", "store_region", "product_name", "s_count", "s_sum", "loaded_at", REASON)
    )


def publish_clean_sales(sales: DataFrame, shops: DataFrame, path: str) -> str:
    """Publish ``sales``, partitioned by day, and ``quarantine`` as a new version of the tables under ``path``.

    Both change together, and days that are no longer in the data go.  The
    same data give the same tables again.
    """
    lines = clean_sales(sales, shops)
    return publish_tables({"sales": accepted(lines), "quarantine": rejected(lines)}, path, {"sales": "sales_date"})


def read_clean_sales(spark: SparkSession, path: str, table: str = "sales") -> DataFrame:
    """The current version of ``sales`` or ``quarantine``."""
    schema = (
        "check_num long, sales_date date, store_id long, store_region string, product_name string, s_count int, "
        "s_sum decimal(18,2), loaded_at timestamp_ntz"
    ) + (f", {REASON} string" if table == "quarantine" else "")
    rows = spark.read.schema(schema).parquet(f"{current_folder(spark, path)}/{table}")
    return rows.select(*[part.split()[0] for part in schema.split(", ")])


def run_publish_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean lines to a fresh folder and return what it holds."""
    folder = run_folder(spark, "publish_clean_sales")
    publish_clean_sales(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops"), folder)
    return read_clean_sales(spark, folder)


# -- DuckDB SQL of the expected result ---------------------------------------------------

_CLEAN = r"trim(regexp_replace({}, '[\t-\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g'))"

PUBLISH_CLEAN_SALES_SQL = f"""
WITH p AS (
  SELECT lower(c) AS k, c AS label FROM (SELECT {_CLEAN.format('good_name')} AS c FROM receipt_lines WHERE good_name IS NOT NULL)
  GROUP BY c QUALIFY row_number() OVER (PARTITION BY lower(c) ORDER BY count(*) DESC, encode(c) DESC) = 1),
g AS (
  SELECT lower(c) AS k, c AS label FROM (SELECT {_CLEAN.format('store_region')} AS c FROM shops WHERE store_region IS NOT NULL)
  GROUP BY c QUALIFY row_number() OVER (PARTITION BY lower(c) ORDER BY count(*) DESC, encode(c) DESC) = 1)
SELECT check_num, sales_date, l.store_id, g.label AS store_region, p.label AS product_name, s_count, s_sum, loaded_at
FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN shops s ON l.store_id = s.store_id
LEFT JOIN p ON p.k = lower({_CLEAN.format('l.good_name')}) LEFT JOIN g ON g.k = lower({_CLEAN.format('s.store_region')})
WHERE p.label IS NULL OR length(p.label) <= 50
"""
