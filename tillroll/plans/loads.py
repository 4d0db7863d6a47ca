"""Loads of the raw feeds into typed tables, and the audits behind them.

Each load reads its feed with the declared schema, gives every row a reject
reason (NULL when it is accepted), and writes accepted and rejected rows to
the table and to a quarantine.  Both writes go to a partition named by the
load id, which a repeated load replaces: a load repeated after a stop
rewrites its own partition, so every input row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.audits import audit_foreign_key, audit_primary_key, text_length, too_long
from tillroll.session import run_folder
from tillroll.sources.sinks import write_partition
from tillroll.sources.tables import DOOR_EVENTS, RECEIPT_LINES, SHOPS, read_table

NAME_LIMIT = 50
EVENT_TYPE_LIMIT = 2
REASON = "reject_reason"


def _known_store(df: DataFrame, shops: DataFrame) -> DataFrame:
    known = shops.select("store_id", F.lit(True).alias("_known")).dropDuplicates(["store_id"])
    return df.join(known, "store_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def validate_receipt_lines(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Sales lines with a reject reason, NULL for lines that may be loaded.

    Rejected: a NULL key part, a store missing from the shops, a product name
    over 50 characters (trailing blanks aside).  Receipts have several lines,
    so a repeated key is not a reason.
    """
    checked = _known_store(sales, shops)
    reason = (
        F.when(
            F.col("check_num").isNull() | F.col("sales_date").isNull() | F.col("store_id").isNull(), "null_key"
        )
        .when(~F.col("_known"), "unknown_store")
        .when(too_long(F.col("good_name"), NAME_LIMIT), "good_name_too_long")
    )
    return checked.select(*RECEIPT_LINES.fieldNames(), reason.alias(REASON))


def validate_door_events(events: DataFrame, shops: DataFrame) -> DataFrame:
    """Door events with a reject reason and the event type without trailing blanks."""
    checked = _known_store(events, shops)
    reason = F.when(~F.col("_known"), "unknown_store").when(
        too_long(F.col("event_type"), EVENT_TYPE_LIMIT), "event_type_too_long"
    )
    cols = [F.rtrim("event_type").alias("event_type") if c == "event_type" else F.col(c) for c in DOOR_EVENTS.fieldNames()]
    return checked.select(*cols, reason.alias(REASON))


def validate_shops(shops: DataFrame) -> DataFrame:
    """Shops with a reject reason: NULL or repeated key, or an over-long label."""
    repeated = (
        shops.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("store_id", F.lit(True).alias("_repeated"))
    )
    checked = shops.join(repeated, "store_id", "left")
    reason = (
        F.when(F.col("store_id").isNull(), "null_key")
        .when(F.col("_repeated"), "repeated_key")
        .when(too_long(F.col("store_name"), NAME_LIMIT), "store_name_too_long")
        .when(too_long(F.col("store_region"), NAME_LIMIT), "store_region_too_long")
    )
    return checked.select(*SHOPS.fieldNames(), reason.alias(REASON))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col(REASON).isNull()).drop(REASON)


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col(REASON).isNotNull())


def write_load(validated: DataFrame, table_path: str, quarantine_path: str, load_id: str) -> None:
    """Write one load: accepted rows to the table, rejected rows to the quarantine.

    Both land in partition ``load_id=<load_id>``; repeating the load replaces
    that partition and nothing else.
    """
    write_partition(accepted(validated), table_path, "load_id", load_id)
    write_partition(rejected(validated), quarantine_path, "load_id", load_id)


def overwrite_table(validated: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Replace a dimension table with the accepted rows; quarantine the rest."""
    accepted(validated).write.mode("overwrite").parquet(table_path)
    rejected(validated).write.mode("overwrite").parquet(quarantine_path)


def load_receipt_lines(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """The sales lines a load accepts, one per accepted input row."""
    return accepted(validate_receipt_lines(sales, shops))


def load_door_events(events: DataFrame, shops: DataFrame) -> DataFrame:
    """The door events a load accepts, event type without trailing blanks."""
    return accepted(validate_door_events(events, shops))


def load_shops(shops: DataFrame) -> DataFrame:
    """The shops a load accepts, values unchanged."""
    return accepted(validate_shops(shops))


# -- audits ----------------------------------------------------------------------------


def audit_sales_primary_key(sales: DataFrame) -> DataFrame:
    return audit_primary_key(sales, ["check_num", "sales_date", "store_id"])


def audit_sales_foreign_key(sales: DataFrame, shops: DataFrame) -> DataFrame:
    return audit_foreign_key(
        sales, shops, "store_id", F.min("sales_date"), F.max("sales_date"), "first_date", "last_date"
    )


def audit_events_foreign_key(events: DataFrame, shops: DataFrame) -> DataFrame:
    return audit_foreign_key(
        events, shops, "store_id", F.min("event_ts"), F.max("event_ts"), "first_ts", "last_ts"
    )


def audit_sales_column_limits(sales: DataFrame, limit: int = NAME_LIMIT) -> DataFrame:
    """Distinct product names over the limit, with their length and rows."""
    return (
        sales.where(too_long(F.col("good_name"), limit))
        .groupBy("good_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("good_name", text_length(F.col("good_name")).alias("n_chars"), "n_rows")
    )


def audit_shops_column_limits(shops: DataFrame, limit: int = NAME_LIMIT) -> DataFrame:
    """Shop names and regions over the limit, one row per shop and column."""
    cells = shops.select(
        "store_id",
        F.explode(
            F.array(
                F.struct(F.lit("store_name").alias("column_name"), F.col("store_name").alias("value")),
                F.struct(F.lit("store_region").alias("column_name"), F.col("store_region").alias("value")),
            )
        ).alias("c"),
    ).select("store_id", "c.column_name", "c.value")
    return cells.where(too_long(F.col("value"), limit)).select(
        "store_id", "column_name", "value", text_length(F.col("value")).alias("n_chars")
    )


def audit_event_types(events: DataFrame) -> DataFrame:
    """Raw event types that are neither entry nor exit, with their row counts."""
    t = F.rtrim("event_type")
    return (
        events.where(F.col("event_type").isNull() | ~t.isin("1", "-1"))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def normalised_name(name):
    """Product name compared loosely: blanks (including no-break spaces) collapsed, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(name, "[\\s\u00a0]+", " ")))


def product_name_variants(sales: DataFrame) -> DataFrame:
    """Product names that differ only in case or blanks, grouped by their normalised form.

    A set of spellings per normalised name is bounded by how many ways one
    product is written, so collecting it is safe.
    """
    named = sales.where(F.col("good_name").isNotNull())
    per_name = named.groupBy("good_name").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.groupBy(normalised_name(F.col("good_name")).alias("normalised_name")).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("good_name")).alias("variants"),
        F.sum("n").alias("n_lines"),
    )
    return grouped.where(F.col("n_variants") > 1)


def receipt_number_reuse(sales: DataFrame) -> DataFrame:
    """Receipt numbers used on more than one day or store, with their span and lines."""
    per_number = sales.groupBy("check_num").agg(
        F.countDistinct(F.struct("sales_date", "store_id")).alias("n_receipts"),
        F.countDistinct("store_id").alias("n_stores"),
        F.min("sales_date").alias("first_date"),
        F.max("sales_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per_number.where(F.col("n_receipts") > 1)


# -- runners ---------------------------------------------------------------------------


def run_load_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales lines into a fresh table beside a quarantine; returns the table."""
    out = run_folder(spark, "load_receipt_lines")
    lines = validate_receipt_lines(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops"))
    write_load(lines, f"{out}/table", f"{out}/quarantine", "initial")
    return spark.read.schema(RECEIPT_LINES).parquet(f"{out}/table").select(*RECEIPT_LINES.fieldNames())


def run_load_door_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the door events into a fresh table beside a quarantine; returns the table."""
    out = run_folder(spark, "load_door_events")
    events = validate_door_events(read_table(spark, data_dir, "door_events"), read_table(spark, data_dir, "shops"))
    write_load(events, f"{out}/table", f"{out}/quarantine", "initial")
    return spark.read.schema(DOOR_EVENTS).parquet(f"{out}/table").select(*DOOR_EVENTS.fieldNames())


def run_load_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shops into a fresh table beside a quarantine; returns the table."""
    out = run_folder(spark, "load_shops")
    overwrite_table(validate_shops(read_table(spark, data_dir, "shops")), f"{out}/table", f"{out}/quarantine")
    return spark.read.schema(SHOPS).parquet(f"{out}/table")


def run_audit_sales_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_sales_primary_key(read_table(spark, data_dir, "receipt_lines"))


def run_audit_sales_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_sales_foreign_key(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops"))


def run_audit_events_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_events_foreign_key(read_table(spark, data_dir, "door_events"), read_table(spark, data_dir, "shops"))


def run_audit_sales_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_sales_column_limits(read_table(spark, data_dir, "receipt_lines"))


def run_audit_shops_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_shops_column_limits(read_table(spark, data_dir, "shops"))


def run_product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_name_variants(read_table(spark, data_dir, "receipt_lines"))


def run_receipt_number_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipt_number_reuse(read_table(spark, data_dir, "receipt_lines"))


def run_audit_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_event_types(read_table(spark, data_dir, "door_events"))


# -- DuckDB SQL of the expected result ---------------------------------------------------------------

LOAD_RECEIPT_LINES_SQL = """
SELECT r.* FROM receipt_lines r
WHERE r.check_num IS NOT NULL AND r.sales_date IS NOT NULL AND r.store_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM shops s WHERE s.store_id = r.store_id)
  AND (r.good_name IS NULL OR length(rtrim(r.good_name)) <= 50)
"""

LOAD_DOOR_EVENTS_SQL = """
SELECT e.store_id, e.employee_id, e.event_ts, rtrim(e.event_type) AS event_type, e.received_at
FROM door_events e
WHERE EXISTS (SELECT 1 FROM shops s WHERE s.store_id = e.store_id)
  AND (e.event_type IS NULL OR length(rtrim(e.event_type)) <= 2)
"""

LOAD_SHOPS_SQL = """
SELECT * FROM shops s
WHERE store_id IS NOT NULL
  AND (SELECT count(*) FROM shops x WHERE x.store_id = s.store_id) = 1
  AND (store_name IS NULL OR length(rtrim(store_name)) <= 50)
  AND (store_region IS NULL OR length(rtrim(store_region)) <= 50)
"""

AUDIT_SALES_PRIMARY_KEY_SQL = """
SELECT check_num, sales_date, store_id, count(*) AS n_rows FROM receipt_lines
GROUP BY ALL HAVING count(*) > 1 OR check_num IS NULL OR sales_date IS NULL OR store_id IS NULL
"""

AUDIT_SALES_FOREIGN_KEY_SQL = """
SELECT store_id, count(*) AS n_rows, min(sales_date) AS first_date, max(sales_date) AS last_date
FROM receipt_lines r WHERE store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shops s WHERE s.store_id = r.store_id)
GROUP BY store_id
"""

AUDIT_EVENTS_FOREIGN_KEY_SQL = """
SELECT store_id, count(*) AS n_rows, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM door_events e WHERE store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shops s WHERE s.store_id = e.store_id)
GROUP BY store_id
"""

AUDIT_SALES_COLUMN_LIMITS_SQL = """
SELECT good_name, CAST(length(rtrim(good_name)) AS INTEGER) AS n_chars, count(*) AS n_rows
FROM receipt_lines WHERE length(rtrim(good_name)) > 50 GROUP BY good_name
"""

AUDIT_SHOPS_COLUMN_LIMITS_SQL = """
SELECT store_id, 'store_name' AS column_name, store_name AS value,
       CAST(length(rtrim(store_name)) AS INTEGER) AS n_chars
FROM shops WHERE length(rtrim(store_name)) > 50
UNION ALL
SELECT store_id, 'store_region', store_region, CAST(length(rtrim(store_region)) AS INTEGER)
FROM shops WHERE length(rtrim(store_region)) > 50
"""

AUDIT_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS n_rows FROM door_events
WHERE event_type IS NULL OR rtrim(event_type) NOT IN ('1', '-1')
GROUP BY event_type
"""

PRODUCT_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT good_name, lower(trim(regexp_replace(good_name, '[\\s\\x{00A0}]+', ' ', 'g'))) AS normalised_name,
         count(*) AS n
  FROM receipt_lines WHERE good_name IS NOT NULL GROUP BY good_name
)
SELECT normalised_name, count(*) AS n_variants, list_sort(list(good_name)) AS variants, CAST(sum(n) AS BIGINT) AS n_lines
FROM n GROUP BY normalised_name HAVING count(*) > 1
"""

RECEIPT_NUMBER_REUSE_SQL = """
SELECT check_num, count(DISTINCT (sales_date, store_id)) AS n_receipts, count(DISTINCT store_id) AS n_stores,
       min(sales_date) AS first_date, max(sales_date) AS last_date, count(*) AS n_lines
FROM receipt_lines GROUP BY check_num HAVING count(DISTINCT (sales_date, store_id)) > 1
"""
