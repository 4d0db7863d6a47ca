"""Streaming versions of the loads and reports.

Every job is a ``start_*`` function that starts a Structured Streaming query
from a streaming DataFrame into an output folder with a checkpoint, and a
``run_*`` companion that streams a table folder to completion
(``availableNow``) into a fresh folder under the session's state root and
returns what the sink holds.

No job uses a watermark: the reports must count rows that arrive late, so
their state keeps every key (store and day, or store and hour).  That state
grows with stores times days, not with rows; on a cluster, use the RocksDB
state store provider so it lives off-heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.expressions import ENTRY, EXIT, base_name, event_kind, money_sum
from tillroll.plans import catalog, files, loads
from tillroll.session import run_folder
from tillroll.sources.sinks import CSV_OPTIONS
from tillroll.sources.tables import DOOR_EVENTS, FILE_LISTING, RECEIPT_LINES, TEXT_LINES, read_table
from tillroll.streaming.core import (
    batch_writer,
    read_batches,
    read_upserted,
    run_to_completion,
    stream_table,
    upsert_writer,
)

LATE_AFTER_S = 7 * 24 * 3600

DAILY_REVENUE = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("total_sales", T.DecimalType(28, 2)),
        T.StructField("n_lines", T.LongType()),
    ]
)
HOURLY_DOOR_COUNTS = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("entries", T.LongType()),
        T.StructField("exits", T.LongType()),
        T.StructField("n_events", T.LongType()),
    ]
)
LATEST_EMPLOYEE_EVENT = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("is_exit", T.BooleanType()),
    ]
)
LATE_LINES = T.StructType([*RECEIPT_LINES.fields, T.StructField("delay_days", T.IntegerType())])
TAGGED_IDS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("match_pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
    ]
)


# Files per micro-batch of the runners: bounds what one batch holds, not what is read.
MAX_FILES_PER_BATCH = 256


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    # As a pattern, the path matches a single file as well as a folder of part files.
    return stream_table(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger=max_files)


# -- receipt lines -----------------------------------------------------------------


def start_load_receipt_lines(
    lines: DataFrame, shops: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Validate arriving sales lines; append accepted ones, quarantine the rest with a reason."""
    accept = batch_writer(table_path)
    reject = batch_writer(quarantine_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the micro-batch; keep it for the duration of this call only.
        validated = loads.validate_receipt_lines(batch, shops).persist()
        try:
            accept(loads.accepted(validated), batch_id)
            reject(loads.rejected(validated), batch_id)
        finally:
            validated.unpersist()

    return run_to_completion(lines.writeStream.foreachBatch(load), checkpoint, once)


def daily_store_revenue_updates(lines: DataFrame) -> DataFrame:
    """Running revenue and lines per store and day of a stream of sales lines."""
    return lines.groupBy("store_id", "sales_date").agg(
        money_sum(F.col("s_sum")).alias("total_sales"), F.count(F.lit(1)).alias("n_lines")
    )


def start_daily_store_revenue(lines: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep revenue per store and day up to date; late lines update their own day.

    The aggregate's state is checkpointed; every batch upserts the changed
    keys into a table keyed by store and day (see ``upsert_writer``).
    """
    updates = daily_store_revenue_updates(lines)
    sink = upsert_writer(table_path, ["store_id", "sales_date"], DAILY_REVENUE)
    return run_to_completion(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)


def late_receipt_lines(lines: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Lines that arrived more than ``late_after_s`` seconds after midnight of their sales day."""
    day_start = F.to_timestamp_ntz(F.col("sales_date").cast("string"))
    delay_us = F.timestamp_diff("MICROSECOND", day_start, F.col("loaded_at"))
    return lines.where(delay_us > late_after_s * 1_000_000).select(
        *RECEIPT_LINES.fieldNames(),
        F.datediff(F.to_date("loaded_at"), F.col("sales_date")).alias("delay_days"),
    )


def start_late_receipt_lines(lines: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Side output of late sales lines into their own table (file sink, exactly once)."""
    return run_to_completion(
        late_receipt_lines(lines).writeStream.format("parquet").option("path", table_path), checkpoint, once
    )


# -- door events ------------------------------------------------------------------------


def hourly_door_count_updates(events: DataFrame) -> DataFrame:
    """Entries, exits and all events per store and clock hour of event time."""
    kind = event_kind(F.col("event_type"))
    return (
        events.groupBy("store_id", F.window("event_ts", "1 hour").alias("w"))
        .agg(
            F.count_if(kind == ENTRY).alias("entries"),
            F.count_if(kind == EXIT).alias("exits"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .select(
            "store_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "entries",
            "exits",
            "n_events",
        )
    )


def start_hourly_door_counts(events: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Hourly event-time window counts per store, upserted per batch."""
    return run_to_completion(
        hourly_door_count_updates(events)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_writer(table_path, ["store_id", "window_start"], HOURLY_DOOR_COUNTS)),
        checkpoint,
        once,
    )


def latest_employee_events(events: DataFrame) -> DataFrame:
    """Per store and employee, the latest entry or exit (an exit wins a tie).

    A streaming aggregate keeps one state row per employee, whatever order
    the events arrive in.
    """
    kind = event_kind(F.col("event_type"))
    counted = events.where(F.col("employee_id").isNotNull() & kind.isin(ENTRY, EXIT))
    latest = counted.groupBy("store_id", "employee_id").agg(
        F.max(F.struct(F.col("event_ts").alias("ts"), (kind == EXIT).alias("is_exit"))).alias("last")
    )
    return latest.select("store_id", "employee_id", F.col("last.ts").alias("last_ts"), F.col("last.is_exit").alias("is_exit"))


def start_staff_inside(events: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep each employee's latest door event; ``staff_inside`` reads the live counts."""
    return run_to_completion(
        latest_employee_events(events)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_writer(table_path, ["store_id", "employee_id"], LATEST_EMPLOYEE_EVENT)),
        checkpoint,
        once,
    )


def staff_inside(latest: DataFrame) -> DataFrame:
    """Employees inside each store: those whose latest event is an entry."""
    return latest.groupBy("store_id").agg(
        F.count_if(~F.col("is_exit")).alias("n_inside"), F.max("last_ts").alias("last_event_ts")
    )


# -- files and catalog lines -----------------------------------------------------------------


def start_file_inventory(
    listing: DataFrame, folder: str, checkpoint: str, since: str = files.INVENTORY_SINCE, once: bool = True
) -> StreamingQuery:
    """Inventory rows for text files as they land, appended as CSV (file sink, exactly once)."""
    changed = listing.where(
        base_name(F.col("path")).endswith(".txt") & (F.col("modification_time") >= F.lit(since).cast("timestamp"))
    )
    rows = files.inventory_rows(changed, F.current_timestamp())
    writer = rows.writeStream.format("csv").options(**CSV_OPTIONS).option("header", "false").option("path", folder)
    return run_to_completion(writer, checkpoint, once)


def start_tagged_ids(lines: DataFrame, ids_path: str, text_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Extract ID tags from arriving lines: rows to Parquet, bare ids to a text sink."""
    rows = batch_writer(ids_path)
    texts = batch_writer(text_path, fmt="text")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the micro-batch's ids; keep them for this call only.
        ids = catalog.extract_tagged_ids(batch).persist()
        try:
            rows(ids, batch_id)
            texts(ids.select("id"), batch_id)
        finally:
            ids.unpersist()

    return run_to_completion(lines.writeStream.foreachBatch(write), checkpoint, once)


# -- runners: stream a table folder to completion and return the sink's content ---------------


def run_stream_load_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_load_receipt_lines")
    lines = _table_stream(spark, data_dir, "receipt_lines", RECEIPT_LINES)
    start_load_receipt_lines(
        lines, read_table(spark, data_dir, "shops"), f"{out}/sales", f"{out}/quarantine", f"{out}/checkpoint"
    )
    return read_batches(spark, f"{out}/sales", RECEIPT_LINES)


def run_stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_daily_store_revenue")
    start_daily_store_revenue(_table_stream(spark, data_dir, "receipt_lines", RECEIPT_LINES), f"{out}/table", f"{out}/checkpoint")
    return read_upserted(spark, f"{out}/table", DAILY_REVENUE)


def run_stream_late_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_late_receipt_lines")
    start_late_receipt_lines(_table_stream(spark, data_dir, "receipt_lines", RECEIPT_LINES), f"{out}/late", f"{out}/checkpoint")
    return spark.read.schema(LATE_LINES).parquet(f"{out}/late")


def run_stream_hourly_door_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_hourly_door_counts")
    start_hourly_door_counts(_table_stream(spark, data_dir, "door_events", DOOR_EVENTS), f"{out}/table", f"{out}/checkpoint")
    return read_upserted(spark, f"{out}/table", HOURLY_DOOR_COUNTS)


def run_stream_staff_inside(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_staff_inside")
    start_staff_inside(_table_stream(spark, data_dir, "door_events", DOOR_EVENTS), f"{out}/table", f"{out}/checkpoint")
    return staff_inside(read_upserted(spark, f"{out}/table", LATEST_EMPLOYEE_EVENT))


def run_stream_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_file_inventory")
    start_file_inventory(_table_stream(spark, data_dir, "file_listing", FILE_LISTING), f"{out}/inventory", f"{out}/checkpoint")
    return files.read_inventory_csv(spark, f"{out}/inventory")


def run_stream_tagged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_tagged_ids")
    start_tagged_ids(_table_stream(spark, data_dir, "text_lines", TEXT_LINES), f"{out}/ids", f"{out}/text", f"{out}/checkpoint")
    return read_batches(spark, f"{out}/ids", TAGGED_IDS)


# -- DuckDB SQL of the expected result: the state each stream must reach after the whole input ----------

STREAM_DAILY_STORE_REVENUE_SQL = """
SELECT store_id, sales_date, CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales, count(*) AS n_lines
FROM receipt_lines GROUP BY ALL
"""

STREAM_HOURLY_DOOR_COUNTS_SQL = """
SELECT store_id, date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE rtrim(event_type) = '1') AS entries,
       count(*) FILTER (WHERE rtrim(event_type) = '-1') AS exits,
       count(*) AS n_events
FROM door_events GROUP BY ALL
"""

STREAM_STAFF_INSIDE_SQL = """
WITH k AS (
  SELECT store_id, employee_id, event_ts, rtrim(event_type) = '-1' AS is_exit FROM door_events
  WHERE employee_id IS NOT NULL AND rtrim(event_type) IN ('1', '-1')
), l AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, employee_id ORDER BY event_ts DESC, is_exit DESC) AS rn
  FROM k
)
SELECT store_id, count(*) FILTER (WHERE rn = 1 AND NOT is_exit) AS n_inside, max(event_ts) AS last_event_ts
FROM l GROUP BY store_id
"""

STREAM_LATE_RECEIPT_LINES_SQL = """
SELECT *, CAST(date_diff('day', sales_date, CAST(loaded_at AS DATE)) AS INTEGER) AS delay_days
FROM receipt_lines
WHERE epoch_us(loaded_at) - epoch_us(CAST(sales_date AS TIMESTAMP)) > 604800000000
"""

STREAM_LOAD_RECEIPT_LINES_SQL = loads.LOAD_RECEIPT_LINES_SQL
STREAM_TAGGED_IDS_SQL = catalog.EXTRACT_TAGGED_IDS_SQL
