"""Inventories of a file lake.

The input is a listing with one row per file: ``path, modification_time,
length, content`` (the shape of Spark's ``binaryFile`` source, see
``tillroll.sources.files.scan_files``).  Every job is a projection or a
partial aggregate over that listing; the only shuffles are the group-bys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import (
    base_name,
    count_lf_bytes,
    last_extension,
    size_in_mb,
    strip_file_scheme,
)
from tillroll.session import ensure_checkpoint_dir, run_folder
from tillroll.sources.sinks import CSV_OPTIONS, append_csv
from tillroll.sources.tables import read_table

INVENTORY_SINCE = "2024-07-01T00:00:00Z"
INVENTORY_SCAN_TS = "2025-01-01T00:00:00Z"
INCREMENTAL_SCAN_TIMES = ("2024-09-01T00:00:00Z", "2024-11-01T00:00:00Z", "2025-01-01T00:00:00Z")

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("scan_ts", T.TimestampType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("accessed_at", T.TimestampType()),
        T.StructField("size_mb", T.DecimalType(18, 4)),
        T.StructField("line_count", T.LongType()),
        T.StructField("extension", T.StringType()),
    ]
)


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp")


def _is_text_file(path: Column) -> Column:
    return base_name(path).endswith(".txt")


def inventory_rows(files: DataFrame, scan_ts: Column) -> DataFrame:
    """Inventory columns for each listed file, stamped with ``scan_ts``."""
    name = base_name(F.col("path"))
    return files.select(
        scan_ts.cast("timestamp").alias("scan_ts"),
        strip_file_scheme(F.col("path")).alias("file_path"),
        name.alias("file_name"),
        F.col("modification_time").alias("modified_at"),
        F.lit(None).cast("timestamp").alias("accessed_at"),
        size_in_mb(F.col("length")).alias("size_mb"),
        count_lf_bytes(F.col("content")).alias("line_count"),
        last_extension(name).alias("extension"),
    )


def file_inventory(
    files: DataFrame, since: str = INVENTORY_SINCE, scan_ts: str | None = INVENTORY_SCAN_TS
) -> DataFrame:
    """Text files (base name ending in ``.txt``) changed at or after ``since``.

    Size is MiB truncated to four decimals; the line count is the number of
    LF bytes, so an unterminated last line does not count and the bytes need
    not be valid text.  ``scan_ts`` defaults to the current time when None.
    """
    stamp = _ts(scan_ts) if scan_ts else F.current_timestamp()
    changed = files.where(_is_text_file(F.col("path")) & (F.col("modification_time") >= _ts(since)))
    return inventory_rows(changed, stamp)


def append_inventory_csv(inventory: DataFrame, folder: str) -> None:
    """Append inventory rows as headerless CSV to ``folder``."""
    append_csv(inventory, folder)


def file_inventory_incremental(
    files: DataFrame, initial_since: str = INVENTORY_SINCE, scan_times: tuple[str, ...] = INCREMENTAL_SCAN_TIMES
) -> DataFrame:
    """All rows of a series of inventory runs, each continuing from the previous cutoff.

    Run ``i`` lists text files changed in ``[since_i, scan_i)`` where
    ``since_1`` is ``initial_since`` and later runs start at the previous
    scan time.  Computed in one scan: each file is stamped with the first
    scan time after its change.
    """
    ordered = sorted(scan_times)
    m = F.col("modification_time")
    stamp = F.when(m < _ts(ordered[0]), _ts(ordered[0]))
    for t in ordered[1:]:
        stamp = stamp.when(m < _ts(t), _ts(t))
    listed = files.where(_is_text_file(F.col("path")) & (m >= _ts(initial_since)) & (m < _ts(ordered[-1])))
    return inventory_rows(listed, stamp)


def run_inventory_increment(
    spark: SparkSession,
    files: DataFrame,
    inventory_folder: str,
    cutoff_folder: str,
    scan_ts: str,
    initial_since: str = INVENTORY_SINCE,
) -> DataFrame:
    """One restartable inventory run that continues from the last recorded cutoff.

    Rows go to ``inventory_folder/run_ts=<scan_ts>`` with dynamic partition
    overwrite, and the run's cutoff is recorded in ``cutoff_folder`` only
    afterwards.  A run stopped before recording its cutoff is simply
    repeated: it rewrites its own partition, so no row is written twice or
    missed.  A run whose cutoff is already recorded writes nothing.  Returns
    the run's rows.
    """
    cutoffs = _read_cutoffs(spark, cutoff_folder)
    done = cutoffs.where(F.col("scan_ts") == _ts(scan_ts)).limit(1).count() > 0
    earlier = cutoffs.where(F.col("scan_ts") < _ts(scan_ts)).agg(F.max("scan_ts")).first()[0]
    if done:
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    since = F.lit(earlier) if earlier is not None else _ts(initial_since)
    m = F.col("modification_time")
    rows = inventory_rows(
        files.where(_is_text_file(F.col("path")) & (m >= since) & (m < _ts(scan_ts))), _ts(scan_ts)
    )
    (
        rows.withColumn("run_ts", F.lit(scan_ts))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .option("header", "false")
        .partitionBy("run_ts")
        .csv(inventory_folder)
    )
    spark.createDataFrame([(scan_ts,)], "scan_ts string").select(_ts(scan_ts).alias("scan_ts")).write.mode(
        "append"
    ).parquet(cutoff_folder)
    return rows


def _read_cutoffs(spark: SparkSession, cutoff_folder: str) -> DataFrame:
    schema = T.StructType([T.StructField("scan_ts", T.TimestampType())])
    try:
        return spark.read.schema(schema).parquet(cutoff_folder)
    except Exception as err:  # the folder does not exist before the first run
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_inventory_csv(spark: SparkSession, inventory_folder: str) -> DataFrame:
    """Read an inventory folder written by the runs, with its declared schema."""
    return (
        spark.read.schema(INVENTORY_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("header", "false")
        .option("multiLine", "true")
        .csv(inventory_folder)
        .select(*INVENTORY_SCHEMA.fieldNames())
    )


def file_inventory_by_extension(files: DataFrame) -> DataFrame:
    """Files, bytes and LF-counted lines per extension, over every file."""
    name = base_name(F.col("path"))
    return files.groupBy(last_extension(name).alias("extension")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").alias("total_bytes"),
        F.sum(count_lf_bytes(F.col("content"))).alias("total_lines"),
    )


def folder_prefixes(path: Column) -> Column:
    """Every non-empty prefix of ``path`` that ends just before a ``/``."""
    parts = F.split(path, "/")
    n = F.size(parts)
    ks = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    prefixes = F.transform(ks, lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    return F.filter(prefixes, lambda p: p != "")


def folder_sizes(files: DataFrame) -> DataFrame:
    """Files and bytes under every folder, counting all depths below it."""
    exploded = files.select(
        "length", F.explode(folder_prefixes(strip_file_scheme(F.col("path")))).alias("folder")
    )
    agg = exploded.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes")
    )
    return agg.select(
        "folder",
        (F.size(F.split("folder", "/")) - 1).cast("int").alias("depth"),
        "n_files",
        "total_bytes",
    )


def largest_files(files: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest files, ties by path; a distributed top-k, not a full sort."""
    order = [F.col("length").desc(), F.col("path").asc()]
    top = files.select("path", "length", "modification_time").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        strip_file_scheme(F.col("path")).alias("file_path"),
        "length",
        F.col("modification_time").alias("modified_at"),
    )


def duplicate_file_contents(files: DataFrame) -> DataFrame:
    """Non-empty files whose bytes equal another file's, with their group.

    Files are grouped by SHA-256 and length; only the digest, not the
    content, crosses the shuffle.  The digests are checkpointed, so file
    contents are read and hashed once although the digests are used twice.
    """
    ensure_checkpoint_dir(files.sparkSession)
    digests = (
        files.where(F.col("length") > 0)
        .select(
            strip_file_scheme(F.col("path")).alias("file_path"),
            "length",
            F.sha2(F.col("content"), 256).alias("content_sha256"),
        )
        .checkpoint()
    )
    groups = (
        digests.groupBy("content_sha256", "length")
        .agg(F.min("file_path").alias("group_path"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )
    return digests.join(groups, ["content_sha256", "length"]).select(
        "file_path", "group_path", "n_copies", "length", "content_sha256"
    )


def files_not_valid_utf8(files: DataFrame) -> DataFrame:
    """Files whose bytes are not a valid UTF-8 sequence."""
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    return files.where(~valid).select(strip_file_scheme(F.col("path")).alias("file_path"), "length")


# -- runners ------------------------------------------------------------------------


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_listing")


def run_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the inventory to a fresh CSV folder; returns what it holds."""
    folder = run_folder(spark, "file_inventory")
    append_inventory_csv(file_inventory(_files(spark, data_dir)), folder)
    return read_inventory_csv(spark, folder)


def run_file_inventory_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make one restartable run per scan time into a fresh CSV folder; returns what it holds."""
    out = run_folder(spark, "file_inventory_incremental")
    for scan_ts in INCREMENTAL_SCAN_TIMES:
        run_inventory_increment(spark, _files(spark, data_dir), f"{out}/inventory", f"{out}/cutoffs", scan_ts)
    return read_inventory_csv(spark, f"{out}/inventory")


def run_file_inventory_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_inventory_by_extension(_files(spark, data_dir))


def run_folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_sizes(_files(spark, data_dir))


def run_largest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_files(_files(spark, data_dir))


def run_duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_file_contents(_files(spark, data_dir))


def run_files_not_valid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    return files_not_valid_utf8(_files(spark, data_dir))


# -- DuckDB SQL of the expected result -------------------------------------------------------------

# DuckDB shows a BLOB as text with each non-printable byte as a four-character
# escape such as \x0A, so a line feed count is the number of those escapes.
_LF = "CAST((length(CAST(content AS VARCHAR)) - length(replace(CAST(content AS VARCHAR), '\\x0A', ''))) / 4 AS BIGINT)"
_NAME = "regexp_extract(path, '[^/]*$')"
_MB = "CAST(CAST((length * 10000) // 1048576 AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4))"
_EXT = f"regexp_extract({_NAME}, '[^.]*$')"

FILE_INVENTORY_SQL = f"""
SELECT TIMESTAMPTZ '{INVENTORY_SCAN_TS}' AS scan_ts, regexp_replace(path, '^file:', '') AS file_path,
       {_NAME} AS file_name, modification_time AS modified_at, CAST(NULL AS TIMESTAMPTZ) AS accessed_at,
       {_MB} AS size_mb, {_LF} AS line_count, {_EXT} AS extension
FROM file_listing
WHERE suffix({_NAME}, '.txt') AND modification_time >= TIMESTAMPTZ '{INVENTORY_SINCE}'
"""

FILE_INVENTORY_INCREMENTAL_SQL = f"""
WITH runs(scan_ts, since) AS (VALUES
  (TIMESTAMPTZ '{INCREMENTAL_SCAN_TIMES[0]}', TIMESTAMPTZ '{INVENTORY_SINCE}'),
  (TIMESTAMPTZ '{INCREMENTAL_SCAN_TIMES[1]}', TIMESTAMPTZ '{INCREMENTAL_SCAN_TIMES[0]}'),
  (TIMESTAMPTZ '{INCREMENTAL_SCAN_TIMES[2]}', TIMESTAMPTZ '{INCREMENTAL_SCAN_TIMES[1]}'))
SELECT r.scan_ts, regexp_replace(path, '^file:', '') AS file_path,
       {_NAME} AS file_name, modification_time AS modified_at, CAST(NULL AS TIMESTAMPTZ) AS accessed_at,
       {_MB} AS size_mb, {_LF} AS line_count, {_EXT} AS extension
FROM file_listing f JOIN runs r ON f.modification_time >= r.since AND f.modification_time < r.scan_ts
WHERE suffix({_NAME}, '.txt')
"""

FILE_INVENTORY_BY_EXTENSION_SQL = f"""
SELECT {_EXT} AS extension, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes,
       CAST(sum({_LF}) AS BIGINT) AS total_lines
FROM file_listing GROUP BY ALL
"""

FOLDER_SIZES_SQL = """
WITH p AS (SELECT regexp_replace(path, '^file:', '') AS p, length FROM file_listing),
pos AS (
  SELECT p, length, unnest(range(2, length(p) + 1)) AS i FROM p
)
SELECT substr(p, 1, i - 1) AS folder,
       CAST(length(substr(p, 1, i - 1)) - length(replace(substr(p, 1, i - 1), '/', '')) AS INTEGER) AS depth,
       count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes
FROM pos WHERE substr(p, i, 1) = '/'
GROUP BY 1, 2
"""

LARGEST_FILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY length DESC, path) AS INTEGER) AS rank,
       regexp_replace(path, '^file:', '') AS file_path, length, modification_time AS modified_at
FROM file_listing ORDER BY length DESC, path LIMIT 100
"""

DUPLICATE_FILE_CONTENTS_SQL = """
WITH d AS (
  SELECT regexp_replace(path, '^file:', '') AS file_path, length, content
  FROM file_listing WHERE length > 0
), g AS (
  SELECT content, min(file_path) AS group_path, count(*) AS n_copies FROM d GROUP BY content HAVING count(*) > 1
)
SELECT d.file_path, g.group_path, g.n_copies, d.length, sha256(d.content) AS content_sha256
FROM d JOIN g ON d.content = g.content
"""
