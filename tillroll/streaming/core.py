"""Streaming sources and exactly-once sinks shared by the streaming jobs.

Sinks write every micro-batch over a partition named by its batch id.  After a failure Spark replays a batch with the
same id and the same input (the file source logs its offsets before the batch
runs), so the replay replaces its own partition: each input row is written
exactly once.  Keyed results are upserted into a table bucketed by a hash
of the key: each batch writes a new version of the buckets it touches and then
records it.  Versions go on counting when a stream starts anew with another
checkpoint, so the table's keys stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.sinks import write_partition, write_partitions
from tillroll.sources.versions import read_log, record_version, version_for

BATCH_COL = "batch_id"


def stream_table(
    spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, with a declared schema.

    ``file_glob`` picks files by name (for example one table's file among
    several); ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch into its own partition of ``path``.

    A replayed batch replaces that partition even if it has no rows now.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_partition(batch, path, BATCH_COL, str(batch_id), fmt)

    return write


BUCKET_COL = "key_bucket"
SLOT_COL = "slot"
VERSION_COL = "version"

# Readers of the table's Parquet files pass over folders that begin with an underscore.
LOG_FOLDER = "_versions"


def _stream_id(spark: SparkSession) -> str:
    """The id of the stream whose batch is being written, which its checkpoint keeps; empty outside streams."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def upsert_writer(
    path: str, keys: list[str], schema: T.StructType, buckets: int = 64, run: str | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch into a keyed Parquet table.

    The table is partitioned into ``buckets`` hash buckets of the key, each
    with two slots.  A batch merges its rows with the newest version of the
    buckets it touches (NULL keys match each other) and writes the result to
    the other slot, so the version it read stays until the next change.  The
    new version counts once it is in the table's log.  A batch that was stopped
    half-way is replayed from earlier versions only and writes over what it had
    left.  ``run`` tells a replay from a new stream that counts its batches
    from 0 again; by default it is the stream's own id.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        source = _stream_id(spark) if run is None else run
        version = version_for(spark, f"{path}/{LOG_FOLDER}", source, batch_id)
        updates = batch.select(*schema.fieldNames()).withColumn(BUCKET_COL, bucket).persist()
        try:
            stored = _stored_versions(spark, path, schema).where(F.col(VERSION_COL) < version)
            newest = _newest(stored).join(updates.select(BUCKET_COL).distinct(), BUCKET_COL, "left_semi")
            kept = stored.join(newest, [BUCKET_COL, VERSION_COL, SLOT_COL], "left_semi").alias("e").join(
                updates.alias("u"),
                [F.col(f"e.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys],
                "left_anti",
            )
            merged = kept.select(*schema.fieldNames(), BUCKET_COL).unionByName(updates)
            free = newest.select(BUCKET_COL, (1 - F.col(SLOT_COL)).alias(SLOT_COL))
            versions = (
                merged.join(free, BUCKET_COL, "left")
                .withColumn(SLOT_COL, F.coalesce(SLOT_COL, F.lit(0)))
                .withColumn(VERSION_COL, F.lit(version).cast("long"))
            )
            # One file per bucket.
            write_partitions(versions.repartition(BUCKET_COL), path, [BUCKET_COL, SLOT_COL])
            record_version(spark, f"{path}/{LOG_FOLDER}", source, batch_id, version)
        finally:
            updates.unpersist()

    return write


def _newest(stored: DataFrame) -> DataFrame:
    """Bucket, version and slot of each bucket's newest version."""
    latest = stored.groupBy(BUCKET_COL).agg(F.max(F.struct(VERSION_COL, SLOT_COL)).alias("latest"))
    return latest.select(BUCKET_COL, "latest.*")


def _stored_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    columns = [T.StructField(VERSION_COL, T.LongType())] + [T.StructField(c, T.IntegerType()) for c in (BUCKET_COL, SLOT_COL)]
    full = T.StructType([*schema.fields, *columns])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # no batch has been written yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def read_upserted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table written by ``upsert_writer``."""
    last = read_log(spark, f"{path}/{LOG_FOLDER}").agg(F.max(VERSION_COL)).first()[0]
    stored = _stored_versions(spark, path, schema).where(F.col(VERSION_COL) <= F.lit(last))
    return stored.join(_newest(stored), [BUCKET_COL, VERSION_COL, SLOT_COL], "left_semi").select(*schema.fieldNames())


def run_to_completion(query_builder, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a stream with a checkpoint and, for ``once``, process what is available and stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``batch_writer``, without the batch column."""
    return spark.read.schema(_with_batch(schema)).parquet(path).drop(BATCH_COL)
