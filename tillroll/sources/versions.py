"""Versions of tables that are replaced in steps: a write counts once it is recorded.

Files are written first and recorded in a small log afterwards, in one file.
A reader that goes by the log sees whole versions only, and a write that was
stopped half-way is as if it had not begun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "run string, step long, version long"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """(run, step, version) of the recorded writes; of each run, the last two at least."""
    try:
        return spark.read.schema(LOG).parquet(path)
    except Exception as err:  # nothing has been recorded yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LOG)


def version_for(spark: SparkSession, path: str, run: str, step: int) -> int:
    """The version that a step of a run writes: its own if it is repeated, otherwise one above all recorded ones."""
    again = (F.col("run") == run) & (F.col("step") == step)
    last, own = read_log(spark, path).agg(F.max("version"), F.max(F.when(again, F.col("version")))).first()
    return own if own is not None else 0 if last is None else last + 1


def record_version(spark: SparkSession, path: str, run: str, step: int, version: int) -> None:
    """Make a version count.  A run's records alternate between two files, so the log stays small."""
    record = spark.createDataFrame([(run, step, version)], LOG).coalesce(1)
    record.write.mode("overwrite").parquet(f"{path}/of={run or 'none'}/turn={step % 2}")


def publish_tables(tables: dict[str, DataFrame], path: str, partition_by: dict[str, str]) -> str:
    """Write a new version of several tables and make it the current one; returns its folder.

    Readers find it with ``current_folder``.  What earlier versions held and
    this one doesn't is gone from the tables; their files stay until they are
    cleared away by whoever owns the folder.
    """
    spark = next(iter(tables.values())).sparkSession
    run = uuid.uuid4().hex
    for name, rows in tables.items():
        column = partition_by.get(name)
        writer = rows.hint("rebalance", column).write.partitionBy(column) if column else rows.write
        writer.parquet(f"{path}/{run}/{name}")
    record_version(spark, f"{path}/versions", run, 0, version_for(spark, f"{path}/versions", run, 0))
    return f"{path}/{run}"


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder of the version that was published last."""
    latest = read_log(spark, f"{path}/versions").agg(F.max_by("run", "version")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"{path}: nothing has been published")
    return f"{path}/{latest}"
