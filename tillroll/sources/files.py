"""Scans of raw files: a file lake listing, text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List the files under ``root`` at any depth as ``path, modification_time, length, content``.

    Uses Spark's ``binaryFile`` source, so listing and reading are spread
    over the cluster, and the content column is only read when selected.
    Like every Spark file source it skips files and folders whose names start
    with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def _file_lines(files: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), "\n")
    # A final LF ends the last line rather than starting an empty one.
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(
        # Spark gives the name percent-encoded; a plus sign in it is meant as such.
        F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.posexplode(lines).alias("line_no", "value"),
    ).select("file_name", F.col("line_no").cast("long"), "value")


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the text files under ``root`` as ``file_name, line_no, value``.

    Whole-text reading keeps each file in one row so that line numbers come
    from the file itself rather than from how Spark splits it; a trailing CR
    stays in the line.
    """
    return _file_lines(spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True))


def stream_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of text files as they arrive under ``root``, in the shape of ``scan_text_lines``."""
    return _file_lines(spark.readStream.option("recursiveFileLookup", "true").text(root, wholetext=True))


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Files arriving under ``root`` at any depth, as a stream in the listing's shape.

    The file stream source remembers which files it has processed in its
    checkpoint, so a restarted query lists each file once.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
