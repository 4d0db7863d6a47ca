"""Many small files packed into few archives, with an index that gives every file back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import strip_file_scheme
from tillroll.operators.running import rank_with_sum_before
from tillroll.session import run_folder
from tillroll.sources.tables import read_table
from tillroll.sources.versions import current_folder, publish_tables

ARCHIVE_SIZE = 1_048_576

ARCHIVES = "archive string, content binary"
INDEX = "file_path string, modified_at timestamp, archive string, start_byte long, length long, content_sha256 string"


def archive_places(files: DataFrame, archive_size: int = ARCHIVE_SIZE) -> DataFrame:
    """(path, archive, start_byte): where each file goes.

    The files are laid end to end by path, and the row is cut every
    ``archive_size`` bytes.  What lies between two cuts is an archive, and a
    file that a cut would split is one of its own.  So no archive with several
    files exceeds the size, and there are at most two for each cut.
    """
    laid = rank_with_sum_before(files.select("path", "length"), [], [F.col("path")], "length").select(
        "path", "length", F.col("sum_before").cast("long").alias("start")
    )
    div = lambda position: F.call_function("div", position, F.lit(archive_size))
    slot = div(F.col("start"))
    split = (F.col("length") > 0) & (div(F.col("start") + F.col("length") - 1) > slot)
    placed = laid.select("path", "start", F.format_string("%010d%s", slot, F.when(split, "-single").otherwise("")).alias("archive"))
    first = placed.groupBy("archive").agg(F.min("start").alias("first"))
    return placed.join(first, "archive").select("path", "archive", (F.col("start") - F.col("first")).alias("start_byte"))


def archive_files(files: DataFrame, path: str, archive_size: int = ARCHIVE_SIZE) -> str:
    """Publish the tables ``archives``, one row of bytes per archive, and ``index``, one row per file, under ``path``.

    Both change together.  Empty files take no room but have their place in
    the index.  Returns the new version's folder.
    """
    placed = files.join(archive_places(files, archive_size), "path")
    # Empty files are left out of the list of contents, however many share an archive.
    joined = F.expr("listagg(if(length > 0, content, null)) within group (order by start_byte)")
    archives = placed.groupBy("archive").agg(F.coalesce(joined, F.lit(b"")).alias("content"))
    index = placed.select(
        strip_file_scheme(F.col("path")).alias("file_path"),
        F.col("modification_time").alias("modified_at"),
        "archive",
        "start_byte",
        "length",
        F.sha2("content", 256).alias("content_sha256"),
    )
    return publish_tables({"archives": archives, "index": index}, path, {})


def read_archived_files(spark: SparkSession, path: str) -> DataFrame:
    """The index with each file's ``content``, cut from its archive.

    Fails on a file whose bytes no longer have the digest in the index, or
    whose archive is missing.
    """
    folder = current_folder(spark, path)
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    archives = spark.read.schema(ARCHIVES).parquet(f"{folder}/archives").withColumnRenamed("content", "bytes")
    cut = F.substring(F.col("bytes"), (F.col("start_byte") + 1).cast("int"), F.col("length").cast("int"))
    found = index.join(archives, "archive", "left").select(*index.columns, cut.alias("content"))
    damaged = F.raise_error(F.concat(F.lit("not as archived: "), "file_path"))
    digest = F.sha2("content", 256)
    return found.withColumn("content_sha256", F.when(digest == F.col("content_sha256"), digest).otherwise(damaged))


def run_archive_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all files in a fresh folder, read each one back and return the index."""
    folder = run_folder(spark, "archive_small_files")
    archive_files(read_table(spark, data_dir, "file_listing"), folder)
    return read_archived_files(spark, folder).drop("content").select(*[part.split()[0] for part in INDEX.split(", ")])
