"""Inventory files that a shell script wrote, loaded into the typed inventory table.

A line holds scan time, path, base name, modification time, access time, size
in MiB and number of line feeds.  Commas part the fields and nothing is
quoted, though paths may hold commas and quotes themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.versions import current_folder, publish_tables

_TIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4})"
LINE = rf"(?s)^{_TIME},(.*),{_TIME},{_TIME},([0-9]*\.?[0-9]+),([0-9]+)\z"

INVENTORY = (
    "scan_ts timestamp, file_path string, file_name string, modified_at timestamp, accessed_at timestamp, "
    "size_mb decimal(18,4), line_count long"
)


def parse_inventory_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed inventory columns beside each line; all NULL where the line doesn't have the format.

    The path ends in the base name that follows it.  So what comes after the
    last slash of both is the name, a comma, and the name again.
    """
    field = lambda number: F.regexp_extract(column, LINE, number)
    time = lambda number: F.try_to_timestamp(field(number), F.lit("yyyy-MM-dd'T'HH:mm:ssxx"))
    names = F.substring_index("_named", "/", -1)
    name = F.substring(names, F.lit(1), F.call_function("div", F.length(names), F.lit(2)).cast("int"))
    path = F.substring(F.col("_named"), F.lit(1), F.length("_named") - F.length("_name") - 1)
    typed = {
        "scan_ts": time(1),
        "file_path": path,
        "file_name": F.col("_name"),
        "modified_at": time(3),
        "accessed_at": time(4),
        "size_mb": field(5).try_cast("decimal(18,4)"),
        "line_count": field(6).try_cast("long"),
    }
    split = lines.withColumn("_named", field(2)).withColumn("_name", name)
    whole: Column = (F.col("_name") != "") & (names == F.concat("_name", F.lit(","), "_name"))
    for value in typed.values():
        whole &= value.isNotNull()
    return split.select(*lines.columns, *[F.when(whole, value).alias(key) for key, value in typed.items()])


def load_script_inventories(spark: SparkSession, source: str, path: str) -> str:
    """Load the script's files under ``source``; publishes the tables ``inventory`` and ``quarantine`` under ``path``.

    Lines without the format, such as the pieces of one that a line feed in a
    path broke, go to ``quarantine`` as they are.
    """
    lines = spark.read.option("lineSep", "\n").text(source)
    parsed = parse_inventory_lines(lines)
    return publish_tables(
        {
            "inventory": parsed.where("scan_ts is not null").drop("value"),
            "quarantine": parsed.where("scan_ts is null").select("value"),
        },
        path,
        {},
    )


def read_script_inventories(spark: SparkSession, path: str) -> DataFrame:
    """The typed inventory that was loaded last."""
    return spark.read.schema(INVENTORY).parquet(f"{current_folder(spark, path)}/inventory")
