"""Typed scans of the retail tables.

Every table is read with its declared schema, so no schema inference runs and
the Parquet reader can prune columns and push filters from the first plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOPS = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("store_region", T.StringType()),
    ]
)

RECEIPT_LINES = T.StructType(
    [
        T.StructField("check_num", T.LongType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("good_name", T.StringType()),
        T.StructField("s_count", T.IntegerType()),
        T.StructField("s_sum", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DOOR_EVENTS = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SHEET_CELLS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "shops": SHOPS,
    "receipt_lines": RECEIPT_LINES,
    "door_events": DOOR_EVENTS,
    "file_listing": FILE_LISTING,
    "text_lines": TEXT_LINES,
    "sheet_cells": SHEET_CELLS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the retail tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Declare a typed Parquet table ``name`` stored at ``location``, unless it exists."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name, not position."""
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.insertInto(table)
