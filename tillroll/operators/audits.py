"""Integrity audits that return the offending keys instead of failing a write.

Parquet tables do not enforce keys, so the constraints of the retail schema
(primary key, foreign keys, column lengths) are checked as Spark jobs.  Each
audit aggregates before it joins, so only one row per key crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part, with their row count.

    NULLs group together, as one key value.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where((F.col("n_rows") > 1) | any_null)


def audit_foreign_key(
    child: DataFrame, parent: DataFrame, key: str, first: Column, last: Column, first_name: str, last_name: str
) -> DataFrame:
    """Non-NULL child keys missing from the parent, with rows and first/last values."""
    per_key = (
        child.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"), first.alias(first_name), last.alias(last_name))
    )
    return per_key.join(parent.select(key), key, "left_anti")


def text_length(col: Column) -> Column:
    """Length in characters after removing trailing blanks."""
    return F.char_length(F.rtrim(col))


def too_long(col: Column, limit: int) -> Column:
    """The value without trailing blanks is longer than ``limit`` characters."""
    return text_length(col) > limit
