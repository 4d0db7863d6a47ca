"""Ranks and running sums in groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def rank_with_sum_before(rows: DataFrame, group: list[str], order: list[Column], amount: str) -> DataFrame:
    """Add ``rank`` (from 1) and ``sum_before``, the sum of ``amount`` over the rows ranked above.

    Rows are dealt out by ranges of group and order, so a large group spans
    many tasks.  Each range numbers and sums its own rows; what the group's
    earlier ranges hold is added from a table of one row per range.  The order
    must leave no ties, or these fall as they come.  Null groups are groups.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [F.col(name).asc() for name in group]
    ranged = (
        rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_range", F.shiftright("_row", 33))
    )
    wide = lambda total: F.coalesce(total, F.lit(0)).cast("decimal(38,2)")
    ranges = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        *[F.col(name).alias(f"_{name}") for name in group],
        F.col("_range").alias("_part"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank_start"),
        wide(F.sum("_sum").over(earlier)).alias("_sum_start"),
    )
    inside = Window.partitionBy(*group, "_range").orderBy("_row")
    same = F.col("_range") == F.col("_part")
    for name in group:
        same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    return (
        ranged.withColumn("_rank", F.row_number().over(inside))
        .withColumn("_before", wide(F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, -1))))
        .join(starts, same)
        .select(
            *rows.columns,
            (F.col("_rank_start") + F.col("_rank")).cast("int").alias("rank"),
            (F.col("_sum_start") + F.col("_before")).cast("decimal(38,2)").alias("sum_before"),
        )
    )
