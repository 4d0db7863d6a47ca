"""Control stores for trials: the store whose weekly revenue moves most like another's."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import money_sum
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table

# Stores per block; two blocks are compared at a time, as one product of matrices.
BLOCK_STORES = 512

# Correlations that differ by less count as equal.
TOLERANCE = 1e-9


def weekly_series(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """(store_id, series): revenue in every week of the data, for known stores whose revenue ever changes."""
    week = F.trunc("sales_date", "week")
    first, last = sales.agg(F.min(week), F.max(week)).first()
    n_weeks = (last - first).days // 7 + 1 if first else 1
    number = F.call_function("div", F.datediff(week, F.lit(first).cast("date")), F.lit(7)).cast("int")
    sums = sales.groupBy("store_id", number.alias("week")).agg(F.coalesce(money_sum(F.col("s_sum")), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    by_week = sums.groupBy("store_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "amount"))).alias("amounts"))
    every_week = F.sequence(F.lit(0), F.lit(n_weeks - 1))
    series = F.transform(every_week, lambda k: F.coalesce(F.try_element_at("amounts", k), F.lit(0).cast("decimal(28,2)")))
    return (
        by_week.join(shops.select("store_id"), "store_id", "left_semi")
        .select("store_id", series.alias("series"))
        .where(F.array_min("series") != F.array_max("series"))
        .select("store_id", F.col("series").cast("array<double>").alias("series"))
    )


def _unit_rows(series: pd.Series) -> np.ndarray:
    rows = np.stack(series.to_numpy())
    rows = rows - rows.mean(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best_in_block(stores: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Each store's candidates in another block: those near the block's highest that beat all with lower ids."""
    if stores.empty or others.empty:
        return pd.DataFrame({"store_id": [], "control_store_id": [], "correlation": []})
    others = others.sort_values("store_id")
    ids, other_ids = stores["store_id"].to_numpy(), others["store_id"].to_numpy()
    found = np.clip(_unit_rows(stores["series"]) @ _unit_rows(others["series"]).T, -1, 1)
    found[ids[:, None] == other_ids] = -np.inf
    lower = np.hstack([np.full((len(ids), 1), -np.inf), np.maximum.accumulate(found, axis=1)[:, :-1]])
    row, column = np.nonzero((found > lower) & (found >= found.max(axis=1, keepdims=True) - TOLERANCE))
    return pd.DataFrame({"store_id": ids[row], "control_store_id": other_ids[column], "correlation": found[row, column]})


def control_stores(sales: DataFrame, shops: DataFrame, block_stores: int = BLOCK_STORES) -> DataFrame:
    """For every store the other one with the highest correlation of weekly revenue; of equals, the lowest id.

    Stores are dealt into blocks, and each pair of blocks is one task's work,
    so no task or driver holds all stores.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    series = weekly_series(sales, shops).checkpoint()
    blocks = -(-series.count() // block_stores) or 1
    own = F.pmod(F.xxhash64("store_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    stores = series.select("store_id", "series", own.alias("block"), every.alias("other"))
    others = series.select("store_id", "series", every.alias("block"), own.alias("other"))
    pair = ["block", "other"]
    near = stores.groupBy(*pair).cogroup(others.groupBy(*pair)).applyInPandas(
        _best_in_block, "store_id long, control_store_id long, correlation double"
    )
    candidate = F.struct("correlation", "control_store_id")
    best = near.groupBy("store_id").agg(F.max("correlation").alias("correlation"), F.collect_list(candidate).alias("near"))
    equal = F.filter("near", lambda c: c["correlation"] >= F.col("correlation") - TOLERANCE)
    return best.select("store_id", F.array_min(F.transform(equal, lambda c: c["control_store_id"])).alias("control_store_id"), "correlation")


def run_control_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_stores(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops"))


# -- DuckDB SQL of the expected result ---------------------------------------------------

CONTROL_STORES_SQL = """
WITH w AS (
  SELECT unnest(generate_series(date_trunc('week', min(sales_date)), date_trunc('week', max(sales_date)), INTERVAL 7 DAY)) AS week
  FROM receipt_lines),
t AS (SELECT store_id, date_trunc('week', sales_date) AS week, sum(s_sum) AS amount FROM receipt_lines GROUP BY ALL),
s AS (
  SELECT shops.store_id, w.week, coalesce(amount, 0) AS amount
  FROM shops CROSS JOIN w LEFT JOIN t ON t.store_id = shops.store_id AND t.week = w.week),
k AS (SELECT * FROM s WHERE store_id IN (SELECT store_id FROM s GROUP BY store_id HAVING min(amount) <> max(amount))),
c AS (
  SELECT a.store_id, b.store_id AS other, corr(CAST(a.amount AS DOUBLE), CAST(b.amount AS DOUBLE)) AS r
  FROM k a JOIN k b ON a.week = b.week AND a.store_id <> b.store_id GROUP BY ALL),
m AS (SELECT *, max(r) OVER (PARTITION BY store_id) AS highest FROM c)
SELECT store_id, min(other) AS control_store_id, max(r) AS correlation FROM m WHERE r >= highest - 1e-9 GROUP BY store_id
"""
