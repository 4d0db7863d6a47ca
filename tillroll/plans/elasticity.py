"""How strongly products' sales react to their prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table

STORES_PER_TASK = 4096

# Below this sum of squares, what is left of the log prices is rounding error.
LEAST_VARIATION = 1e-9


def _equations_without_stores(rows: pd.DataFrame) -> pd.DataFrame:
    """What some stores add to the equations of one product's week constants, once their own constants are eliminated."""
    weeks, week = np.unique(rows["week"], return_inverse=True)
    _, store = np.unique(rows["store_id"], return_inverse=True)
    price = rows["log_price"].to_numpy()
    sold = np.zeros((store.max() + 1, len(weeks)))
    sold[store, week] = 1
    n_weeks = sold.sum(axis=1)
    matrix = np.diag(sold.sum(axis=0)) - sold.T @ (sold / n_weeks[:, None])
    from_mean = price - (np.bincount(store, price) / n_weeks)[store]
    right = np.bincount(week, from_mean, len(weeks))
    return pd.DataFrame({"good_name": rows["good_name"].iloc[:1], "weeks": [weeks], "matrix": [matrix.ravel()], "right": [right]})


def _week_constants(parts: pd.DataFrame) -> pd.DataFrame:
    """Solve one product's equations, summed over all groups of stores."""
    weeks = np.unique(np.concatenate(list(parts["weeks"])))
    matrix, right = np.zeros((len(weeks), len(weeks))), np.zeros(len(weeks))
    for part in parts.itertuples():
        at = np.searchsorted(weeks, part.weeks)
        matrix[np.ix_(at, at)] += np.reshape(part.matrix, (len(at), len(at)))
        right[at] += part.right
    constants = np.linalg.lstsq(matrix, right, rcond=1e-11)[0]
    return pd.DataFrame({"good_name": parts["good_name"].iloc[0], "week": weeks, "week_constant": constants})


def product_price_elasticity(sales: DataFrame, stores_per_task: int = STORES_PER_TASK) -> DataFrame:
    """Per product, the percentage by which units change when the price rises by one percent.

    The log units of a store's week are fitted by the log of its average
    price, a constant for the store and one for the week, so neither big
    stores nor seasons pass for an effect of the price.  Lines without a
    store, product or date and those without positive units and amount are
    left out.  The result is NULL where store and week explain the prices
    completely.

    Only the week constants need equations, as many as there are weeks; groups
    of stores set them up in parallel.  The rest are averages and sums.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    monday_week = F.floor((F.unix_date("sales_date") - 4) / 7).cast("int")
    units, amount = F.sum("s_count"), F.sum("s_sum").cast("double")
    weekly = (
        sales.where("s_count > 0 and s_sum > 0 and store_id is not null and good_name is not null and sales_date is not null")
        .groupBy("good_name", "store_id", monday_week.alias("week"))
        .agg(F.log(units).alias("log_units"), F.log(amount / units).alias("log_price"))
        .checkpoint()
    )
    groups = weekly.groupBy("good_name").agg(F.ceil(F.countDistinct("store_id") / stores_per_task).alias("n_groups"))
    constants = (
        weekly.select("good_name", "store_id", "week", "log_price")
        .join(groups, "good_name")
        .groupBy("good_name", F.pmod(F.xxhash64("store_id"), "n_groups"))
        .applyInPandas(_equations_without_stores, "good_name string, weeks array<int>, matrix array<double>, right array<double>")
        .groupBy("good_name")
        .applyInPandas(_week_constants, "good_name string, week int, week_constant double")
    )
    store = Window.partitionBy("good_name", "store_id")
    price = F.col("log_price") - F.col("week_constant")
    variation = F.sum(F.col("price") * F.col("price"))
    return (
        weekly.join(constants, ["good_name", "week"])
        .select(
            "good_name",
            (price - F.avg(price).over(store)).alias("price"),
            (F.col("log_units") - F.avg("log_units").over(store)).alias("units"),
        )
        .groupBy("good_name")
        .agg(
            F.count(F.lit(1)).alias("n_store_weeks"),
            F.when(variation >= LEAST_VARIATION, F.sum(F.col("price") * F.col("units")) / variation).alias("elasticity"),
        )
    )


def run_product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_price_elasticity(read_table(spark, data_dir, "receipt_lines"))
