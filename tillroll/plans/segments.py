"""Store segments from sales and staffing behaviour.

One feature row per store, built with grouped aggregates: revenue level,
basket size, product mix (revenue share of the network's best sellers) and
weekly rhythm (revenue share per weekday), plus staff hours per day from the
door log.  Features are standardised and clustered with Spark ML's k-means
(k-means|| initialisation, distributed Lloyd iterations).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.staff import staff_hours_per_store_day
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table

TOP_PRODUCTS = 10
SEGMENTS = 4


def store_features(sales: DataFrame, events: DataFrame, top_products: int = TOP_PRODUCTS) -> DataFrame:
    """Per-store features for segmentation; stores without sales are left out."""
    lines = sales.where(F.col("store_id").isNotNull()).withColumn("amount", F.coalesce("s_sum", F.lit(0)))
    receipts = lines.groupBy("store_id", "check_num", "sales_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("receipt_sum")
    )
    basics = receipts.groupBy("store_id").agg(
        F.avg("n_lines").alias("lines_per_receipt"),
        F.avg("receipt_sum").cast("double").alias("amount_per_receipt"),
        F.countDistinct("sales_date").alias("active_days"),
        F.sum("receipt_sum").cast("double").alias("revenue"),
    )
    # The best sellers of the whole network, by revenue: a small ranked table.
    best = (
        lines.where(F.col("good_name").isNotNull())
        .groupBy("good_name")
        .agg(F.sum("amount").alias("r"))
        .orderBy(F.col("r").desc(), "good_name")
        .limit(top_products)
        .select("good_name", F.lit(True).alias("best"))
    )
    mix = (
        lines.join(best, "good_name", "left")
        .groupBy("store_id")
        .agg(F.coalesce(F.try_divide(F.sum(F.when(F.col("best"), F.col("amount")).otherwise(0)), F.sum("amount")), F.lit(0)).cast("double").alias(
            "best_seller_share"
        ))
    )
    weekday = lines.groupBy("store_id").agg(
        *[
            F.coalesce(F.try_divide(F.sum(F.when(F.weekday("sales_date") == d, F.col("amount")).otherwise(0)), F.sum("amount")), F.lit(0))
            .cast("double")
            .alias(f"share_wd{d}")
            for d in range(7)
        ]
    )
    staff = staff_hours_per_store_day(events).groupBy("store_id").agg(
        F.avg("staff_hours").alias("staff_hours_per_day")
    )
    return (
        basics.join(mix, "store_id")
        .join(weekday, "store_id")
        .join(staff, "store_id", "left")
        .select(
            "store_id",
            F.log1p(F.greatest(F.col("revenue") / F.col("active_days"), F.lit(0.0))).alias("log_daily_revenue"),
            "lines_per_receipt",
            "amount_per_receipt",
            "best_seller_share",
            *[f"share_wd{d}" for d in range(7)],
            F.coalesce("staff_hours_per_day", F.lit(0.0)).alias("staff_hours_per_day"),
        )
        .fillna(0.0)
    )


FEATURES = [
    "log_daily_revenue",
    "lines_per_receipt",
    "amount_per_receipt",
    "best_seller_share",
    *[f"share_wd{d}" for d in range(7)],
    "staff_hours_per_day",
]


def store_segments(
    sales: DataFrame, shops: DataFrame, events: DataFrame, k: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """A segment number per store with its features and region."""
    ensure_checkpoint_dir(sales.sparkSession)
    # One row per store, read by the scaler, k-means and the final transform.
    features = store_features(sales, events).checkpoint()
    n_stores = features.count()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=max(1, min(k, n_stores)), seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return (
        model.transform(features)
        .join(shops.select("store_id", "store_region"), "store_id", "left")
        .select("store_id", "store_region", F.col("segment").cast("int"), *FEATURES)
    )


def run_store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_segments(
        read_table(spark, data_dir, "receipt_lines"),
        read_table(spark, data_dir, "shops"),
        read_table(spark, data_dir, "door_events"),
    )
