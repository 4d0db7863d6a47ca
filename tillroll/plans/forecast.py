"""Daily revenue forecast per store.

Model per store: daily revenue = level + slope * day + weekday effect.  The
weekday effect is the store's mean detrended revenue on that weekday (centred
over the week); level and slope are the least-squares line through the
weekday-adjusted series.  Every quantity is a sum per store (counts, sums of
day numbers, of revenue, of their products), so fitting is a handful of
grouped aggregates and joins over the per-store daily series; no Python runs
on the executors and no store's history is collected into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import money_sum
from tillroll.sources.tables import read_table

HORIZON_DAYS = 28


def daily_store_series(sales: DataFrame, end: F.Column | None = None) -> DataFrame:
    """Revenue per store and day from its first sale to ``end``, zero on days without sales."""
    daily = (
        sales.where(F.col("store_id").isNotNull())
        .groupBy("store_id", "sales_date")
        .agg(F.coalesce(money_sum(F.col("s_sum")), F.lit(0)).cast("double").alias("revenue"))
    )
    last = end if end is not None else sales.select(F.max("sales_date")).scalar()
    spans = daily.groupBy("store_id").agg(F.min("sales_date").alias("first"))
    spine = spans.select("store_id", F.explode(F.sequence("first", last)).alias("sales_date"))
    return spine.join(daily, ["store_id", "sales_date"], "left").select(
        "store_id", "sales_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def _least_squares_line(df: DataFrame, value: str) -> DataFrame:
    """``level`` and ``slope`` per store of the least-squares line of ``value`` over ``t``."""
    sums = df.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum(value).alias("sv"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col(value)).alias("stv"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("stv") - F.col("st") * F.col("sv")) / denom).otherwise(0.0)
    return sums.withColumn("slope", slope).select(
        "store_id", "slope", ((F.col("sv") - F.col("slope") * F.col("st")) / F.col("n")).alias("level")
    )


def fit_store_trends(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weekday effects and (level, slope) per store from a daily series.

    A first line removes the trend, weekday effects are the mean residual per
    weekday (centred), and the final line is fitted to the series less its
    weekday effects, so neither estimate absorbs the other.
    """
    t = F.datediff("sales_date", F.lit("2000-01-01")).cast("double")
    s = series.select("store_id", F.weekday("sales_date").alias("weekday"), t.alias("t"), "revenue")
    first = _least_squares_line(s, "revenue")
    residual = s.join(first, "store_id").withColumn(
        "r", F.col("revenue") - F.col("level") - F.col("slope") * F.col("t")
    )
    by_day = residual.groupBy("store_id", "weekday").agg(F.avg("r").alias("wr"))
    effects = by_day.withColumn("effect", F.col("wr") - F.avg("wr").over(Window.partitionBy("store_id"))).select(
        "store_id", "weekday", "effect"
    )
    adjusted = s.join(effects, ["store_id", "weekday"]).withColumn("z", F.col("revenue") - F.col("effect"))
    return effects, _least_squares_line(adjusted, "z")


def forecast_daily_revenue(sales: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Revenue forecast per store for each of the ``horizon_days`` days after the data ends."""
    end = sales.select(F.max("sales_date")).scalar()
    effects, lines = fit_store_trends(daily_store_series(sales, end))
    days = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days)))
    future = lines.select("store_id", "level", "slope", days.alias("forecast_date"))
    t = F.datediff("forecast_date", F.lit("2000-01-01")).cast("double")
    return (
        future.withColumn("weekday", F.weekday("forecast_date"))
        .join(effects, ["store_id", "weekday"], "left")
        .select(
            "store_id",
            "forecast_date",
            (F.col("level") + F.col("slope") * t + F.coalesce("effect", F.lit(0.0))).alias("forecast_sales"),
        )
    )


def store_revenue_anomalies(sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store days whose revenue is far from the store's own trend and weekday model.

    The model is fitted on each store's whole daily series (days without
    sales count as zero); a day is reported when its residual exceeds
    ``threshold`` residual standard deviations of that store.
    """
    series = daily_store_series(sales)
    effects, lines = fit_store_trends(series)
    t = F.datediff("sales_date", F.lit("2000-01-01")).cast("double")
    fitted = (
        series.withColumn("weekday", F.weekday("sales_date"))
        .join(effects, ["store_id", "weekday"])
        .join(lines, "store_id")
        .withColumn("expected", F.col("level") + F.col("slope") * t + F.col("effect"))
        .withColumn("residual", F.col("revenue") - F.col("expected"))
    )
    spread = fitted.groupBy("store_id").agg(F.stddev_pop("residual").alias("sd"))
    scored = fitted.join(spread, "store_id").withColumn(
        "z_score", F.when(F.col("sd") > 0, F.col("residual") / F.col("sd"))
    )
    return scored.where(F.abs(F.col("z_score")) > threshold).select(
        "store_id", "sales_date", "revenue", "expected", "residual", "z_score"
    )


def run_store_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_revenue_anomalies(read_table(spark, data_dir, "receipt_lines"))


def run_daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_daily_revenue(read_table(spark, data_dir, "receipt_lines"))
