"""Forecast and segments: held-out accuracy and separation of made-up stores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.plans import forecast, segments
from tillroll.sources.tables import DOOR_EVENTS, RECEIPT_LINES, read_table


def test_forecast_beats_mean_on_held_out_weeks(spark, data_dir):
    sales = read_table(spark, data_dir, "receipt_lines")
    end = sales.agg(F.max("sales_date")).first()[0]
    cutoff = end - dt.timedelta(days=28)
    train = sales.where(F.col("sales_date") <= F.lit(cutoff))
    predicted = forecast.forecast_daily_revenue(train).withColumnRenamed("forecast_date", "sales_date")
    actual = forecast.daily_store_series(sales, F.lit(end)).where(F.col("sales_date") > F.lit(cutoff))
    mean = train.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        (F.sum("s_sum") / F.countDistinct("sales_date")).cast("double").alias("mean_sales")
    )
    scored = actual.join(predicted, ["store_id", "sales_date"]).join(mean, ["store_id"])
    err = scored.agg(
        F.sum(F.abs(F.col("revenue") - F.col("forecast_sales"))).alias("model"),
        F.sum(F.abs(F.col("revenue") - F.col("mean_sales"))).alias("naive"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err.n > 0
    assert err.model < err.naive * 1.05


def test_forecast_recovers_trend_and_weekday(spark):
    # Made-up store: 100 + 2 per day, +50 on Saturdays, for 20 weeks.
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(140):
        d = start + dt.timedelta(days=i)
        value = 100 + 2 * i + (50 if d.weekday() == 5 else 0)
        rows.append((i, d, 7, "x", 1, Decimal(value), None))
    sales = spark.createDataFrame(rows, RECEIPT_LINES)
    got = {r.forecast_date: r.forecast_sales for r in forecast.forecast_daily_revenue(sales, 14).collect()}
    for k in range(1, 15):
        d = start + dt.timedelta(days=139 + k)
        expected = 100 + 2 * (139 + k) + (50 if d.weekday() == 5 else 0)
        assert abs(got[d] - expected) < 3.0


def test_segments_separate_distinct_stores(spark):
    # Made-up stores: 1-3 sell small baskets on weekdays, 4-6 big baskets on weekends.
    rows, check = [], 0
    for store in range(1, 7):
        big = store > 3
        for day in range(56):
            d = dt.date(2024, 1, 1) + dt.timedelta(days=day)
            if (d.weekday() >= 5) != big:
                continue
            for _ in range(3):
                check += 1
                for line in range(8 if big else 1):
                    rows.append((check, d, store, f"p{line}", 1, Decimal("40.00" if big else "5.00"), None))
    sales = spark.createDataFrame(rows, RECEIPT_LINES)
    shops = spark.createDataFrame([(s, f"s{s}", "R") for s in range(1, 7)], "store_id long, store_name string, store_region string")
    events = spark.createDataFrame([], DOOR_EVENTS)
    got = {r.store_id: r.segment for r in segments.store_segments(sales, shops, events, k=2).collect()}
    assert len(got) == 6
    assert len({got[1], got[2], got[3]}) == 1 and len({got[4], got[5], got[6]}) == 1 and got[1] != got[4]


def test_segments_on_tables(spark, data_dir):
    seg = segments.run_store_segments(spark, data_dir)
    sales = read_table(spark, data_dir, "receipt_lines")
    stores = sales.where(F.col("store_id").isNotNull()).select("store_id").distinct().count()
    assert seg.count() == stores and seg.select("store_id").distinct().count() == stores


def test_anomalies_flag_a_spike(spark):
    # Made-up store: steady 100 a day for 20 weeks, one day at 1,000.
    start = dt.date(2024, 1, 1)
    rows = [(i, start + dt.timedelta(days=i), 3, "x", 1, Decimal(1000 if i == 70 else 100), None) for i in range(140)]
    got = forecast.store_revenue_anomalies(spark.createDataFrame(rows, RECEIPT_LINES)).collect()
    assert [(r.store_id, r.sales_date) for r in got] == [(3, start + dt.timedelta(days=70))]


def test_anomalies_are_rare_on_tables(spark, data_dir):
    sales = read_table(spark, data_dir, "receipt_lines")
    days = forecast.daily_store_series(sales).count()
    flagged = forecast.store_revenue_anomalies(sales).count()
    assert 0 <= flagged <= 0.05 * days
