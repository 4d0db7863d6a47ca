"""Stockouts and unstaffed periods against SQL and hand-made cases; the forecast against weeks it has not seen."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_matches_sql
from pyspark.sql import functions as F

from tillroll.plans import demand, staff
from tillroll.sources.tables import DOOR_EVENTS, RECEIPT_LINES, read_table

QUERIES = {
    "probable_stockouts": (demand.run_probable_stockouts, demand.PROBABLE_STOCKOUTS_SQL),
    "unstaffed_opening_periods": (staff.run_unstaffed_opening_periods, staff.UNSTAFFED_OPENING_PERIODS_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, duck_views, name):
    run, sql = QUERIES[name]
    assert_matches_sql(run(spark, data_dir), duck_views(data_dir), sql)


def _lines(spark, sold):
    """Made-up lines: (day of 2024, product, units) in one store."""
    start, loaded = dt.date(2024, 1, 1), dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(1, start + dt.timedelta(d), 5, good, n, Decimal("1.00"), loaded) for d, good, n in sold], RECEIPT_LINES)


def test_gaps_count_open_days_up_to_the_end_of_the_data(spark):
    # Bread sells every second day; tea daily, then not on the last 6 open days.
    sold = [(d, "bread", 1) for d in range(0, 40, 2)] + [(d, "tea", 2) for d in range(0, 28, 2)] * 2 + [(9, "tea", -1)]
    found = demand.probable_stockouts(_lines(spark, sold), least_expected=4).collect()
    assert [(r.good_name, r.last_sold, r.next_sold, r.missed_days, r.expected_sale_days) for r in found] == [
        ("tea", dt.date(2024, 1, 27), None, 6, pytest.approx(6 * 14 / 20))
    ]


def test_touching_nested_and_overnight_presences(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 5, day, hour, minute)
    # Made-up swipes of a Thursday (2 May 2024) to Saturday.
    shifts = [(1, at(2, 8), at(2, 12)), (2, at(2, 12), at(2, 15)), (3, at(2, 13), at(2, 14)), (1, at(2, 16), at(2, 17)), (4, at(2, 21), at(3, 10)), (5, at(4, 9), at(4, 10))]
    rows = [(7, who, ts, kind, ts) for who, a, b in shifts for ts, kind in ((a, "1"), (b, "-1"))]
    found = staff.unstaffed_opening_periods(spark.createDataFrame(rows, DOOR_EVENTS)).collect()
    assert sorted((r.gap_start, r.gap_end, r.gap_s) for r in found) == [
        (at(2, 15), at(2, 16), 3600), (at(2, 17), at(2, 21), 4 * 3600), (at(3, 10), at(3, 22), 12 * 3600)
    ]


def test_forecast_beats_repeating_the_month_before(spark, data_dir):
    sales = read_table(spark, data_dir, "receipt_lines")
    found = demand.run_product_demand_forecast(spark, data_dir).checkpoint()
    last = sales.agg(F.max("sales_date")).first()[0]
    pairs = sales.where("store_id is not null and good_name is not null").select("store_id", "good_name").distinct().count()
    assert found.count() == 8 * pairs == found.select("store_id", "good_name", "week_start").distinct().count()
    assert found.where("expected_units is null or expected_units < 0 or isnan(expected_units) or expected_units > 1e12").count() == 0
    assert {(r[0] - last).days for r in found.select("week_start").distinct().collect()} == {-27, -20, -13, -6, 1, 8, 15, 22}
    units = {}
    for r in sales.where("store_id is not null and good_name is not null").collect():
        key = (r.store_id, r.good_name, (last - r.sales_date).days // 7)
        units[key] = units.get(key, 0) + (r.s_count or 0)
    ours = naive = 0
    for r in found.collect():
        age = (last - r.week_start).days // 7
        if r.week_start > last:
            assert r.actual_units is None
            continue
        assert r.actual_units == units.get((r.store_id, r.good_name, age), 0)
        ours += (r.expected_units - r.actual_units) ** 2
        naive += (units.get((r.store_id, r.good_name, age + 4), 0) - r.actual_units) ** 2
    assert ours <= 0.8 * naive


def test_known_weeks_are_forecast_from_older_lines_only(spark):
    old = [(d, "tea", 3) for d in range(0, 140, 7)]
    changed = [(d, "tea", 900) for d in range(140, 168, 7)] + [(167, "new", 1)]
    known = lambda sold: {
        r.week_start: r.expected_units for r in demand.product_demand_forecast(_lines(spark, sold)).where("good_name = 'tea' and actual_units is not null").collect()
    }
    first = known(old + [(d, "tea", 3) for d in range(140, 168, 7)] + [(167, "new", 1)])
    assert first == known(old + changed) and len(first) == 4 and all(v == pytest.approx(3) for v in first.values())
