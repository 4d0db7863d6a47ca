"""Door-log jobs: DuckDB SQL of the expected result and a hand-made day of events."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches_sql, assert_same_rows, spark_rows
from pyspark.sql import functions as F

from tillroll.plans import staff
from tillroll.sources.tables import DOOR_EVENTS

QUERIES = {
    "working_time_breaches": (staff.run_working_time_breaches, staff.WORKING_TIME_BREACHES_SQL),
    "hourly_headcount": (staff.run_hourly_headcount, staff.HOURLY_HEADCOUNT_SQL),
    "hourly_headcount_all_weekdays": (
        staff.run_hourly_headcount_all_weekdays,
        staff.HOURLY_HEADCOUNT_ALL_WEEKDAYS_SQL,
    ),
    "peak_headcount_per_store_day": (
        staff.run_peak_headcount_per_store_day,
        staff.PEAK_HEADCOUNT_PER_STORE_DAY_SQL,
    ),
    "hourly_event_counts": (staff.run_hourly_event_counts, staff.HOURLY_EVENT_COUNTS_SQL),
    "daily_entries_exits_per_store": (
        staff.run_daily_entries_exits_per_store,
        staff.DAILY_ENTRIES_EXITS_PER_STORE_SQL,
    ),
    "distinct_employees_per_store_month": (
        staff.run_distinct_employees_per_store_month,
        staff.DISTINCT_EMPLOYEES_PER_STORE_MONTH_SQL,
    ),
    "double_swipes": (staff.run_double_swipes, staff.DOUBLE_SWIPES_SQL),
    "late_door_events": (staff.run_late_door_events, staff.LATE_DOOR_EVENTS_SQL),
    "employee_presence_intervals": (
        staff.run_employee_presence_intervals,
        staff.EMPLOYEE_PRESENCE_INTERVALS_SQL,
    ),
    "unmatched_door_events": (staff.run_unmatched_door_events, staff.UNMATCHED_DOOR_EVENTS_SQL),
    "staff_hours_per_store_day": (staff.run_staff_hours_per_store_day, staff.STAFF_HOURS_PER_STORE_DAY_SQL),
    "revenue_per_staff_hour": (staff.run_revenue_per_staff_hour, staff.REVENUE_PER_STAFF_HOUR_SQL),
    "store_days_without_staff": (staff.run_store_days_without_staff, staff.STORE_DAYS_WITHOUT_STAFF_SQL),
    "staffing_vs_revenue_by_weekday": (
        staff.run_staffing_vs_revenue_by_weekday,
        staff.STAFFING_VS_REVENUE_BY_WEEKDAY_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, duck_views, name):
    run, sql = QUERIES[name]
    assert_matches_sql(run(spark, data_dir), duck_views(data_dir), sql)


def _events(spark, rows):
    def ts(s):
        return dt.datetime.fromisoformat(s)

    return spark.createDataFrame(
        [(s, e, ts(t), k, ts(t)) for s, e, t, k in rows], DOOR_EVENTS
    )


# Made-up door events of one Monday (and one Sunday event at store 3).
MONDAY = [
    (1, 1, "2023-11-06 09:00", "1"), (1, 2, "2023-11-06 09:30", "1 "), (1, 3, "2023-11-06 18:30", "1"),
    (1, 1, "2023-11-06 12:13", "-1"), (1, 2, "2023-11-06 17:20", "-1"), (1, 3, "2023-11-06 21:00", "-1"),
    (2, 4, "2023-11-06 10:15", "1"), (2, 5, "2023-11-06 13:30", "1"), (2, 6, "2023-11-06 20:41", "1"),
    (2, 4, "2023-11-06 14:21", "-1"), (2, 5, "2023-11-06 19:37", "-1"), (2, 6, "2023-11-06 21:10", "-1"),
    (3, 7, "2023-11-05 10:00", "1"),
]


def test_headcount_monday(spark):
    events = _events(spark, MONDAY)
    got = spark_rows(staff.hourly_headcount(events, "2023-11-06"))
    store1 = [2, 2, 2, 1, 1, 1, 1, 1, 0, 1, 1, 1, 0]
    store2 = [0, 1, 1, 1, 2, 1, 1, 1, 1, 1, 0, 1, 0]
    expected = [(h, 1, c) for h, c in zip(range(9, 22), store1)]
    expected += [(h, 2, c) for h, c in zip(range(9, 22), store2)]
    expected += [(h, 3, 0) for h in range(9, 22)]
    assert_same_rows(got, expected)
    assert staff.hourly_headcount(events, "2023-11-05").count() == 0
    assert staff.hourly_headcount(events, "2023-11-04").count() == 0
    assert staff.hourly_headcount(events, "2023-11-03").where("count_employees <> 0").count() == 0
    assert staff.hourly_headcount(events, "2023-11-03").count() == 39


def test_headcount_goes_negative(spark):
    events = _events(spark, [(1, 1, "2023-11-06 08:50", "1"), (1, 1, "2023-11-06 10:05", "-1")])
    got = dict((h, c) for h, _, c in spark_rows(staff.hourly_headcount(events, "2023-11-06")))
    assert got[9] == 0 and got[10] == -1 and got[21] == -1


def test_intervals_pair_entries_with_next_exit(spark):
    events = _events(spark, [
        (1, 1, "2024-01-01 09:00", "1"), (1, 1, "2024-01-01 09:00", "1"),  # double swipe
        (1, 1, "2024-01-01 12:00", "-1"), (1, 1, "2024-01-01 13:00", "1"), (1, 1, "2024-01-01 14:00", "1"),
        (1, 1, "2024-01-01 23:30", "-1"), (1, 1, "2024-01-02 00:30", "-1"),
        (1, 2, "2024-01-01 10:00", "-1"), (1, 2, "2024-01-01 10:00", "1"), (1, None, "2024-01-01 10:00", "1"),
    ])
    got = spark_rows(staff.employee_presence_intervals(events))
    d = dt.datetime.fromisoformat
    assert_same_rows(got, [
        (1, 1, d("2024-01-01 09:00"), d("2024-01-01 12:00"), 3 * 3600),
        (1, 1, d("2024-01-01 14:00"), d("2024-01-01 23:30"), 34200),
        (1, 2, d("2024-01-01 10:00"), d("2024-01-01 10:00"), 0),
    ])
    unmatched = spark_rows(staff.unmatched_door_events(events))
    assert_same_rows(unmatched, [
        (1, 1, d("2024-01-01 13:00"), "entry_without_exit"),
        (1, 1, d("2024-01-02 00:30"), "exit_without_entry"),
    ])


def test_approx_distinct_employees_within_bound(spark, data_dir):
    from tillroll.sources.tables import read_table

    events = read_table(spark, data_dir, "door_events")
    exact = events.groupBy("store_id").agg(F.countDistinct("employee_id").alias("exact"))
    est = staff.approx_distinct_employees_per_store(events).join(exact, "store_id")
    bad = est.where(F.abs(F.col("n_employees_est") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0


def test_interval_across_an_empty_day(spark):
    events = _events(spark, [
        (1, 1, "2024-01-01 23:00", "1"), (1, 1, "2024-01-03 01:00", "-1"),
        (1, 1, "2024-01-03 02:00", "-1"), (1, 1, "2024-01-05 08:00", "1"),
    ])
    d = dt.datetime.fromisoformat
    assert spark_rows(staff.employee_presence_intervals(events)) == [
        (1, 1, d("2024-01-01 23:00"), d("2024-01-03 01:00"), 26 * 3600)
    ]
    assert_same_rows(spark_rows(staff.unmatched_door_events(events)), [
        (1, 1, d("2024-01-03 02:00"), "exit_without_entry"),
        (1, 1, d("2024-01-05 08:00"), "entry_without_exit"),
    ])


def test_shift_length_quantiles_within_rank_error(spark, data_dir):
    from tillroll.sources.tables import read_table

    events = read_table(spark, data_dir, "door_events")
    got = staff.shift_lengths_by_store_month(events).toPandas()
    hours = staff.employee_presence_intervals(events).toPandas()
    hours["h"] = hours.duration_s / 3600.0
    hours["y"], hours["m"] = hours.entry_ts.dt.year, hours.entry_ts.dt.month
    groups = hours.groupby(["store_id", "y", "m"]).h
    assert len(got) == groups.ngroups
    for row in got.itertuples():
        h = groups.get_group((row.store_id, row.entry_year, row.entry_month))
        assert len(h) == row.n_intervals and abs(h.max() - row.max_hours) < 1e-9
        for p, v in ((0.5, row.median_hours), (0.9, row.p90_hours)):
            assert (h < v).mean() - 0.01 <= p <= (h <= v).mean() + 0.01


def test_work_without_a_long_rest_is_one_stretch(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 3, day, hour, minute)
    # Made-up shifts as (employee, entry, exit).
    shifts = [
        (1, at(4, 8), at(4, 21)),  # exactly 13 hours
        (2, at(4, 8), at(4, 21, 1)),
        (3, at(4, 14), at(4, 22)), (3, at(5, 8, 59), at(5, 12)),  # a minute short of 11 hours between them
        (4, at(4, 14), at(4, 22)), (4, at(5, 9), at(5, 12)),  # rested enough
        (5, at(4, 8), at(5, 9)), (5, at(5, 10), at(5, 12)),  # over 24 hours: a missed swipe
        (6, at(4, 20), at(4, 23)), (6, at(5, 1), at(5, 5)), (6, at(5, 6), at(5, 14)), (6, at(6, 0), at(6, 1)),
    ]
    events = [(1, e, ts, kind, ts) for e, start, end in shifts for ts, kind in ((start, "1"), (end, "-1"))]
    found = staff.working_time_breaches(spark.createDataFrame(events + events[:5], DOOR_EVENTS))
    assert_same_rows(spark_rows(found), [
        (1, 2, at(4, 8), at(4, 21, 1), 1, 46_860, 46_860),
        (1, 3, at(4, 14), at(5, 12), 2, 79_200, 39_660),
        (1, 6, at(4, 20), at(6, 1), 4, 104_400, 57_600),
    ])
