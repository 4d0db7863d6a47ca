"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, spark_rows

from tillroll.plans import files, staff
from tillroll.streaming import jobs

RUNS = [
    staff.run_hourly_headcount,
    staff.run_hourly_event_counts,
    staff.run_employee_presence_intervals,
    staff.run_late_door_events,
    files.run_file_inventory,
    files.run_file_inventory_incremental,
]


@pytest.mark.parametrize("run", RUNS)
def test_same_rows_in_another_time_zone(spark, data_dir, run):
    utc = spark_rows(run(spark, data_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = spark_rows(run(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, utc)


def test_late_lines_in_another_time_zone(spark, data_dir):
    from tillroll.sources.tables import read_table

    lines = read_table(spark, data_dir, "receipt_lines")
    utc = spark_rows(jobs.late_receipt_lines(lines))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = spark_rows(jobs.late_receipt_lines(lines))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, utc)
