"""Reports for the regions and restated revenue: DuckDB SQL of the expected result and hand-made lines."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal
from pathlib import Path

from compare import assert_matches_sql, assert_same_rows, spark_rows

from tillroll.plans import publish, region_reports, restatements
from tillroll.plans.loads import accepted
from tillroll.sources.tables import RECEIPT_LINES, SHOPS, read_table

CLEAN = "sales_date date, store_region string, store_id long, product_name string, s_sum decimal(18,2)"


def test_region_reports_match_expected_sql(spark, data_dir, duck_views):
    reports = region_reports.run_monthly_region_reports(spark, data_dir)
    assert_matches_sql(reports, duck_views(data_dir), region_reports.MONTHLY_REGION_REPORTS_SQL)


def test_report_lines_stand_in_reading_order_in_one_file_per_region(spark, workdir):
    day, later = dt.date(2024, 3, 1), dt.date(2024, 11, 1)
    # Made-up sales: ties, unknown amounts and names, store numbers that sort differently as text.
    sales = [
        (day, "North, upper", 10, "rye", Decimal(5)), (day, "North, upper", 9, "tea", Decimal(5)), (day, "North, upper", 9, None, Decimal(5)),
        (day, "North, upper", 9, "oil", Decimal(-5)), (day, "North, upper", 2, "gum", None), (later, "North, upper", 2, "gum", Decimal(0)),
        (day, None, 7, "rye", Decimal(9)), (day, "South", 8, "rye", Decimal(1)),
    ]
    reports = region_reports.monthly_region_reports(spark.createDataFrame(sales, CLEAN))
    region_reports.write_region_files(reports, f"{workdir}/reports")
    files = list(Path(f"{workdir}/reports").glob("region=*/*.csv"))
    assert len(files) == 2
    north = next(rows for f in files if len(rows := list(csv.reader(f.open(encoding="utf-8")))) > 5)
    assert [row[2:] for row in north[1:]] == [
        ["3", "1", "region", "North, upper", "10.00", "100.00"],
        ["3", "2", "product", "gum", "", ""], ["3", "3", "product", "rye", "5.00", "50.00"], ["3", "4", "product", "tea", "5.00", "50.00"],
        ["3", "5", "store", "2", "", ""], ["3", "6", "store", "9", "5.00", "50.00"], ["3", "7", "store", "10", "5.00", "50.00"],
        ["11", "1", "region", "North, upper", "0.00", ""], ["11", "2", "product", "gum", "0.00", ""], ["11", "3", "store", "2", "0.00", ""],
    ]


def test_lines_of_reports_are_moved_before_copies_are_dropped(spark, data_dir):
    clean = accepted(publish.clean_sales(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops")))
    totals = clean.where("store_region is not null").groupBy("store_region", "store_id", "product_name").sum("s_sum")
    plan = totals._jdf.queryExecution().executedPlan().toString().splitlines()
    moved = next(k for k, line in enumerate(plan) if "Exchange hashpartitioning(check_num" in line)
    compared = [k for k, line in enumerate(plan) if "Aggregate(key" in line and "check_num" in line]
    assert compared and max(compared) < moved  # the plan is read from below


def test_restatements_match_expected_sql(spark, data_dir, duck_views):
    found = restatements.run_monthly_revenue_restatements(spark, data_dir)
    assert_matches_sql(found, duck_views(data_dir), restatements.MONTHLY_REVENUE_RESTATEMENTS_SQL)


def test_lines_enter_with_the_first_report_after_them(spark):
    shops = spark.createDataFrame([(1, "a", None)], SHOPS)
    day = dt.date(2024, 1, 31)
    at = lambda month, day, hour=0: dt.datetime(2024, month, day, hour)
    lines = [
        (1, day, 1, "x", 1, Decimal(4), at(1, 31, 9)), (1, day, 1, "x", 1, None, at(2, 1, 23)),  # in time for 2 February
        (1, day, 1, "x", 1, None, at(2, 2)),  # at the instant of that report
        (1, day, 1, "x", 1, Decimal(-1), at(12, 2)), (1, day, 5, "x", 1, Decimal(9), at(2, 1)),
    ]
    found = restatements.monthly_revenue_restatements(spark.createDataFrame(lines, RECEIPT_LINES), shops)
    month = dt.date(2024, 1, 1)
    assert_same_rows(spark_rows(found), [
        (None, month, dt.date(2024, 2, 2), 2, Decimal(4), Decimal(4)),
        (None, month, dt.date(2024, 3, 2), 1, Decimal(0), Decimal(4)),
        (None, month, dt.date(2025, 1, 2), 1, Decimal(-1), Decimal(3)),
    ])
