"""Plan shape: how often the fact is scanned, and where Python runs."""

from __future__ import annotations

import pytest

from tillroll.sources.tables import read_table
from tillroll.plans import baskets, catalog, files, loads, sales, staff

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact_scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "receipt_lines" in line)


@pytest.mark.parametrize(
    "run",
    [
        sales.run_revenue_totals_by_grain,
        baskets.run_basket_split_by_month,
        baskets.run_basket_split_by_month_as_written,
    ],
)
def test_fact_scanned_once(spark, data_dir, run):
    assert _fact_scans(_plan(run(spark, data_dir))) == 1


def test_dimension_is_broadcast(spark, data_dir):
    tables = read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops")
    assert "BroadcastHashJoin" in _plan(sales.region_product_month_totals(*tables))


def test_day_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(staff.run_hourly_headcount(spark, data_dir))
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in plan


@pytest.mark.parametrize(
    "run",
    [
        sales.run_top_products_by_region,
        sales.run_daily_store_revenue,
        baskets.run_basket_split_by_month,
        baskets.run_product_pair_co_occurrence,
        staff.run_hourly_headcount,
        staff.run_employee_presence_intervals,
        files.run_file_inventory,
        files.run_folder_sizes,
        catalog.run_extract_tagged_ids,
        catalog.run_tagged_ids_with_heading,
        loads.run_load_receipt_lines,
    ],
)
def test_no_python_in_plan(spark, data_dir, run):
    plan = _plan(run(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("run", [sales.run_top_products_by_region, sales.run_top_products_by_region_as_written])
def test_product_reports_read_the_fact_for_one_aggregate_only(spark, data_dir, run):
    """All shares and ranks come from the stored aggregate, which takes one scan."""
    tables = read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops")
    aggregate = _plan(sales.region_product_month_totals(*tables))
    assert _fact_scans(aggregate) == 1 and not any(node in aggregate for node in PYTHON_NODES)
    plan = _plan(run(spark, data_dir))
    assert _fact_scans(plan) == 0 and "ExistingRDD" in plan
