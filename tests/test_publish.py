"""The published sales fact: spellings, copies, quarantine and republishing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from compare import assert_matches_sql, assert_same_rows, spark_rows

from tillroll.plans import publish
from tillroll.sources.tables import RECEIPT_LINES, SHOPS, read_table

DAY, LOADED = dt.date(2024, 3, 1), dt.datetime(2024, 3, 2)


def _tables(spark, names, day=DAY):
    lines = [(k, day, store, name, 1, Decimal("2.00"), LOADED) for k, (store, name) in enumerate(names)]
    shops = [(1, "a", " North"), (2, "b", "north "), (3, "c", "NORTH"), (4, "d", None)]
    return spark.createDataFrame(lines, RECEIPT_LINES), spark.createDataFrame(shops, SHOPS)


def test_matches_expected_sql(spark, data_dir, duck_views):
    assert_matches_sql(publish.run_publish_clean_sales(spark, data_dir), duck_views(data_dir), publish.PUBLISH_CLEAN_SALES_SQL)


def test_labels_take_the_usual_spelling_and_bad_lines_are_set_aside(spark, workdir):
    # Made-up spellings: no-break and repeated blanks, a tie between two spellings, over-long names.
    names = [(1, "Green  tea"), (1, " Green tea "), (2, "green tea"), (3, "Rye"), (4, "rye"), (9, "Rye"), (None, "Rye"), (1, "x" * 51), (1, None)]
    lines, shops = _tables(spark, names)
    path = f"{workdir}/clean"
    publish.publish_clean_sales(lines.union(lines.limit(1)), shops, path)
    rows = publish.read_clean_sales(spark, path)
    got = {(r.check_num, r.store_region, r.product_name) for r in rows.collect()}
    # The regions' three spellings tie; "north" is the last in code-point order.
    assert got == {
        (0, "north", "Green tea"), (1, "north", "Green tea"), (2, "north", "Green tea"), (3, "north", "Rye"), (4, None, "Rye"), (8, "north", None)
    }
    assert rows.count() == 6
    reasons = {r.check_num: r.reject_reason for r in publish.read_clean_sales(spark, path, "quarantine").collect()}
    assert reasons == {5: "unknown_store", 6: "unknown_store", 7: "good_name_too_long"}


def test_republishing_keeps_the_table_and_drops_days_that_are_gone(spark, data_dir, workdir):
    sales, shops = read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops")
    path = f"{workdir}/clean"
    publish.publish_clean_sales(sales, shops, path)
    first = spark_rows(publish.read_clean_sales(spark, path))
    publish.publish_clean_sales(sales, shops, path)
    assert_same_rows(spark_rows(publish.read_clean_sales(spark, path)), first)
    day = min(r[1] for r in first)
    publish.publish_clean_sales(sales.where(sales.sales_date != day), shops, path)
    left = spark_rows(publish.read_clean_sales(spark, path))
    assert left and day not in {r[1] for r in left}


def test_rejected_lines_are_found_before_lines_are_moved(spark, data_dir):
    lines = publish.clean_sales(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops"))
    plan = publish.rejected(lines)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "check_num" in line]
    assert len(moved) == 1  # to find copies
    assert "Filter CASE WHEN" in plan[plan.index(moved[0]) :]


def test_lines_are_moved_before_copies_are_dropped(spark, data_dir):
    lines = publish.clean_sales(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops"))
    plan = publish.accepted(lines)._jdf.queryExecution().executedPlan().toString().splitlines()
    moved = next(k for k, line in enumerate(plan) if "Exchange hashpartitioning(check_num" in line)
    compared = [k for k, line in enumerate(plan) if "Aggregate(key" in line and "check_num" in line]
    assert compared and max(compared) < moved  # the plan is read from below
    assert all("SortAggregate" in plan[k] for k in compared)


def test_only_lines_equal_in_every_column_are_copies(spark):
    line = (1, DAY, 1, "Rye", 1, Decimal("2.00"), LOADED)
    blank = (1, DAY, 1, None, None, None, LOADED)
    others = [(*line[:3], "rye", *line[4:]), (*line[:4], None, *line[5:]), (*line[:6], LOADED + dt.timedelta(days=1))]
    sales = spark.createDataFrame([line, line, blank, *others, blank, line], RECEIPT_LINES).repartition(4)
    shops = spark.createDataFrame([(1, "a", "North")], SHOPS)
    found = spark_rows(publish.accepted(publish.clean_sales(sales, shops)))
    label = lambda row: (*row[:3], "North", row[3] and "Rye", *row[4:])
    assert_same_rows(found, [label(row) for row in (line, blank, *others)])
