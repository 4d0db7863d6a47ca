"""Control stores: DuckDB SQL of the expected result, and blocks of any size."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_matches_sql, assert_same_rows, spark_rows

from tillroll.plans import controls
from tillroll.sources.tables import RECEIPT_LINES, SHOPS, read_table


@pytest.mark.parametrize("block_stores", [4, 512])
def test_matches_expected_sql(spark, data_dir, duck_views, block_stores):
    found = controls.control_stores(read_table(spark, data_dir, "receipt_lines"), read_table(spark, data_dir, "shops"), block_stores)
    assert_matches_sql(found, duck_views(data_dir), controls.CONTROL_STORES_SQL, rel=1e-8)


@pytest.mark.parametrize("block_stores", [1, 512])
def test_equal_controls_give_the_lowest_id(spark, block_stores):
    # Made-up weeks: 2, 3 and 4 move alike at different levels, 5 against them, 6 never changes, 7 is unknown.
    weeks = {4: [1, 2, 4], 3: [10, 20, 40], 2: [3, 6, 12], 5: [8, 4, 1], 6: [5, 5, 5], 7: [1, 2, 4]}
    monday, loaded = dt.date(2024, 1, 1), dt.datetime(2024, 3, 1)
    lines = [(1, monday + dt.timedelta(7 * k), s, "x", 1, Decimal(a), loaded) for s, row in weeks.items() for k, a in enumerate(row)]
    shops = spark.createDataFrame([(s, "a", "b") for s in (1, 2, 3, 4, 5, 6)], SHOPS)
    rows = spark_rows(controls.control_stores(spark.createDataFrame(lines, RECEIPT_LINES), shops, block_stores))
    assert {r[0]: r[1] for r in rows} == {2: 3, 3: 2, 4: 2, 5: 2}


def test_one_store_or_none_has_no_control(spark):
    shops = spark.createDataFrame([(1, "a", "b")], SHOPS)
    line = (1, dt.date(2024, 1, 1), 1, "x", 1, Decimal(1), dt.datetime(2024, 1, 2))
    later = (1, dt.date(2024, 2, 1), 1, "x", 1, None, dt.datetime(2024, 2, 2))
    for lines in ([], [line], [line, later]):
        assert_same_rows(spark_rows(controls.control_stores(spark.createDataFrame(lines, RECEIPT_LINES), shops)), [])
