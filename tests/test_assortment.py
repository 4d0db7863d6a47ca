"""Product classes, discounts and revenue drivers against SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from compare import assert_matches_sql
from pyspark.sql import functions as F

from tillroll.operators.running import rank_with_sum_before
from tillroll.plans import assortment
from tillroll.sources.tables import RECEIPT_LINES

QUERIES = {
    "product_abc_xyz_classes": (assortment.run_product_abc_xyz_classes, assortment.PRODUCT_ABC_XYZ_CLASSES_SQL),
    "discounts_by_store_month": (assortment.run_discounts_by_store_month, assortment.DISCOUNTS_BY_STORE_MONTH_SQL),
    "revenue_change_drivers": (assortment.run_revenue_change_drivers, assortment.REVENUE_CHANGE_DRIVERS_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, duck_views, name):
    run, sql = QUERIES[name]
    assert_matches_sql(run(spark, data_dir), duck_views(data_dir), sql)


def test_effects_add_up_to_the_change(spark, data_dir):
    for row in assortment.run_revenue_change_drivers(spark, data_dir).collect():
        change = float(row.total_sales - row.prev_year_sales)
        assert row.price_effect + row.volume_effect + float(row.assortment_effect) == pytest.approx(change, abs=1e-4)


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_sums_across_ranges(spark, partitions):
    draw = random.Random(1)
    rows = [(None if k % 50 == 0 else k % 3 // 2, Decimal(draw.randrange(-500, 500)), k) for k in range(600)]
    frame = spark.createDataFrame(rows, "g int, amount decimal(28,2), k int").repartition(partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = rank_with_sum_before(frame, ["g"], [F.desc("amount"), F.asc("k")], "amount").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = set()
    for group in {g for g, _, _ in rows}:
        before = Decimal(0)
        for rank, (_, amount, k) in enumerate(sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2])), 1):
            want.add((group, amount, k, rank, before))
            before += amount
    assert {tuple(r) for r in found} == want and len(found) == len(rows)


def test_ties_between_prices_take_the_highest(spark):
    day, loaded = dt.date(2024, 2, 3), dt.datetime(2024, 2, 4)
    lines = [(1, day, 5, "tea", 2, Decimal("4.00"), loaded), (2, day, 6, "tea", 1, Decimal("3.00"), loaded), (3, day, 6, "tea", -1, Decimal("-3.00"), loaded)]
    found = assortment.discounts_by_store_month(spark.createDataFrame(lines, RECEIPT_LINES)).collect()
    assert {(r.store_id, r.n_discounted, r.usual_sales, r.discount_sum, r.discount_pct) for r in found} == {
        (5, 1, Decimal("6.00"), Decimal("2.00"), Decimal("33.33")), (6, 0, Decimal("3.00"), Decimal("0.00"), Decimal("0.00"))
    }
