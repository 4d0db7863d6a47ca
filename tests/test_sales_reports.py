"""Revenue reports: hand-made cases and DuckDB SQL of the expected result over the tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_matches_sql, assert_same_rows, spark_rows
from pyspark.sql import functions as F

from tillroll.plans import sales
from tillroll.sources.tables import RECEIPT_LINES, SHOPS, read_table

QUERIES = {
    "top_products_by_region": (sales.run_top_products_by_region, sales.TOP_PRODUCTS_BY_REGION_SQL),
    "top_products_by_region_as_written": (
        sales.run_top_products_by_region_as_written,
        sales.TOP_PRODUCTS_BY_REGION_AS_WRITTEN_SQL,
    ),
    "monthly_revenue_by_region_product": (
        sales.run_monthly_revenue_by_region_product,
        sales.MONTHLY_REVENUE_BY_REGION_PRODUCT_SQL,
    ),
    "revenue_totals_by_grain": (sales.run_revenue_totals_by_grain, sales.REVENUE_TOTALS_BY_GRAIN_SQL),
    "rank_products_by_region_month": (
        sales.run_rank_products_by_region_month,
        sales.RANK_PRODUCTS_BY_REGION_MONTH_SQL,
    ),
    "top_products_by_region_year": (
        sales.run_top_products_by_region_year,
        sales.TOP_PRODUCTS_BY_REGION_YEAR_SQL,
    ),
    "monthly_revenue_by_region": (sales.run_monthly_revenue_by_region, sales.MONTHLY_REVENUE_BY_REGION_SQL),
    "region_revenue_year_over_year": (
        sales.run_region_revenue_year_over_year,
        sales.REGION_REVENUE_YEAR_OVER_YEAR_SQL,
    ),
    "store_rank_in_region": (sales.run_store_rank_in_region, sales.STORE_RANK_IN_REGION_SQL),
    "daily_store_revenue": (sales.run_daily_store_revenue, sales.DAILY_STORE_REVENUE_SQL),
    "store_revenue_running_total": (
        sales.run_store_revenue_running_total,
        sales.STORE_REVENUE_RUNNING_TOTAL_SQL,
    ),
    "returns_by_store_month": (sales.run_returns_by_store_month, sales.RETURNS_BY_STORE_MONTH_SQL),
    "receipt_totals": (sales.run_receipt_totals, sales.RECEIPT_TOTALS_SQL),
    "basket_size_histogram": (sales.run_basket_size_histogram, sales.BASKET_SIZE_HISTOGRAM_SQL),
    "store_days_without_sales": (sales.run_store_days_without_sales, sales.STORE_DAYS_WITHOUT_SALES_SQL),
    "enrich_receipt_lines": (sales.run_enrich_receipt_lines, sales.ENRICH_RECEIPT_LINES_SQL),
    "product_returns_rate": (sales.run_product_returns_rate, sales.PRODUCT_RETURNS_RATE_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, duck_views, name):
    run, sql = QUERIES[name]
    assert_matches_sql(run(spark, data_dir), duck_views(data_dir), sql)


def _sales(spark, rows):
    full = [(c, dt.date.fromisoformat(d), s, g, 1, Decimal(v) if v is not None else None,
             dt.datetime(2024, 1, 1)) for c, d, s, g, v in rows]
    return spark.createDataFrame(full, RECEIPT_LINES)


def test_top_products_small_case(spark):
    shops = spark.createDataFrame([(1, "a", "North"), (2, "b", "South"), (3, "c", None)], SHOPS)
    lines = _sales(spark, [
        (1, "2023-01-05", 1, "A", "50.00"), (2, "2023-01-06", 1, "B", "30.00"),
        (3, "2023-01-07", 1, "C", "10.00"), (4, "2023-01-08", 1, "D", "10.00"),
        (5, "2023-02-01", 1, "A", "100.00"), (6, "2024-01-01", 1, "A", "200.00"),
        (7, "2023-01-09", 2, "A", "50.00"), (8, "2023-01-09", 3, "A", "100.00"),
        (9, "2023-01-09", 99, "A", "100.00"), (10, "2023-01-09", None, "A", None),
    ])
    got = spark_rows(sales.top_products_by_region(lines, shops))
    d = Decimal
    assert_same_rows(got, [
        ("North", 2023, 1, 1, "A", d("50.00"), d("25.00"), d("8.33"), d("50.00")),
        ("North", 2023, 1, 2, "B", d("30.00"), d("15.00"), d("100.00"), d("30.00")),
        ("North", 2023, 1, 3, "C", d("10.00"), d("5.00"), d("100.00"), d("10.00")),
        ("North", 2023, 2, 1, "A", d("100.00"), d("50.00"), d("16.67"), d("100.00")),
        ("North", 2024, 1, 1, "A", d("200.00"), d("100.00"), d("33.33"), d("100.00")),
        ("South", 2023, 1, 1, "A", d("50.00"), d("100.00"), d("8.33"), d("100.00")),
    ])
    written = sales.top_products_by_region_as_written(lines, shops)
    assert written.count() == 10


def test_percent_rounds_once(spark):
    from tillroll.functions.expressions import percent_of

    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("800.00")), (Decimal("1249999.99"), Decimal("1000000000.00")),
         (Decimal("-1.00"), Decimal("800.00")), (Decimal("5.00"), Decimal("0.00"))],
        "p decimal(28,2), t decimal(28,2)",
    )
    got = [r[0] for r in df.select(percent_of(F.col("p"), F.col("t"))).collect()]
    assert got == [Decimal("0.13"), Decimal("0.12"), Decimal("-0.13"), None]


def test_sample_keeps_whole_receipts_within_bound(spark, data_dir):
    import math

    from tillroll.sources.tables import read_table

    lines = read_table(spark, data_dir, "receipt_lines")
    shops = read_table(spark, data_dir, "shops")
    key = ["check_num", "sales_date", "store_id"]
    sample = sales.sample_receipts_by_region(lines, shops, fraction=0.05, seed=0)
    assert_same_rows(spark_rows(sample), spark_rows(sales.sample_receipts_by_region(lines, shops, 0.05, 0)))
    # Every chosen receipt comes with all of its lines.
    chosen = sample.select(*key).distinct()
    full = lines.join(chosen, key).count()
    assert sample.count() == full
    regional = lines.join(shops.select("store_id", "store_region"), "store_id")
    n = regional.select("store_region", *key).distinct().groupBy("store_region").count()
    k = sample.select("store_region", *key).distinct().groupBy("store_region").agg(F.count(F.lit(1)).alias("k"))
    for row in n.join(k, n.store_region.eqNullSafe(k.store_region), "left").collect():
        f, got = 0.05, row.k or 0
        assert abs(got - row["count"] * f) <= 4 * math.sqrt(row["count"] * f * (1 - f)) + 1


def test_publish_replaces_only_present_days(spark, workdir):
    import os

    shops = spark.createDataFrame([(1, "a", "North")], SHOPS)
    first = _sales(spark, [(1, "2024-01-01", 1, "A", "1.00"), (2, "2024-01-02", 1, "B", "2.00")])
    second = _sales(spark, [(3, "2024-01-02", 1, "C", "3.00")])
    path = os.path.join(workdir, "enriched")
    sales.publish_enriched_sales(sales.enrich_receipt_lines(first, shops), path)
    sales.publish_enriched_sales(sales.enrich_receipt_lines(second, shops), path)
    got = sorted((r.check_num, str(r.sales_date)) for r in spark.read.parquet(path).collect())
    assert got == [(1, "2024-01-01"), (3, "2024-01-02")]


def test_receipts_count_each_product_once(spark):
    lines = [
        (1, "2024-01-01", 1, "A", "1.00"), (1, "2024-01-01", 1, "A", "1.00"), (1, "2024-01-01", 1, "a", None), (1, "2024-01-01", 1, None, "2.00"),
        (1, "2024-01-01", None, None, None), (1, "2024-01-01", None, None, None), (1, "2024-01-02", 1, "A", "3.00"),
    ]
    found = sales.receipt_totals(_sales(spark, lines).repartition(4)).select("sales_date", "store_id", "n_lines", "n_products", "total_sales")
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert_same_rows(spark_rows(found), [(first, 1, 4, 2, Decimal("4.00")), (first, None, 2, 0, None), (second, 1, 1, 1, Decimal("3.00"))])


def test_receipt_lines_are_moved_before_they_are_added_up(spark, data_dir):
    plan = sales.receipt_totals(read_table(spark, data_dir, "receipt_lines"))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]  # the plan is read from below
