"""Loads, audits, backfill and estimates."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pandas as pd
import pytest
from compare import assert_matches_sql, assert_same_rows, spark_rows
from pyspark.sql import functions as F

from tillroll.plans import backfill, loads
from tillroll.sources.tables import RECEIPT_LINES, SHOPS, read_table

QUERIES = {
    "load_receipt_lines": (loads.run_load_receipt_lines, loads.LOAD_RECEIPT_LINES_SQL),
    "load_door_events": (loads.run_load_door_events, loads.LOAD_DOOR_EVENTS_SQL),
    "load_shops": (loads.run_load_shops, loads.LOAD_SHOPS_SQL),
    "audit_sales_primary_key": (loads.run_audit_sales_primary_key, loads.AUDIT_SALES_PRIMARY_KEY_SQL),
    "audit_sales_foreign_key": (loads.run_audit_sales_foreign_key, loads.AUDIT_SALES_FOREIGN_KEY_SQL),
    "audit_events_foreign_key": (loads.run_audit_events_foreign_key, loads.AUDIT_EVENTS_FOREIGN_KEY_SQL),
    "audit_sales_column_limits": (loads.run_audit_sales_column_limits, loads.AUDIT_SALES_COLUMN_LIMITS_SQL),
    "audit_shops_column_limits": (loads.run_audit_shops_column_limits, loads.AUDIT_SHOPS_COLUMN_LIMITS_SQL),
    "audit_event_types": (loads.run_audit_event_types, loads.AUDIT_EVENT_TYPES_SQL),
    "product_name_variants": (loads.run_product_name_variants, loads.PRODUCT_NAME_VARIANTS_SQL),
    "receipt_number_reuse": (loads.run_receipt_number_reuse, loads.RECEIPT_NUMBER_REUSE_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, duck_views, name):
    run, sql = QUERIES[name]
    assert_matches_sql(run(spark, data_dir), duck_views(data_dir), sql)


def test_load_is_exactly_once_after_a_restart(spark, data_dir, workdir):
    sales = read_table(spark, data_dir, "receipt_lines")
    shops = read_table(spark, data_dir, "shops")
    validated = loads.validate_receipt_lines(sales, shops)
    table, quarantine = os.path.join(workdir, "sales"), os.path.join(workdir, "quarantine")
    loads.write_load(validated, table, quarantine, "2024-12-31")
    loads.write_load(validated, table, quarantine, "2024-12-31")  # the same load, repeated
    stored = spark.read.parquet(table).drop("load_id")
    assert_same_rows(spark_rows(stored), spark_rows(loads.load_receipt_lines(sales, shops)))
    q = spark.read.parquet(quarantine)
    assert q.count() + stored.count() == sales.count()
    assert q.where(F.col(loads.REASON).isNull()).count() == 0


def test_store_dimension(spark):
    dim = backfill.build_store_dimension(spark)
    rows = spark_rows(dim)
    assert sorted(r[0] for r in rows) == list(range(1, 16))
    assert len({r[1] for r in rows}) == 3 and len({r[2] for r in rows}) == 5
    assert ("Store 01", "Region 01") == (rows[0][1], rows[0][2])


def test_backfill_properties(spark, data_dir, duck_views, workdir):
    sales = read_table(spark, data_dir, "receipt_lines")
    shops = read_table(spark, data_dir, "shops")
    new = backfill.backfill_sales(sales, shops)
    got = new.toPandas()
    con = duck_views(data_dir)
    expected = con.execute("""
        SELECT CAST(d.day AS DATE) AS sales_date, s.store_id, p.good_name
        FROM shops s, (SELECT DISTINCT good_name FROM receipt_lines WHERE good_name IS NOT NULL) p,
             generate_series(DATE '2024-09-30', DATE '2024-12-31', INTERVAL 1 DAY) d(day)
        WHERE NOT EXISTS (SELECT 1 FROM receipt_lines r WHERE r.sales_date = CAST(d.day AS DATE)
                          AND r.store_id = s.store_id AND r.good_name = p.good_name)
    """).fetchall()
    assert_same_rows([tuple(r) for r in got[["sales_date", "store_id", "good_name"]].itertuples(index=False)],
                     expected)
    top = con.execute("SELECT max(check_num) FROM receipt_lines").fetchall()[0][0]
    assert sorted(got.check_num) == list(range(top + 1, top + 1 + len(got)))
    assert got.s_count.between(5, 16).all()
    assert all(Decimal("1.33") <= v <= Decimal("133.00") and (v / Decimal("1.33")) % 1 == 0 for v in got.s_sum)
    # Deterministic for the seed, and a second load adds nothing.
    assert_same_rows(spark_rows(backfill.backfill_sales(sales, shops)), spark_rows(new))
    table = os.path.join(workdir, "sales")
    sales.write.parquet(table)
    backfill.append_sales(new.select(*new.columns, F.lit(None).cast("timestamp_ntz").alias("loaded_at")), table)
    again = backfill.backfill_sales(spark.read.schema(RECEIPT_LINES).parquet(table), shops)
    assert again.count() == 0


def test_backfill_from_empty_sales(spark):
    shops = backfill.build_store_dimension(spark)
    # Made-up catalogue: 20 product names with one old sale each.
    seed_rows = [(i, dt.date(2020, 1, 1), 1, f"Product {i:02d}", 1, Decimal("1.00"), None) for i in range(1, 21)]
    sales = spark.createDataFrame(seed_rows, RECEIPT_LINES)
    new = backfill.backfill_sales(sales, shops, as_of="2023-11-06")
    assert new.count() == 93 * 15 * 20
    assert new.agg(F.min("check_num"), F.max("check_num")).first() == (21, 20 + 27900)


def test_name_variants_small_case(spark):
    rows = [(1, dt.date(2024, 1, 1), 1, g, 1, Decimal("1.00"), None)
            for g in ["Tea 1 l", "tea  1 l", "Tea 1 l\u00a0", "Tea 1 l", "Milk", None]]
    got = spark_rows(loads.product_name_variants(spark.createDataFrame(rows, RECEIPT_LINES)))
    assert got == [("tea 1 l", 3, ("Tea 1 l", "Tea 1 l\u00a0", "tea  1 l"), 4)]


def test_declared_table_appends_by_name(spark, workdir):
    from tillroll.sources.tables import SHOPS, append_rows, create_table

    create_table(spark, "shops_test_table", SHOPS, os.path.join(workdir, "shops_table"))
    rows = spark.createDataFrame([("Region 01", 1, "Store 01")], "store_region string, store_id long, store_name string")
    append_rows(rows, "shops_test_table")
    append_rows(rows, "shops_test_table")
    assert spark_rows(spark.table("shops_test_table")) == [(1, "Store 01", "Region 01")] * 2


def test_backfill_gives_the_same_rows_with_one_chunk_and_with_many(spark, monkeypatch):
    shops = backfill.build_store_dimension(spark, regions=2, stores_per_region=2)
    # Made-up sales: three products, some sold in the period.
    rows = [(i, dt.date(2023, 10, 1 + i % 20), 1 + i % 4, f"P{i % 3}", 1, Decimal("2.00"), None) for i in range(30)]
    sales = spark.createDataFrame(rows, RECEIPT_LINES)
    one_chunk = spark_rows(backfill.backfill_sales(sales, shops, as_of="2023-11-06", months=1))
    monkeypatch.setattr(backfill, "CHUNK_PRODUCTS", 1)
    many_chunks = spark_rows(backfill.backfill_sales(sales, shops, as_of="2023-11-06", months=1))
    n = 4 * 32 * 3 - len({(r[1], r[2], r[3]) for r in rows if r[1] >= dt.date(2023, 10, 6)})
    for found in (one_chunk, many_chunks):
        assert sorted(r[0] for r in found) == list(range(30, 30 + n))
    assert_same_rows([r[1:] for r in many_chunks], [r[1:] for r in one_chunk])


def test_door_event_load_and_shop_overwrite(spark, data_dir, workdir):
    events = read_table(spark, data_dir, "door_events")
    shops = read_table(spark, data_dir, "shops")
    validated = loads.validate_door_events(events, shops)
    table, quarantine = os.path.join(workdir, "events"), os.path.join(workdir, "events_q")
    loads.write_load(validated, table, quarantine, "day-1")
    loads.write_load(validated, table, quarantine, "day-1")
    stored = spark.read.parquet(table).drop("load_id")
    assert_same_rows(spark_rows(stored), spark_rows(loads.load_door_events(events, shops)))
    assert stored.count() + spark.read.parquet(quarantine).count() == events.count()

    dim, dim_q = os.path.join(workdir, "shops"), os.path.join(workdir, "shops_q")
    loads.overwrite_table(loads.validate_shops(shops), dim, dim_q)
    loads.overwrite_table(loads.validate_shops(shops), dim, dim_q)
    assert_same_rows(spark_rows(spark.read.parquet(dim)), spark_rows(loads.load_shops(shops)))
    reasons = {r[0] for r in spark.read.parquet(dim_q).select(loads.REASON).collect()}
    assert reasons <= {"null_key", "repeated_key", "store_name_too_long", "store_region_too_long"}


def test_shop_rejections_small_case(spark):
    long_name = "Ш" * 51  # made-up over-long label
    shops = spark.createDataFrame(
        [(1, "a", "North"), (2, "b", "South"), (2, "c", "South"), (None, "d", "East"), (3, long_name + "  ", "West"),
         (4, "e  ", "North ")],
        SHOPS,
    )
    got = {(r.store_id, r.store_name): r[loads.REASON] for r in loads.validate_shops(shops).collect()}
    assert got == {
        (1, "a"): None, (2, "b"): "repeated_key", (2, "c"): "repeated_key", (None, "d"): "null_key",
        (3, long_name + "  "): "store_name_too_long", (4, "e  "): None,
    }
