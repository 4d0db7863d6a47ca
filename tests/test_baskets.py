"""Basket jobs: DuckDB SQL of the expected result, and brute force for item sets and rules."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal

import pytest
from compare import assert_matches_sql, assert_same_rows, spark_rows

from tillroll.operators.baskets import baskets_of_linked_items, without_rare_items
from tillroll.plans import baskets
from tillroll.sources.tables import RECEIPT_LINES

QUERIES = {
    "basket_split_by_month": (baskets.run_basket_split_by_month, baskets.BASKET_SPLIT_BY_MONTH_SQL),
    "basket_split_by_month_as_written": (
        baskets.run_basket_split_by_month_as_written,
        baskets.BASKET_SPLIT_BY_MONTH_AS_WRITTEN_SQL,
    ),
    "basket_split_by_year_month": (
        baskets.run_basket_split_by_year_month,
        baskets.BASKET_SPLIT_BY_YEAR_MONTH_SQL,
    ),
    "receipt_product_pairs": (baskets.run_receipt_product_pairs, baskets.RECEIPT_PRODUCT_PAIRS_SQL),
    "lines_only_product": (baskets.run_lines_only_product, baskets.LINES_ONLY_PRODUCT_SQL),
    "lines_without_products": (baskets.run_lines_without_products, baskets.LINES_WITHOUT_PRODUCTS_SQL),
    "product_pair_co_occurrence": (
        baskets.run_product_pair_co_occurrence,
        baskets.PRODUCT_PAIR_CO_OCCURRENCE_SQL,
    ),
    "product_co_purchase_components": (
        baskets.run_product_co_purchase_components,
        baskets.PRODUCT_CO_PURCHASE_COMPONENTS_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, duck_views, name):
    run, sql = QUERIES[name]
    assert_matches_sql(run(spark, data_dir), duck_views(data_dir), sql)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(c, dt.date.fromisoformat(d), 1, g, 1, None if v is None else Decimal(v), dt.datetime(2024, 1, 1))
         for c, d, g, v in rows],
        RECEIPT_LINES,
    )


def test_basket_split_small_case(spark):
    lines = _lines(spark, [
        (1, "2023-01-10", "A", "10.00"), (1, "2023-01-10", "B", "20.00"), (1, "2023-01-10", "C", "5.00"),
        (2, "2023-01-11", "A", "7.00"), (2, "2023-01-11", "C", "1.00"),
        (3, "2023-02-01", "B", "4.00"),
        (4, "2023-02-02", "C", "3.00"), (4, "2023-02-02", None, "9.00"),
        (5, "2023-03-05", "A", "1.00"), (5, "2023-03-05", "A", "2.00"), (5, "2023-03-05", "B", "10.00"),
        (6, "2024-01-15", "A", "100.00"),
    ])
    d, z = Decimal, Decimal("0.00")
    expected = {1: (d("30"), d("107"), z, z), 2: (z, z, d("4"), d("3")), 3: (d("13"), z, z, z)}
    got = spark_rows(baskets.basket_split_by_month(lines, "A", "B"))
    assert_same_rows(got, [(m, *expected.get(m, (z, z, z, z))) for m in range(1, 13)])
    written = {r[0]: r[1] for r in spark_rows(baskets.basket_split_by_month(lines, "A", "B", as_written=True))}
    assert written[3] == d("23.00") and written[1] == d("30.00")


def test_frequent_sets_and_rules_brute_force(spark):
    # Made-up receipts: one product per line, receipt number = basket number.
    raw = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c", "d"], ["a", "b", "c", "d"], ["d"], [], ["a"]]
    rows = [(i, "2024-01-01", g, "1.00") for i, basket in enumerate(raw) for g in (basket or [None])]
    lines = _lines(spark, rows)
    n = len(raw)
    counts = Counter(
        s for basket in raw for k in range(1, len(basket) + 1) for s in itertools.combinations(sorted(basket), k)
    )
    min_support = 0.25
    frequent = {s: c for s, c in counts.items() if c >= min_support * n}
    got = spark_rows(baskets.frequent_product_sets(lines, min_support))
    assert_same_rows(got, [(s, len(s), c, c / n) for s, c in frequent.items()])

    expected_rules = []
    for s, c in frequent.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = tuple(x for x in s if x != y)
            conf = c / frequent[ante]
            if conf >= 0.5:
                expected_rules.append((ante, y, c, c / n, conf, conf / (frequent[(y,)] / n)))
    got_rules = spark_rows(baskets.association_rules(lines, min_support, 0.5))
    assert_same_rows(got_rules, expected_rules)


def test_components_isolated_and_chained(spark):
    # Made-up receipts: x-y linked twice, y-z twice, w alone.
    raw = [["x", "y"], ["x", "y"], ["y", "z"], ["y", "z"], ["w"]]
    lines = _lines(spark, [(i, "2024-01-01", g, "1.00") for i, b in enumerate(raw) for g in b])
    got = spark_rows(baskets.product_co_purchase_components(lines, min_receipts=2))
    assert_same_rows(got, [("x", "x", 3), ("y", "x", 3), ("z", "x", 3), ("w", "w", 1)])


def _apriori(baskets: list[frozenset], min_count: int) -> dict[tuple, int]:
    """All item sets held by at least ``min_count`` baskets, level by level."""
    counts = Counter(item for b in baskets for item in b)
    level = {(item,): n for item, n in counts.items() if n >= min_count}
    found = dict(level)
    while level:
        keys = sorted(level)
        candidates = set()
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                if a[:-1] != b[:-1]:
                    break
                c = a + (b[-1],)
                if all(c[:j] + c[j + 1:] in level for j in range(len(c))):
                    candidates.add(c)
        level = {}
        for c in candidates:
            n = sum(1 for b in baskets if b.issuperset(c))
            if n >= min_count:
                level[c] = n
        found.update(level)
    return found


def test_item_sets_and_rules_match_apriori_on_tables(spark, data_dir):
    import math

    from tillroll.sources.tables import read_table

    sales = read_table(spark, data_dir, "receipt_lines")
    pdf = sales.select("check_num", "sales_date", "store_id", "good_name").toPandas()
    groups = pdf.groupby(["check_num", "sales_date", "store_id"], dropna=False).good_name
    receipts = [frozenset(g.dropna()) for _, g in groups]
    n = len(receipts)
    frequent = _apriori(receipts, math.ceil(0.001 * n))
    got = spark_rows(baskets.frequent_product_sets(sales))
    assert_same_rows(got, [(s, len(s), c, c / n) for s, c in frequent.items()])
    rules = []
    for s, c in frequent.items():
        for y in s if len(s) >= 2 else ():
            ante = tuple(x for x in s if x != y)
            conf = c / frequent[ante]
            if conf >= 0.2:
                rules.append((ante, y, c, c / n, conf, conf / (frequent[(y,)] / n)))
    assert_same_rows(spark_rows(baskets.association_rules(sales)), rules)


def test_larger_sets_are_searched_only_where_products_are_linked(spark):
    # Made-up baskets: a, b and c are bought together; the others share one frequent pair at most.
    rows = [(["a", "b", "c", "x"],), (["a", "b", "c"],), (["a", "b", "y", "z"],), (["x", "y", "z"],), (["a"],), ([],)]
    baskets = spark.createDataFrame(rows, "items array<string>")
    pairs = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("y", "z")], "a string, b string")
    assert [r["items"] for r in baskets_of_linked_items(baskets, pairs).collect()] == [["a", "b", "c"]] * 2
    short = without_rare_items(baskets, spark.createDataFrame([("a",), ("b",)], "item string"), longest=3)
    assert sorted(r["items"] for r in short.collect()) == [[], ["a"], ["a", "b"], ["a", "b"], ["a", "b", "c"], ["x", "y", "z"]]


def test_larger_sets_are_searched_without_shuffling_baskets_again(spark):
    # Made-up baskets: all of a, b, c and d are linked, so each of the first two starts a row.
    baskets = spark.createDataFrame([(["a", "b", "c", "d"],), (["b", "c", "d", "e"],), (["a", "c"],)], "items array<string>")
    pairs = spark.createDataFrame(list(itertools.combinations("abcd", 2)), "a string, b string")
    linked = baskets_of_linked_items(baskets, pairs)
    rows = sorted((r["items"][0], sorted(r["items"][1:])) for r in linked.collect())
    assert rows == [("a", ["b", "c", "d"]), ("b", ["c", "d"]), ("b", ["c", "d"])]
    assert "Exchange hashpartitioning" not in linked._jdf.queryExecution().executedPlan().toString()
