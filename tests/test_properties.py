"""Properties: results independent of partitioning, and invariants on generated inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_same_rows, spark_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.plans import baskets, catalog, staff
from tillroll.sources.tables import DOOR_EVENTS, RECEIPT_LINES


# Generated door events of one Monday: (store, employee, minute of day, type).
event_rows = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(1, 5),
        st.integers(0, 24 * 60 - 1),
        st.sampled_from(["1", "-1", "1 ", "-1 ", " 1", "0", None]),
    ),
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_rows)
def test_last_hour_is_entries_minus_exits(spark, rows):
    day = dt.datetime(2024, 3, 11)
    data = [(s, e, day + dt.timedelta(minutes=m), k, day) for s, e, m, k in rows]
    events = spark.createDataFrame(data, DOOR_EVENTS)
    got = {(h, s): c for h, s, c in spark_rows(staff.hourly_headcount(events, "2024-03-11"))}
    for store in {r[0] for r in rows}:
        inside = [r for r in rows if r[0] == store and 9 * 60 <= r[2] < 22 * 60]
        expected = sum(1 for r in inside if r[3] is not None and r[3].rstrip() == "1") - sum(
            1 for r in inside if r[3] is not None and r[3].rstrip() == "-1"
        )
        assert got[(21, store)] == expected
    assert len(got) == 13 * len({r[0] for r in rows})


# Generated receipt lines: (receipt, month, product or None, amount or None).
line_rows = st.lists(
    st.tuples(
        st.integers(1, 8),
        st.integers(1, 12),
        st.sampled_from(["A", "B", "C", None]),
        st.one_of(st.none(), st.integers(-500, 5000)),
    ),
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=line_rows)
def test_basket_split_has_twelve_months_and_adds_up(spark, rows):
    data = [
        (c, dt.date(2023, m, 1), 1, g, 1, None if v is None else Decimal(v) / 100, dt.datetime(2024, 1, 1))
        for c, m, g, v in rows
    ]
    lines = spark.createDataFrame(data, RECEIPT_LINES)
    got = spark_rows(baskets.basket_split_by_month(lines, "A", "B"))
    assert [r[0] for r in got] == list(range(1, 13))
    holds = {c: {g for cc, _, g, _ in rows if cc == c} for c, _, _, _ in rows}
    counted = sum(
        Decimal(v) / 100
        for c, _, g, v in rows
        if v is not None and g is not None and (g in ("A", "B") or not ({"A", "B"} & holds[c]))
    )
    assert sum(sum(r[1:]) for r in got) == counted


# Generated catalog lines built from the characters that matter to the tag pattern.
tag_text = st.lists(
    st.sampled_from(["[ID: ", "[ID:", "[id: ", "]", "[", ":", " ", "\t", "a", "Я", "7", "\r", "-"]), max_size=25
).map("".join)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(tag_text, min_size=1, max_size=8))
def test_tag_extraction_matches_python_regex(spark, values):
    import re

    from tillroll.functions.expressions import TAG_PATTERN
    from tillroll.sources.tables import TEXT_LINES

    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], TEXT_LINES)
    got = spark_rows(catalog.extract_tagged_ids(lines))
    expected = [
        ("f", i, pos, m.group(1))
        for i, v in enumerate(values)
        for pos, m in enumerate(re.finditer(TAG_PATTERN, v), start=1)
    ]
    assert_same_rows(got, expected)


cents = st.integers(-(10**12), 10**12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(cents, cents), min_size=1, max_size=20))
def test_percent_is_exact_half_away_from_zero(spark, pairs):
    from decimal import ROUND_HALF_UP

    from pyspark.sql import functions as F

    from tillroll.functions.expressions import percent_of

    df = spark.createDataFrame(
        [(Decimal(p) / 100, Decimal(t) / 100) for p, t in pairs], "p decimal(28,2), t decimal(28,2)"
    )
    got = [r[0] for r in df.select(percent_of(F.col("p"), F.col("t"))).collect()]
    for (p, t), value in zip(pairs, got):
        if t == 0 or abs(Decimal(p) * 100 / Decimal(t)) >= Decimal(10) ** 10:
            assert value is None
        else:
            exact = (Decimal(p) * 100 / Decimal(t)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert value == exact, (p, t, value, exact)


# Generated sheets: cells at distinct (row, column) positions holding text or a number.
cell_value = st.one_of(
    st.sampled_from(["Север г", "South x", "r1", "K", "L", "н/д", "a"]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 3)),
)
sheet = st.dictionaries(st.tuples(st.integers(0, 24), st.integers(0, 4)), cell_value, max_size=60)


def _unpivot_by_hand(cells: dict, as_written: bool) -> list[tuple]:
    def text(r, c):
        v = cells.get((r, c))
        return v if isinstance(v, str) else None

    out = []
    for block in range(3):
        base = block * 10
        headers = sorted(c for (r, c) in cells if r == base + 1 and c >= 1)
        region_cell = (base, 0) in cells
        region = text(base, 0)[:-2] if text(base, 0) is not None else None
        for (r, c), v in cells.items():
            if not (base + 2 <= r <= base + 8 and c >= 1 and not isinstance(v, str)):
                continue
            if as_written:
                if c > len(headers):
                    continue
                header_col = headers[c - 1]
            elif c in headers:
                header_col = c
            else:
                continue
            out.append(("wb", region if region_cell else None, text(base + 1, header_col), text(r - base, 0),
                        f"{v:.1f}".replace(".", ",")))
    return out


catalog_line = st.sampled_from(["H1", "Head Я\r", "  a [ID: x]", "\tb [ID: y] [ID: z]\r", "  c", "", "\t\r", "G [ID: g]"])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(catalog_line, max_size=30), slice_lines=st.integers(1, 5))
def test_headings_match_a_backward_scan(spark, lines, slice_lines):
    import re

    from tillroll.functions.expressions import TAG_PATTERN
    from tillroll.sources.tables import TEXT_LINES

    def heading_text(v):
        t = v[:-1] if v.endswith("\r") else v
        return t if t and t[0] not in " \t" else None

    expected = []
    for i, v in enumerate(lines):
        above = [heading_text(u) for u in lines[:i] if heading_text(u) is not None]
        for pos, m in enumerate(re.finditer(TAG_PATTERN, v), start=1):
            expected.append(("f", i, pos, above[-1] if above else None, m.group(1)))
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], TEXT_LINES)
    assert_same_rows(spark_rows(catalog.tagged_ids_with_heading(df, slice_lines)), expected)


door_event = st.tuples(st.integers(0, 4 * 24 * 4), st.sampled_from(["1", "-1", "-1 ", "0"]), st.integers(1, 2))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(door_event, max_size=25))
def test_intervals_match_a_sorted_walk(spark, rows):
    start = dt.datetime(2024, 1, 1)
    data = [(1, e, start + dt.timedelta(minutes=15 * q), k, start) for q, k, e in rows]
    events = spark.createDataFrame(data, DOOR_EVENTS)
    expected = []
    for emp in {e for _, _, e in rows}:
        kinds = {(q, 0 if k.rstrip() == "1" else 1) for q, k, e in rows if e == emp and k.rstrip() in ("1", "-1")}
        ordered = sorted(kinds)
        for (q, k), (q2, k2) in zip(ordered, ordered[1:]):
            if k == 0 and k2 == 1:
                expected.append((1, emp, start + dt.timedelta(minutes=15 * q), start + dt.timedelta(minutes=15 * q2),
                                 15 * 60 * (q2 - q)))
    assert_same_rows(spark_rows(staff.employee_presence_intervals(events)), expected)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=line_rows)
def test_pair_weighted_both_matches_pair_enumeration(spark, rows):
    data = [
        (c, dt.date(2023, m, 1), 1, g, 1, None if v is None else Decimal(v) / 100, dt.datetime(2024, 1, 1))
        for c, m, g, v in rows
    ]
    lines = spark.createDataFrame(data, RECEIPT_LINES)
    got = {r[0]: r[1] for r in spark_rows(baskets.basket_split_by_month(lines, "A", "B", as_written=True))}
    for month in range(1, 13):
        pairs = [(a, b) for a in rows for b in rows if a[0] == b[0] and a[2] == "A" and b[2] == "B" and a[1] == month]
        a_amounts = [Decimal(a[3]) / 100 for a, _ in pairs if a[3] is not None]
        b_amounts = [Decimal(b[3]) / 100 for _, b in pairs if b[3] is not None]
        expected = sum(a_amounts) + sum(b_amounts) if a_amounts and b_amounts else Decimal(0)
        assert got[month] == expected, (month, got[month], expected)


path_part = st.sampled_from(["data", "vol 1", "Отчёты", "_staging", ".cache", "", "a.txt"])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(paths=st.lists(st.lists(path_part, min_size=1, max_size=5).map("/".join), min_size=1, max_size=12, unique=True))
def test_folder_sizes_match_a_prefix_walk(spark, paths):
    from collections import defaultdict

    from tillroll.plans import files

    listing = spark.createDataFrame(
        [("file:/" + p, dt.datetime(2024, 1, 1), len(p), b"") for p in paths],
        "path string, modification_time timestamp, length long, content binary",
    )
    totals = defaultdict(lambda: [0, 0])
    for p in paths:
        full = "/" + p
        for i, ch in enumerate(full):
            if ch == "/" and i > 0:
                totals[full[:i]][0] += 1
                totals[full[:i]][1] += len(p)
    expected = [(f, f.count("/"), n, b) for f, (n, b) in totals.items()]
    assert_same_rows(spark_rows(files.folder_sizes(listing)), expected)
