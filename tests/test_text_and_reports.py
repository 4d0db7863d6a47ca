"""Catalog tags and report blocks: DuckDB SQL of the expected result and hand-made cases."""

from __future__ import annotations

import os

import pytest
from compare import assert_matches_sql, assert_same_rows, spark_rows

from tillroll.plans import catalog
from tillroll.sources.tables import SHEET_CELLS, TEXT_LINES

QUERIES = {
    "connection_registry": (catalog.run_connection_registry, catalog.CONNECTION_REGISTRY_SQL),
    "extract_tagged_ids": (catalog.run_extract_tagged_ids, catalog.EXTRACT_TAGGED_IDS_SQL),
    "tag_id_frequencies": (catalog.run_tag_id_frequencies, catalog.TAG_ID_FREQUENCIES_SQL),
    "tagged_ids_with_heading": (catalog.run_tagged_ids_with_heading, catalog.TAGGED_IDS_WITH_HEADING_SQL),
    "entries_without_tag": (catalog.run_entries_without_tag, catalog.ENTRIES_WITHOUT_TAG_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, duck_views, name):
    run, sql = QUERIES[name]
    assert_matches_sql(run(spark, data_dir), duck_views(data_dir), sql)


# Made-up catalog lines, including malformed tags on purpose.
TAG_LINES = [
    "GROUP_A", "        alpha - [ID: a1]", "x [ID: p] y [ID: q]", "[ID:   pad ]", "[ID: host:5432]",
    "[ID: a[b]", "[ID: ]", "[ID:tight] [id: low] [ID: open", "\tbeta - [ID: b2]\r", "GROUP_B\r",
    "\tgamma - [ID: Сервер-1]\r", "\t  \r",
]


def _lines(spark, values, name="f"):
    return spark.createDataFrame([(name, i, v) for i, v in enumerate(values)], TEXT_LINES)


def test_tag_values(spark):
    got = spark_rows(catalog.extract_tagged_ids(_lines(spark, TAG_LINES)))
    assert_same_rows(got, [
        ("f", 1, 1, "a1"), ("f", 2, 1, "p"), ("f", 2, 2, "q"), ("f", 3, 1, "pad "), ("f", 4, 1, "host"),
        ("f", 5, 1, "a"), ("f", 6, 1, ""), ("f", 8, 1, "b2"), ("f", 10, 1, "Сервер-1"),
    ])


def test_headings_across_slices(spark):
    values = ["H1", "  e [ID: 1]", "  f", "  g", "  h [ID: 2]", "H2 [ID: 3]", "  i [ID: 4]", "  j", "  k [ID: 5]"]
    lines = _lines(spark, values)
    expected = [("f", 1, 1, "H1", "1"), ("f", 4, 1, "H1", "2"), ("f", 5, 1, "H1", "3"),
                ("f", 6, 1, "H2 [ID: 3]", "4"), ("f", 8, 1, "H2 [ID: 3]", "5")]
    for slice_lines in (2, 3, 4096):
        got = spark_rows(catalog.tagged_ids_with_heading(lines, slice_lines))
        assert_same_rows(got, expected)
    no_heading = _lines(spark, ["  a [ID: x]"], name="g")
    assert spark_rows(catalog.tagged_ids_with_heading(no_heading)) == [("g", 0, 1, None, "x")]


def test_write_ids_one_per_line(spark, workdir):
    ids = catalog.extract_tagged_ids(_lines(spark, TAG_LINES)).orderBy("line_no", "match_pos").coalesce(1)
    out = os.path.join(workdir, "ids")
    catalog.write_ids(ids, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out))
                   if f.startswith("part-"))
    assert text.split("\n")[:-1] == ["a1", "p", "q", "pad ", "host", "a", "", "b2", "Сервер-1"]


def _cells(spark):
    rows = [
        (0, 0, "North г", None), (1, 1, "K", None), (1, 2, "L", None),
        (2, 0, "r1", None), (2, 1, None, 0.25), (2, 2, None, 1234.45),
        (3, 0, "r2", None), (3, 2, None, 0.0),
        (4, 0, "r3", None), (5, 0, "r4", None), (6, 0, "r5", None), (7, 0, "r6", None), (8, 0, "r7", None),
        (10, 0, "South г", None), (11, 1, "K", None), (11, 3, "M", None),
        (12, 0, "ignored", None), (12, 1, None, 0.35), (12, 2, None, 8.0), (12, 3, None, 9.0),
        (13, 1, "н/д", None),
    ]
    return spark.createDataFrame([("wb", r, c, t, n) for r, c, t, n in rows], SHEET_CELLS)


def test_text_lines_of_a_real_folder(spark, workdir):
    from tillroll.sources.files import scan_text_lines

    # Made-up catalog files: one with CRLF endings, one without a final newline, one empty.
    with open(os.path.join(workdir, "a.txt"), "wb") as f:
        f.write(b"GROUP\r\n        x - [ID: 1]\r\n")
    with open(os.path.join(workdir, "b.txt"), "wb") as f:
        f.write(b"G2\n\ty - [ID: 2]")
    open(os.path.join(workdir, "c.txt"), "wb").close()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in scan_text_lines(spark, workdir).collect())
    assert got == [
        ("a.txt", 0, "GROUP\r"), ("a.txt", 1, "        x - [ID: 1]\r"), ("b.txt", 0, "G2"), ("b.txt", 1, "\ty - [ID: 2]"),
    ]
    ids = sorted(r.id for r in catalog.extract_tagged_ids(scan_text_lines(spark, workdir)).collect())
    assert ids == ["1", "2"]


def test_value_format_matches_python_for_every_cell(spark):
    from pyspark.sql import functions as F

    from tillroll.functions.expressions import format_decimal_comma
    from tillroll.sources.tables import read_table

    cells = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "sheet_cells")
    extra = spark.createDataFrame(
        [(v,) for v in (0.25, 0.35, -0.04, 1234567.45, 2.675, 1e15 + 0.25, -0.05, 0.05)], "number double"
    )
    numbers = cells.where(F.col("number").isNotNull()).select("number").unionByName(extra)
    got = numbers.select("number", format_decimal_comma(F.col("number")).alias("v")).collect()
    bad = [(r.number, r.v) for r in got if r.v != f"{r.number:.1f}".replace(".", ",")]
    assert not bad, bad[:5]


def test_registry_joins_listings_of_one_connection(spark):
    # Made-up catalogs.
    texts = {
        "a": ["\t- early - [ID: e1]", "Feeds (Deprecated)", "  north -  [ID: n1 ] [ID: n2]", "  [ID: ]", "Mail", "\tpost - - [ID: p1]"],
        "b": ["Feeds\r", " north - [ID: n1]", " north - [ID: n1]", "Mail (Deprecated)", " other[ID: p1]"],
    }
    lines = [(name, number, text) for name, rows in texts.items() for number, text in enumerate(rows)]
    assert_same_rows(spark_rows(catalog.connection_registry(spark.createDataFrame(lines, TEXT_LINES))), [
        (None, "- early", "e1", 1, False, False),
        ("Feeds", "north", "n1", 2, False, False),
        ("Feeds", "north", "n2", 1, True, False),
        ("Mail", "post -", "p1", 1, False, True),
        ("Mail", "other", "p1", 1, True, True),
    ])
