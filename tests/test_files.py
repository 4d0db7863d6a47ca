"""File-lake inventories: DuckDB SQL of the expected result, a real folder scan, restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from compare import assert_matches_sql, assert_same_rows, spark_rows
from pyspark.sql import functions as F

from tillroll.plans import files
from tillroll.sources.files import scan_files
from tillroll.sources.tables import read_table

QUERIES = {
    "file_inventory": (files.run_file_inventory, files.FILE_INVENTORY_SQL),
    "file_inventory_incremental": (files.run_file_inventory_incremental, files.FILE_INVENTORY_INCREMENTAL_SQL),
    "file_inventory_by_extension": (files.run_file_inventory_by_extension, files.FILE_INVENTORY_BY_EXTENSION_SQL),
    "folder_sizes": (files.run_folder_sizes, files.FOLDER_SIZES_SQL),
    "largest_files": (files.run_largest_files, files.LARGEST_FILES_SQL),
    "duplicate_file_contents": (files.run_duplicate_file_contents, files.DUPLICATE_FILE_CONTENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, duck_views, name):
    run, sql = QUERIES[name]
    assert_matches_sql(run(spark, data_dir), duck_views(data_dir), sql)


def test_not_valid_utf8_matches_python(spark, data_dir):
    listing = read_table(spark, data_dir, "file_listing").select("path", "length", "content").collect()

    def valid(b: bytes) -> bool:
        try:
            b.decode("utf-8", errors="strict")
            return True
        except UnicodeDecodeError:
            return False

    expected = [(r.path.removeprefix("file:"), r.length) for r in listing if not valid(bytes(r.content))]
    got = spark_rows(files.run_files_not_valid_utf8(spark, data_dir))
    assert_same_rows(got, expected)


def test_utf8_edge_sequences(spark):
    # Made-up byte strings, some deliberately invalid: overlong '/', a surrogate,
    # a truncated sequence and stray bytes.
    samples = [b"", b"plain", "Привет".encode(), b"\xc0\xaf", b"\xed\xa0\x80", b"\xe2\x82", b"\xff\n\xfe"]
    df = spark.createDataFrame(
        [(f"file:/x/{i}.txt", dt.datetime(2024, 1, 1), len(b), b) for i, b in enumerate(samples)],
        "path string, modification_time timestamp, length long, content binary",
    )
    got = sorted(r[0] for r in files.files_not_valid_utf8(df).collect())
    assert got == ["/x/3.txt", "/x/4.txt", "/x/5.txt", "/x/6.txt"]


def test_inventory_of_a_real_folder(spark, workdir):
    def put(rel, data, mtime):
        p = os.path.join(workdir, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(data)
        os.utime(p, (mtime, mtime))

    # Made-up files; bad.txt holds deliberately invalid UTF-8 bytes.
    cutoff = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp()
    put("a.txt", b"line\n" * 16 + b"x" * (327 - 80), cutoff)  # changed exactly at the cutoff
    put("sub/b c.txt", b"p\nq", cutoff + 60)
    put("big.txt", b"y" * 1048575, cutoff + 60)
    put("bad.txt", b"\xff\n\xfe\n", cutoff + 60)
    put("old.txt", b"z\n", cutoff - 60)
    put("UP.TXT", b"u\n", cutoff + 60)
    put("c.log", b"l\n", cutoff + 60)
    listing = scan_files(spark, workdir)
    got = {
        r.file_name: (r.size_mb, r.line_count, r.extension)
        for r in files.file_inventory(listing, "2024-07-01T00:00:00Z").collect()
    }
    assert got == {
        "a.txt": (Decimal("0.0003"), 16, "txt"),
        "b c.txt": (Decimal("0.0000"), 1, "txt"),
        "big.txt": (Decimal("0.9999"), 0, "txt"),
        "bad.txt": (Decimal("0.0000"), 2, "txt"),
    }


def test_incremental_runs_survive_a_restart(spark, data_dir, workdir):
    listing = read_table(spark, data_dir, "file_listing")
    inventory, cutoffs = os.path.join(workdir, "inventory"), os.path.join(workdir, "cutoffs")
    first, second, third = files.INCREMENTAL_SCAN_TIMES
    files.run_inventory_increment(spark, listing, inventory, cutoffs, first)
    files.run_inventory_increment(spark, listing, inventory, cutoffs, second)
    # A stop after writing the third run's rows but before recording its
    # cutoff is repeated in full, and a finished run is not repeated.
    files.run_inventory_increment(spark, listing, inventory, cutoffs + "-lost", third)
    files.run_inventory_increment(spark, listing, inventory, cutoffs, third)
    files.run_inventory_increment(spark, listing, inventory, cutoffs, second)
    written = files.read_inventory_csv(spark, inventory)
    assert_same_rows(spark_rows(written), spark_rows(files.file_inventory_incremental(listing)))
    assert written.groupBy("file_path").count().where(F.col("count") > 1).count() == 0


def test_inventory_appends_headerless_csv(spark, data_dir, workdir):
    listing = read_table(spark, data_dir, "file_listing")
    inventory = files.file_inventory(listing)
    folder = os.path.join(workdir, "inventory")
    files.append_inventory_csv(inventory, folder)
    first = spark_rows(files.read_inventory_csv(spark, folder))
    assert_same_rows(first, spark_rows(inventory))
    files.append_inventory_csv(inventory, folder)
    assert len(spark_rows(files.read_inventory_csv(spark, folder))) == 2 * len(first)
    text = "".join(
        open(os.path.join(folder, f), encoding="utf-8").read() for f in os.listdir(folder) if f.endswith(".csv")
    )
    assert not text.startswith("scan_ts")


def test_any_file_name_survives_the_csv(spark, workdir):
    """Made-up names with line breaks, quotes, commas and blanks, in one part file."""
    names = ["a\rb.txt", "a\nb.txt", "c\r\nd.txt", 'e"f,".txt', " g.txt", "h\\.txt", "\ti .txt", "j.txt"]
    at = dt.datetime(2024, 8, 1, 12, 30, 15, 250000)
    listing = spark.createDataFrame([(f"file:/data/{n}", at, 3, b"x\ny") for n in names], "path string, modification_time timestamp, length long, content binary").coalesce(1)
    inventory = os.path.join(workdir, "inventory")
    files.append_inventory_csv(files.file_inventory(listing), inventory)
    assert_same_rows(spark_rows(files.read_inventory_csv(spark, inventory)), spark_rows(files.file_inventory(listing)))
    assert "+0000" in "".join(r.value for r in spark.read.text(inventory).collect())
    runs = os.path.join(workdir, "runs")
    files.run_inventory_increment(spark, listing, runs, os.path.join(workdir, "cutoffs"), files.INCREMENTAL_SCAN_TIMES[0])
    assert sorted(r.file_name for r in files.read_inventory_csv(spark, runs).collect()) == sorted(names)
