"""Archives of small files: sizes, places, and the way back."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import spark_rows

from tillroll.plans import archives
from tillroll.sources.tables import FILE_LISTING, read_table
from tillroll.sources.versions import publish_tables

CHANGED = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _files(spark, contents):
    rows = [(f"file:/lake/{k:04d}", CHANGED, len(content), content) for k, content in enumerate(contents)]
    return spark.createDataFrame(rows, FILE_LISTING)


def _check(index, files: dict[str, bytes], size: int):
    """Places lie end to end, sizes keep their bounds, and every file is there with its bytes."""
    assert {r.file_path: bytes(r.content) for r in index} == files and len(index) == len(files)
    by_archive = {}
    for row in index:
        by_archive.setdefault(row.archive, []).append((row.start_byte, row.length))
    for places in by_archive.values():
        end = 0
        for start, length in sorted(places):
            assert start == end
            end += length
        assert end <= size or sum(length > 0 for _, length in places) == 1
    assert len(by_archive) <= 2 * sum(map(len, files.values())) / size + 1


@pytest.mark.parametrize("lengths", [
    [], [0], [0, 0, 0], [10], [10, 0, 10, 0], [11], [35, 0, 1], [3] * 20, [6] * 9, [9, 1, 9, 2, 0, 20, 5, 5, 0], [1] * 31,
])
def test_every_file_comes_back(spark, workdir, lengths):
    contents = [bytes((k + i) % 256 for i in range(n)) for k, n in enumerate(lengths)]
    archives.archive_files(_files(spark, contents), f"{workdir}/lake", archive_size=10)
    index = archives.read_archived_files(spark, f"{workdir}/lake").collect()
    _check(index, {f"/lake/{k:04d}": content for k, content in enumerate(contents)}, 10)


def test_whole_lake(spark, data_dir, workdir):
    files = read_table(spark, data_dir, "file_listing")
    archives.archive_files(files, f"{workdir}/lake", archive_size=20_000)
    expected = {r.path.removeprefix("file:"): bytes(r.content) for r in files.collect()}
    _check(archives.read_archived_files(spark, f"{workdir}/lake").collect(), expected, 20_000)


def test_damaged_archive_is_reported(spark, workdir):
    folder = archives.archive_files(_files(spark, [b"one", b"two"]), f"{workdir}/lake")
    index = spark.read.parquet(os.path.join(folder, "index"))
    damaged = spark.read.parquet(os.path.join(folder, "archives")).selectExpr("archive", "X'6f6e6574776e' AS content")
    publish_tables({"archives": damaged, "index": index}, f"{workdir}/lake", {})
    with pytest.raises(Exception, match="not as archived: /lake/0001"):
        spark_rows(archives.read_archived_files(spark, f"{workdir}/lake"))
