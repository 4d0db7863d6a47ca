"""Inventory files of the shell script: names with separators in them, and lines that are no inventory lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from compare import assert_same_rows, spark_rows

from tillroll.plans import script_inventories as jobs

TIME, INSTANT = "2024-07-01T02:00:00+0200", dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _line(path: str, size: str = "0.0125", time: str = TIME) -> str:
    return f"{TIME},{path},{path.rsplit('/', 1)[-1]},{time},{TIME},{size},3"


def test_lines_load_and_others_are_set_aside(spark, workdir):
    # Made-up names, hard to tell from the fields around them.
    paths = ["/a/b.txt", "/a,b/c,d.txt", "/q/\"x\", y .txt", "/cr/one\rtwo.txt", f"/t/{TIME},{TIME}.txt", "/u/ж\U0001F600,.txt", "/a/b.txt,b.txt"]
    broken = [
        "", "b.txt", _line("/a/b.txt") + " ", _line("/a/b.txt", time="2024-13-01T02:00:00+0200"), _line("/a/b.txt", size="big"),
        f"{TIME},/a/b.txt,c.txt,{TIME},{TIME},0.1,3", _line("/n/first\nsecond.txt"),
    ]
    written = "\n".join([_line(p) for p in paths] + broken) + "\n"
    spark.createDataFrame([(written.removesuffix("\n"),)], "value string").coalesce(1).write.text(f"{workdir}/written")
    jobs.load_script_inventories(spark, f"{workdir}/written", f"{workdir}/loaded")
    rows = jobs.read_script_inventories(spark, f"{workdir}/loaded")
    expected = [(INSTANT, p, p.rsplit("/", 1)[-1], INSTANT, INSTANT, Decimal("0.0125"), 3) for p in paths]
    assert_same_rows(spark_rows(rows), expected)
    quarantine = spark.read.parquet(f"{jobs.current_folder(spark, f'{workdir}/loaded')}/quarantine")
    assert sorted(r.value for r in quarantine.collect()) == sorted("\n".join(broken).split("\n"))
