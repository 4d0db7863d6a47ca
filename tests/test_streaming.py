"""Streaming jobs: final state equals the batch result, also across a restart."""

from __future__ import annotations

import os

import pytest
from compare import assert_matches_sql, assert_same_rows, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.plans import files, loads
from tillroll.sources.tables import RECEIPT_LINES, read_table
from tillroll.streaming import jobs
from tillroll.streaming.core import read_upserted, stream_table

QUERIES = {
    "stream_load_receipt_lines": (jobs.run_stream_load_receipt_lines, jobs.STREAM_LOAD_RECEIPT_LINES_SQL),
    "stream_daily_store_revenue": (jobs.run_stream_daily_store_revenue, jobs.STREAM_DAILY_STORE_REVENUE_SQL),
    "stream_hourly_door_counts": (jobs.run_stream_hourly_door_counts, jobs.STREAM_HOURLY_DOOR_COUNTS_SQL),
    "stream_staff_inside": (jobs.run_stream_staff_inside, jobs.STREAM_STAFF_INSIDE_SQL),
    "stream_late_receipt_lines": (jobs.run_stream_late_receipt_lines, jobs.STREAM_LATE_RECEIPT_LINES_SQL),
    "stream_tagged_ids": (jobs.run_stream_tagged_ids, jobs.STREAM_TAGGED_IDS_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, duck_views, name):
    run, sql = QUERIES[name]
    assert_matches_sql(run(spark, data_dir), duck_views(data_dir), sql)


def test_file_inventory_stream_lists_each_file_once(spark, data_dir):
    got = jobs.run_stream_file_inventory(spark, data_dir).drop("scan_ts")
    expected = files.run_file_inventory(spark, data_dir).drop("scan_ts")
    assert_same_rows(spark_rows(got), spark_rows(expected))


def _arrivals(spark, data_dir, parts):
    """The sales lines cut into ``parts`` groups in arrival (load time) order."""
    lines = read_table(spark, data_dir, "receipt_lines")
    return lines.withColumn("part", F.ntile(parts).over(Window.orderBy("loaded_at")))


def test_restart_does_not_double_count(spark, data_dir, workdir):
    arrivals = _arrivals(spark, data_dir, 4)
    incoming = os.path.join(workdir, "incoming")
    table, checkpoint = os.path.join(workdir, "table"), os.path.join(workdir, "checkpoint")
    sales_table, quarantine = os.path.join(workdir, "sales"), os.path.join(workdir, "quarantine")
    load_checkpoint = os.path.join(workdir, "load_checkpoint")
    shops = read_table(spark, data_dir, "shops")

    def run_once():
        stream = stream_table(spark, incoming, RECEIPT_LINES, max_files_per_trigger=1)
        jobs.start_daily_store_revenue(stream, table, checkpoint)
        jobs.start_load_receipt_lines(stream, shops, sales_table, quarantine, load_checkpoint)

    for wave in ((1, 2), (3, 4)):
        for p in wave:
            arrivals.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(incoming)
        run_once()
        run_once()  # a second start finds nothing new
    all_lines = read_table(spark, data_dir, "receipt_lines")
    got = read_upserted(spark, table, jobs.DAILY_REVENUE)
    expected = all_lines.groupBy("store_id", "sales_date").agg(
        F.sum("s_sum").alias("total_sales"), F.count(F.lit(1)).alias("n_lines"))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    loaded = spark.read.parquet(sales_table).drop("batch_id")
    assert_same_rows(spark_rows(loaded), spark_rows(loads.load_receipt_lines(all_lines, shops)))


def test_inventory_of_files_landing_in_a_folder(spark, workdir):
    import datetime as dt

    from tillroll.sources.files import stream_files

    landing = os.path.join(workdir, "landing")
    out, checkpoint = os.path.join(workdir, "inventory"), os.path.join(workdir, "checkpoint")
    recent = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc).timestamp()

    def put(rel, data):
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
        os.utime(path, (recent, recent))

    put("a.txt", b"1\n2\n")
    put("notes.log", b"x\n")
    jobs.start_file_inventory(stream_files(spark, landing), out, checkpoint)
    put("sub/b.txt", b"3")
    jobs.start_file_inventory(stream_files(spark, landing), out, checkpoint)
    jobs.start_file_inventory(stream_files(spark, landing), out, checkpoint)
    rows = sorted((r.file_name, r.line_count) for r in files.read_inventory_csv(spark, out).collect())
    assert rows == [("a.txt", 2), ("b.txt", 0)]


def test_tagged_ids_from_files_landing_in_a_folder(spark, workdir):
    from tillroll.sources.files import stream_text_lines

    landing = os.path.join(workdir, "catalogs")
    os.makedirs(landing)
    ids, text, checkpoint = (os.path.join(workdir, d) for d in ("ids", "text", "checkpoint"))
    # Made-up catalog files arriving one after the other.
    with open(os.path.join(landing, "one.txt"), "wb") as f:
        f.write(b"GROUP\r\n    a - [ID: x1]\r\n    b - [ID: y] [ID: z]\r\n")
    jobs.start_tagged_ids(stream_text_lines(spark, landing), ids, text, checkpoint)
    with open(os.path.join(landing, "two.txt"), "wb") as f:
        f.write(b"G\n\tc - [ID: w]")
    jobs.start_tagged_ids(stream_text_lines(spark, landing), ids, text, checkpoint)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.match_pos, r.id)
                 for r in spark.read.parquet(ids).collect())
    assert got == [("one.txt", 1, 1, "x1"), ("one.txt", 2, 1, "y"), ("one.txt", 2, 2, "z"), ("two.txt", 1, 1, "w")]
    assert sorted(r.value for r in spark.read.text(text).collect()) == ["w", "x1", "y", "z"]


def test_late_events_across_batches(spark, workdir):
    import datetime as dt

    from tillroll.sources.tables import DOOR_EVENTS

    incoming = os.path.join(workdir, "events")
    latest_table, counts_table = os.path.join(workdir, "latest"), os.path.join(workdir, "counts")

    def arrive(rows):
        # Made-up door events, written as one arriving file.
        d = dt.datetime.fromisoformat
        spark.createDataFrame([(s, e, d(t), k, d(t)) for s, e, t, k in rows], DOOR_EVENTS).coalesce(1).write.mode(
            "append"
        ).parquet(incoming)

    def run():
        stream = stream_table(spark, incoming, DOOR_EVENTS, max_files_per_trigger=1)
        jobs.start_staff_inside(stream, latest_table, os.path.join(workdir, "ck_latest"))
        jobs.start_hourly_door_counts(stream, counts_table, os.path.join(workdir, "ck_counts"))

    arrive([(1, 7, "2024-01-01 10:00", "1"), (1, 8, "2024-01-01 10:30", "1")])
    run()
    # The older exit of employee 7 arrives later; employee 8 leaves at the same instant it re-enters.
    arrive([(1, 7, "2024-01-01 09:00", "-1"), (1, 8, "2024-01-01 11:00", "1"), (1, 8, "2024-01-01 11:00", "-1 ")])
    run()
    inside = spark_rows(jobs.staff_inside(read_upserted(spark, latest_table, jobs.LATEST_EMPLOYEE_EVENT)))
    assert inside == [(1, 1, dt.datetime(2024, 1, 1, 11, 0))]
    counts = {r.window_start.hour: (r.entries, r.exits, r.n_events)
              for r in read_upserted(spark, counts_table, jobs.HOURLY_DOOR_COUNTS).collect()}
    assert counts == {9: (0, 1, 1), 10: (2, 0, 2), 11: (1, 1, 2)}


def test_upsert_replaces_keys_and_survives_a_replay(spark, workdir):
    import datetime as dt
    from decimal import Decimal

    from tillroll.streaming.core import upsert_writer

    path = os.path.join(workdir, "upserted")
    write = upsert_writer(path, ["store_id", "sales_date"], jobs.DAILY_REVENUE, buckets=4)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

    def batch(rows):
        return spark.createDataFrame(rows, jobs.DAILY_REVENUE)

    write(batch([(1, d1, Decimal("10.00"), 1), (2, d1, Decimal("5.00"), 1), (None, d1, Decimal("1.00"), 1)]), 0)
    second = batch([(1, d1, Decimal("15.00"), 2), (None, d1, Decimal("3.00"), 2), (3, d2, None, 1)])
    write(second, 1)
    write(second, 1)  # the same batch again after a stop
    got = spark_rows(read_upserted(spark, path, jobs.DAILY_REVENUE))
    assert_same_rows(got, [(1, d1, Decimal("15.00"), 2), (2, d1, Decimal("5.00"), 1), (None, d1, Decimal("3.00"), 2), (3, d2, None, 1)])


def test_upsert_survives_a_batch_stopped_half_way(spark, workdir):
    """Rows of untouched keys stay when a batch is broken off and replayed."""
    import os

    from pyspark.sql import types as T

    from tillroll.streaming.core import read_upserted, upsert_writer

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    path = os.path.join(workdir, "table")
    write = upsert_writer(path, ["k"], schema, buckets=1)
    write(spark.createDataFrame([(1, 1), (2, 1)], schema), 0)
    write(spark.createDataFrame([(1, 2)], schema), 1)
    # The stop: the second batch's version of the bucket holds less than it should.
    half = spark.createDataFrame([(1, 2, 1)], "k long, v long, version long")
    half.write.mode("overwrite").parquet(f"{path}/key_bucket=0/slot=1")
    write(spark.createDataFrame([(1, 2)], schema), 1)
    assert sorted(map(tuple, read_upserted(spark, path, schema).collect())) == [(1, 2), (2, 1)]


def test_upserted_keys_outlive_a_new_checkpoint(spark, workdir):
    """A stream that starts anew counts its batches from 0; the table keeps the keys of the one before."""
    from pyspark.sql import types as T

    from tillroll.streaming.core import run_to_completion, upsert_writer

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = os.path.join(workdir, "table")
    for run, keys in enumerate([(1, 2, 3), (3, 4)]):
        incoming = os.path.join(workdir, f"incoming-{run}")
        for k in keys:
            spark.createDataFrame([(k, run)], schema).coalesce(1).write.mode("append").parquet(incoming)
        stream = stream_table(spark, incoming, schema, max_files_per_trigger=1)
        run_to_completion(stream.writeStream.foreachBatch(upsert_writer(table, ["k"], schema, buckets=1)), os.path.join(workdir, f"checkpoint-{run}"))
    assert sorted(map(tuple, read_upserted(spark, table, schema).collect())) == [(1, 0), (2, 0), (3, 1), (4, 1)]


def test_unrecorded_versions_do_not_count(spark, workdir):
    from pyspark.sql import types as T

    from tillroll.streaming.core import upsert_writer

    schema = T.StructType([T.StructField("k", T.LongType())])
    path = os.path.join(workdir, "table")
    upsert_writer(path, ["k"], schema, buckets=1, run="a")(spark.createDataFrame([(1,)], schema), 0)
    spark.createDataFrame([(9, 1)], "k long, version long").write.parquet(f"{path}/key_bucket=0/slot=1")
    assert [r.k for r in read_upserted(spark, path, schema).collect()] == [1]
    upsert_writer(path, ["k"], schema, buckets=1, run="b")(spark.createDataFrame([(2,)], schema), 0)
    assert sorted(r.k for r in read_upserted(spark, path, schema).collect()) == [1, 2]


def test_streams_read_folders_of_part_files(spark, data_dir, workdir):
    """A table stored as several part files gives the same rows as one stored as a file."""
    from tillroll.sources.tables import read_table
    from tillroll.streaming.jobs import run_stream_late_receipt_lines

    for name in ("receipt_lines",):
        read_table(spark, data_dir, name).repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    assert run_stream_late_receipt_lines(spark, workdir).count() == run_stream_late_receipt_lines(spark, data_dir).count() > 0
