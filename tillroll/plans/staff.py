"""Staff reports over the door access log.

An event is an entry when its type, less trailing blanks, is ``'1'`` and an
exit when it is ``'-1'``; anything else (leading blanks, junk, NULL) is
neither.  Headcounts are running entries minus exits and are not clamped, so
an unpaired exit can make them negative.

Headcount reports aggregate per store (or store and day) into one row holding
the thirteen end-of-hour counts as conditional sums, so the log is reduced
map-side and no window runs over raw events.  Pairing entries with exits
needs event order per employee; it is ordered within each employee's day and
stitched across days through a per-day table, so one employee's history never
has to fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import ENTRY, EXIT, event_kind, headcount_delta, money_sum
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table

HOUR = 3_600_000_000  # in microseconds


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def _cumulative_counts(events: DataFrame, first: int, last: int) -> list[Column]:
    """Entries minus exits from ``first`` through each hour up to ``last``."""
    hour = F.hour("event_ts")
    delta = headcount_delta(F.col("event_type"))
    return [
        F.coalesce(F.sum(F.when(hour.between(first, h), delta)), F.lit(0)).cast("long").alias(f"c{h}")
        for h in range(first, last + 1)
    ]


def _hour_rows(first: int, last: int) -> Column:
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(h).alias("hour"), F.col(f"c{h}").alias("count_employees"))
                for h in range(first, last + 1)
            ]
        )
    )


def hourly_headcount(
    events: DataFrame, day: str | dt.date, first_hour: int = 9, last_hour: int = 21
) -> DataFrame:
    """Staff present per store at the end of each opening hour of one weekday, by hour and store.

    Stores are all stores of the log, on any date.  The day's events are read
    through a timestamp range, which Parquet min/max statistics can skip on.
    A Saturday or Sunday gives no rows (the filter folds to an empty plan).
    """
    d = _as_date(day)
    # Wall-clock bounds built from text, so no time zone takes part.
    start = F.to_timestamp_ntz(F.lit(f"{d.isoformat()} 00:00:00"))
    end = F.to_timestamp_ntz(F.lit(f"{(d + dt.timedelta(days=1)).isoformat()} 00:00:00"))
    stores = events.select("store_id").distinct()
    day_events = events.where((F.col("event_ts") >= start) & (F.col("event_ts") < end))
    counts = day_events.groupBy("store_id").agg(*_cumulative_counts(day_events, first_hour, last_hour))
    filled = stores.join(counts, "store_id", "left").select(
        "store_id",
        *[F.coalesce(F.col(f"c{h}"), F.lit(0).cast("long")).alias(f"c{h}") for h in range(first_hour, last_hour + 1)],
    )
    weekday = F.weekday(F.lit(d)) < 5
    return (
        filled.where(weekday)
        .select("store_id", _hour_rows(first_hour, last_hour).alias("h"))
        .select(F.col("h.hour").alias("hour"), "store_id", F.col("h.count_employees").alias("count_employees"))
        .orderBy("hour", "store_id")
    )


def hourly_headcount_all_weekdays(
    events: DataFrame, first_hour: int = 9, last_hour: int = 21
) -> DataFrame:
    """The hourly headcount for every Monday to Friday of the log period.

    The day spine runs from the log's first to last date; the bounds are
    scalar subqueries, so the spine is generated per store without a join.
    Days without events in opening hours count zero.
    """
    # One aggregate per store and day (hours outside opening are skipped by the
    # conditional sums); the store list and the date bounds derive from it.
    # It is checkpointed, so the log is scanned once for its four uses.
    ensure_checkpoint_dir(events.sparkSession)
    per_day = (
        events.groupBy("store_id", F.to_date("event_ts").alias("event_date"))
        .agg(*_cumulative_counts(events, first_hour, last_hour))
        .checkpoint()
    )
    lo = per_day.select(F.min("event_date")).scalar()
    hi = per_day.select(F.max("event_date")).scalar()
    stores = per_day.select("store_id").distinct()
    spine = stores.select("store_id", F.explode(F.sequence(lo, hi)).alias("event_date")).where(
        F.weekday("event_date") < 5
    )
    filled = spine.join(per_day, ["store_id", "event_date"], "left")
    return filled.select(
        "event_date",
        "store_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(h).alias("hour"),
                        F.coalesce(F.col(f"c{h}"), F.lit(0).cast("long")).alias("count_employees"),
                    )
                    for h in range(first_hour, last_hour + 1)
                ]
            )
        ).alias("h"),
    ).select("event_date", F.col("h.hour").alias("hour"), "store_id", F.col("h.count_employees").alias("count_employees"))


def peak_headcount_per_store_day(
    events: DataFrame, first_hour: int = 9, last_hour: int = 21
) -> DataFrame:
    """Highest end-of-hour headcount per store and day, its first hour, and the closing count."""
    per_day = events.groupBy("store_id", F.to_date("event_ts").alias("event_date")).agg(
        *_cumulative_counts(events, first_hour, last_hour)
    )
    counts = F.array(*[F.col(f"c{h}") for h in range(first_hour, last_hour + 1)])
    peak = F.array_max(counts)
    return per_day.select(
        "store_id",
        "event_date",
        peak.alias("peak_count"),
        (F.array_position(counts, peak) + (first_hour - 1)).cast("int").alias("peak_hour"),
        F.col(f"c{last_hour}").alias("close_count"),
    )


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Entries, exits and other events per store, day and clock hour."""
    kind = event_kind(F.col("event_type"))
    return events.groupBy(
        "store_id", F.to_date("event_ts").alias("event_date"), F.hour("event_ts").alias("hour")
    ).agg(
        F.count_if(kind == ENTRY).alias("entries"),
        F.count_if(kind == EXIT).alias("exits"),
        F.count_if(~kind.isin(ENTRY, EXIT)).alias("others"),
    )


def daily_entries_exits_per_store(events: DataFrame) -> DataFrame:
    """Entries, exits, their balance and distinct staff per store and day."""
    kind = event_kind(F.col("event_type"))
    agg = events.groupBy("store_id", F.to_date("event_ts").alias("event_date")).agg(
        F.count_if(kind == ENTRY).alias("entries"),
        F.count_if(kind == EXIT).alias("exits"),
        F.countDistinct("employee_id").alias("n_employees"),
    )
    return agg.select(
        "store_id", "event_date", "entries", "exits", (F.col("entries") - F.col("exits")).alias("balance"),
        "n_employees",
    )


def distinct_employees_per_store_month(events: DataFrame) -> DataFrame:
    """Different employees seen per store and month, and the number of events."""
    return events.groupBy(
        "store_id", F.year("event_ts").alias("event_year"), F.month("event_ts").alias("event_month")
    ).agg(F.countDistinct("employee_id").alias("n_employees"), F.count(F.lit(1)).alias("n_events"))


def double_swipes(events: DataFrame) -> DataFrame:
    """Door events recorded more than once with identical values."""
    cols = ["store_id", "employee_id", "event_ts", "event_type", "received_at"]
    return events.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


def late_door_events(events: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    """Per store and day, events that reached the warehouse more than an hour late."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("received_at"))
    late = delay_us > max_delay_s * 1_000_000
    agg = events.groupBy("store_id", F.to_date("event_ts").alias("event_date")).agg(
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, F.timestamp_diff("SECOND", F.col("event_ts"), F.col("received_at")))).alias(
            "max_delay_s"
        ),
        F.count(F.lit(1)).alias("n_events"),
    )
    return agg.where(F.col("n_late") > 0).select(
        "store_id", "event_date", "n_late", F.col("max_delay_s").cast("long"), "n_events"
    )


def approx_distinct_employees_per_store(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employees per store (HyperLogLog++), and exact event counts."""
    return events.groupBy("store_id").agg(
        F.approx_count_distinct("employee_id", rsd).cast("double").alias("n_employees_est"),
        F.count(F.lit(1)).alias("n_events"),
    )


def ordered_door_events(events: DataFrame) -> DataFrame:
    """Entries and exits per employee in time order, repeats removed.

    Keeps rows with an employee and a type of entry or exit, sorted by time
    with an entry before an exit at the same instant.  Events equal in store,
    employee, time and kind count once.  Adds the previous and next event's
    kind and the next event's time within the same store and employee.

    Ordering is done in two levels so that no task holds an employee's whole
    history: a window orders events within (store, employee, day), and the
    neighbours across a day boundary come from a per-day table (first and
    last event of each day) ordered per employee, which has one row per
    employee and day.
    """
    kind = event_kind(F.col("event_type"))
    ev = (
        events.where(F.col("employee_id").isNotNull())
        .select("store_id", "employee_id", "event_ts", kind.alias("kind"))
        .where(F.col("kind").isin(ENTRY, EXIT))
        .withColumn("kind_order", F.when(F.col("kind") == ENTRY, 0).otherwise(1))
        .dropDuplicates(["store_id", "employee_id", "event_ts", "kind_order"])
        .withColumn("day", F.to_date("event_ts"))
    )
    employee = ["store_id", "employee_id"]
    in_day = Window.partitionBy(*employee, "day").orderBy("event_ts", "kind_order")
    within = ev.select(
        *employee,
        "day",
        "event_ts",
        "kind",
        F.lag("kind").over(in_day).alias("prev_in_day"),
        F.lead("kind").over(in_day).alias("next_in_day"),
        F.lead("event_ts").over(in_day).alias("next_ts_in_day"),
    )
    event = F.struct(F.col("event_ts").alias("ts"), F.col("kind_order").alias("k"), F.col("kind").alias("kind"))
    days = ev.groupBy(*employee, "day").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    by_day = Window.partitionBy(*employee).orderBy("day")
    neighbours = days.select(
        *employee,
        "day",
        F.lag("last").over(by_day).alias("prev_day_last"),
        F.lead("first").over(by_day).alias("next_day_first"),
    )
    joined = within.join(neighbours, [*employee, "day"])
    last_in_day = F.col("next_in_day").isNull()
    return joined.select(
        *employee,
        "event_ts",
        "kind",
        F.coalesce("prev_in_day", F.col("prev_day_last.kind")).alias("prev_kind"),
        F.when(last_in_day, F.col("next_day_first.kind")).otherwise(F.col("next_in_day")).alias("next_kind"),
        F.when(last_in_day, F.col("next_day_first.ts")).otherwise(F.col("next_ts_in_day")).alias("next_ts"),
    )


def employee_presence_intervals(events: DataFrame) -> DataFrame:
    """Each entry followed directly by an exit of the same employee and store."""
    ordered = ordered_door_events(events)
    return ordered.where((F.col("kind") == ENTRY) & (F.col("next_kind") == EXIT)).select(
        "store_id",
        "employee_id",
        F.col("event_ts").alias("entry_ts"),
        F.col("next_ts").alias("exit_ts"),
        F.timestamp_diff("SECOND", F.col("event_ts"), F.col("next_ts")).cast("long").alias("duration_s"),
    )


def unmatched_door_events(events: DataFrame) -> DataFrame:
    """Entries not followed by an exit, and exits not preceded by an entry."""
    ordered = ordered_door_events(events)
    entry_open = (F.col("kind") == ENTRY) & (F.col("next_kind").isNull() | (F.col("next_kind") == ENTRY))
    exit_open = (F.col("kind") == EXIT) & (F.col("prev_kind").isNull() | (F.col("prev_kind") == EXIT))
    return ordered.where(entry_open | exit_open).select(
        "store_id",
        "employee_id",
        "event_ts",
        F.when(entry_open, F.lit("entry_without_exit")).otherwise(F.lit("exit_without_entry")).alias("kind"),
    )


def staff_hours_per_store_day(events: DataFrame) -> DataFrame:
    """Intervals, distinct employees and hours of presence per store and entry day."""
    intervals = employee_presence_intervals(events).withColumn(
        "micros", F.timestamp_diff("MICROSECOND", F.col("entry_ts"), F.col("exit_ts"))
    )
    return intervals.groupBy("store_id", F.to_date("entry_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.countDistinct("employee_id").alias("n_employees"),
        (F.sum("micros") / 3.6e9).alias("staff_hours"),
    )


def revenue_per_staff_hour(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Daily store revenue against the hours staff were present."""
    hours = staff_hours_per_store_day(events).select("store_id", "event_date", "staff_hours")
    revenue = sales.groupBy("store_id", F.col("sales_date").alias("event_date")).agg(
        money_sum(F.col("s_sum")).alias("total_sales")
    )
    return revenue.join(hours, ["store_id", "event_date"]).select(
        "store_id",
        "event_date",
        "total_sales",
        "staff_hours",
        F.when(F.col("staff_hours") != 0, F.col("total_sales").cast("double") / F.col("staff_hours")).alias(
            "sales_per_hour"
        ),
    )


def _likely_presences(events: DataFrame) -> DataFrame:
    """Presence intervals of at most 24 hours, with their length in ``micros``; longer ones come from missed swipes."""
    micros = F.timestamp_diff("MICROSECOND", F.col("entry_ts"), F.col("exit_ts"))
    return employee_presence_intervals(events).withColumn("micros", micros).where(F.col("micros") <= 24 * HOUR)


def unstaffed_opening_periods(events: DataFrame, opens: int = 9, closes: int = 22) -> DataFrame:
    """Periods within opening hours (Monday to Friday) in which no employee was in the store.

    Presences are cut at the opening hours of each day they touch.  A store's
    presences of a day are taken by start; what lies between the latest end so
    far and the next start is a gap.  Presences over 24 hours come from missed
    swipes and are ignored, and so are days without any presence.
    """
    at = lambda hour: F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour))
    present = (
        _likely_presences(events)
        .withColumn("day", F.explode(F.sequence(F.to_date("entry_ts"), F.to_date("exit_ts"))))
        .where(F.weekday("day") < 5)
        .select("store_id", "day", F.greatest("entry_ts", at(opens)).alias("start"), F.least("exit_ts", at(closes)).alias("end"))
        .where("start < end")
    )
    by_start = Window.partitionBy("store_id", "day").orderBy("start", "end")
    before_first = F.when(F.row_number().over(by_start) == 1, F.struct(at(opens).alias("gap_start"), F.col("start").alias("gap_end")))
    after = F.struct(
        F.max("end").over(by_start).alias("gap_start"), F.coalesce(F.lead("start").over(by_start), at(closes)).alias("gap_end")
    )
    around = present.select("store_id", F.array(before_first, after).alias("gaps"))
    gaps = around.select("store_id", F.explode("gaps").alias("gap")).select("store_id", "gap.*")
    return gaps.where("gap_start < gap_end").select(
        "store_id", "gap_start", "gap_end", F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end")).cast("long").alias("gap_s")
    )


def _stretches(presences: DataFrame, rest_hours: int, *within: str) -> DataFrame:
    """Presences of an employee joined into stretches that no rest of ``rest_hours`` interrupts, within groups of ``within``."""
    employee = ["store_id", "employee_id", *within]
    by_start = Window.partitionBy(*employee).orderBy("stretch_start")
    rest = F.timestamp_diff("MICROSECOND", F.lag("stretch_end").over(by_start), F.col("stretch_start"))
    return (
        presences.withColumn("rested", (rest >= rest_hours * HOUR).cast("int"))
        .withColumn("stretch", F.coalesce(F.sum("rested").over(by_start), F.lit(0)))
        .groupBy(*employee, "stretch")
        .agg(
            F.min("stretch_start").alias("stretch_start"),
            F.max("stretch_end").alias("stretch_end"),
            F.sum("n_presences").alias("n_presences"),
            F.sum("micros").alias("micros"),
        )
        .drop("stretch")
    )


def working_time_breaches(events: DataFrame, longest_hours: int = 13, rest_hours: int = 11) -> DataFrame:
    """Stretches of work longer than ``longest_hours`` from first entry to last exit.

    A stretch ends with a rest of ``rest_hours`` or more.  Presences are joined
    within each day of entry first, then across days, so that an employee's
    history takes a few rows per day when it is put in order.
    """
    presences = _likely_presences(events).select(
        "store_id",
        "employee_id",
        F.to_date("entry_ts").alias("day"),
        F.col("entry_ts").alias("stretch_start"),
        F.col("exit_ts").alias("stretch_end"),
        F.lit(1).alias("n_presences"),
        "micros",
    )
    length = F.timestamp_diff("MICROSECOND", F.col("stretch_start"), F.col("stretch_end"))
    seconds = lambda micros: F.call_function("div", micros, F.lit(1_000_000))
    return _stretches(_stretches(presences, rest_hours, "day"), rest_hours).where(length > longest_hours * HOUR).select(
        "store_id",
        "employee_id",
        "stretch_start",
        "stretch_end",
        "n_presences",
        seconds(length).alias("stretch_s"),
        seconds(F.col("micros")).alias("worked_s"),
    )


def shift_lengths_by_store_month(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Presence intervals per store and month of entry: count, median, 90th percentile, longest.

    Lengths are hours; the quantiles come from a mergeable GK sketch per group
    (rank error ``1 / accuracy``), so a busy store does not hold its
    intervals in memory.
    """
    hours = employee_presence_intervals(events).withColumn("hours", F.col("duration_s") / 3600.0)
    agg = hours.groupBy(
        "store_id", F.year("entry_ts").alias("entry_year"), F.month("entry_ts").alias("entry_month")
    ).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"),
        F.max("hours").alias("max_hours"),
    )
    return agg.select(
        "store_id", "entry_year", "entry_month", "n_intervals",
        F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours"), "max_hours",
    )


def staffing_vs_revenue_by_weekday(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Per store and ISO weekday: average daily revenue, average staff hours, and their ratio.

    Averages run over the days that have sales and over the days that have
    presence intervals respectively; both inputs are daily aggregates.
    """
    revenue = (
        sales.where(F.col("store_id").isNotNull())
        .groupBy("store_id", "sales_date")
        .agg(money_sum(F.col("s_sum")).alias("day_sales"))
        .groupBy("store_id", (F.weekday("sales_date") + 1).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n_sales_days"), F.avg(F.col("day_sales").cast("double")).alias("avg_revenue"))
    )
    hours = (
        staff_hours_per_store_day(events)
        .groupBy("store_id", (F.weekday("event_date") + 1).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n_staff_days"), F.avg("staff_hours").alias("avg_staff_hours"))
    )
    joined = revenue.join(hours, ["store_id", "weekday"], "full")
    return joined.select(
        "store_id",
        F.col("weekday").cast("int"),
        F.coalesce("n_sales_days", F.lit(0)).alias("n_sales_days"),
        "avg_revenue",
        F.coalesce("n_staff_days", F.lit(0)).alias("n_staff_days"),
        "avg_staff_hours",
        F.when(F.col("avg_staff_hours") > 0, F.col("avg_revenue") / F.col("avg_staff_hours")).alias(
            "revenue_per_staff_hour"
        ),
    )


def store_days_without_staff(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Store days with sales lines but not a single door event of that store.

    Both sides are reduced to one row per store and day before the anti-join.
    """
    revenue = (
        sales.where(F.col("store_id").isNotNull())
        .groupBy("store_id", "sales_date")
        .agg(money_sum(F.col("s_sum")).alias("total_sales"), F.count(F.lit(1)).alias("n_lines"))
    )
    staffed = events.select("store_id", F.to_date("event_ts").alias("sales_date")).distinct()
    return revenue.join(staffed, ["store_id", "sales_date"], "left_anti")


# -- runners --------------------------------------------------------------------

HEADCOUNT_DAY = "2024-03-11"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "door_events")


def run_working_time_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_time_breaches(_events(spark, data_dir))


def run_hourly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_headcount(_events(spark, data_dir), HEADCOUNT_DAY)


def run_hourly_headcount_all_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_headcount_all_weekdays(_events(spark, data_dir))


def run_peak_headcount_per_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_headcount_per_store_day(_events(spark, data_dir))


def run_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_event_counts(_events(spark, data_dir))


def run_daily_entries_exits_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_entries_exits_per_store(_events(spark, data_dir))


def run_distinct_employees_per_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_employees_per_store_month(_events(spark, data_dir))


def run_double_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_swipes(_events(spark, data_dir))


def run_late_door_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_door_events(_events(spark, data_dir))


def run_approx_distinct_employees_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_employees_per_store(_events(spark, data_dir))


def run_unstaffed_opening_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return unstaffed_opening_periods(_events(spark, data_dir))


def run_employee_presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_presence_intervals(_events(spark, data_dir))


def run_unmatched_door_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_door_events(_events(spark, data_dir))


def run_staff_hours_per_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_hours_per_store_day(_events(spark, data_dir))


def run_shift_lengths_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return shift_lengths_by_store_month(_events(spark, data_dir))


def run_staffing_vs_revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing_vs_revenue_by_weekday(read_table(spark, data_dir, "receipt_lines"), _events(spark, data_dir))


def run_store_days_without_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_days_without_staff(read_table(spark, data_dir, "receipt_lines"), _events(spark, data_dir))


def run_revenue_per_staff_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_per_staff_hour(read_table(spark, data_dir, "receipt_lines"), _events(spark, data_dir))


# -- DuckDB SQL of the expected result -----------------------------------------------------------

_KIND = "CASE rtrim(event_type) WHEN '1' THEN 'entry' WHEN '-1' THEN 'exit' ELSE 'other' END"
_DELTA = "CASE rtrim(event_type) WHEN '1' THEN 1 WHEN '-1' THEN -1 ELSE 0 END"

HOURLY_HEADCOUNT_SQL = f"""
WITH stores AS (SELECT DISTINCT store_id FROM door_events),
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(9, 22)),
d AS (
  SELECT store_id, hour(event_ts) AS hour, {_DELTA} AS delta FROM door_events
  WHERE CAST(event_ts AS DATE) = DATE '{HEADCOUNT_DAY}' AND hour(event_ts) BETWEEN 9 AND 21
)
SELECT h.hour, s.store_id,
       CAST(coalesce((SELECT sum(delta) FROM d WHERE d.store_id = s.store_id AND d.hour <= h.hour), 0)
            AS BIGINT) AS count_employees
FROM stores s, hours h
WHERE isodow(DATE '{HEADCOUNT_DAY}') < 6
"""

HOURLY_HEADCOUNT_ALL_WEEKDAYS_SQL = f"""
WITH stores AS (SELECT DISTINCT store_id FROM door_events),
days AS (
  SELECT CAST(range AS DATE) AS event_date
  FROM range((SELECT min(CAST(event_ts AS DATE)) FROM door_events),
             (SELECT max(CAST(event_ts AS DATE)) FROM door_events) + INTERVAL 1 DAY, INTERVAL 1 DAY)
  WHERE isodow(CAST(range AS DATE)) < 6
),
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(9, 22)),
d AS (
  SELECT store_id, CAST(event_ts AS DATE) AS event_date, hour(event_ts) AS hour, sum({_DELTA}) AS delta
  FROM door_events WHERE hour(event_ts) BETWEEN 9 AND 21 GROUP BY ALL
)
SELECT g.event_date, g.hour, g.store_id,
       CAST(coalesce(sum(d.delta), 0) AS BIGINT) AS count_employees
FROM (SELECT * FROM days, hours, stores) g
LEFT JOIN d ON d.store_id = g.store_id AND d.event_date = g.event_date AND d.hour <= g.hour
GROUP BY g.event_date, g.hour, g.store_id
"""

PEAK_HEADCOUNT_PER_STORE_DAY_SQL = f"""
WITH sd AS (SELECT DISTINCT store_id, CAST(event_ts AS DATE) AS event_date FROM door_events),
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(9, 22)),
d AS (
  SELECT store_id, CAST(event_ts AS DATE) AS event_date, hour(event_ts) AS hour, sum({_DELTA}) AS delta
  FROM door_events WHERE hour(event_ts) BETWEEN 9 AND 21 GROUP BY ALL
),
c AS (
  SELECT sd.store_id, sd.event_date, h.hour, coalesce(sum(d.delta), 0) AS cnt
  FROM sd CROSS JOIN hours h
  LEFT JOIN d ON d.store_id = sd.store_id AND d.event_date = sd.event_date AND d.hour <= h.hour
  GROUP BY ALL
)
SELECT store_id, event_date, CAST(max(cnt) AS BIGINT) AS peak_count,
       CAST(arg_min(hour, -cnt * 100 + hour) AS INTEGER) AS peak_hour,
       CAST(max(cnt) FILTER (WHERE hour = 21) AS BIGINT) AS close_count
FROM c GROUP BY store_id, event_date
"""

HOURLY_EVENT_COUNTS_SQL = f"""
SELECT store_id, CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS hour,
       count(*) FILTER (WHERE {_KIND} = 'entry') AS entries,
       count(*) FILTER (WHERE {_KIND} = 'exit') AS exits,
       count(*) FILTER (WHERE {_KIND} = 'other') AS others
FROM door_events GROUP BY ALL
"""

DAILY_ENTRIES_EXITS_PER_STORE_SQL = f"""
SELECT store_id, CAST(event_ts AS DATE) AS event_date,
       count(*) FILTER (WHERE {_KIND} = 'entry') AS entries,
       count(*) FILTER (WHERE {_KIND} = 'exit') AS exits,
       count(*) FILTER (WHERE {_KIND} = 'entry') - count(*) FILTER (WHERE {_KIND} = 'exit') AS balance,
       count(DISTINCT employee_id) AS n_employees
FROM door_events GROUP BY ALL
"""

DISTINCT_EMPLOYEES_PER_STORE_MONTH_SQL = """
SELECT store_id, CAST(year(event_ts) AS INTEGER) AS event_year, CAST(month(event_ts) AS INTEGER) AS event_month,
       count(DISTINCT employee_id) AS n_employees, count(*) AS n_events
FROM door_events GROUP BY ALL
"""

DOUBLE_SWIPES_SQL = """
SELECT store_id, employee_id, event_ts, event_type, received_at, count(*) AS n_copies
FROM door_events GROUP BY ALL HAVING count(*) > 1
"""

LATE_DOOR_EVENTS_SQL = """
WITH e AS (SELECT *, epoch_us(received_at) - epoch_us(event_ts) AS delay_us FROM door_events)
SELECT store_id, CAST(event_ts AS DATE) AS event_date,
       count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
       CAST(max(delay_us // 1000000) FILTER (WHERE delay_us > 3600000000) AS BIGINT) AS max_delay_s,
       count(*) AS n_events
FROM e GROUP BY ALL HAVING count(*) FILTER (WHERE delay_us > 3600000000) > 0
"""

_ORDERED = f"""
  WITH k AS (
    SELECT DISTINCT store_id, employee_id, event_ts, {_KIND} AS kind FROM door_events
    WHERE employee_id IS NOT NULL AND {_KIND} IN ('entry', 'exit')
  )
  SELECT *, lag(kind) OVER w AS prev_kind, lead(kind) OVER w AS next_kind, lead(event_ts) OVER w AS next_ts
  FROM k WINDOW w AS (PARTITION BY store_id, employee_id ORDER BY event_ts, kind)
"""

EMPLOYEE_PRESENCE_INTERVALS_SQL = f"""
SELECT store_id, employee_id, event_ts AS entry_ts, next_ts AS exit_ts,
       CAST((epoch_us(next_ts) - epoch_us(event_ts)) // 1000000 AS BIGINT) AS duration_s
FROM ({_ORDERED}) o WHERE kind = 'entry' AND next_kind = 'exit'
"""

WORKING_TIME_BREACHES_SQL = f"""
WITH i AS (
  SELECT store_id, employee_id, event_ts AS a, next_ts AS b FROM ({_ORDERED}) o
  WHERE kind = 'entry' AND next_kind = 'exit' AND epoch_us(next_ts) - epoch_us(event_ts) <= 86400000000),
f AS (
  SELECT *, coalesce(a >= lag(b) OVER (PARTITION BY store_id, employee_id ORDER BY a) + INTERVAL 11 HOUR, true) AS starts FROM i),
s AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY store_id, employee_id ORDER BY a) AS stretch FROM f)
SELECT store_id, employee_id, min(a) AS stretch_start, max(b) AS stretch_end, count(*) AS n_presences,
       CAST((epoch_us(max(b)) - epoch_us(min(a))) // 1000000 AS BIGINT) AS stretch_s,
       CAST(sum(epoch_us(b) - epoch_us(a)) // 1000000 AS BIGINT) AS worked_s
FROM s GROUP BY store_id, employee_id, stretch HAVING max(b) > min(a) + INTERVAL 13 HOUR
"""

# Cuts each opening day at every start and end of a presence, and joins the pieces that none covers.
UNSTAFFED_OPENING_PERIODS_SQL = f"""
WITH i AS (
  SELECT DISTINCT store_id, event_ts AS a, next_ts AS b FROM ({_ORDERED}) o
  WHERE kind = 'entry' AND next_kind = 'exit' AND epoch_us(next_ts) - epoch_us(event_ts) <= 86400000000),
d AS (
  SELECT store_id, greatest(a, day + INTERVAL 9 HOUR) AS a, least(b, day + INTERVAL 22 HOUR) AS b, day
  FROM (SELECT store_id, a, b, CAST(unnest([CAST(a AS DATE), CAST(a AS DATE) + 1]) AS TIMESTAMP) AS day FROM i)
  WHERE isodow(day) < 6 AND greatest(a, day + INTERVAL 9 HOUR) < least(b, day + INTERVAL 22 HOUR)),
t AS (
  SELECT store_id, day, a AS t FROM d UNION SELECT store_id, day, b FROM d
  UNION SELECT store_id, day, day + INTERVAL 9 HOUR FROM d UNION SELECT store_id, day, day + INTERVAL 22 HOUR FROM d),
p AS (SELECT *, lead(t) OVER (PARTITION BY store_id, day ORDER BY t) AS u FROM t)
SELECT store_id, t AS gap_start, u AS gap_end, CAST((epoch_us(u) - epoch_us(t)) // 1000000 AS BIGINT) AS gap_s
FROM p WHERE u IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.store_id = p.store_id AND d.day = p.day AND d.a <= p.t AND d.b >= p.u)
"""

UNMATCHED_DOOR_EVENTS_SQL = f"""
SELECT store_id, employee_id, event_ts,
       CASE WHEN kind = 'entry' THEN 'entry_without_exit' ELSE 'exit_without_entry' END AS kind
FROM ({_ORDERED}) o
WHERE (kind = 'entry' AND (next_kind IS NULL OR next_kind = 'entry'))
   OR (kind = 'exit' AND (prev_kind IS NULL OR prev_kind = 'exit'))
"""

STAFF_HOURS_PER_STORE_DAY_SQL = f"""
SELECT store_id, CAST(event_ts AS DATE) AS event_date, count(*) AS n_intervals,
       count(DISTINCT employee_id) AS n_employees,
       sum(epoch_us(next_ts) - epoch_us(event_ts)) / 3600000000.0 AS staff_hours
FROM ({_ORDERED}) o WHERE kind = 'entry' AND next_kind = 'exit' GROUP BY ALL
"""

REVENUE_PER_STAFF_HOUR_SQL = f"""
WITH h AS ({STAFF_HOURS_PER_STORE_DAY_SQL}),
r AS (SELECT store_id, sales_date AS event_date, CAST(sum(s_sum) AS DECIMAL(28,2)) AS total_sales
      FROM receipt_lines GROUP BY ALL)
SELECT r.store_id, r.event_date, r.total_sales, h.staff_hours,
       CASE WHEN h.staff_hours <> 0 THEN CAST(r.total_sales AS DOUBLE) / h.staff_hours END AS sales_per_hour
FROM r JOIN h USING (store_id, event_date)
"""

STORE_DAYS_WITHOUT_STAFF_SQL = """
SELECT r.store_id, r.sales_date, CAST(sum(r.s_sum) AS DECIMAL(28,2)) AS total_sales, count(*) AS n_lines
FROM receipt_lines r
WHERE r.store_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM door_events e WHERE e.store_id = r.store_id AND CAST(e.event_ts AS DATE) = r.sales_date)
GROUP BY r.store_id, r.sales_date
"""

STAFFING_VS_REVENUE_BY_WEEKDAY_SQL = f"""
WITH r AS (
  SELECT store_id, CAST(isodow(sales_date) AS INTEGER) AS weekday, count(*) AS n_sales_days,
         avg(CAST(day_sales AS DOUBLE)) AS avg_revenue
  FROM (SELECT store_id, sales_date, sum(s_sum) AS day_sales FROM receipt_lines
        WHERE store_id IS NOT NULL GROUP BY ALL) d
  GROUP BY ALL
), h AS (
  SELECT store_id, CAST(isodow(event_date) AS INTEGER) AS weekday, count(*) AS n_staff_days,
         avg(staff_hours) AS avg_staff_hours
  FROM ({STAFF_HOURS_PER_STORE_DAY_SQL}) s GROUP BY ALL
)
SELECT coalesce(r.store_id, h.store_id) AS store_id, coalesce(r.weekday, h.weekday) AS weekday,
       coalesce(r.n_sales_days, 0) AS n_sales_days, r.avg_revenue,
       coalesce(h.n_staff_days, 0) AS n_staff_days, h.avg_staff_hours,
       CASE WHEN h.avg_staff_hours > 0 THEN r.avg_revenue / h.avg_staff_hours END AS revenue_per_staff_hour
FROM r FULL JOIN h ON r.store_id = h.store_id AND r.weekday = h.weekday
"""
