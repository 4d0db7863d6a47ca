"""Connection catalogs: bracketed ID tags in text lines.

A catalog file has unindented group headings and indented entries such as
``name - [ID: value]``.  Lines arrive as ``file_name, line_no, value``; a
trailing CR stays part of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import TAG_PATTERN, tag_pattern
from tillroll.session import run_folder
from tillroll.sources.sinks import write_text_lines
from tillroll.sources.tables import read_table

# Lines per slice when looking back for a heading: the window runs per
# (file, slice), so one huge file is spread over many tasks.
HEADING_SLICE_LINES = 4096

# Marks a heading whose connections are no longer to be used.
DEPRECATED = "(Deprecated)"


def extract_tagged_ids(lines: DataFrame, text_col: str = "value", tag: str = "ID") -> DataFrame:
    """One row per ``[ID: ...]`` tag in each line, numbered from 1 within the line.

    Matches are found left to right without overlap, case-sensitively, and
    need one blank after the colon.  The id is the tag's text after further
    blanks or tabs, cut at its first ``:`` or ``[``; trailing blanks, empty
    values and repeats stay.  Other input columns are kept.
    """
    keep = [c for c in lines.columns if c != text_col]
    found = lines.where(F.col(text_col).contains(f"[{tag}: ")).select(
        *keep, F.posexplode(F.regexp_extract_all(F.col(text_col), F.lit(tag_pattern(tag)), 1)).alias("pos", "id")
    )
    return found.select(*keep, (F.col("pos") + 1).cast("int").alias("match_pos"), "id")


def write_ids(ids: DataFrame, path: str) -> None:
    """Write the extracted ids as text, one value per line."""
    write_text_lines(ids, "id", path)


def tag_id_frequencies(lines: DataFrame) -> DataFrame:
    """Matches, lines and files per distinct id value."""
    ids = extract_tagged_ids(lines)
    return ids.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.countDistinct("file_name", "line_no").alias("n_lines"),
        F.countDistinct("file_name").alias("n_files"),
    )


def _without_trailing_cr(value: Column) -> Column:
    return F.regexp_replace(value, r"\r\z", "")


def _is_heading(value: Column) -> Column:
    text = _without_trailing_cr(value)
    return (text != "") & ~text.rlike(r"^[ \t]")


def tagged_ids_with_heading(
    lines: DataFrame, slice_lines: int = HEADING_SLICE_LINES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each extracted id with the nearest heading above its line in the same file, and the line's columns ``keep``.

    The lookup is an as-of match on line number done in two levels: within a
    slice of ``slice_lines`` lines a window carries the last heading forward;
    the last heading of each earlier slice comes from a per-slice aggregate,
    carried forward over the (much smaller) slice table.
    """
    slice_no = F.call_function("div", F.col("line_no"), F.lit(slice_lines))
    headings = lines.where(_is_heading(F.col("value"))).select(
        "file_name", "line_no", _without_trailing_cr(F.col("value")).alias("heading")
    )
    matches = extract_tagged_ids(lines.select("file_name", "line_no", "value", *keep))
    # At equal line numbers a match sorts before the heading, so a heading is
    # only seen by matches on later lines.
    rows = matches.select(
        "file_name", "line_no", "match_pos", "id", F.lit(None).cast("string").alias("heading"),
        F.lit(0).alias("kind"), *keep,
    ).unionByName(
        headings.select(
            "file_name", "line_no", F.lit(None).cast("int").alias("match_pos"),
            F.lit(None).cast("string").alias("id"), "heading", F.lit(1).alias("kind"),
        ),
        allowMissingColumns=True,
    ).withColumn("slice", slice_no)
    w = Window.partitionBy("file_name", "slice").orderBy("line_no", "kind", "match_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = rows.withColumn("near", F.last("heading", ignorenulls=True).over(w)).where(F.col("kind") == 0)
    last_per_slice = headings.groupBy("file_name", slice_no.alias("slice")).agg(
        F.max_by("heading", "line_no").alias("last_heading")
    )
    match_slices = within.select("file_name", "slice").distinct()
    before = _heading_before_slice(match_slices, last_per_slice)
    return within.join(before, ["file_name", "slice"], "left").select(
        "file_name", "line_no", "match_pos", F.coalesce("near", "before").alias("heading"), "id", *keep
    )


def _heading_before_slice(match_slices: DataFrame, last_per_slice: DataFrame) -> DataFrame:
    """For each slice holding matches, the last heading of any earlier slice.

    Both inputs have one row per (file, slice), so this runs on a table that
    is ``slice_lines`` times smaller than the lines.
    """
    marks = match_slices.select(
        "file_name", "slice", F.lit(None).cast("string").alias("last_heading"), F.lit(1).alias("kind")
    ).unionByName(last_per_slice.select("file_name", "slice", "last_heading", F.lit(0).alias("kind")))
    w = Window.partitionBy("file_name").orderBy("slice", F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Ordering a slice's own mark (kind 1) before its heading row (kind 0)
    # keeps the slice's own headings out of what it inherits.
    return (
        marks.withColumn("before", F.last("last_heading", ignorenulls=True).over(w))
        .where(F.col("kind") == 1)
        .select("file_name", "slice", "before")
    )


def connection_registry(lines: DataFrame) -> DataFrame:
    """One row per connection of all catalogs: its type, name and id, and the number of files that list it.

    The type is the heading above, the name what stands before the line's
    first tag.  ``deprecated`` tells that every listing is under a heading
    marked so; ``id_conflict`` that the id also stands for another connection.
    """
    bare = lambda text: F.btrim(text, F.lit(" \t"))
    before_tag = bare(F.regexp_extract("value", f"(?s)^(.*?){TAG_PATTERN}", 1))
    named = lines.withColumn("name", bare(F.regexp_replace(before_tag, r"-\z", "")))
    is_deprecated = F.coalesce(F.col("heading").contains(DEPRECATED), F.lit(False))
    connections = (
        tagged_ids_with_heading(named, keep=("name",))
        .select("file_name", "name", bare(F.col("id")).alias("id"), is_deprecated.alias("deprecated"),
                bare(F.replace("heading", F.lit(DEPRECATED), F.lit(""))).alias("type"))
        .where("id <> ''")
        .groupBy("type", "name", "id")
        .agg(F.countDistinct("file_name").alias("n_files"), F.bool_and("deprecated").alias("deprecated"))
    )
    conflicts = connections.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("id_conflict"))
    return connections.join(conflicts, "id").select("type", "name", "id", "n_files", "deprecated", "id_conflict")


def entries_without_tag(lines: DataFrame) -> DataFrame:
    """Indented, non-blank lines that hold no well-formed ID tag."""
    value = F.col("value")
    entry = value.rlike(r"^[ \t]") & ~value.rlike(r"^[ \t]*\r?\z")
    return lines.where(entry & ~value.rlike(TAG_PATTERN)).select("file_name", "line_no", "value")


# -- runners --------------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def run_extract_tagged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ids and write them to a fresh text folder; returns them with their places."""
    ids = extract_tagged_ids(_lines(spark, data_dir))
    write_ids(ids, run_folder(spark, "extract_tagged_ids"))
    return ids


def run_tag_id_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_id_frequencies(_lines(spark, data_dir))


def run_tagged_ids_with_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_ids_with_heading(_lines(spark, data_dir))


def run_connection_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return connection_registry(_lines(spark, data_dir))


def run_entries_without_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries_without_tag(_lines(spark, data_dir))


# -- DuckDB SQL of the expected result ------------------------------------------------------------

_DUCK_TAG = TAG_PATTERN.replace("'", "''")

EXTRACT_TAGGED_IDS_SQL = f"""
SELECT file_name, line_no, CAST(m.pos AS INTEGER) AS match_pos, m.id
FROM (
  SELECT file_name, line_no,
         unnest(regexp_extract_all(value, '{_DUCK_TAG}', 1)) AS id,
         unnest(range(1, len(regexp_extract_all(value, '{_DUCK_TAG}', 1)) + 1)) AS pos
  FROM text_lines
) m
"""

TAG_ID_FREQUENCIES_SQL = f"""
SELECT id, count(*) AS n_matches, count(DISTINCT (file_name, line_no)) AS n_lines,
       count(DISTINCT file_name) AS n_files
FROM ({EXTRACT_TAGGED_IDS_SQL}) t GROUP BY id
"""

TAGGED_IDS_WITH_HEADING_SQL = f"""
WITH h AS (
  SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS heading FROM text_lines
  WHERE regexp_replace(value, '\\r$', '') <> '' AND NOT regexp_matches(regexp_replace(value, '\\r$', ''), '^[ \\t]')
), m AS ({EXTRACT_TAGGED_IDS_SQL})
SELECT m.file_name, m.line_no, m.match_pos,
       (SELECT max_by(h.heading, h.line_no) FROM h
        WHERE h.file_name = m.file_name AND h.line_no < m.line_no) AS heading,
       m.id
FROM m
"""

CONNECTION_REGISTRY_SQL = f"""
WITH t AS (
  SELECT trim(replace(h.heading, '(Deprecated)', ''), ' ' || chr(9)) AS type, trim(h.id, ' ' || chr(9)) AS id, h.file_name,
         trim(regexp_replace(trim(regexp_extract(l.value, '(?s)^(.*?){_DUCK_TAG}', 1), ' ' || chr(9)), '-$', ''), ' ' || chr(9)) AS name,
         coalesce(contains(h.heading, '(Deprecated)'), false) AS deprecated
  FROM ({TAGGED_IDS_WITH_HEADING_SQL}) h JOIN text_lines l USING (file_name, line_no))
SELECT type, name, id, count(DISTINCT file_name) AS n_files, bool_and(deprecated) AS deprecated,
       count(*) OVER (PARTITION BY id) > 1 AS id_conflict
FROM t WHERE id <> '' GROUP BY type, name, id
"""

ENTRIES_WITHOUT_TAG_SQL = f"""
SELECT file_name, line_no, value FROM text_lines
WHERE regexp_matches(value, '^[ \\t]') AND NOT regexp_matches(value, '^[ \\t]*\\r?$')
  AND NOT regexp_matches(value, '{_DUCK_TAG}')
"""
