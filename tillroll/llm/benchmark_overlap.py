"""Passages of benchmark items in training documents, found with a positional inverted index.

The index lists where in the documents the rare words of the items stand.  A
window of item words is looked up by its two rarest words: their lists are
shifted by the words' places in the item and intersected.  Only at the places
that remain are the texts compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_corpus_table
from tillroll.session import ensure_checkpoint_dir

# Words of an item that must stand in a document; an item of fewer words must stand there whole.
WINDOW = 10

# A near match may have so many words more or fewer between the rare words, and around the window.
SLACK = 3

# Up to so many rows are sent to every executor (some 50 MB); more are joined by a shuffle.
BROADCAST_ROWS = 100_000

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _bounded(rows: DataFrame, size: str = "1") -> DataFrame:
    """``rows``, marked for a broadcast if their sizes add up to little."""
    return F.broadcast(rows) if (rows.agg(F.sum(F.expr(size))).first()[0] or 0) <= BROADCAST_ROWS else rows


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, words) of the distinct items that have words."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    return items.withColumn("item", F.monotonically_increasing_id()).checkpoint()


def _windows(words: Column) -> Column:
    """Where windows start in a list of words."""
    return F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0)))


def rarest_words(items: DataFrame, docs: DataFrame) -> DataFrame:
    """(item, window, term, at, next_term, next_at): each item's pairs of rarest words, and the first window of each pair.

    Words are counted over all documents.  A window with a word that no
    document has can't occur and is left out.
    """
    terms = items.select(F.explode("words").alias("term")).distinct().checkpoint()
    counts = docs.select(F.explode(words_of(F.col("text"))).alias("term")).join(_bounded(terms), "term").groupBy("term").count()
    places = items.select("item", F.posexplode("words").alias("at", "term")).join(counts, "term", "left")
    counted = places.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("n"), "term"))).alias("words"))
    by_rarity = lambda start: F.array_sort(
        F.transform(F.slice("words", start + 1, F.lit(WINDOW)), lambda w: F.struct(w["n"], w["at"], w["term"]))
    )
    ranked = counted.select("item", F.explode(_windows(F.col("words"))).alias("window"), "words").withColumn("words", by_rarity(F.col("window")))
    first, second = F.col("words")[0], F.get("words", F.lit(1))
    return (
        ranked.where(first["n"] > 0)
        .groupBy("item", first["term"].alias("term"), first["at"].alias("at"), second["term"].alias("next_term"), second["at"].alias("next_at"))
        .agg(F.min("window").alias("window"))
        .checkpoint()
    )


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, position, term) for every place in the documents at which one of ``terms`` stands."""
    return docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "term")).join(_bounded(terms), "term").checkpoint()


def candidate_places(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """(doc_id, item, start, window, exact): where an item would start in a document, by its rare words.

    ``exact`` tells that the two words are as far apart as in the item;
    otherwise the distance differs by up to ``SLACK``.
    """
    found = index.join(_bounded(pairs), "term").withColumn("start", F.col("position") - F.col("at")).drop("term", "position")
    alone = found.where("next_term is null").withColumn("exact", F.lit(True))
    expected = F.col("start") + F.col("next_at")
    # Positions are compared in strips, so that near ones meet by equal keys.
    strip = 2 * SLACK + 1
    strips = F.array_distinct(F.array(F.floor((expected - SLACK) / strip), F.floor((expected + SLACK) / strip)))
    wanted = found.where("next_term is not null").withColumn("strip", F.explode(strips)).alias("w")
    listed = index.withColumn("strip", F.floor(F.col("position") / strip)).alias("i")
    shift = F.col("i.position") - F.col("w.start") - F.col("w.next_at")
    meets = (
        F.col("w.doc_id").eqNullSafe(F.col("i.doc_id"))
        & (F.col("w.next_term") == F.col("i.term")) & (F.col("w.strip") == F.col("i.strip")) & (F.abs(shift) <= SLACK)
    )
    both = wanted.join(listed, meets).select("w.doc_id", "item", "start", "window", (shift == 0).alias("exact"))
    return (
        alone.select("doc_id", "item", "start", "window", "exact").union(both)
        .groupBy("doc_id", "item", "start").agg(F.min("window").alias("window"), F.max("exact").alias("exact"))
    )


def _hit_places(found: Column) -> Column:
    """Positions of the document's ``words`` in windows that equal the item's, if it starts at ``found.start``."""
    width = F.least(F.size(found["words"]), F.lit(WINDOW))
    in_document = lambda at: F.slice("words", F.greatest(found["start"] + at + 1, F.lit(1)), width)
    equal = lambda at: (found["start"] + at >= 0) & (in_document(at) == F.slice(found["words"], at + 1, width))
    return F.flatten(F.transform(F.filter(_windows(found["words"]), equal), lambda at: F.sequence(found["start"] + at, found["start"] + at + width - 1)))


def _is_near(found: Column) -> Column:
    """Whether all words of the item's window stand within SLACK words of their places."""
    window = F.slice(found["words"], found["window"] + 1, F.lit(WINDOW))
    start = found["start"] + found["window"] - SLACK
    around = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.greatest(F.lit(WINDOW + 2 * SLACK) + F.least(start, F.lit(0)), F.lit(0)))
    return F.size(F.array_except(window, around)) == 0


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items, near_items) for every row of ``docs``.

    ``n_hit`` counts the document's words that lie in an occurrence of a window
    of ``WINDOW`` neighbouring words of an item; ``items`` lists the ids of
    these items, as sorted text.  ``near_items`` lists those of which a window
    occurs with a few words moved, added or left out.  Null and wordless texts
    have no words and match nothing, and so do items without words.  Items that
    share an id count as one; an item without an id adds hits but isn't listed.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    items = benchmark_words(benchmark)
    pairs = rarest_words(items, docs)
    index = positional_index(docs, pairs.select("term").union(pairs.select("next_term")).distinct().dropna().checkpoint())
    places = candidate_places(pairs, index).join(_bounded(items), "item")
    found = places.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "start", "window", "exact", "words")).alias("found")).checkpoint()
    sent = _bounded(found, "size(found)").withColumnRenamed("doc_id", "found_in")
    # Items with their places in the text; the words are split once for a document.
    matched = F.transform(
        "found", lambda f: F.struct(f["item_id"].cast("string").alias("id"), F.when(f["exact"], _hit_places(f)).otherwise(F.array().cast("array<int>")).alias("hits"), _is_near(f).alias("near"))
    )
    none = F.array().cast("array<struct<id: string, hits: array<int>, near: boolean>>")
    ids = lambda those: F.array_sort(F.array_compact(F.array_distinct(F.transform(F.filter("matched", those), lambda m: m["id"]))))
    return (
        docs.withColumn("words", words_of(F.col("text")))
        .join(sent, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(F.when(F.col("found").isNotNull(), matched), none).alias("matched"))
        .select(
            "doc_id",
            "n_words",
            F.size(F.array_distinct(F.flatten(F.transform("matched", lambda m: m["hits"])))).cast("long").alias("n_hit"),
            ids(lambda m: F.size(m["hits"]) > 0).alias("items"),
            ids(lambda m: m["near"]).alias("near_items"),
        )
    )


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look for the passages of ``benchmark`` in all ``documents``."""
    found = find_benchmark_passages(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
