"""Groups of near-duplicate documents by the overlap of their word shingles.

Sets of shingles that overlap enough differ in few places, so when the shingle
domain is cut into small parts, most similar pairs agree on all but one part of
some group of parts.  A signature is what a set holds in all parts of a group
but one.  Documents that share a signature are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import scramble, segment_hashes, text_blocks, windows, words
from tillroll.llm.tables import read_corpus_table
from tillroll.operators.graph import connected_components
from tillroll.session import ensure_checkpoint_dir

WORDS = 5
PERCENT = 75

# A set signs GROUPS groups of PARTS parts, in which it has about GROUP_SHINGLES shingles.  A pair
# right at the limit then shares no signature with a probability below 0.00001, a closer pair with less.
GROUPS = 24
PARTS = 3
GROUP_SHINGLES = 6

# Up to so many ids go to every executor (16 MB); more are joined by a shuffle of the texts.
BROADCAST_IDS = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's rows, row by row, and the row of each.

    A text of fewer words than a shingle has is one shingle; one without words has none.
    """
    data = _LOWER[data]
    starts, ends, first = words(data, offsets)
    hashes = segment_hashes(data, starts, ends)
    sizes = np.diff(first)
    row_of_word = np.repeat(np.arange(len(sizes)), sizes)
    runs = windows(hashes, WORDS)
    at = np.flatnonzero(np.arange(len(runs)) + WORDS <= first[1:][row_of_word[: len(runs)]])
    found, rows = [runs[at]], [row_of_word[at]]
    for short in range(1, WORDS):
        few = np.flatnonzero(sizes == short)
        found.append(windows(hashes, short)[first[few]] + np.uint64(short))
        rows.append(few)
    shingles, rows = np.concatenate(found), np.concatenate(rows)
    codes, keys = pd.factorize(shingles ^ scramble(rows.astype(np.uint64) + np.uint64(1)))
    place = np.empty(len(keys), np.int64)
    place[codes] = np.arange(len(codes))
    place = place[np.argsort(rows[place], kind="stable")]
    return shingles[place], rows[place]


def _sums(values: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit digest of the values under each key, in any order."""
    low = np.bincount(keys, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), n).astype(np.uint64)
    high = np.bincount(keys, (values >> np.uint64(32)).astype(np.float64), n).astype(np.uint64)
    return scramble(low + high * np.uint64(0x9E3779B97F4A7C15))


def signatures(shingles: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a block's sets, and the row of each.

    The domain is cut by size band, a band being a doubling of the set size.
    A set that can be similar to sets of the band above signs that one too.
    Small sets sign groups from several cuts of the domain.
    """
    found, owners = [], []
    bands = np.frexp(np.maximum(sizes, 1))[1] - 1
    for up in (0, 1):
        signing = sizes > 2
        if up:
            signing &= 100 * sizes >= PERCENT * (2 << bands)
        for band in np.unique(bands[signing]).tolist():
            here = np.flatnonzero(signing & (bands == band))
            number = np.full(len(sizes), -1)
            number[here] = np.arange(len(here))
            mine = number[rows]
            own, mine = shingles[mine >= 0], mine[mine >= 0]
            groups = max(1, round(1.41 * 2 ** (band + up) / GROUP_SHINGLES))
            least = 2 if band + up < 3 else 3
            for cut in range(-(-GROUPS // groups)):
                mixed = scramble(own + np.uint64(0xA24BAED4963EE407 * (cut + 1) % 2**64))
                group = cut * groups + ((mixed >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
                used = group < GROUPS
                part = (mixed[used] % np.uint64(PARTS)).astype(np.int64)
                keys = (mine[used] * GROUPS + group[used]) * PARTS + part
                n = len(here) * GROUPS * PARTS
                counts = np.bincount(keys, minlength=n).reshape(-1, PARTS)
                digests = np.where(counts > 0, _sums(scramble(mixed[used]), keys, n).reshape(-1, PARTS), np.uint64(0))
                for left_out in range(PARTS):
                    kept = [p for p in range(PARTS) if p != left_out]
                    full = np.flatnonzero(counts[:, kept].sum(1) >= least)
                    total = np.uint64((band + up) * PARTS + left_out) + (full % GROUPS).astype(np.uint64) * np.uint64(1000)
                    for p in kept:
                        total = scramble(total) + digests[full, p]
                    found.append(scramble(total))
                    owners.append(here[full // GROUPS])
    return (np.concatenate(found), np.concatenate(owners)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.ListArray:
    order = np.argsort(rows, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[order].view(np.int64)))


def sign_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, two digests of the shingle set, its signatures) for every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                shingles, rows = shingle_sets(data, offsets)
                sizes = np.bincount(rows, minlength=n)
                digests = [_sums(scramble(shingles + np.uint64(seed)), rows, n).view(np.int64) for seed in (1, 2)]
                columns = [batch.column(0).slice(row, n), pa.array(sizes), *map(pa.array, digests)]
                columns.append(_lists(*signatures(shingles, rows, sizes), n))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "digest_2", "signatures"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest long, digest_2 long, signatures array<long>"
    )


def shingle_arrays(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles) with the distinct shingle hashes of each row."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), _lists(*shingle_sets(data, offsets), n)], ["doc_id", "shingles"]
                )

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def shared_signatures(sets: DataFrame) -> DataFrame:
    """(signature, n_sharing, doc_id, n_shingles) for signatures that several documents have."""
    signed = sets.select(F.explode("signatures").alias("signature"), "doc_id", "n_shingles")
    return signed.withColumn("n_sharing", F.count(F.lit(1)).over(Window.partitionBy("signature"))).where("n_sharing > 1")


def _sizes_allow(one: str, other: str) -> Column:
    return 100 * F.least(one, other) >= PERCENT * F.greatest(one, other)


def _pair(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("doc_id"), F.least(one, other).alias("other")]


def with_centrality(shared: DataFrame) -> DataFrame:
    """Add how often all signatures of a document are shared, which is most for the middle of a group of variants."""
    return shared.join(shared.groupBy("doc_id").agg(F.sum("n_sharing").alias("centrality")), "doc_id")


def central_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (doc_id, other) of each document with the most central one under each of its signatures.

    Variants of one text resemble the middle of their group more than each
    other, and pairs grow with the documents, not with the square of a group.
    """
    mine = ["doc_id", "n_shingles"]
    central = shared.groupBy("signature").agg(F.max(F.struct("centrality", *mine)).alias("central"))
    return (
        shared.join(central, "signature")
        .where((F.col("central.doc_id") != F.col("doc_id")) & _sizes_allow("n_shingles", "central.n_shingles"))
        .select(*_pair("doc_id", "central.doc_id"))
        .distinct()
    )


def mixed_groups(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """(signature, doc_id, n_shingles, label, hub) for signatures whose documents are in several components.

    ``hub`` is the most central document of the component that the most
    central document under the signature is in.  A component has one hub for
    all its signatures, so a document is compared with few.
    """
    rows = (
        shared.where("n_sharing > 2")
        .join(labels.select(F.col("node").alias("doc_id"), "label"), "doc_id", "left")
        .withColumn("label", F.coalesce("label", "doc_id"))
    )
    groups = (
        rows.groupBy("signature")
        .agg(F.min("label").alias("least"), F.max("label").alias("most"), F.max(F.struct("centrality", "doc_id", "label"))["label"].alias("label"))
        .where("least < most")
    )
    middles = rows.groupBy("label").agg(F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("hub"))
    hubs = groups.join(middles, "label").select("signature", "hub")
    return rows.join(hubs, "signature").select("signature", "doc_id", "n_shingles", "label", "hub")


def _enough(common: Column, total: Column) -> Column:
    return 100 * common >= PERCENT * (total - common)


def split_by_hub(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """What each set has in common with its hubs (``with_hub`` shingles), and its other shingles (``besides``)."""
    members = ["doc_id", "hub", "n_shingles", "label"]
    hub_sets = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    return (
        mixed.select(*members).distinct().join(sets, "doc_id").join(hub_sets, "hub")
        .select(*members, F.array_except("shingles", "hub_shingles").alias("besides"), F.size("hub_shingles").alias("n_hub"))
        .withColumn("with_hub", F.col("n_shingles") - F.size("besides"))
    )


def _between_components(one: DataFrame, other: DataFrame, condition: Column, common: Column) -> DataFrame:
    """Pairs (doc_id, other) of rows ``a`` and ``b`` in two components, for which ``common`` shingles are enough."""
    condition &= (F.col("a.label") != F.col("b.label")) & _enough(common, F.col("a.n_shingles") + F.col("b.n_shingles"))
    return one.alias("a").join(other.alias("b"), condition).select(*_pair("a.doc_id", "b.doc_id"))


def remaining_pairs(mixed: DataFrame, split: DataFrame) -> DataFrame:
    """Pairs (doc_id, other) of mixed groups that may still link two components; none that links is left out.

    Two sets have in common no more than the smaller of the parts they share
    with their hub, and what they share besides.  If the hub's part can't be
    enough, they must share other shingles.  Each set lists these from the
    most frequent to the rarest, so at the rarest one that two sets share, the
    lower of its two places in the lists bounds how many they share.  Only
    pairs for which that is enough are candidates.
    """
    with_hub = F.least("a.with_hub", "b.with_hub")
    # Without shared shingles besides the hub's, both sets lie mostly within the hub, and one is too small to link with it.
    inside = split.where(100 * F.col("with_hub") >= PERCENT * F.col("n_shingles")).select("doc_id", "hub", "with_hub", "n_hub")
    inside = mixed.join(inside, ["doc_id", "hub"])
    small = inside.where(~_enough(F.col("with_hub"), F.col("n_shingles") + F.col("n_hub")))
    by_hub = _between_components(small, inside, F.col("a.signature") == F.col("b.signature"), with_hub)
    listed = split.withColumn("shingle", F.explode("besides")).drop("besides", "n_hub")
    frequent = listed.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    by_frequency = Window.partitionBy("hub", "doc_id").orderBy(F.desc("n"), "shingle")
    places = (
        listed.join(frequent, ["hub", "shingle"])
        .withColumn("place", F.row_number().over(by_frequency))
        .where(100 * (F.col("with_hub") + F.col("place")) >= PERCENT * F.col("n_shingles"))
        .drop("n")
        .checkpoint()
    )
    sharing = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.doc_id") > F.col("b.doc_id"))
    besides = _between_components(places, places, sharing, with_hub + F.least("a.place", "b.place"))
    return by_hub.union(besides).distinct()


def _matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id`` that leaves the texts in place if the ids are few."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets overlap by at least PERCENT of their union."""
    both = pairs.join(sets, "doc_id").join(
        sets.select(F.col("doc_id").alias("other"), F.col("shingles").alias("other_shingles")), "other"
    )
    common = F.size(F.array_intersect("shingles", "other_shingles"))
    union = F.size("shingles") + F.size("other_shingles") - common
    return both.where(100 * common >= PERCENT * union).select("doc_id", "other")


def _components(links: DataFrame) -> DataFrame:
    """(node, label) of every document that has a link."""
    edges = links.select(F.col("doc_id").alias("src"), F.col("other").alias("dst"))
    return connected_components(edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct(), edges)


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link if their sets of five-word shingles, ASCII letters in
    lower case, overlap by at least 75 % of their union; ``component_id`` is
    the smallest ``doc_id`` reachable by links.  A text of fewer words is one
    shingle.  Null and empty texts and null ids link with nothing.  Rows that
    share a ``doc_id`` count as one document.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = sign_documents(docs).checkpoint()
    sets = ["n_shingles", "digest", "digest_2"]
    # Documents with equal sets are one from here on.
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*sets)
        .agg(F.min("doc_id").alias("doc_id"), F.first("signatures").alias("signatures"))
    )
    shared = shared_signatures(classes).checkpoint()
    # Of rows that share an id, any stands for the document.
    sharing = shared.select("doc_id").distinct()
    shingles = shingle_arrays(_matching(docs.select("doc_id", "text"), sharing, "left_semi")).checkpoint()
    shared = with_centrality(shared)
    links = linked_pairs(central_pairs(shared), shingles).checkpoint()
    mixed = mixed_groups(shared, _components(links)).checkpoint()
    split = split_by_hub(mixed, shingles).checkpoint()
    with_hub = split.where((F.col("doc_id") != F.col("hub")) & _enough(F.col("with_hub"), F.col("n_shingles") + F.col("n_hub")))
    found = linked_pairs(remaining_pairs(mixed, split), shingles).union(with_hub.select(*_pair("doc_id", "hub")))
    labels = _components(links.union(found).checkpoint())
    members = (
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*sets).agg(F.min("doc_id").alias("node"))
        .join(labels, "node", "left")
        .select(*sets, F.coalesce("label", "node").alias("component_id"))
    )
    return (
        signed.drop("signatures")
        .join(members, sets, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, that of the smallest ``doc_id``, with all its columns.

    Of rows that share a ``doc_id`` one stays.  Rows without an id all stay.
    """
    groups = group_near_duplicates(docs).checkpoint()
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id", "component_id").count().where("count > 1 and doc_id = component_id").select("doc_id").distinct()
    kept = _matching(docs, copies.union(repeated), "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(_matching(docs, repeated, "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(*docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates among all documents."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
