"""Near-duplicate embeddings by quantised random projections and exact cosines.

Unit vectors with a high cosine are close, and a random projection cut into
steps of fixed width mostly puts close vectors on the same step.  Vectors that
agree on all projections of a table share a bucket.  Buckets are compared as
matrices, large ones in pairs of blocks, and give back counts and one link per
vector, so nothing grows with the square of a group but the arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import scramble
from tillroll.llm.tables import read_corpus_table
from tillroll.operators.graph import connected_components
from tillroll.session import ensure_checkpoint_dir

MIN_COSINE = 0.93

# A pair right at the limit meets in one of the tables with a probability of 0.98, a closer pair with more.
TABLES = 32
PROJECTIONS = 14
STEP = 2.2

# Vectors of a bucket that are compared at once, against as many.
BLOCK = 1024


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def bucket_keys(classes: DataFrame) -> DataFrame:
    """``classes`` (vec_id, copies, label, embedding) with the bucket of each table in ``keys``."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                draw = np.random.default_rng(size)
                directions = draw.standard_normal((size, TABLES * PROJECTIONS))
                shifts = draw.uniform(0, STEP, TABLES * PROJECTIONS)
                steps = np.floor((_unit(_matrix(part.column(3), size)) @ directions + shifts) / STEP).astype(np.int64)
                steps = steps.view(np.uint64).reshape(-1, TABLES, PROJECTIONS)
                keys = np.tile(np.arange(TABLES, dtype=np.uint64) + np.uint64(TABLES * size), (len(steps), 1))
                keys = scramble(keys) + part.column(2).to_numpy().astype(np.int64).view(np.uint64)[:, None]
                for k in range(PROJECTIONS):
                    keys = scramble(keys) + steps[:, :, k]
                offsets = pa.array(np.arange(len(steps) + 1) * TABLES, pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(scramble(keys).view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "keys"])

    return classes.mapInArrow(project, "vec_id long, copies long, label int, embedding array<float>, keys array<long>")


def compare_bucket(members: pa.Table, table: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within one bucket: vectors that have any, how many, and one member of each one's component.

    Pairs that met in an earlier table are left to it.
    """
    ids, copies, blocks = (members.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
    lists = members.column("embedding").combine_chunks()
    keys = _matrix_of_keys(members.column("keys").combine_chunks())
    vectors = _unit(_matrix(lists, len(lists[0])))
    near = vectors @ vectors.T >= MIN_COSINE
    np.fill_diagonal(near, False)
    if blocks.min() != blocks.max():
        near &= blocks[:, None] != blocks[None, :]
    for earlier in range(table):
        if not near.any():
            break
        near &= keys[:, earlier, None] != keys[None, :, earlier]
    linked = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(linked, linked)]
    roots = np.arange(len(linked))
    while len(linked):
        offered = np.minimum(roots, np.where(near, roots[None, :], len(linked)).min(axis=1))
        if (offered == roots).all():
            break
        roots = offered
    return ids[linked], near @ copies[linked], ids[linked][roots]


def _matrix_of_keys(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, TABLES)


def bucket_links(keyed: DataFrame) -> DataFrame:
    """(vec_id, links, root) for each bucket in which a vector has links."""
    places = keyed.select("vec_id", F.posexplode("keys").alias("table", "key"))
    sizes = places.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    members = (
        places.join(sizes, "key")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
        .withColumn("against", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", "table", "vec_id", "block", F.least("block", "against").alias("low"), F.greatest("block", "against").alias("high"))
        .join(keyed.select("vec_id", "copies", "embedding", "keys"), "vec_id")
    )
    group = ["key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # a bucket may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            marks = np.column_stack([rows.column(c).to_numpy() for c in group])
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist()]
            yield from _results(rows, cuts)
            rest = rows.slice(cuts[-1])
        if rest is not None:
            yield from _results(rest, [0, len(rest)])

    def _results(rows: pa.Table, cuts: list[int]) -> Iterator[pa.RecordBatch]:
        found = []
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                members = rows.slice(start, end - start)
                result = compare_bucket(members, members.column("table")[0].as_py())
                if len(result[0]):
                    found.append(result)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["vec_id", "links", "root"])

    ordered = members.repartition(*group).sortWithinPartitions(*group)
    return ordered.mapInArrow(compare, "vec_id long, links long, root long")


def link_near_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Vectors link if their labels are equal and their cosine is at least 0.93.
    ``component_id`` is the smallest ``vec_id`` reachable by links, and only
    that vector is ``kept``.  Vectors that are null, zero or hold a null or
    non-finite component, and those with a null label or id, link with nothing.
    Rows that share a ``vec_id`` fall into one component.  Other columns are
    ignored.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    digests = [F.xxhash64("label", "embedding").alias("digest"), F.xxhash64("embedding", "label", F.lit(1)).alias("digest_2")]
    usable = embeddings.where(sound).select("vec_id", "label", "embedding", *digests)
    # Equal vectors are one from here on.
    classes = usable.groupBy("digest", "digest_2").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    keyed = bucket_keys(classes.select("vec_id", "copies", "label", "embedding")).checkpoint()
    links = bucket_links(keyed).checkpoint()
    edges = links.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")).where("src != dst").distinct()
    labels = connected_components(links.select(F.col("vec_id").alias("node")).distinct(), edges)
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = (
        classes.select("digest", "digest_2", "vec_id", "copies")
        .join(counted, "vec_id", "left")
        .join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "digest", "digest_2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("label", "vec_id").alias("component_id"),
        )
    )
    rows = embeddings.select("vec_id", *[F.when(F.coalesce(sound, F.lit(False)), d).alias(n) for d, n in zip(digests, ["digest", "digest_2"])])
    return (
        rows.join(groups, ["digest", "digest_2"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-duplicate embeddings."""
    return link_near_vectors(read_corpus_table(spark, data_dir, "embeddings"))
