"""A Merkle manifest of a document table: one digest for all of it, and a short proof for each document.

The documents of a language are the leaves of a tree in which every node is the
digest of up to ``RUN`` nodes below it; the languages' trees meet in one root.
On each level a node finds its siblings by an equijoin with the places it
computes for them, and the first node of each run yields the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

# Nodes under one parent.
RUN = 8

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def document_digest() -> Column:
    """SHA-256 of a document's fields, each as byte count and value, or ``-`` for null."""
    values = [F.col(name).cast("string") for name in FIELDS]
    marked = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def digest_leaves(docs: DataFrame) -> DataFrame:
    """(branch, doc_id, copy, digest) of every row; ``copy`` counts rows that share language and id, by digest.

    ``branch`` is the language in a form that sorts null first.
    """
    branch = F.coalesce(F.concat(F.lit("+"), F.col("lang")), F.lit("")).alias("branch")
    same = Window.partitionBy("branch", "doc_id").orderBy("digest")
    return docs.select(branch, "doc_id", document_digest().alias("digest")).withColumn("copy", F.row_number().over(same))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``place`` in its branch, from 0, and the branch's size ``n``.

    Rows are dealt out by ranges, so a branch may span many tasks; places
    follow from the row numbers in the ranges and the ranges' sizes.
    """
    row = F.monotonically_increasing_id()
    ranged = nodes.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order).withColumn("row", row).checkpoint()
    ranged = ranged.withColumn("range", F.shiftright("row", 33))
    sizes = ranged.groupBy("branch", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    branch = Window.partitionBy("branch")
    before = F.sum("size").over(branch.orderBy("range")) - F.col("size")
    starts = sizes.select("branch", "range", (before - F.col("first")).alias("shift"), F.sum("size").over(branch).alias("n"))
    return ranged.join(starts, ["branch", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _joined(siblings: Column, side: Column) -> Column:
    """The digests of the siblings on one side, one after the other."""
    return F.aggregate(F.filter(siblings, lambda s: side == (s["at"] < F.col("place"))), F.unhex(F.lit("")), lambda all, s: F.concat(all, s["digest"]))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests of the run's nodes ``left`` and ``right`` of each node."""
    first = F.col("place") - F.col("place") % RUN
    others = F.array(*[first + (F.col("place") + shift) % RUN for shift in range(1, RUN)])
    wanted = nodes.where("n > 1").select("branch", "place", "n", F.explode(others).alias("at")).where("at < n").drop("n")
    siblings = (
        wanted.join(nodes.select("branch", F.col("place").alias("at"), "digest"), ["branch", "at"])
        .groupBy("branch", "place")
        .agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("siblings"))
    )
    none = F.array().cast("array<struct<at: long, digest: binary>>")
    return (
        nodes.join(siblings, ["branch", "place"], "left")
        .withColumn("siblings", F.coalesce("siblings", none))
        .withColumn("left", _joined(F.col("siblings"), F.lit(True)))
        .withColumn("right", _joined(F.col("siblings"), F.lit(False)))
        .drop("siblings")
    )


def _parent_digest(digest: Column, left: Column, right: Column) -> Column:
    return F.sha2(F.concat(_hex(left), digest, _hex(right)), 256)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The trees' nodes, level by level, up to that on which every branch has one node."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    levels = [_with_siblings(leaves).checkpoint()]
    while most > 1:
        most = -(-most // RUN)
        parents = levels[-1].where((F.col("n") > 1) & (F.col("place") % RUN == 0)).select(
            "branch",
            (F.col("place") / RUN).cast("long").alias("place"),
            F.ceil(F.col("n") / RUN).alias("n"),
            F.unhex(_parent_digest(_hex(F.col("digest")), F.col("left"), F.col("right"))).alias("digest"),
        )
        levels.append(_with_siblings(parents).checkpoint())
    return levels


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with each node's ``proof``: its siblings and those of all nodes above it.

    ``tops`` has, by branch, what the branch's highest node passes down.
    """
    passed = [name for name in tops.columns if name != "branch"]
    above = None
    for level in reversed(levels):
        found = level.where("n = 1").join(tops, "branch")
        if above is not None:
            parents = above.select("branch", F.col("place").alias("parent"), *passed)
            below = level.where("n > 1").withColumn("parent", (F.col("place") / RUN).cast("long")).join(parents, ["branch", "parent"])
            found = found.unionByName(below.withColumn("proof", F.concat(F.array(F.struct("left", "right")), "proof")).drop("parent"))
        above = found
    return above


def build_manifest(docs: DataFrame) -> DataFrame:
    """(doc_id, branch, copy, leaf, subroot, root, proof) for every row of ``docs``.

    ``leaf`` is the digest of the row's fields, ``subroot`` that of its
    language, ``root`` that of the table.  ``proof`` has, from the leaf's level
    up, the digests that stand to the ``left`` and ``right`` of the node.
    Leaves stand in the order of ``doc_id``, null first; rows that share an id
    are ordered by digest and told apart by ``copy``.  Nulls differ from empty
    texts.  An empty table has no rows.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    leaves = _numbered(digest_leaves(docs), "doc_id", "copy").checkpoint()
    levels = _levels(leaves.select("branch", "place", "n", "digest"))
    subroots = reduce(DataFrame.unionByName, [level.where("n = 1").select("branch", "digest") for level in levels])
    all_branches = _numbered(subroots.select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest"), "name").checkpoint()
    trunk = _levels(all_branches.select("branch", "place", "n", "digest"))
    root = trunk[-1].select("branch", F.col("digest").alias("root"), F.array().cast("array<struct<left: binary, right: binary>>").alias("proof"))
    tops = (
        _with_proofs(trunk, root).join(all_branches.select("place", "name"), "place")
        .select(F.col("name").alias("branch"), F.col("digest").alias("subroot"), "root", "proof")
    )
    proofs = _with_proofs(levels, tops).select("branch", "place", "subroot", "root", "proof")
    return leaves.join(proofs, ["branch", "place"]).select(
        "doc_id", "branch", "copy", _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"), "proof"
    )


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_hex(s["left"]), _hex(s["right"]))), ""), 256)


def verify_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """The manifest's rows with the root that the rows of ``docs`` lead to, and whether it is the manifest's.

    Rows meet by language, id and copy.  A document that is missing from
    ``docs`` has a null ``folded_root`` and isn't verified; documents that the
    manifest lacks are left out.
    """
    shown = digest_leaves(docs).withColumnRenamed("digest", "shown")
    keys = [F.col(f"m.{key}").eqNullSafe(F.col(f"d.{key}")) for key in ("branch", "doc_id", "copy")]
    folded = F.aggregate("proof", _hex(F.col("shown")), lambda digest, s: _parent_digest(digest, s["left"], s["right"]))
    return (
        manifest.alias("m").join(shown.alias("d"), keys, "left").select("m.*", folded.alias("folded_root"))
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
    )
