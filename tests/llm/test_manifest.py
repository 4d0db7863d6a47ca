"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tillroll.llm.manifest import FIELDS, build_manifest, proof_digest, verify_documents


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return sha(*("-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}" for name in FIELDS))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and the siblings that each needs to reach it."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(places):
            first = place - place % 8
            proofs[k] += nodes[first:place] + nodes[place + 1 : first + 8]
            places[k] = place // 8
        nodes = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def corpus(spark):
    """Branches of 1, 8, 9, 65 and 130 documents, one of them without a language; the texts are made up."""
    sizes = {None: 9, "": 1, "de": 65, "en": 130, "é": 8}
    rows = [(lang, k) for lang, size in sizes.items() for k in range(size)]
    rows = [(n * 7 % 1000, "" if n % 5 else None, lang, n if n % 3 else None, None if n % 11 == 0 else f"text É {n}", 0) for n, (lang, _) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, digest int").repartition(4)


def test_digests_and_proofs_equal_a_plain_tree(spark):
    docs = corpus(spark)
    found = build_manifest(docs).withColumn("siblings", proof_digest(F.col("proof"))).collect()
    branches = {}
    for row in sorted((r.asDict() for r in docs.collect()), key=lambda r: r["doc_id"]):
        branches.setdefault(row["lang"], []).append(row)
    order = sorted(branches, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf(row) for row in branches[lang]]) for lang in order]
    root, trunk = tree([subroot for subroot, _ in trees])
    want = {
        (row["doc_id"], leaf(row), subroot, root, sha(*proof, *above))
        for lang, (subroot, proofs), above in zip(order, trees, trunk) for row, proof in zip(branches[lang], proofs)
    }
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in found} == want and len(found) == len(want)


def test_only_changed_and_missing_documents_fail(spark):
    docs = corpus(spark)
    manifest = build_manifest(docs).checkpoint()
    changed = docs.where("doc_id != 14").withColumn("text", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text")))
    failed = {r.doc_id: r.folded_root for r in verify_documents(changed, manifest).where("not verified").collect()}
    assert set(failed) == {7, 14} and failed[7] and failed[14] is None


def test_awkward_rows_verify(docs, no_docs):
    docs, no_docs = (d.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("x"), "n_chars": F.lit(1)}) for d in (docs, no_docs))
    shown = verify_documents(docs, build_manifest(docs))
    assert shown.where("verified").count() == docs.count()
    assert build_manifest(no_docs).count() == 0
