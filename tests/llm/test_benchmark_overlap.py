"""Benchmark passages in documents against a walk over all windows."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import benchmark_overlap as overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def occurrences(text, items):
    """The document's words, the places of those in an item's window, and the items found."""
    own, hits, found = words(text), set(), set()
    for item_id, item in items:
        width = min(10, len(item))
        windows = {tuple(item[k : k + width]) for k in range(len(item) - width + 1)} if item else set()
        for k in range(len(own) - width + 1):
            if tuple(own[k : k + width]) in windows:
                hits.update(range(k, k + width))
                found.add(str(item_id))
    return len(own), len(hits), sorted(found)


@pytest.fixture(scope="module")
def items(texts):
    """Passages of the documents, whole short items, and items that occur nowhere."""
    long = words(texts[0][1])
    rows = [
        (1, " ".join(long[20:60])), (2, " ".join(long[:10]).upper()), (3, "ONE two"), (4, "two one"), (5, None), (6, " .,"),
        (7, " ".join(long[5:14] + ["zzz"] + long[14:20])), (8, "日本語"), (9, "x" * 30_000), (1, "two"), (None, " ".join(long[30:45])),
    ]
    return [(i, t, "z") for i, t in rows]


def test_hits_equal_a_walk_over_all_windows(spark, texts, docs, no_docs, items, monkeypatch):
    draw = random.Random(2)
    long = words(texts[0][1])
    # Made-up texts with parts of the items between other words, cut at all places.
    mixed = [(50 + k, " ".join(long[100:110] + long[(a := draw.randrange(50)) : a + draw.randrange(25)] + ["é1"] + long[:9])) for k in range(40)]
    table = spark.createDataFrame([(*t, "q") for t in mixed], "doc_id long, text string, words string").unionByName(docs.selectExpr("doc_id", "text", "'q' words"))
    benchmark = spark.createDataFrame(items, "item_id long, text string, item string")
    tokens = [(i, words(t)) for i, t, _ in items]
    want = sorted(((i is not None, i or 0), *occurrences(t, tokens)) for i, t in mixed + texts)
    want = [(i, n, hit, [x for x in found if x != "None"]) for i, n, hit, found in want]
    for rows in (overlap.BROADCAST_ROWS, 0):
        monkeypatch.setattr(overlap, "BROADCAST_ROWS", rows)
        found = overlap.find_benchmark_passages(table, benchmark).collect()
        assert sorted(((r.doc_id is not None, r.doc_id or 0), r.n_words, r.n_hit, r["items"]) for r in found) == want
    assert overlap.find_benchmark_passages(no_docs, benchmark).count() == 0
    clean = overlap.find_benchmark_passages(docs, benchmark.limit(0)).collect()
    assert len(clean) == len(texts) and not any(r.n_hit or r["items"] for r in clean)


def test_near_matches_bear_a_few_changed_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = [(1, item), (2, item.replace("eta theta", "eta then theta")), (3, item.replace("theta", "")), (4, " ".join(sorted(item.split() * 3)))]
    found = overlap.find_benchmark_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string")
    )
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {1: (["9"], ["9"]), 2: ([], ["9"]), 3: ([], []), 4: ([], [])}
