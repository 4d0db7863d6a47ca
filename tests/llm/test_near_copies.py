"""Near-duplicate texts and vectors against all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tillroll.llm import near_duplicates, near_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("edits", [0.02, 0.03, 0.04])
def test_groups_equal_all_pairs(spark, texts, docs, no_docs, edits):
    near = [(100 + k, " ".join(w for n, w in enumerate(texts[0][1].split()) if n % 97 != k)) for k in range(30)]
    # Made-up variants of one text, most of them at about the limit from each other.
    draw = random.Random(3)
    base = texts[1][1].split()[:120]
    variants = [(200 + k, " ".join(draw.choice("xyz") if draw.random() < edits else w for w in base)) for k in range(60)]
    # Made-up excerpts of one text: each lies within the whole, few reach the limit with it.
    variants += [(300 + k, " ".join(base[k : 120 - 2 * k])) for k in range(25)]
    rows = [(i, t) for i, t in texts if i not in (None, 12)] + near + variants
    result = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: shingles(t) for i, t in rows}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = components(sets, links)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in result} == {(i, len(s), want[i]) for i, s in sets.items()}
    assert near_duplicates.group_near_duplicates(docs).count() == len(texts)
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i) == [1, 4, 5, 6, 7, 9, 10, 11, 12, 13] and ids.count(None) == 1


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(20, 32))
    vectors = [c + 0.05 * draw.normal(size=32) for c in centres for _ in range(6)] + [centres[0]] * 3
    rows = [(k, [float(np.float32(x)) for x in v], k % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, rows[0][1], None), (904, [1.0, None], 0), (905, [], 0)]
    frame = spark.createDataFrame([(*r, "z") for r in rows + odd], "vec_id long, embedding array<float>, label int, keys string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.link_near_vectors(frame).collect()}
    units = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows}
    links = [(a, b) for a, b in combinations(units, 2) if a % 2 == b % 2 and units[a] @ units[b] >= 0.93]
    want = components([r[0] for r in rows + odd], links)
    assert got == {k: (sum(k in link for link in links), c, k == c) for k, c in want.items()}
    assert near_vectors.link_near_vectors(frame.limit(0)).count() == 0
