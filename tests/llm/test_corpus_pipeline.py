"""What each stage of the corpus pipeline keeps, drops and changes."""

from __future__ import annotations

import os
from itertools import combinations

import pyarrow as pa
import pytest
from test_near_copies import components, shingles
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import quality_classifier, quality_rules, secrets
from tillroll.llm.tables import read_corpus_table, word_tokenizer


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def steps(spark, folder):
    """The documents, then the rows that each stage returns."""
    docs = read_corpus_table(spark, folder, "documents").checkpoint()
    found = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        found[name] = docs
    return found


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_quality_stages_drop_what_their_operators_reject(spark, folder, steps):
    labels = read_corpus_table(spark, folder, "labels")
    good = quality_classifier.score_quality(steps["documents"], labels).where("predicted = 1").select("doc_id").collect()
    assert texts_of(steps["quality_classifier"]).keys() == {r.doc_id for r in good}
    fine = quality_rules.judge_quality(steps["quality_classifier"]).where("kept").select("doc_id").collect()
    kept = texts_of(steps["quality_rules"])
    assert kept.keys() == {r.doc_id for r in fine} and all(kept.values())
    marks = {r.doc_id: r.quality for r in labels.where("quality is not null").collect()}
    assert sum(marks.get(i) == 0 for i in kept) <= 0.05 * list(marks.values()).count(0)
    assert sum(marks.get(i) == 1 for i in kept) >= 0.9 * list(marks.values()).count(1)


def test_one_document_of_each_group_stays(steps):
    before, after = texts_of(steps["quality_rules"]), texts_of(steps["near_duplicates"])
    sets = {i: shingles(text) for i, text in before.items()}
    links = []
    for a, b in combinations(sets, 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if 100 * small >= 75 * large and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            links.append((a, b))
    groups = components(sets, links)
    assert after == {i: text for i, text in before.items() if groups[i] == i}
    assert len(after) < len(before)


def test_secrets_are_blotted_out_and_all_tokens_packed(steps):
    before, after = texts_of(steps["near_duplicates"]), texts_of(steps["secrets"])
    assert before.keys() == after.keys() and steps["secrets"].columns == steps["documents"].columns
    found = dict(zip(before, secrets.find_secrets(pa.array(before.values())), strict=True))
    assert all((before[i] != after[i]) == bool(spans) for i, (_, spans) in found.items())
    assert not any(spans for _, spans in secrets.find_secrets(pa.array(after.values())))
    tokenizer = Tokenizer.from_file(word_tokenizer())
    tokenizer.encode_special_tokens = True
    want = {i: len(e.ids) + 1 for i, e in zip(after, tokenizer.encode_batch(list(after.values()), add_special_tokens=False), strict=True)}
    packed = steps["packing"].groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, packed)) == want


def test_a_run_returns_the_last_stage(spark, folder, steps):
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect()) == sorted(r.doc_id for r in steps["packing"].collect())
