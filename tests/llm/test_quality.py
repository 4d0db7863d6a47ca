"""Quality statistics against direct counts, and verdicts on labelled and made-up texts."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import quality_classifier, quality_rules
from tillroll.llm.tables import read_corpus_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words, seen, repeats = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often, covered = Counter(runs), set()
    for k, run in enumerate(runs):
        if often[run] > 1:
            covered.update(range(k, k + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def test_statistics_equal_direct_counts(docs, texts, no_docs):
    rows = quality_rules.judge_quality(docs).collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter((i, *counted(t)) for i, t in texts)
    assert all(not (r.base_failed and r.kept) for r in rows)
    verdicts = {r.doc_id: r.kept for r in rows}
    assert verdicts[1] and verdicts[10] and not verdicts[4] and not verdicts[13]
    assert quality_rules.judge_quality(no_docs).count() == 0
    assert quality_rules.drop_by_rules(docs).columns == docs.columns


def test_classifier_ranks_held_out_documents(spark, docs, no_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = read_corpus_table(spark, folder, "labels")
    scored = quality_classifier.score_quality(read_corpus_table(spark, folder, "documents"), labels)
    held = scored.where("held_out").join(labels.where("quality is not null"), "doc_id").select("quality", "predicted").collect()
    assert len(held) > 20 and sum(q == p for q, p in held) >= 0.95 * len(held)
    # Without labels every text gets the same score.
    plain = quality_classifier.score_quality(docs, labels.limit(0))
    assert plain.agg(F.min("score"), F.max("score"), F.count("*")).first() == (0.5, 0.5, docs.count())
    assert quality_classifier.score_quality(no_docs, labels).count() == 0
