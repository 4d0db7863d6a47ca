"""A quality classifier made of few readable rules over text statistics.

Shallow trees are fitted to labelled texts, every path in them becomes a rule
(a conjunction of thresholds), and a logistic regression with an absolute
penalty keeps the rules that matter.  The result is one column expression, so
scoring runs inside Spark's generated code.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.statistics import text_statistics, with_statistics
from tillroll.llm.tables import read_corpus_table
from tillroll.session import ensure_checkpoint_dir

# Inputs: shares of a text, zero where the divisor is.
FEATURES = {
    "words": "ln(1 + n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "try_divide(n_symbols, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "stops": "try_divide(n_stops, n_words)",
    "marks": "try_divide(n_marks, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "distinct_words": "try_divide(n_distinct_words, n_words)",
}

HELD_OUT_FOLDS = 5
MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3
TREES = 12
DEPTH = 3
PENALTY = 0.001

Rule = tuple[tuple[int, str, float], ...]


def held_out() -> Column:
    """True for the fifth of the ids that no model learns from; a null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def features(stats: DataFrame, key: str = "doc_id") -> DataFrame:
    """Column ``key`` and the FEATURES."""
    return stats.select(key, *[F.coalesce(F.expr(share), F.lit(0.0)).alias(name) for name, share in FEATURES.items()])


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root to a node in a tree's description, as (feature, comparison, value) conditions."""
    rules, path = [], []
    for indent, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", description, re.M):
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), (int(feature), sign, float(value))))
        rules.append(tuple(sorted(condition for _, condition in path)))
    return rules


def rule_column(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    names = list(FEATURES)
    conditions = [F.col(names[f]) <= v if sign == "<=" else F.col(names[f]) > v for f, sign, v in rule]
    return reduce(lambda a, b: a & b, conditions).cast("double")


def fit_rules(training: DataFrame, label: str = "label") -> Column:
    """Fit the rule ensemble to rows with the FEATURES and a 0/1 label; returns the score expression.

    With a single class, or no rows at all, the score is that class or 0.5.
    """
    training = training.persist()
    try:
        classes = sorted(r[0] for r in training.select(label).distinct().collect())
        if len(classes) < 2:
            return F.lit(float(classes[0]) if classes else 0.5)
        inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="inputs").transform(training)
        forest = RandomForestClassifier(
            labelCol=label, featuresCol="inputs", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=7
        ).fit(inputs)
        rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
        if not rules:
            return F.lit(training.agg(F.avg(label)).first()[0])
        columns = [f"rule_{i}" for i in range(len(rules))]
        held = training.select(F.col(label), *[rule_column(r).alias(c) for r, c in zip(rules, columns)])
        model = LogisticRegression(
            labelCol=label, featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=60
        ).fit(VectorAssembler(inputCols=columns, outputCol="rules").transform(held).select(label, "rules").coalesce(1))
    finally:
        training.unpersist()
    terms = [F.lit(float(w)) * rule_column(r) for w, r in zip(model.coefficients.toArray(), rules) if w]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept)))))


def fit_quality(rows: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Column:
    """Learn the score from ``rows`` (doc_id and the FEATURES) with a quality label.

    Takes at most ``max_rows`` documents, those of the lowest id hashes, and
    none that is held out.  Null labels are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out())
    known = known.select("doc_id", F.col("quality").cast("double").alias("label"))
    return fit_rules(rows.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``held_out``, ``score`` (0 to 1, higher for better texts) and ``predicted`` for every row of ``docs``.

    Only the text enters the score.  Null and empty texts are scored by their
    zero statistics.  Repeated rows get the same score.  Other columns are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = features(text_statistics(docs).checkpoint())
    scored = rows.select("doc_id", held_out().alias("held_out"), fit_quality(rows, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score of at least THRESHOLD, with all their columns.

    Null and empty texts are scored like any other, as texts without words.
    """
    score = fit_quality(features(text_statistics(docs)), labels)
    return features(with_statistics(docs), "document").where(score >= THRESHOLD).select("document.*")


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labelled ones."""
    return score_quality(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))
