"""Quality verdicts from rules that vote or abstain, weighed without labels.

Each rule looks at a text's statistics; where its condition holds it votes
good or bad, elsewhere it abstains.  Expectation-maximisation estimates how
often each rule is right from how the rules agree, and a text's verdict is its
posterior probability of being good.  The estimate needs only how often each
combination of votes occurs, so the driver sees one row per combination, of
which there are at most ``2 ** len(RULES)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.statistics import text_statistics, with_statistics
from tillroll.llm.tables import read_corpus_table
from tillroll.session import ensure_checkpoint_dir

# Rule: (votes good, condition).  A condition that is null counts as not met.
RULES: dict[str, tuple[bool, str]] = {
    "reads_as_prose": (
        True,
        "try_divide(n_symbols, n_words) < 0.05 and try_divide(n_capitals, word_chars) < 0.15 "
        "and try_divide(n_marks, n_words) < 0.2 and try_divide(n_stops, n_words) between 0.01 and 0.6",
    ),
    "varied_text": (
        True,
        "try_divide(n_distinct_words, n_words) >= 0.25 and try_divide(n_repeat_words, n_words) < 0.1 "
        "and try_divide(n_symbols, n_words) < 0.05 and try_divide(n_capitals, word_chars) < 0.15",
    ),
    "many_symbols": (False, "try_divide(n_symbols, n_words) >= 0.2"),
    "mostly_capitals": (False, "try_divide(n_capitals, word_chars) >= 0.4"),
    "exclaims": (False, "try_divide(n_marks, n_words) >= 0.5"),
    "repeats_lines": (False, "try_divide(n_dup_lines, n_lines) >= 0.4"),
    "repeats_runs": (False, "try_divide(n_repeat_words, n_words) >= 0.2"),
    "few_distinct_words": (False, "try_divide(n_distinct_words, n_words) <= 0.15"),
    "very_long_words": (False, "try_divide(word_chars, n_words) >= 20"),
}

# Belief before any text is seen: how often a rule's votes are right, and its weight against the votes seen.
PRIOR_ACCURACY = 0.9
PRIOR_WEIGHT = 0.5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_POSTERIOR = 0.5


def votes() -> list[Column]:
    """One boolean column per rule: whether it votes."""
    return [F.coalesce(F.expr(condition), F.lit(False)).alias(name) for name, (_, condition) in RULES.items()]


def estimate_posteriors(counts: dict[tuple[bool, ...], int], rounds: int = 100) -> dict[tuple[bool, ...], float]:
    """The probability of a good text for each combination of votes.

    Good and bad texts are held equally likely, so a text that no rule votes
    on has probability one half.
    """
    sides = [good for good, _ in RULES.values()]
    accuracy = [PRIOR_ACCURACY] * len(sides)
    for _ in range(rounds):
        weights = [math.log(a / (1 - a)) * (1 if good else -1) for a, good in zip(accuracy, sides)]
        posterior = {v: 1 / (1 + math.exp(-sum(w for w, voted in zip(weights, v) if voted))) for v in counts}
        before, accuracy = accuracy, []
        for rule, good in enumerate(sides):
            cast = sum(n for v, n in counts.items() if v[rule])
            right = sum(n * (posterior[v] if good else 1 - posterior[v]) for v, n in counts.items() if v[rule])
            prior = 1 + PRIOR_WEIGHT * cast
            accuracy.append((right + PRIOR_ACCURACY * prior) / (cast + prior))
        if max(abs(a - b) for a, b in zip(accuracy, before)) < 1e-9:
            break
    return posterior


def judge(stats: DataFrame, seen: DataFrame) -> DataFrame:
    """``stats`` with ``base_failed``, ``posterior`` and ``kept``, weighing the rules by their votes on ``seen``."""
    names = list(RULES)
    counts = seen.select(*votes()).groupBy(*names).count().collect()
    posteriors = estimate_posteriors({tuple(r[n] for n in names): r["count"] for r in counts})
    # One row per combination of votes.
    table = stats.sparkSession.createDataFrame(
        [(*v, p) for v, p in posteriors.items()], ", ".join(f"{n} boolean" for n in names) + ", posterior double"
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        stats.select("*", *votes())
        .join(F.broadcast(table), names)
        .drop(*names)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= MIN_POSTERIOR))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, the ``posterior`` of a good text and ``kept`` for every row.

    Texts of fewer than ten words, or with over a fifth of their words in
    repeated runs, fail whatever the votes say; null and empty texts are among
    them.  Repeated rows get the same verdict.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stats = text_statistics(docs).checkpoint()
    return judge(stats, stats).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"
    )


def drop_by_rules(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns; null and empty texts go."""
    return judge(with_statistics(docs), text_statistics(docs)).where("kept").select("document.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document."""
    return judge_quality(read_corpus_table(spark, data_dir, "documents"))
