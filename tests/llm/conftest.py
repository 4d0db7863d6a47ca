"""Small tables with awkward rows for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

# Python workers import the package too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


def prose(seed: int, words: int) -> str:
    """Made-up prose with stops, for tests only."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) + "," * (i % 9 == 8) for i in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, repeated, very long and odd texts."""
    base = prose(1, 300)
    return [
        (1, base), (2, base), (3, base.replace("a", "A", 40)), (4, None), (5, ""), (6, " \n\t "), (7, "one two"), (8, "One  TWO"),
        (9, "don't 'steal' it's 12a3 x² İstanbul été 日本語\n\n  end "), (10, prose(2, 20_000)), (11, "x" * 30_000),
        (12, prose(3, 60) + "\n" + prose(4, 9) + "\n" + prose(4, 9)), (12, prose(3, 60)), (None, prose(5, 50)), (13, "### " * 40),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names clash with the operators' own."""
    rows = [(i, t, "x", "y", 0.5, -1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, signature string, score double, n_words int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
