"""Columns for spans that detectors find in texts."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of all spans, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def span_columns(
    docs: DataFrame, find: Callable[[pa.Array], Iterator[tuple[list[Span], list[Span]]]], kinds: list[str]
) -> DataFrame:
    """(doc_id, n_<kind>..., base_sha256, spans) for every row of ``docs``.

    ``find`` gives the base spans and all spans of each text of a column.  The
    counts and the digest cover the base spans, ``spans`` lists all.
    """

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find(batch.column(1)))
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in kinds]
            digests = pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in found], pa.string())
            texts = pa.array([joined(spans) for _, spans in found], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, digests, texts],
                ["doc_id", *[f"n_{k}" for k in kinds], "base_sha256", "spans"],
            )

    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in kinds) + ", base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(detect, schema)
