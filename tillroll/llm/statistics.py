"""Statistics of whole texts that quality rules and classifiers read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.arrays import scramble, segment_hashes, text_blocks, windows, words

# Symbols that prose hardly uses.
SYMBOLS = b"#*$%&|<>"

REPEAT_WINDOW = 5

STATISTICS = [
    "n_words",  # runs of characters other than space and tab to carriage return
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in runs of five words that occur twice or more
    "n_lines",  # lines with a word
    "n_distinct_words",
    "n_capitals",  # A to Z
    "n_digits",
    "n_stops",  # full stops, commas
    "n_marks",  # exclamation and question marks
]


def _mask(characters: bytes) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(characters)] = True
    return mask


_COUNTED = {
    "n_symbols": _mask(SYMBOLS),
    "n_capitals": _mask(bytes(range(65, 91))),
    "n_digits": _mask(b"0123456789"),
    "n_stops": _mask(b".,"),
    "n_marks": _mask(b"!?"),
}


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def block_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics of each row of a block."""
    rows = np.arange(len(offsets) - 1)
    starts, ends, first = words(data, offsets)
    found = {name: _per_row(mask[data], offsets) for name, mask in _COUNTED.items()}
    found["n_words"] = np.diff(first)
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    found["word_chars"] = _per_row(leads[ends] - leads[starts], first)

    hashes = segment_hashes(data, starts, ends)
    row_of_word = np.repeat(rows, found["n_words"])
    keys = hashes ^ scramble(row_of_word.astype(np.uint64) + np.uint64(1))
    found["n_distinct_words"] = _distinct(keys, row_of_word, len(rows))

    runs = windows(hashes, REPEAT_WINDOW)
    whole = np.arange(len(runs)) + REPEAT_WINDOW <= first[1:][row_of_word[: len(runs)]]
    at = np.flatnonzero(whole)
    codes, _ = pd.factorize(runs[at] ^ scramble(row_of_word[at].astype(np.uint64) + np.uint64(1)))
    repeated = at[np.bincount(codes)[codes] > 1] if len(codes) else at
    edges = np.zeros(len(starts) + 1, np.int64)
    edges[repeated] += 1
    np.subtract.at(edges, repeated + REPEAT_WINDOW, 1)
    found["n_repeat_words"] = _per_row(np.cumsum(edges[:-1]) > 0, first)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    row_of_line = np.searchsorted(offsets, line_starts, "right") - 1
    keys = segment_hashes(data, line_starts, line_ends) ^ scramble(row_of_line.astype(np.uint64) + np.uint64(1))
    found["n_lines"] = np.bincount(row_of_line, minlength=len(rows))
    found["n_dup_lines"] = found["n_lines"] - _distinct(keys, row_of_line, len(rows))
    return found


def _distinct(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    codes, distinct = pd.factorize(keys)
    owner = np.zeros(len(distinct), np.int64)
    owner[codes] = rows
    return np.bincount(owner, minlength=n)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as one column ``document``, with the STATISTICS of its ``text`` beside it.

    A null text counts as empty and has zeros.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.column(0)
            for row, data, offsets in text_blocks(documents.field("text")):
                found = block_statistics(data, offsets)
                columns = [pa.array(found[name].astype(np.int64)) for name in STATISTICS]
                yield pa.RecordBatch.from_arrays(
                    [documents.slice(row, len(offsets) - 1), *columns], ["document", *STATISTICS]
                )

    rows = docs.select(F.struct("*").alias("document"))
    schema = T.StructType(rows.schema.fields + [T.StructField(name, T.LongType()) for name in STATISTICS])
    return rows.mapInArrow(measure, schema)


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, the STATISTICS) for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                found = block_statistics(data, offsets)
                columns = [batch.column(0).slice(row, len(offsets) - 1)]
                columns += [pa.array(found[name].astype(np.int64)) for name in STATISTICS]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS))
