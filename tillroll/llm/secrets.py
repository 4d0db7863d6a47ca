"""Find credentials in texts with one pass over their bytes for all rules.

One automaton for all rules gives the places where their matches begin.  The
rule's pattern, applied at such a place only, then tells where the match ends.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import text_blocks
from tillroll.llm.automaton import SEPARATOR, Automaton
from tillroll.llm.spans import Span, span_columns
from tillroll.llm.tables import read_corpus_table

KINDS = ["assign", "access", "hex"]

KEYWORD = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"

# Kind: (pattern, group that must be long enough, its least length).
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (KEYWORD + r"([A-Za-z0-9+/_.=-]+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    # Well-known key formats, found besides the three above.
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----", 0, 0),
    "repository_token": (r"gh[opsu]_[A-Za-z0-9]{36,}", 0, 0),
    "chat_token": (r"xox[abps]-[0-9A-Za-z-]{10,}", 0, 0),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 0),
}
# The automaton leaves the length of these to the pattern: counting it beside the other rules takes thousands of states.
UNCOUNTED = {"repository_token": r"gh[opsu]_[A-Za-z0-9]+", "chat_token": r"xox[abps]-[0-9A-Za-z-]+"}

_PATTERNS = {kind: re.compile(pattern, re.A) for kind, (pattern, _, _) in RULES.items()}
_scanner: list[Automaton] = []


def scanner() -> Automaton:
    """The worker's automaton for all rules."""
    if not _scanner:
        _scanner.append(Automaton([UNCOUNTED.get(kind, pattern) for kind, (pattern, _, _) in RULES.items()]))
    return _scanner[0]


def matches_at(kind: str, text: str, places: list[int]) -> Iterator[Span]:
    """The matches of a rule that begin at ``places``, which ascend; none begins within another."""
    _, group, least = RULES[kind]
    i = 0
    while i < len(places):
        m = _PATTERNS[kind].match(text, places[i])
        if m and len(m[group]) >= least:
            yield kind, *m.span()
        i = bisect_left(places, m.end(), i) if m else i + 1


def find_secrets(texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
    """The spans of the three base rules, and all spans, of each text by start; a null text has none."""
    kinds = list(RULES)
    for row, data, offsets in text_blocks(texts):
        parted = np.insert(data, offsets[1:-1], SEPARATOR)
        at, bits = scanner().scan(parted)
        begins = offsets + np.arange(len(offsets))
        until = np.searchsorted(at, begins).tolist()
        characters = np.cumsum((parted & 0xC0) != 0x80) if len(at) else at
        for i, (first, last) in enumerate(zip(until, until[1:])):
            spans = []
            if first < last:
                text = texts[row + i].as_py()
                places = characters[at[first:last]] - characters[begins[i]]
                for number, kind in enumerate(kinds):
                    spans += matches_at(kind, text, places[(bits[first:last] >> number & 1) == 1].tolist())
                spans.sort(key=lambda s: (s[1], kinds.index(s[0])))
            yield [s for s in spans if s[0] in KINDS], spans


def tag_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with counts and places of secrets in ``text``.

    Counts and ``base_sha256`` cover assignments, access keys and long
    hexadecimal strings; ``spans`` also lists other key formats.  Null and
    empty texts have none.  Other columns are ignored.
    """
    return span_columns(docs, find_secrets, KINDS)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other columns stay, but ``n_chars`` follows.

    Null and empty texts hold no secret and stay as they are.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = batch.column(place)
            changed = {}
            for i, (_, spans) in enumerate(find_secrets(texts)):
                if spans:
                    text, parts, done = texts[i].as_py(), [], 0
                    for _, start, end in spans:
                        if start >= done:
                            parts += [text[done:start], mark]
                        done = max(done, end)
                    changed[i] = "".join(parts) + text[done:]
            if changed:
                new = pa.array([changed.get(i) for i in range(len(texts))], texts.type)
                hit = pa.array([i in changed for i in range(len(texts))])
                columns = [c if k != place else pc.if_else(hit, new, texts) for k, c in enumerate(batch.columns)]
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield batch

    redacted = docs.mapInArrow(redact, docs.schema)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag secrets in every document."""
    return tag_secrets(read_corpus_table(spark, data_dir, "documents"))
