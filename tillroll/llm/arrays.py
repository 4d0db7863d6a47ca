"""Vectorised text work on Arrow batches: words, pieces and their hashes.

A batch arrives as one UTF-8 buffer with offsets.  The functions here find
words or tokenizer pieces as start and end positions in that buffer and hash
each of them with a few array operations, so no Python string is made for a
word that was seen before.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Bytes per block: bounds the temporary arrays; a longer text makes a longer block.
BLOCK_BYTES = 1_000_000

# Pieces whose ids a worker keeps; those not met for longest go first.
CACHE_ENTRIES = 400_000

# The Unicode White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_MIX = np.random.default_rng(20240229).integers(1, 2**63, 0x110000, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if len(kept) <= 4 * BLOCK_BYTES:
            _powers[base] = kept
    return kept[:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def segment_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``symbols[start:end]`` for each segment, wherever it stands."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(_MIX[symbols] * _power(_BASE, len(symbols)), out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * _power(_INVERSE, len(symbols) + 1)[starts])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into blocks: (first row, bytes, row offsets in them).

    Null texts count as empty.  Memory that Arrow keeps of earlier batches goes
    back to the system first: all workers of a machine share it.
    """
    pa.default_memory_pool().release_unused()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


_BYTE_SPACE = np.zeros(256, bool)
_BYTE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between blanks (space, tab to carriage return): starts, ends, and each row's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BYTE_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbouring values."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return scramble(total)


LETTER, NUMBER, BLANK, OTHER = 0, 1, 2, 3


def _classes() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        first = unicodedata.category(chr(code))[0]
        if first == "L":
            kinds[code] = LETTER
        elif first == "N":
            kinds[code] = NUMBER
    kinds[WHITE_SPACE] = BLANK
    return kinds


_tables: dict[str, np.ndarray] = {}


def _table(name: str, build: Callable[[], np.ndarray]) -> np.ndarray:
    if name not in _tables:
        _tables[name] = build()
    return _tables[name]


def _lower() -> np.ndarray:
    return np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)], np.uint32)


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block's code points, and the row offsets among them."""
    leads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), leads[offsets]


def lower_composed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points after canonical composition and lower-casing, character by character."""
    text = data.tobytes().decode()
    if "İ" in text or not unicodedata.is_normalized("NFC", text):
        # Row by row, so that nothing composes across rows.
        raw = data.tobytes()
        rows = [
            unicodedata.normalize("NFC", raw[a:b].decode()).replace("İ", "i̇")
            for a, b in zip(offsets[:-1], offsets[1:])
        ]
        data = np.frombuffer("".join(rows).encode(), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(r.encode()) for r in rows])]).astype(np.int64)
    codes, at = code_points(data, offsets)
    return _table("lower", _lower)[codes], at


def pieces(codes: np.ndarray, offsets: np.ndarray, spaced: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces that a tokenizer encodes one by one.

    Pieces are runs of letters, of numbers and of other characters, with the
    English contractions ``'s 't 're 've 'm 'll 'd`` apart.  ``spaced`` keeps
    blanks: one space goes with the run after it, and a longer run of blanks
    gives up its last one.  Otherwise blanks are dropped and each number
    character is a piece of its own.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = _table("classes", _classes)[codes]
    first = np.zeros(n + 1, bool)  # of a row
    first[offsets] = True
    begins = np.ones(n + 1, bool)
    begins[1:n] = (kinds[1:] != kinds[:-1]) | first[1:n]
    apostrophes = np.flatnonzero(codes == 0x27)
    apostrophes = apostrophes[begins[apostrophes] & begins[apostrophes + 1] & ~first[apostrophes + 1]]
    if spaced:
        blank = kinds == BLANK
        # The last blank before other text stands alone or with that text.
        last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~first[1:n])
        begins[last] = True
        joined = last[codes[last] == 0x20]
        begins[joined + 1] = False
        apostrophes = apostrophes[begins[apostrophes]]
    else:
        begins[:n] |= kinds == NUMBER
    for at in apostrophes.tolist():
        ends = at + 1
        while ends < n and ends < at + 3 and kinds[ends] == LETTER and not first[ends]:
            ends += 1
        after = "".join(map(chr, codes[at + 1 : ends].tolist()))
        size = 1 if after[:1] in ("s", "t", "m", "d") and after else 2 if after in ("re", "ve", "ll") else 0
        if size:
            begins[at + 1] = False
            begins[at + 1 + size] = True
    starts = np.flatnonzero(begins[:n])
    ends = np.append(starts[1:], n)
    if not spaced:
        kept = kinds[starts] != BLANK
        starts, ends = starts[kept], ends[kept]
    return starts, ends


def concatenated(flat: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join segments of ``flat``, which holds segments of the given sizes in order.

    Returns the joined values and where each pick starts, with the end last.
    """
    lengths = sizes[picks]
    until = np.concatenate([[0], np.cumsum(lengths)])
    shifts = (np.cumsum(sizes) - sizes)[picks] - until[:-1]
    return flat[np.repeat(shifts, lengths) + np.arange(until[-1])], until


class PieceCache:
    """Token ids of encoded pieces, by the pieces' hashes.

    Entries move to the younger of two halves when they are met again.  When
    that half is full, the older one, with what was not met since, is dropped.
    """

    def __init__(self) -> None:
        self.younger: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def find(self, keys: list[int]) -> list[bytes | None]:
        """The ids of each piece, or None."""
        if len(self.younger) + len(keys) > CACHE_ENTRIES // 2:
            self.younger, self.older = {}, self.younger
        found = list(map(self.younger.get, keys))
        for i, key in enumerate(keys):
            if found[i] is None and (ids := self.older.get(key)) is not None:
                found[i] = self.younger[key] = ids
        return found


def encode_block(
    codes: np.ndarray,
    offsets: np.ndarray,
    spaced: bool,
    cache: PieceCache,
    encode: Callable[[list[str]], list[bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows of a block, and the row offsets among them.

    ``encode`` turns the pieces that ``cache`` lacks into little-endian
    unsigned 32-bit ids.  Pieces are told apart by their 64-bit hash.
    """
    starts, ends = pieces(codes, offsets, spaced)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    inverse, distinct = pd.factorize(segment_hashes(codes, starts, ends))
    keys = distinct.tolist()
    found = cache.find(keys)
    missing = np.array([i for i, known in enumerate(found) if known is None], np.int64)
    if len(missing):
        where = np.empty(len(keys), np.int64)
        where[inverse[::-1]] = np.arange(len(inverse))[::-1]
        spans = zip(starts[where[missing]].tolist(), ends[where[missing]].tolist())
        texts = [codes[a:b].tobytes().decode("utf-32-le") for a, b in spans]
        for i, ids in zip(missing.tolist(), encode(texts)):
            found[i] = cache.younger[keys[i]] = ids
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    ids, until = concatenated(np.frombuffer(b"".join(found), np.uint32), sizes, inverse)
    return ids, until[np.searchsorted(starts, offsets)]
