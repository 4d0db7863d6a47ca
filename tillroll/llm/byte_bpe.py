"""Byte-level BPE encoding and decoding by replaying merges over all pieces at once.

Distinct pieces of many texts are laid out in one row of tokens.  An index
from merge to the positions of its pair drives the replay: merges are applied
in rank order, each to all its positions, and only the neighbours of a merged
pair enter the index anew.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.arrays import PieceCache, code_points, concatenated, encode_block, text_blocks
from tillroll.llm.tables import byte_ranks, read_corpus_table


class _Merges(dict):
    """From a pair of token ids to the id of both together, or -1; filled as pairs turn up."""

    def __init__(self, tokens: list[bytes]) -> None:
        super().__init__()
        self.tokens = tokens
        self.ranks = {t: rank for rank, t in enumerate(tokens)}

    def __missing__(self, pair: tuple[int, int]) -> int:
        left, right = pair
        rank = self.ranks.get(self.tokens[left] + self.tokens[right], -1) if left >= 0 and right >= 0 else -1
        self[pair] = rank
        return rank


def replay_merges(texts: list[bytes], merges: _Merges) -> list[list[int]]:
    """Token ids of each text: its bytes, merged by ascending rank, leftmost first."""
    row, ends = [-1], []
    single = [merges.ranks[bytes([b])] for b in range(256)]
    for text in texts:
        row += [single[b] for b in text]
        row.append(-1)  # parts two texts
        ends.append(len(row) - 1)
    after, before = list(range(1, len(row) + 1)), list(range(-1, len(row) - 1))
    index: dict[int, list[int]] = {}
    for at, pair in enumerate(zip(row, row[1:])):
        if (rank := merges[pair]) >= 0:
            index.setdefault(rank, []).append(at)
    queue = list(index)
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        places = sorted(index.pop(rank))
        for done, at in enumerate(places, 1):
            if row[at] < 0 or merges[row[at], row[after[at]]] != rank:
                continue  # an earlier merge took one of the two
            gone, left = after[at], before[at]
            right = after[gone]
            row[at], row[gone] = rank, -2
            after[at], before[right] = right, at
            for place, pair in ((left, (row[left], rank)), (at, (rank, row[right]))):
                if (new := merges[pair]) >= 0:
                    if new not in index:
                        index[new] = []
                        heapq.heappush(queue, new)
                    index[new].append(place)
            if queue and queue[0] < rank and done < len(places):
                # The merge made a pair of lower rank, which comes first.
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank] += places[done:]
                break
    found, start = [], 1
    for end in ends:
        found.append([t for t in row[start:end] if t >= 0])
        start = end + 1
    return found


class ByteEncoder:
    """Encodes and decodes columns of texts with the vocabulary of a rank file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"{path}: ranks must run from 0 without gaps")
        tokens = [token for _, token in ranked]
        self.merges = _Merges(tokens)
        self.sizes = np.array([len(t) for t in tokens])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.cache = PieceCache()

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in replay_merges([t.encode() for t in texts], self.merges)]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, row offsets in them) for each block of rows."""
        for row, data, offsets in text_blocks(texts):
            yield row, *encode_block(*code_points(data, offsets), True, self.cache, self._encode)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where each id's bytes start."""
        return concatenated(self.bytes, self.sizes, ids)


_encoders: dict[str, ByteEncoder] = {}


def byte_encoder(path: str) -> ByteEncoder:
    """The worker's encoder for ``path``; it keeps what it has encoded between tasks."""
    if path not in _encoders:
        _encoders[path] = ByteEncoder(path)
    return _encoders[path]


def digest_round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode each ``text``, decode the ids again, and return the number of ids and both digests.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded bytes.  A null text counts as empty and has
    no ids.  Other columns are ignored.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for row, ids, at in encoder.encode(batch.column(1)):
                text, starts = encoder.decode(ids)
                of_ids, of_text = memoryview(ids.astype("<u4", copy=False)).cast("B"), memoryview(text)
                spans = list(zip(at[:-1].tolist(), at[1:].tolist()))
                bounds = list(zip(starts[at[:-1]].tolist(), starts[at[1:]].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(spans)),
                        pa.array(np.diff(at), pa.int64()),
                        pa.array([sha(of_ids[4 * a : 4 * b]) for a, b in spans]),
                        pa.array([sha(of_text[a:b]) for a, b in bounds]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary."""
    return digest_round_trip(read_corpus_table(spark, data_dir, "documents"), byte_ranks())
