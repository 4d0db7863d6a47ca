"""Token operators against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm import byte_bpe, packing, token_counts, token_files
from tillroll.llm.tables import byte_ranks, word_tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def word_ids(texts):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode_batch([t or "" for _, t in texts], add_special_tokens=False)
    return [(i, np.array([*e.ids, 1], "<u4")) for (i, _), e in zip(texts, encoded)]


def test_token_files_hold_every_document_in_order(spark, docs, no_docs, word_ids, workdir):
    token_files.write_token_files(docs, f"{workdir}/t", word_tokenizer())
    rows = sorted(token_files.token_file_digests(spark, f"{workdir}/t").collect(), key=lambda r: r.start)
    want = Counter((i, len(ids), zlib.crc32(ids.tobytes())) for i, ids in word_ids)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    token_files.write_token_files(no_docs, f"{workdir}/none", word_tokenizer())
    assert token_files.token_file_digests(spark, f"{workdir}/none").count() == 0


def test_packing_places_every_id_once(docs, no_docs, word_ids):
    rows = packing.pack_documents(docs, word_tokenizer()).collect()
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in word_ids)
    known = dict(word_ids[:12])  # ids that occur once
    for r in rows:
        if r.doc_id in known and r.doc_id != 12:
            assert r.ids_crc32 == zlib.crc32(known[r.doc_id][r.start : r.start + r.length].tobytes())
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= packing.SEQUENCE_TOKENS
    # Pieces share sequences: at most one more than the ids fill.
    assert len(sequences) <= sum(r.length for r in rows) // packing.SEQUENCE_TOKENS + 2
    assert packing.pack_documents(no_docs, word_tokenizer()).count() == 0


def test_patterns_hold_the_histogram():
    counts = {2048: 5, 1500: 7, 700: 3, 548: 9, 10: 1000, 1: 4321}
    held = Counter()
    for number, runs in packing.pack_histogram(counts, 2048):
        assert sum(n * k for n, k in runs) <= 2048
        held.update({length: number * times for length, times in runs})
    assert held == counts


def test_flat_files_give_token_counts(spark, docs, word_ids, workdir):
    token_counts.write_flat_tokens(docs, f"{workdir}/flat", word_tokenizer())
    # Blocks so small that most documents span several.
    rows = token_counts.count_flat_tokens(spark, f"{workdir}/flat", block_bytes=64).collect()
    assert Counter(r.n_tokens for r in rows) == Counter(len(ids) - 1 for _, ids in word_ids)
    assert all(r.ended for r in rows)


def test_byte_level_ids_equal_the_library_and_decode(docs, texts, no_docs):
    with open(byte_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = Counter()
    for i, text in texts:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        want[i, len(ids), sha(ids.tobytes()), sha((text or "").encode())] += 1
    assert Counter(map(tuple, byte_bpe.digest_round_trip(docs, byte_ranks()).collect())) == want
    assert byte_bpe.digest_round_trip(no_docs, byte_ranks()).count() == 0
