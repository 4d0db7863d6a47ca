"""Token ids of whole texts by a word-level BPE file of the tokenizers library."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.arrays import PieceCache, encode_block, lower_composed, text_blocks


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes columns of texts as the tokenizer in ``path`` does, without special tokens.

    The tokenizer composes and lower-cases texts, drops blanks and encodes
    each piece by itself.  Texts are cut into pieces by array operations, and
    the library's model encodes each distinct piece once.
    """

    def __init__(self, path: str) -> None:
        self.model = Tokenizer.from_file(path).model
        self.characters = byte_characters()
        self.cache = PieceCache()

    def _encode(self, texts: list[str]) -> list[bytes]:
        tokenize, characters = self.model.tokenize, self.characters
        return [
            np.array([t.id for t in tokenize(s.encode().decode("latin-1").translate(characters))], "<u4").tobytes()
            for s in texts
        ]

    def blocks(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, row offsets in them); every row ends with ``end_id``."""
        for row, data, offsets in text_blocks(texts):
            ids, at = encode_block(*lower_composed(data, offsets), False, self.cache, self._encode)
            yield row, np.insert(ids, at[1:], end_id), at + np.arange(len(at))


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``; it keeps what it has encoded between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
