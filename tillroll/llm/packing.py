"""Pack token sequences of fixed length from documents of any length.

Documents longer than a sequence are cut into full sequences and a rest.  The
pieces are packed by their length histogram alone: lengths are placed longest
first, each into the open packs that are shortest so far, and packs filled
alike are one pattern with a count.  The number of patterns depends on the
sequence length, not on the corpus.  Each piece then finds its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_corpus_table, word_tokenizer
from tillroll.llm.tokens import word_encoder
from tillroll.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048

# Groups that the pieces of one length are ranked in, so that no length is ranked by one task.
RANK_GROUPS = 256

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = 1) -> DataFrame:
    """Encode each ``text`` with ``end_id`` after it and cut it every ``size`` ids; one row per piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for row, ids, at in encoder.blocks(batch.column(1), end_id):
                totals = np.diff(at)
                counts = -(-totals // size)
                owner = np.repeat(np.arange(len(totals)), counts)
                starts = size * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
                lengths = np.minimum(size, totals[owner] - starts)
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip((at[owner] + starts).tolist(), lengths.tolist())]
                columns = [batch.column(0).take(pa.array(row + owner)), *map(pa.array, (starts, lengths, np.array(sums, np.int64), totals[owner]))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Patterns (number of packs, ((length, pieces of it), ...)) that hold ``counts`` pieces of each length.

    Lengths go longest first into the packs with the most room.  When no open
    pack has room, new ones are filled with as many pieces as fit.
    """
    order = itertools.count()
    packs: list[tuple[int, int, int, tuple[tuple[int, int], ...]]] = []

    def put(room: int, number: int, runs: tuple[tuple[int, int], ...]) -> None:
        heapq.heappush(packs, (-room, next(order), number, runs))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and packs and -packs[0][0] >= length:
            room, _, number, runs = heapq.heappop(packs)
            used = min(number, left)
            if used < number:
                put(-room, number - used, runs)
            last, times = runs[-1]
            put(-room - length, used, (*runs[:-1], (last, times + 1)) if last == length else (*runs, (length, 1)))
            left -= used
        full, rest = divmod(left, size // length)
        if full:
            put(size % length, full, ((length, size // length),))
        if rest:
            put(size - rest * length, 1, ((length, rest),))
    return [(number, runs) for _, _, number, runs in packs]


def places(patterns: list[tuple[int, tuple[tuple[int, int], ...]]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, pieces of it per sequence, offset) for every run of a pattern."""
    ranks: dict[int, int] = {}
    found, sequence = [], 0
    for number, runs in patterns:
        offset = 0
        for length, times in runs:
            rank = ranks.get(length, 0)
            ranks[length] = rank + number * times
            found.append((length, rank, rank + number * times, sequence, times, offset))
            offset += length * times
        sequence += number
    return found


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``size``); it is
    read several times and should be a stored table.  Sequences have no gaps
    between pieces.
    """
    spark = pieces.sparkSession
    keyed = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS)))
    groups = keyed.groupBy("length", "rank_group").count()
    lengths = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # As many rows as patterns have runs: bounded by the sequence length.
    table = spark.createDataFrame(
        places(pack_histogram(lengths, size)),
        "length long, first_rank long, end_rank long, first_sequence long, times long, run_offset long",
    )
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "rank_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ranked"))
    inside = Window.partitionBy("length", "rank_group").orderBy("doc_id", "start")
    ranked = (
        keyed.withColumn("nth", F.row_number().over(inside) - 1)
        .join(groups, ["length", "rank_group"])
        .withColumn("rank", F.col("ranked") + F.col("nth"))
    )
    nth = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(table), "length")
        .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
        .select(
            *[ranked[c] for c in pieces.columns],
            (F.col("first_sequence") + F.floor(nth / F.col("times"))).alias("sequence_id"),
            (F.col("run_offset") + F.pmod(nth, F.col("times")) * F.col("length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = 1) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``size`` tokens; one row per piece.

    A null or empty text is a piece of one id, ``end_id``.  Repeated rows are
    packed each; an empty table gives no rows.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return pack_pieces(cut_documents(docs, tokenizer, size, end_id).checkpoint(), size)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), word_tokenizer())
