"""Token ids of a corpus in ORC files, in document order.

Each file holds a range of document ids in ascending order.  ORC stores the
ids with run-length encoding in stripes that readers take in parallel, and
its row indexes and Bloom filters on ``doc_id`` let a lookup of a few
documents skip the other stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_corpus_table, word_tokenizer
from tillroll.llm.tokens import word_encoder
from tillroll.session import ensure_checkpoint_dir, run_folder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``text`` and write (doc_id, source_row, ids) to ``path``, ascending by ``doc_id``.

    Every document ends with ``end_id``; a null or empty text has that id
    alone.  Rows that share a ``doc_id`` keep the order of the table, and a
    null ``doc_id`` comes first.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for row, ids, at in encoder.blocks(batch.column(2), end_id):
                rows = len(at) - 1
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, rows), batch.column(1).slice(row, rows), lists],
                    ["doc_id", "source_row", "ids"],
                )

    # The scan's row number splits repeated ids over ranges; ranges are drawn from the ids alone.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("source_row"), "text")
    ordered = rows.repartitionByRange("doc_id", "source_row").sortWithinPartitions("doc_id", "source_row")
    encoded = ordered.mapInArrow(encode, "doc_id long, source_row long, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of files written by ``write_token_files``; filters on ``doc_id`` reach the stripes."""
    return spark.read.schema("doc_id long, source_row long, ids array<int>").orc(path)


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: where its ids start in the whole corpus, their number and CRC-32."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            at = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64())],
                ["file", "doc_id", "source_row", "n_tokens", "ids_crc32"],
            )

    ensure_checkpoint_dir(spark)
    stored = read_token_files(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "source_row", "ids")
    rows = stored.mapInArrow(digest, "file string, doc_id long, source_row long, n_tokens long, ids_crc32 long").checkpoint()
    # Files hold ascending ranges, so a running sum in each file and one over the files' totals suffice.
    files = rows.groupBy("file").agg(
        F.min(F.struct("doc_id", "source_row")).alias("first"), F.sum("n_tokens").alias("total")
    )
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("doc_id", "source_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("file_start") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")
    )


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and digest them from there."""
    path = run_folder(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, word_tokenizer())
    return token_file_digests(spark, path)
