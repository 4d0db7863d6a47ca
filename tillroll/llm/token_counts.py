"""Count the tokens of each document in flat token files.

A flat file holds nothing but unsigned 16-bit ids, little-endian, with an
end-of-document id after each document and no index.  Blocks of a file are
searched for that id in parallel.  A running maximum over the blocks' last
finds tells where the document that a block opens in the middle of began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_corpus_table, word_tokenizer
from tillroll.llm.tokens import word_encoder
from tillroll.session import run_folder

# The word-level tokenizer's end-of-text id; ordinary text never encodes to it.
END_ID = 49407

# Ids per written row, and written rows per file: files stay near 16 MB, or the longest document.
ROW_IDS = 500_000
ROWS_PER_FILE = 16

BLOCK_BYTES = 4 << 20


def write_flat_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` and write flat token files to the folder ``path``.

    A null or empty text leaves its end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for _, ids, at in encoder.blocks(batch.column(0), end_id):
                row = 0
                while row < len(at) - 1:
                    end = max(row + 1, int(np.searchsorted(at, at[row] + ROW_IDS, "right")) - 1)
                    # Without the last end id: the writer puts it after each row.
                    yield pa.RecordBatch.from_arrays([pa.array([ids[at[row] : at[end] - 1].astype("<u2").tobytes()])], ["ids"])
                    row = end

    # The text writer copies bytes as they are and ends every row with the given mark.
    rows = docs.select("text").mapInArrow(encode, "ids binary").select(F.col("ids").cast("string"))
    rows.write.options(
        encoding="ISO-8859-1", lineSep=end_id.to_bytes(2, "little").decode("latin-1"), maxRecordsPerFile=ROWS_PER_FILE
    ).text(path)


def count_flat_tokens(spark: SparkSession, path: str, end_id: int = END_ID, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in the flat token files under ``path``.

    Returns the ``file``, the number of the ``document`` in it and the id it
    starts at (both from 0), ``n_tokens`` without the end id, and whether it
    ``ended`` with that id; ids after the last end id are a document that did
    not.  An empty file has no documents.  A task reads one whole file, so
    files are limited to what fits in its memory (at most 2 GB).
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, at, block in zip(*(batch.column(k) for k in range(4))):
                ids = np.frombuffer(block.as_buffer(), "<u2")
                first = at.as_py() // 2
                ends = first + np.flatnonzero(ids == end_id)
                if 2 * (first + len(ids)) >= size.as_py() // 2 * 2 and len(ids) and ids[-1] != end_id:
                    ends = np.append(ends, first + len(ids))  # the file stops within a document
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()]), pa.array([size.as_py() // 2]), pa.array([first]), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                    ["file", "file_ids", "first", "ends"],
                )

    files = spark.read.format("binaryFile").load(path).where("length > 1")
    blocks = files.select(
        F.col("path").alias("file"), "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))).alias("at"), "content"
    ).select("file", "length", "at", F.expr(f"substring(content, cast(at as int) + 1, {block_bytes})").alias("block"))
    found = blocks.mapInArrow(search, "file string, file_ids long, first long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "*",
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents_before"),
    )
    starts = F.transform(F.concat(F.array("last_end"), F.col("ends")), lambda end: end + 1)
    return (
        stitched.select("file", "file_ids", "documents_before", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end"))))
        .select(
            F.regexp_extract("file", "[^/]*$", 0).alias("file"),
            (F.col("documents_before") + F.col("pos")).alias("document"),
            F.col("col.start").alias("start"),
            (F.col("col.end") - F.col("col.start")).alias("n_tokens"),
            (F.col("col.end") < F.col("file_ids")).alias("ended"),
        )
    )


def run_count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents to flat files and count each document's tokens from the files."""
    path = run_folder(spark, "flat-tokens")
    write_flat_tokens(read_corpus_table(spark, data_dir, "documents"), path, word_tokenizer())
    return count_flat_tokens(spark, path)
