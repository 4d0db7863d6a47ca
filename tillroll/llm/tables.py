"""Typed scans of the tables the corpus jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def word_tokenizer() -> str:
    """The default word-level tokenizer file, in the folder TOKENIZER_DIR names."""
    return f"{_tokenizer_folder()}/word_bpe_49k.json"


def byte_ranks() -> str:
    """The default rank file of a byte-level vocabulary, in the folder TOKENIZER_DIR names."""
    return f"{_tokenizer_folder()}/byte_bpe_50k.tiktoken"


def _tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]
