"""Prepare a document corpus for training a language model.

Each stage reads what the one before it kept, as Parquet.  Texts of low quality
go first, by a classifier learned from labels and then by rules.  One document of each group of near-duplicates stays.  Secrets are
blotted out, and what is left is packed into sequences of equal length.
Null and empty texts go with the rules at the latest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_classifier import drop_low_quality
from tillroll.llm.quality_rules import drop_by_rules
from tillroll.llm.secrets import redact_secrets
from tillroll.llm.tables import read_corpus_table, word_tokenizer
from tillroll.session import run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_corpus_table(spark, data_dir, "labels"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the weighed quality rules reject."""
    return drop_by_rules(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def blot_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into sequences; one row per piece."""
    return pack_documents(docs, word_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_texts),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", keep_one_of_each),
    ("secrets", blot_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read back before the next stage."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
