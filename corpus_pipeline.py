"""Clean and pack a corpus for training: drop poor documents, near duplicates and documents
that hold benchmark passages, mix the sources to their weights, and write token records.

Each stage is written as Parquet and read again as the next one's input, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm import decontaminate, mixing, ngram_join, quality, records
from parcelflow.session import fresh_dir, stored
from parcelflow.sources.tables import table_path


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate.clean_documents(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mix with source weights 1, 2, 3 takes them."""
    return mixing.mixed_documents(docs)


def write_token_records(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The manifest of the token record files."""
    return records.write_records(docs, f"{fresh_dir(spark, 'records')}/files",
                                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_token_records),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the last one's result."""
    docs, work = spark.read.parquet(table_path(data_dir, "documents")), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"{work}/{i}")
    return docs
