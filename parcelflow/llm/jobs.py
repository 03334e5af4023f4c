"""Corpus jobs over the tables of a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import chat, decontaminate, language, line_dedup, manifest, mixing, ngram_join, odd_sketches, private, quality, records, topk
from parcelflow.session import fresh_dir, stored
from parcelflow.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A document's share of the data for cross-validation, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 5-word shingle sets that are at least 80% alike."""
    return ngram_join.similar_groups(_read(spark, data_dir, "documents"))


def kept_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates on word pairs, and the document kept of each."""
    return odd_sketches.near_duplicates(_read(spark, data_dir, "documents")).withColumn("kept", F.expr("doc_id = component_id"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that nearly repeats another one, with the line that is kept for it."""
    return line_dedup.repeated_lines(_read(spark, data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text as stored."""
    spark = conversations.sparkSession
    path = f"{fresh_dir(spark, 'chat')}/formatted"
    chat.format_conversations(conversations).write.mode("errorifexists").parquet(path)
    return chat.conversation_digests(spark.read.parquet(path))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, position and checksum of every document's token ids, read from record files."""
    folder = f"{fresh_dir(spark, 'records')}/files"
    manifest = records.write_records(_read(spark, data_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"))
    return records.read_records(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of strict spans, and all spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [count(kind) for kind in private.KINDS]
    return private.private_spans(_read(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the edits between them."""
    return decontaminate.benchmark_matches(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out for evaluation."""
    held_out = _fold(3) == 1
    scores = quality.score_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return mixing.mix_plan(_read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out for evaluation."""
    held_out = _fold(5) == 0
    return language.predict_languages(_read(spark, data_dir, "documents"), ~held_out, _tokenizer("piece_bpe_32k.model")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others."""
    return topk.nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def manifest_check(docs: DataFrame, received: DataFrame) -> DataFrame:
    """The manifest of ``docs`` as stored, and whether each received document agrees with it."""
    listed = stored(manifest.build_manifest(docs), f"{fresh_dir(docs.sparkSession, 'manifest')}/listed")
    return manifest.verify_documents(listed, received).select(
        "doc_id", *[F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")],
        manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified")
