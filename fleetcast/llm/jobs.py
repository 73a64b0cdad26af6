"""Corpus jobs: each applies one operator to whole tables of a folder.

``job(spark, data_dir)`` reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import chat, decontaminate, exactdup, jaccard, lines, mixing, pii, quality, tokens, topk, unigram
from fleetcast.session import fresh_output_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and how well it matches."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers in every document, plain and disguised, by source offsets."""
    return pii.find_personal_data(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources by weight takes from every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all other vectors."""
    vectors = topk.quantized(_table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token-id files of all documents, and what they hold of each document when read back."""
    return encoded(_table(spark, data_dir, "documents"), tokenizer_dir)


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token-id files in the shared folder and read them back."""
    path = fresh_output_dir(docs.sparkSession, "token-files")
    tokens.write_tokens(docs, path, _tokenizer("word_bpe_49k.json", tokenizer_dir))
    return tokens.read_tokens(docs.sparkSession, path)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    vocabulary = unigram.load_vocabulary(_tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return unigram.count_pieces(_table(spark, data_dir, "documents"), vocabulary)


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with repaired roles, rendered piece by piece."""
    return chat.format_conversations(_table(spark, data_dir, "conversations"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words that repeat an earlier stretch of the corpus."""
    return lines.dedup_lines(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: score, prediction, and whether it was held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, _table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, after streaming all of them through the keyed state."""
    docs = _table(spark, data_dir, "documents")
    dedup = exactdup.StreamingDedup(spark, fresh_output_dir(spark, "exact-duplicates"))
    dedup.add(docs, "0")
    return dedup.classes(docs).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
