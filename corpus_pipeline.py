"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes the documents that the stage before it kept and returns documents with
the same columns; the last one writes token files and describes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.llm import decontaminate, jaccard, jobs, mixing, quality
from fleetcast.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality.quality_of(model) >= 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near duplicates."""
    extra = jaccard.near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    leaks = decontaminate.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files; one row describes each document in them."""
    return jobs.encoded(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``, each reading what the last one wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
