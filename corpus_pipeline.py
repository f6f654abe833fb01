"""Preparing a training corpus from ``documents``, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, the
last one as token ids; its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.llm import bpe, exact_dedup, mixing, quality, similar_texts
from lectern.llm.storage import stored
from lectern.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, rejects."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similar_texts.keep_one_of_similar(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of under-represented languages until token shares meet the targets."""
    labels = mixing.language_labels(spark, data_dir, docs)
    return mixing.mix_documents(docs, labels, mixing.LANGUAGE_TARGETS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its text."""
    return bpe.token_ids(docs)


STAGES = [
    ("quality", reject_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_languages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
