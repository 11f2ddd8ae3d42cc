"""Prepare a training corpus: filter, de-duplicate, decontaminate and mix documents.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` chains
them over the ``documents`` of a folder; every stage's result is written as
Parquet to the shared folder and read back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamland.llm import decontamination, exact_dedup, mixing, quality, simhash
from streamland.llm.tables import staged, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rule ensemble scores as poor."""
    return quality.good_documents(docs, quality.training_labels(spark, folder))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every text."""
    return exact_dedup.new_documents(docs, exact_dedup.create_index(spark), "documents")


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.clean_documents(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("good quality", good_quality),
    ("distinct texts", distinct_texts),
    ("distinct fingerprints", distinct_fingerprints),
    ("without benchmarks", without_benchmarks),
    ("mixed sources", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
