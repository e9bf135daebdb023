"""Cleans a document corpus for language-model training and encodes it.

Stages, in order: documents of low quality go, one document of each group of
near duplicates stays, documents that contain benchmark items go, personal
data is replaced by its kind, and the texts become piece ids. Each stage gets
what the one before has kept, written as Parquet and read again, so a lost
executor repeats at most one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filmlake.llm import decontamination, near_duplicates, personal_data, pieces, quality
from filmlake.session import scratch_path
from filmlake.sources.tables import read_table

LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier accepts."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where(f"quality_score >= {LEAST_QUALITY}").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingle sets are similar."""
    return near_duplicates.keep_one(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    items = decontamination.question_and_answer(read_table(spark, sf_dir, "benchmark"))
    return decontamination.without_leaks(docs, items)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their personal data replaced by its kind in brackets."""
    return personal_data.redact(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to its text."""
    return pieces.encode_texts(docs, pieces.Pieces.load(pieces.default_model()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("good_quality", good_quality),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark_items", without_benchmark_items),
    ("without_personal_data", without_personal_data),
    ("as_pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    place = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        out = os.path.join(place, name)
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
