"""From raw documents to packed training sequences, one stored stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.llm import language_id, packing, quality_classifier, simhash
from decklens.sources.tables import read_table
from decklens.workspace import run_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps."""
    return quality_classifier.with_good_quality(spark, docs, sf_dir)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose language can be told."""
    return language_id.with_known_language(spark, docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.first_of_each_group(spark, docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return packing.pack(spark, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``.  Each stage's result is stored in the
    shared folder and read again, so a lost executor costs part of one stage."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
