"""Jobs over whole tables: each applies one operator with its production
parameters and returns one row per document, page, piece or vector.

Every job takes the session and the folder of the Parquet tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm import bpe, embeddings, html_text, language_id, merkle, packing, quality_classifier, quality_rules, rans, simhash, toxicity, warc, whitening
from decklens.sources.tables import read_table


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language_id.document_languages(spark, read_table(spark, tables, "documents"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and its group of near copies."""
    found = simhash.near_duplicates(spark, read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents' tokens packed into training sequences; the ids as a checksum."""
    pieces = packing.pack(spark, read_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def apply_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return quality_rules.clean(read_table(spark, tables, "documents")).drop("clean_text")


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, tables, "pages"))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as checksums."""
    return bpe.round_trip(read_table(spark, tables, "documents"))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of good quality of every document, learned from the labelled ones."""
    return quality_classifier.classify(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's ids lie in the compressed token files written from all documents."""
    return rans.token_index(spark, read_table(spark, tables, "documents"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links, group and representative of every vector."""
    return embeddings.near_duplicates(spark, read_table(spark, tables, "embeddings"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The capture index of web archives written from all pages."""
    index = warc.capture_index(spark, read_table(spark, tables, "pages"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's Merkle proof, and whether it still holds for a copy of the documents.

    In the copy, the capital letters A to Z of some documents have become small ones."""
    docs = read_table(spark, tables, "documents")

    def leaf(text: Column) -> Column:
        return merkle.leaf([F.col(c) if c != "text" else text for c in merkle.FIELDS])

    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    found = merkle.manifest(spark, docs.select("lang", "doc_id", leaf(F.col("text")).alias("leaf"), F.when(tampered, leaf(small)).alias("tampered")))
    root = merkle.folded(F.coalesce("tampered", "leaf"), F.col("path"))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof(F.col("path")), 256).alias("proof_sha256"), root.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's first whitened components, learned from all different vectors."""
    return whitening.whitened(spark, read_table(spark, tables, "embeddings"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    return toxicity.document_toxicity(spark, read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
