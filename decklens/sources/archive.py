"""The decklist archive: deck lines stored as Parquet, partitioned by ranges
of ``deck_id``.

Deck numbers grow over time and fresh pages belong to recent events, so a
merge of new decks touches only the newest ranges.  A merge reads the ranges
that hold incoming decks (partition pruning leaves the rest untouched), drops
the incoming decks' old lines, adds the new lines, and replaces exactly those
ranges through dynamic partition overwrite.  The merged ranges are
checkpointed first, so the write never reads the files it replaces.  Rows are
shuffled by range before every write, so each write adds one file per range
it touches.  Running a merge twice with the same input leaves the archive as
it was after the first run.

A range holds ``range_width`` consecutive deck numbers, so its size is
bounded by that width times the lines of a deck, whatever the key
distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decklens.schemas import DECK_LINE_COLUMNS, DECK_LINES
from decklens.workspace import shared_root

RANGE_WIDTH = 10_000
DECK_RANGE = "deck_range"

# Stored layout: the deck-line columns plus the range partition column.
ARCHIVE_SCHEMA = T.StructType(DECK_LINES.fields + [T.StructField(DECK_RANGE, T.LongType())])


def deck_range(range_width: int = RANGE_WIDTH) -> Column:
    """Integer division of the deck number by the range width (exact for
    every bigint, unlike a division through doubles)."""
    return F.expr(f"deck_id div {int(range_width)}").cast("bigint")


def create_archive(lines: DataFrame, path: str, range_width: int = RANGE_WIDTH) -> None:
    """Store ``lines`` as a new archive; fails if ``path`` already exists."""
    (
        lines.select(*DECK_LINE_COLUMNS)
        .withColumn(DECK_RANGE, deck_range(range_width))
        .repartition(DECK_RANGE)
        .write.mode("errorifexists")
        .partitionBy(DECK_RANGE)
        .parquet(path)
    )


def create_empty_archive(spark: SparkSession, path: str) -> None:
    """Start an archive with no decks at ``path``."""
    create_archive(spark.createDataFrame([], DECK_LINES), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*DECK_LINE_COLUMNS)


def ranges_of(spark: SparkSession, path: str, ranges: list[int]) -> DataFrame:
    """The archive's rows in the given deck ranges; other partitions are not read."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).where(F.col(DECK_RANGE).isin(ranges))


def merge_decks(archive: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Archive rows of decks absent from ``new_lines``, plus ``new_lines``."""
    incoming = new_lines.select("deck_id").distinct()
    kept = archive.join(incoming, "deck_id", "left_anti")
    return kept.select(*DECK_LINE_COLUMNS).unionByName(new_lines.select(*DECK_LINE_COLUMNS))


def upsert_decks(spark: SparkSession, path: str, new_lines: DataFrame, range_width: int = RANGE_WIDTH) -> None:
    """Replace, deck by deck, the archive's lines with ``new_lines``."""
    shared_root(spark)
    fresh = new_lines.select(*DECK_LINE_COLUMNS).withColumn(DECK_RANGE, deck_range(range_width))
    # a range stands for thousands of decks, so the list is short; as literals it prunes the scan
    touched = [r[0] for r in fresh.select(DECK_RANGE).distinct().collect()]
    affected = ranges_of(spark, path, touched)
    merged = merge_decks(affected, fresh).withColumn(DECK_RANGE, deck_range(range_width)).checkpoint()
    (
        merged.repartition(DECK_RANGE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DECK_RANGE)
        .parquet(path)
    )
