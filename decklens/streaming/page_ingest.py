"""Parse decklist pages as they arrive and keep every deck's latest fetch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators import pages as P
from decklens.plans.pages import DECK_PAGE_INGEST_SQL
from decklens.schemas import DECK_PAGES
from decklens.sources.archive import DECK_RANGE, RANGE_WIDTH, deck_range
from decklens.sources.tables import stream_path
from decklens.streaming.sinks import run_to_end
from decklens.workspace import run_folder, shared_root

#: Addresses without a deck number are spread over so many ranges of their own, numbered below 0.
OTHER_RANGES = 64


def page_range(range_width: int = RANGE_WIDTH) -> Column:
    return F.coalesce(deck_range(range_width), -1 - F.pmod(F.xxhash64("url"), F.lit(OTHER_RANGES)))


def current_winners(spark: SparkSession, out: str) -> DataFrame:
    """Each address's newest usable fetch (by fetched_at, then page_id), parsed."""
    parsed = P.parse_pages(spark.createDataFrame([], DECK_PAGES)).withColumn(DECK_RANGE, page_range())
    return spark.read.schema(parsed.schema).parquet(out)


def keep_latest(out: str, range_width: int = RANGE_WIDTH) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges parsed fetches into the table of newest ones.

    Only the ranges of deck numbers that a batch holds are read and replaced.  A fetch that is
    older than the stored one changes nothing, and a batch that is processed again gives the
    same table."""

    def merge(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        fresh = batch.withColumn(DECK_RANGE, page_range(range_width)).checkpoint()
        # a range stands for thousands of decks, so the list is short; as literals it prunes the scan
        touched = [r[0] for r in fresh.select(DECK_RANGE).distinct().collect()]
        stored = current_winners(spark, out).where(F.col(DECK_RANGE).isin(touched)).join(fresh.select("page_id"), "page_id", "left_anti")
        # stored before it is written, as the write replaces the files that it reads
        latest = P.latest_parsed(stored.unionByName(fresh)).checkpoint()
        latest.repartition(DECK_RANGE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DECK_RANGE).parquet(out)

    return merge


def stream_latest_pages(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, range_width: int = RANGE_WIDTH) -> None:
    """Parse each fetch on arrival and keep the newest of every address under ``out``."""
    shared_root(spark)
    reader = spark.readStream.schema(DECK_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = P.parse_pages(reader.parquet(source))
    # the first batch finds an empty table
    spark.createDataFrame([], parsed.schema).withColumn(DECK_RANGE, page_range()).write.mode("append").partitionBy(DECK_RANGE).parquet(out)
    run_to_end(parsed, checkpoint, keep_latest(out, range_width))


def current_lines(spark: SparkSession, out: str) -> DataFrame:
    """The deck lines of every address's latest fetch."""
    return P.parsed_to_deck_lines(current_winners(spark, out))


def failed_pages(spark: SparkSession, out: str) -> DataFrame:
    """Quarantine: every winning fetch that failed parsing, once."""
    return P.failed_latest(current_winners(spark, out))


def deck_page_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all stored pages in; write the quarantine and the deck lines, and return the lines."""
    root = run_folder(spark, "deck_page_stream_ingest")
    stream_latest_pages(spark, stream_path(tables, "deck_pages"), f"{root}/fetches", f"{root}/checkpoint")
    failed_pages(spark, f"{root}/fetches").write.parquet(f"{root}/quarantine")
    current_lines(spark, f"{root}/fetches").write.parquet(f"{root}/deck_lines")
    return spark.read.parquet(f"{root}/deck_lines")


# Expected-result SQL: after every page has arrived the lines equal the batch ingest.
DECK_PAGE_STREAM_INGEST_SQL = DECK_PAGE_INGEST_SQL
