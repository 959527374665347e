"""Running copy totals per card over a stream of deck lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators.decks import counted
from decklens.plans.reports import CARD_COPY_COUNTS_SQL
from decklens.schemas import DECK_LINES
from decklens.sources.tables import stream_path
from decklens.streaming.sinks import BATCH, batch_writer, run_to_end
from decklens.workspace import run_folder


def stream_card_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Keep (card, total) up to date while deck-line files arrive.

    The aggregation state lives in the checkpoint; every batch writes the
    cards whose totals changed (update mode).
    """
    reader = spark.readStream.schema(DECK_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    totals = lines.where(counted()).groupBy("card").agg(F.sum(F.col("qty").cast("bigint")).alias("total"))
    run_to_end(totals, checkpoint, batch_writer(out), output_mode="update")


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """Latest total of every card in the update table."""
    updates = spark.read.parquet(out)
    return updates.groupBy("card").agg(F.max_by("total", BATCH).alias("total"))


def card_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    root = run_folder(spark, "card_counts_stream")
    stream_card_totals(spark, stream_path(tables, "deck_lines"), f"{root}/totals", f"{root}/checkpoint")
    return current_totals(spark, f"{root}/totals")


# Expected-result SQL: after every row has arrived the totals equal the batch copy counts.
CARD_COUNTS_STREAM_SQL = CARD_COPY_COUNTS_SQL
