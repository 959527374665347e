"""Crawl runs and their failure rate, from page fetches as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.operators.pages import parse_fields
from decklens.plans.pages import PARSED_PAGES_SQL
from decklens.schemas import DECK_PAGES
from decklens.sources.tables import stream_path
from decklens.streaming.sinks import BATCH, batch_writer, run_to_end
from decklens.workspace import run_folder

#: A pause of so many minutes ends a run.
GAP_MINUTES = 30
OUTCOME = "fetched_at timestamp, failed boolean"


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """``fetched_at`` and ``failed`` (no deck lines come from it) of every fetch."""
    parsed = parse_fields(pages.withColumn("html", F.when(F.coalesce(F.col("status") == 200, F.lit(False)), F.col("html"))))
    return parsed.select("fetched_at", F.col("error").isNotNull().alias("failed"))


def joined_runs(runs: DataFrame, *part: Column) -> DataFrame:
    """Runs of each ``part`` with the pauses below the limit closed."""
    order = Window.partitionBy(*part).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("started_at") - F.unix_micros(before)
    first = F.coalesce(pause >= GAP_MINUTES * 60_000_000, F.lit(True)).cast("int")
    numbered = runs.withColumn("part", F.struct(*part)).withColumn("first", first).withColumn("run", F.sum("first").over(order))
    return numbered.groupBy("part", "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("fetches").alias("fetches"), F.sum("failed").alias("failed")).drop("part", "run")


def fetch_sessions(outcomes: DataFrame) -> DataFrame:
    """(started_at, ended_at, fetches, failed, failure_rate) of every run of fetches.

    Fetches at the same time are added up first, and runs are found within each hour by
    itself.  What is left to join in one task are at most two runs for every hour that was crawled."""
    times = outcomes.groupBy("fetched_at").agg(F.count("*").alias("fetches"), F.sum(F.col("failed").cast("long")).alias("failed"))
    moments = times.select(F.col("fetched_at").alias("started_at"), F.col("fetched_at").alias("ended_at"), "fetches", "failed")
    runs = joined_runs(joined_runs(moments, F.date_trunc("hour", "started_at")), F.lit(0))
    return runs.withColumn("failure_rate", F.col("failed") / F.col("fetches"))


def stream_fetch_outcomes(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Store the outcome of each fetch under ``out`` as its page arrives.

    Runs are joined on reading, so a fetch counts however late it comes.  A batch that is
    processed again after a restart replaces itself."""
    reader = spark.readStream.schema(DECK_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_to_end(fetch_outcomes(reader.parquet(source)), checkpoint, batch_writer(out))


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The runs of all fetches that have arrived."""
    return fetch_sessions(spark.read.schema(f"{OUTCOME}, {BATCH} long").parquet(out))


def page_fetch_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all stored pages in and return the crawl runs they belong to."""
    root = run_folder(spark, "fetch_sessions")
    stream_fetch_outcomes(spark, stream_path(tables, "deck_pages"), f"{root}/outcomes", f"{root}/checkpoint")
    return current_sessions(spark, f"{root}/outcomes")


# Expected-result SQL (DuckDB dialect), once every page has arrived.
FETCH_SESSIONS_SQL = f"""
WITH f AS (SELECT fetched_at, error IS NOT NULL AS failed FROM ({PARSED_PAGES_SQL})),
s AS (SELECT *, coalesce(fetched_at - lag(fetched_at) OVER (ORDER BY fetched_at) >= INTERVAL {GAP_MINUTES} MINUTE, true) AS first FROM f),
r AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (ORDER BY fetched_at RANGE UNBOUNDED PRECEDING) AS run FROM s)
SELECT min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
       count(*) FILTER (WHERE failed) AS failed, count(*) FILTER (WHERE failed) / count(*) AS failure_rate
FROM r GROUP BY run
"""
