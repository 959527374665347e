"""Report a changed decklist as soon as its page arrives."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from decklens.operators import pages as P
from decklens.schemas import DECK_PAGES
from decklens.sources.tables import stream_path
from decklens.streaming.sinks import BATCH, batch_writer, run_to_end
from decklens.workspace import run_folder

ALERT = "deck_id long, page_id long, previous_page_id long, copies_added long, copies_removed long"
#: Of each address the newest page that has arrived, and its copies of each card in main deck and sideboard.
NEWEST = "fetched_at timestamp, page_id long, sideboard array<boolean>, card array<string>, copies array<long>"


def page_cards(pages: DataFrame) -> DataFrame:
    """``url``, ``page_id``, ``fetched_at``, ``deck_id`` and the ``cards`` of every page; pages
    without deck lines have null cards."""
    named = F.filter("lines", lambda line: line["card"].isNotNull())
    cards = F.transform(named, lambda line: F.struct(line["sideboard"].alias("sideboard"), line["card"].alias("card"), line["qty"].cast("long").alias("copies")))
    return P.parse_pages(pages).select("url", "page_id", "fetched_at", "deck_id", F.when(F.col("error").isNull(), cards).alias("cards"))


def compare_with_newest(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts for one address.  Pages count in the order of their ids, in which they arrived."""
    newest = None
    if state.exists:
        fetched_at, page_id, *cards = state.get
        newest = (pd.Timestamp(fetched_at), page_id), Counter({(side, card): n for side, card, n in zip(*cards)})
    alerts = []
    pages = pd.concat(arrived).sort_values("page_id")
    for page in pages[pages["cards"].notna()].itertuples():
        copies = Counter()
        for line in page.cards:
            copies[line["sideboard"], line["card"]] += line["copies"]
        turn = (page.fetched_at, page.page_id)
        if newest and turn < newest[0]:
            continue  # came late
        if newest:
            changes = [copies[card] - newest[1][card] for card in copies | newest[1]]
            if any(changes):
                alerts.append((page.deck_id, page.page_id, newest[0][1], sum(c for c in changes if c > 0), -sum(c for c in changes if c < 0)))
        newest = turn, copies
    if newest:
        (fetched_at, page_id), copies = newest
        state.update((fetched_at.to_pydatetime(), page_id, [side for side, _ in copies], [card for _, card in copies], [int(n) for n in copies.values()]))
    yield pd.DataFrame(alerts, columns=["deck_id", "page_id", "previous_page_id", "copies_added", "copies_removed"]).astype("int64")


def stream_edit_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Compare each page that arrives with the newest one of its address before it, and add an
    alert under ``out`` if the copies of any card differ.

    The newest pages are streaming state without expiry, so an edit is noticed however late it comes.
    A batch that is processed again after a restart replaces its own alerts."""
    reader = spark.readStream.schema(DECK_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = page_cards(reader.parquet(source)).groupBy("url").applyInPandasWithState(compare_with_newest, ALERT, NEWEST, "append", GroupStateTimeout.NoTimeout)
    run_to_end(alerts, checkpoint, batch_writer(out))


def raised_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(f"{ALERT}, {BATCH} long").parquet(out).drop(BATCH)


def deck_edit_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all stored pages in and return the alerts that they raise."""
    root = run_folder(spark, "deck_edit_alerts")
    stream_edit_alerts(spark, stream_path(tables, "deck_pages"), f"{root}/alerts", f"{root}/checkpoint")
    return raised_alerts(spark, f"{root}/alerts")
