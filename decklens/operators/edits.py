"""Changes of a decklist between its stored fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_fetches(fetches: DataFrame) -> DataFrame:
    """``page_id``, ``fetched_at`` and ``previous_page_id`` of every fetch but the first of its address.

    Fetches are ordered by time, then page_id.  Each day of an address is ordered by itself
    and starts after the last fetch of an earlier day, so an address that is fetched all the
    time does not end up in one task.
    """
    turns = fetches.select("url", "page_id", "fetched_at", F.to_date("fetched_at").alias("day"), F.struct("fetched_at", "page_id").alias("turn"))
    days = turns.groupBy("url", "day").agg(F.max("turn").alias("last"))
    days = days.select("url", "day", F.lag("last").over(Window.partitionBy("url").orderBy("day")).alias("earlier"))
    same_day = F.lag("turn").over(Window.partitionBy("url", "day").orderBy("turn"))
    found = turns.withColumn("same_day", same_day).join(days, ["url", "day"])
    return found.select("page_id", "fetched_at", F.coalesce("same_day", "earlier")["page_id"].alias("previous_page_id")).where("previous_page_id is not null")


def deck_list_edits(parsed: DataFrame) -> DataFrame:
    """One row per fetch, zone and card whose copies differ from the fetch before.

    ``parsed`` has one row per parsed page and is read several times, so it should be a
    stored table; pages that failed parsing are passed over.  Only pages with a fetch
    before or after them are compared: each counts its cards for itself and for the next.
    """
    good = parsed.where("error is null")
    steps = previous_fetches(good)
    sides = steps.select(F.col("page_id").alias("edit_id"), F.inline(F.array(
        F.struct(F.col("page_id"), F.lit(1).alias("after")), F.struct(F.col("previous_page_id").alias("page_id"), F.lit(0).alias("after")))))
    cards = good.select("page_id", "lines").join(sides, "page_id").select("edit_id", "after", F.inline("lines")).where("card is not null")
    zone = F.when(F.col("sideboard"), "sideboard").otherwise("main")
    qty = F.col("qty").cast("long")
    copies = cards.groupBy("edit_id", zone.alias("zone"), "card").agg(
        F.sum(qty * (1 - F.col("after"))).alias("copies_before"), F.sum(qty * F.col("after")).alias("copies_after"))
    edits = copies.where("copies_before <> copies_after").withColumnRenamed("edit_id", "page_id")
    return edits.join(steps, "page_id").join(good.select("page_id", "deck_id"), "page_id").select(
        "deck_id", "page_id", "previous_page_id", "fetched_at", "zone", "card", "copies_before", "copies_after")
