"""Archive-wide summaries per event and per player account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.operators.decks import copies, counted


def tournament_summary(lines: DataFrame) -> DataFrame:
    """Decks, players, lines and copies of every event.

    The event name (smallest spelling) comes from the few distinct
    (event, name) pairs, so the aggregation over all lines keeps only
    fixed-width buffers and stays hash-based.  Lines are first reduced to one
    row per deck; the distinct counts run on those.
    """
    decks = lines.groupBy("tournament_number", "deck_id", "player_username").agg(F.count(F.lit(1)).alias("lines"), copies().alias("copies"))
    counts = decks.groupBy("tournament_number").agg(
        F.countDistinct("deck_id").alias("decks"),
        F.countDistinct("player_username").alias("players"),
        F.sum("lines").alias("lines"),
        F.sum("copies").alias("copies"),
    )
    names = lines.select("tournament_number", "tournament_name").distinct().groupBy("tournament_number").agg(
        F.min("tournament_name").alias("tournament_name")
    )
    return counts.join(names, "tournament_number").select(
        "tournament_number", "tournament_name", "decks", "players", "lines", "copies"
    )


def player_deck_history(lines: DataFrame) -> DataFrame:
    """Decks, events and display names of every player account, counted on one row per deck."""
    decks = lines.groupBy("player_username", "deck_id", "tournament_number", "player_name").agg(F.max("player_id").alias("player_id"))
    return decks.groupBy("player_username").agg(
        F.countDistinct("deck_id").alias("decks"),
        F.countDistinct("tournament_number").alias("events"),
        F.countDistinct("player_name").alias("names"),
        F.max("player_id").alias("player_id"),
    )


def card_play_rate_by_tournament(lines: DataFrame) -> DataFrame:
    """Share of each event's decks that play a card at least once.

    Both counts are distinct counts over (event, deck) pairs, de-duplicated
    by their own aggregations so a hot event spreads over many tasks; the
    per-event deck count is one row per event when it meets the card table.
    """
    deck_rows = lines.select("tournament_number", "deck_id")
    decks_in_event = deck_rows.distinct().groupBy("tournament_number").agg(
        F.count(F.lit(1)).alias("decks_in_event")
    )
    playing = (
        lines.where(counted())
        .select("tournament_number", "card", "deck_id")
        .distinct()
        .groupBy("tournament_number", "card")
        .agg(F.count(F.lit(1)).alias("decks_playing"))
    )
    return playing.join(decks_in_event, "tournament_number").select(
        "tournament_number", "card", "decks_playing", "decks_in_event",
        (F.col("decks_playing") / F.col("decks_in_event")).cast("double").alias("rate"),
    )
