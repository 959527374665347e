"""How kinds of decks fare against each other.  A kind is named by an example deck, and every deck
belongs to the example most like it: cards in both / cards in either."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions import results as RC

MATCHUP = "archetype long, opponent long, matches long, wins long, win_rate double"


def example_decks(decks: DataFrame, archetypes: DataFrame) -> DataFrame:
    """(deck_id, cards): for each archetype, the deck closest to what its decks play.

    A card weighs as much as the share of the archetype's decks that play it."""
    grouped = decks.join(archetypes, "deck_id").groupBy("archetype", "cards").agg(F.min("deck_id").alias("deck_id"), F.count("*").alias("decks"))
    played = grouped.select("archetype", "deck_id", "decks", F.size("cards").alias("size"), F.explode("cards").alias("card"))
    sizes = grouped.groupBy("archetype").agg(F.sum("decks").alias("all"), (F.sum(F.col("decks") * F.size("cards")) / F.sum("decks")).alias("usual_size"))
    shares = played.groupBy("archetype", "card").agg(F.sum("decks").alias("with_card")).join(sizes, "archetype")
    shares = shares.select("archetype", "card", "usual_size", (F.col("with_card") / F.col("all")).alias("share"))
    usual = (played.join(shares, ["archetype", "card"]).groupBy("archetype", "deck_id", "size", "usual_size").agg(F.sum("share").alias("shared"))
             .withColumn("fit", F.col("shared") / (F.col("size") + F.col("usual_size") - F.col("shared"))))
    best = usual.groupBy("archetype").agg(F.max_by("deck_id", F.struct("fit", -F.col("deck_id"))).alias("deck_id"))
    return decks.join(best.select("deck_id"), "deck_id")


def likeness(cards: Column, example: list[str]) -> Column:
    shared = F.size(F.array_intersect(cards, F.array(*map(F.lit, example))))
    return shared / (F.size(cards) + len(example) - shared)


def nearest_example(decks: DataFrame, examples: dict[int, list[str]]) -> DataFrame:
    """(deck_id, example): the most similar of a few examples, the smaller number on ties."""
    ranked = [F.struct(likeness(F.col("cards"), cards).alias("likeness"), F.lit(-number).cast("bigint").alias("number")) for number, cards in examples.items()]
    return decks.select("deck_id", (-F.array_max(F.array(*ranked))["number"]).alias("example"))


def archetype_matchups(spark: SparkSession, matches: DataFrame, lines: DataFrame, nearest: DataFrame, examples: list[int]) -> DataFrame:
    """(archetype, opponent, matches, wins, win_rate) of every ordered pair of examples.

    A match counts if each side's name has exactly one deck of ``nearest`` in the event.  Matches
    are added up per event and players before they meet the decks."""
    entered = lines.select("tournament_number", "player_name", "deck_id").distinct().join(nearest, "deck_id")
    own = entered.groupBy("tournament_number", "player_name").agg(F.count("*").alias("decks"), F.min("example").alias("example")).where("decks = 1").drop("decks")
    first = F.col("result_code") == RC.PLAYER_1_WIN
    met = (matches.where(F.col("result_code").isin(RC.PLAYER_1_WIN, RC.PLAYER_2_WIN) & (F.col("player_1") != "") & (F.col("player_2") != ""))
           .groupBy(F.col("tournament_id").alias("event"), F.when(first, F.col("player_1")).otherwise(F.col("player_2")).alias("winner"),
                    F.when(first, F.col("player_2")).otherwise(F.col("player_1")).alias("loser")).agg(F.count("*").alias("n")))
    decided = (met.join(own.toDF("event", "winner", "won"), ["event", "winner"]).join(own.toDF("event", "loser", "lost"), ["event", "loser"])
               .groupBy("won", "lost").agg(F.sum("n").alias("n")))
    sides = F.array(F.struct(F.col("won").alias("archetype"), F.col("lost").alias("opponent"), F.col("n").alias("matches"), F.col("n").alias("wins")),
                    F.struct(F.col("lost").alias("archetype"), F.col("won").alias("opponent"), F.col("n").alias("matches"), F.lit(0).cast("bigint").alias("wins")))
    totals = decided.select(F.inline(sides)).groupBy("archetype", "opponent").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))
    pairs = spark.createDataFrame([(a, b) for a in examples for b in examples], "archetype long, opponent long")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("matches", "wins")]
    return pairs.join(totals, ["archetype", "opponent"], "left").select(
        "archetype", "opponent", *counts, (F.col("wins") / F.col("matches")).alias("win_rate"))
