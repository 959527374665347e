"""Pairings tab -> classified match results, tallies and player records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions import results as RC
from decklens.operators.sheets import PAIRINGS_TAB_INDEX, cell, drop_header, select_tab

MATCH_COLUMNS = ["tournament_id", "round", "player_1", "player_2", "result"]
WIN_POINTS, DRAW_POINTS = 3, 1
#: The least match rate a player counts with in an opponent's tiebreak.
MIN_MATCH_RATE = 0.33
EQUAL_RATES = 1e-9


def match_results(rows: DataFrame, tab_index: int = PAIRINGS_TAB_INDEX) -> DataFrame:
    """Columns A-E of the pairings tab with a result code per match.

    Rows with an empty result and then each workbook's header row are
    dropped; texts are kept as written and the workbook's own tournament id
    stays.
    """
    tab = select_tab(rows, index=tab_index).select(
        "sheet_id", "row_no", *[cell(i + 1).alias(c) for i, c in enumerate(MATCH_COLUMNS)]
    )
    body = drop_header(tab.where(F.col("result") != ""))
    code = RC.result_code(F.col("result"), F.col("player_1"), F.col("player_2"))
    return body.select("sheet_id", "row_no", *MATCH_COLUMNS, code.alias("result_code"))


def result_tally(matches: DataFrame) -> DataFrame:
    return matches.groupBy("result_code").agg(F.count(F.lit(1)).alias("matches"))


def result_tally_by_round(matches: DataFrame) -> DataFrame:
    return matches.groupBy("tournament_id", "round", "result_code").agg(F.count(F.lit(1)).alias("matches"))


def card_win_rates(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """(card, matches, wins, win_rate): how often a side that holds the card won.

    Won matches are first added up per event and player, so a card is joined
    once per player who holds it, not once per match.  The held cards pack into
    small files but are very many, so they are merged, never broadcast."""
    won_by_1 = F.col("result_code") == RC.PLAYER_1_WIN
    sides = F.array(
        F.struct(F.col("player_1").alias("player_name"), won_by_1.cast("int").alias("won")),
        F.struct(F.col("player_2").alias("player_name"), (~won_by_1).cast("int").alias("won")),
    )
    decided = matches.where(F.col("result_code").isin(RC.PLAYER_1_WIN, RC.PLAYER_2_WIN))
    records = (decided.select(F.col("tournament_id").alias("tournament_number"), F.inline(sides)).where(F.col("player_name") != "")
               .groupBy("tournament_number", "player_name").agg(F.count("*").alias("matches"), F.sum("won").alias("wins")))
    held = lines.where(F.col("card").isNotNull() & (F.col("qty") > 0)).select("tournament_number", "player_name", "card").distinct()
    totals = held.hint("merge").join(records, ["tournament_number", "player_name"]).groupBy("card").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))
    return totals.withColumn("win_rate", F.col("wins") / F.col("matches"))


def player_match_record(matches: DataFrame) -> DataFrame:
    """Wins, losses, draws, byes and unknowns per (sheet_id, player).

    Each match becomes two (player, outcome) rows; the aggregation counts
    them per player with conditional counts in one pass.
    """
    code = F.col("result_code")
    p1 = F.when(code == RC.PLAYER_1_WIN, "win").when(code == RC.PLAYER_2_WIN, "loss") \
        .when(code == RC.DRAW, "draw").when(code == RC.BYE, "bye").otherwise("unknown")
    p2 = F.when(code == RC.PLAYER_1_WIN, "loss").when(code == RC.PLAYER_2_WIN, "win") \
        .when(code == RC.DRAW, "draw").when(code == RC.BYE, F.lit(None)).otherwise("unknown")
    sides = F.array(
        F.struct(F.col("player_1").alias("player"), p1.alias("outcome")),
        F.struct(F.col("player_2").alias("player"), p2.alias("outcome")),
    )
    per_side = matches.select("sheet_id", F.inline(sides)).where(F.col("player") != "")

    def n(outcome: str):
        return F.count(F.when(F.col("outcome") == outcome, F.lit(1))).alias(
            {"win": "wins", "loss": "losses", "draw": "draws", "bye": "byes", "unknown": "unknown"}[outcome]
        )

    return per_side.groupBy("sheet_id", "player").agg(n("win"), n("loss"), n("draw"), n("bye"), n("unknown"))


def event_results(standings: DataFrame, numbers: DataFrame, records: DataFrame, lines: DataFrame) -> DataFrame:
    """Each row of ``standings`` with the player's match record and decks in the event.

    ``numbers`` gives each workbook's ``tournament_number`` and ``records`` is ``player_match_record``.
    Players without a match have counts of 0, and those without a deck in ``lines`` an empty list.
    Lines are reduced to decks, and to players who are in the standings, before decks are gathered.
    """
    placed = standings.join(numbers, "sheet_id", "left")
    names = placed.select("tournament_number", "player").distinct()
    decks = (lines.select("tournament_number", F.col("player_name").alias("player"), "deck_id").distinct()
             .join(names, ["tournament_number", "player"], "left_semi")
             .groupBy("tournament_number", "player").agg(F.array_sort(F.collect_list("deck_id")).alias("deck_ids")))
    counts = ["wins", "losses", "draws", "byes"]
    return placed.join(records, ["sheet_id", "player"], "left").join(decks, ["tournament_number", "player"], "left").select(
        "sheet_id", "row_no", "tournament_number", "player", "points", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("deck_ids", F.array().cast("array<bigint>")).alias("deck_ids"))


def player_opponents(matches: DataFrame) -> DataFrame:
    """(sheet_id, player, matches, opponents): matches played against a
    named opponent and how many distinct opponents, per workbook.

    Each match gives two (player, opponent) rows; the distinct count runs on
    (sheet, player, opponent) pairs, so a busy player spreads over tasks.
    """
    pairs = F.array(
        F.struct(F.col("player_1").alias("player"), F.col("player_2").alias("opponent")),
        F.struct(F.col("player_2").alias("player"), F.col("player_1").alias("opponent")),
    )
    sides = matches.select("sheet_id", F.inline(pairs)).where((F.col("player") != "") & (F.col("opponent") != ""))
    return sides.groupBy("sheet_id", "player").agg(
        F.count(F.lit(1)).alias("matches"), F.countDistinct("opponent").alias("opponents")
    )


def match_standings(matches: DataFrame) -> DataFrame:
    """(sheet_id, player, rank, points, played, opponent_rate) from the match results.

    A win or bye is worth 3 points and a draw 1.  Equal points are parted by the mean match
    rate of the opponents met; players without opponents come last.
    """
    code = F.col("result_code")
    drawn = F.when(code == RC.DRAW, DRAW_POINTS).otherwise(0)
    met = code != RC.BYE
    sides = F.array(
        F.struct(F.col("player_1").alias("player"), F.when(met, F.col("player_2")).alias("opponent"),
                 F.when(code.isin(RC.PLAYER_1_WIN, RC.BYE), WIN_POINTS).otherwise(drawn).alias("points")),
        F.struct(F.when(met, F.col("player_2")).alias("player"), F.col("player_1").alias("opponent"),
                 F.when(code == RC.PLAYER_2_WIN, WIN_POINTS).otherwise(drawn).alias("points")),
    )
    known = matches.where(code.isin(RC.PLAYER_1_WIN, RC.PLAYER_2_WIN, RC.DRAW, RC.BYE))
    meetings = (known.select("sheet_id", F.inline(sides)).where(F.col("player") != "")
                .groupBy("sheet_id", "player", "opponent").agg(F.sum("points").alias("points"), F.count("*").alias("played")))
    records = meetings.groupBy("sheet_id", "player").agg(F.sum("points").alias("points"), F.sum("played").alias("played"))
    rate = F.greatest(F.lit(MIN_MATCH_RATE), F.col("points") / (WIN_POINTS * F.col("played")))
    rates = records.select("sheet_id", F.col("player").alias("opponent"), rate.alias("rate"))
    tiebreaks = (meetings.where(F.col("opponent") != "").join(rates, ["sheet_id", "opponent"])
                 .groupBy("sheet_id", "player").agg((F.sum(F.col("rate") * F.col("played")) / F.sum("played")).alias("opponent_rate")))
    return ranked(records.join(tiebreaks, ["sheet_id", "player"], "left"))


def ranked(records: DataFrame) -> DataFrame:
    """Add each player's rank in the workbook; ties share one.

    Only players with equal points are sorted together; those with more points are counted."""
    better = Window.partitionBy("sheet_id").orderBy(F.desc("points")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = records.groupBy("sheet_id", "points").agg(F.count("*").alias("n")).select("sheet_id", "points", F.coalesce(F.sum("n").over(better), F.lit(0)).alias("ahead"))
    order = Window.partitionBy("sheet_id", "points").orderBy(F.desc_nulls_last("opponent_rate"), "player")
    placed = records.withColumn("place", F.row_number().over(order)).withColumn("above", F.lag("opponent_rate").over(order))
    lower = (F.col("place") == 1) | (F.col("above") - F.col("opponent_rate") > EQUAL_RATES) | (F.col("above").isNotNull() & F.col("opponent_rate").isNull())
    tied = placed.withColumn("first", F.max(F.when(lower, F.col("place"))).over(order))
    return tied.join(ahead, ["sheet_id", "points"]).select(
        "sheet_id", "player", (F.col("ahead") + F.col("first")).cast("int").alias("rank"), "points", "played", "opponent_rate")
