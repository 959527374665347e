"""Approximate counts that stay cheap over a whole archive.

Distinct counts use Spark's HyperLogLog++ aggregate (fixed-size buffers,
combined map-side).  The heavy-hitter list uses mergeable frequency
summaries: every task keeps at most ``counters`` weighted counters (a
Misra-Gries summary), the summaries are summed per card across tasks, and
the top of the merged summary is the answer.  Every estimate undercounts by
at most N / (counters + 1), N being the total weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.operators.decks import counted
from decklens.operators.reports import TOP_K, _ranked

# Relative standard deviation of the distinct-count sketches: about 2%, so
# 5% is 2.5 standard errors and 15% is 7.
DISTINCT_RSD = 0.02

# Counters per task summary: the error bound is N / (counters + 1), below
# 0.05% of N.
SUMMARY_COUNTERS = 2047


def approx_card_deck_counts(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(card, est_decks): distinct decks playing each card, estimated."""
    return lines.where(counted()).groupBy("card").agg(
        F.approx_count_distinct("deck_id", rsd).cast("double").alias("est_decks")
    )


def approx_players_per_tournament(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(tournament_number, est_players): distinct accounts per event, estimated."""
    return lines.groupBy("tournament_number").agg(
        F.approx_count_distinct("player_username", rsd).cast("double").alias("est_players")
    )


def _task_summary(counters: int):
    """The per-task summariser for ``mapInPandas``.

    Self-contained (nothing imported from this package), so executors only
    need pandas to run it.
    """

    def prune(summary: pd.Series) -> pd.Series:
        # Misra-Gries reduction: subtract the (counters+1)-th largest weight
        # from every counter and keep the positive ones.
        if len(summary) <= counters:
            return summary
        cut = summary.nlargest(counters + 1).iloc[-1]
        reduced = summary - cut
        return reduced[reduced > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        for batch in batches:
            if batch.empty:
                continue
            part = batch.groupby("card", sort=False)["qty"].sum().astype("float64")
            summary = prune(summary.add(part, fill_value=0.0))
        yield pd.DataFrame({"card": summary.index.astype(object), "weight": summary.values})

    return summarise


def weighted_heavy_hitters(lines: DataFrame, counters: int = SUMMARY_COUNTERS) -> DataFrame:
    """(card, est_total) from per-task summaries merged by card."""
    rows = lines.where(counted()).select("card", F.col("qty").cast("double").alias("qty"))
    summaries = rows.mapInPandas(_task_summary(counters), "card string, weight double")
    return summaries.groupBy("card").agg(F.sum("weight").alias("est_total"))


def approx_top_cards(lines: DataFrame, k: int = TOP_K, counters: int = SUMMARY_COUNTERS) -> DataFrame:
    """(rank, card, est_total): the ``k`` heaviest cards by estimated copies."""
    est = weighted_heavy_hitters(lines, counters)
    return _ranked(est, [], [F.desc("est_total"), F.asc("card")], k).select("rank", "card", "est_total")
