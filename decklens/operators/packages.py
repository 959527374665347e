"""Groups of cards that many decks play together."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARE = 0.03
MIN_CARDS = 3
#: Groups of cards counted in one pass over all decks.
GROUPS_AT_ONCE = 4096
BLOCK_ROWS = 1024
#: Counts of so many groups are added up in one task.
GROUPS_PER_TASK = 128


def joint_counts(decks: DataFrame, groups: np.ndarray) -> np.ndarray:
    """For each row of ``groups`` (marks of the cards in it) and each card, the decks that
    have the whole group and the card.  Every task adds up its own decks first."""
    cards = groups.shape[1]
    wanted, sizes = groups.T.astype(float), groups.sum(axis=1)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(groups.shape)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start:start + BLOCK_ROWS]
                held = np.zeros((len(part), cards))
                held[np.repeat(np.arange(len(part)), part["places"].map(len)), np.concatenate(part["places"].to_list())] = 1
                whole = (held @ wanted == sizes) * part["decks"].to_numpy()[:, None]
                counts += whole.T @ held
        yield pd.DataFrame({"group": np.arange(len(groups)), "counts": list(counts)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        sums = rows.groupby("group")["counts"].sum()
        return pd.DataFrame({"group": sums.index, "counts": sums.to_list()})

    schema = "group long, counts array<double>"
    found = decks.mapInPandas(compute, schema).groupBy(F.floor(F.col("group") / GROUPS_PER_TASK)).applyInPandas(add, schema).toPandas()
    return np.stack(found.sort_values("group")["counts"].to_list())


def closed_groups(decks: DataFrame, cards: int, total: int, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Marks and decks of every group of ``cards`` in ``least`` decks or more that no card can join
    without losing a deck.

    A group is first filled up with the cards that all its decks share, then extended by
    one card at a time.  If filling it up adds a card before the one that extended it, the
    same group is found elsewhere, so each is found once.  The groups to count are those
    that reach ``least``: how many there are depends on the share, not on the number of decks."""
    open_ = [(np.zeros(cards, dtype=bool), -1, total)]
    while open_:
        part, open_ = open_[-GROUPS_AT_ONCE:], open_[:-GROUPS_AT_ONCE]
        counts = joint_counts(decks, np.array([group for group, _, _ in part]))
        for (group, last, size), found in zip(part, counts):
            full = found == size
            if (full[:max(last, 0)] != group[:max(last, 0)]).any():
                continue
            yield full, size
            for card in np.flatnonzero(~full & (found >= least)):
                if card > last:
                    longer = full.copy()
                    longer[card] = True
                    open_.append((longer, card, int(found[card])))


def card_packages(spark: SparkSession, decks: DataFrame, folder: str, min_share: float = MIN_SHARE, min_cards: int = MIN_CARDS) -> DataFrame:
    """(cards, size, decks, share) of every group of ``min_cards`` or more cards that a share of
    ``min_share`` of all decks has in full, and that no further card can join without losing a deck.

    ``decks`` has one row per ``deck_id`` with its different ``cards``.  Only cards that are common enough
    by themselves matter, and decks that are equal in those are counted as one row, stored
    under ``folder``."""
    schema = "cards array<string>, size int, decks long, share double"
    total = decks.count()
    least = max(1, math.ceil(Fraction(str(min_share)) * total))
    common = decks.select(F.explode("cards").alias("card")).groupBy("card").agg(F.count("*").alias("decks")).where(F.col("decks") >= least)
    names = sorted(r["card"] for r in common.select("card").collect())
    if not names:
        return spark.createDataFrame([], schema)
    places = spark.createDataFrame(list(enumerate(names)), "place int, card string")
    held = decks.select("deck_id", F.explode("cards").alias("card")).join(F.broadcast(places), "card")
    held.groupBy("deck_id").agg(F.array_sort(F.collect_list("place")).alias("places")).groupBy("places").agg(F.count("*").alias("decks")).write.parquet(f"{folder}/sets")
    # decks without any common card are in no group, yet count among all
    stored = spark.read.parquet(f"{folder}/sets")
    inside = stored.agg(F.sum("decks")).first()[0]
    found = [([names[i] for i in np.flatnonzero(group)], int(group.sum()), size, size / total)
             for group, size in closed_groups(stored, len(names), inside, least) if group.sum() >= min_cards]
    return spark.createDataFrame(found, schema)
