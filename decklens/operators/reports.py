"""Most-played-card reports.

Totals are copies: the sum of ``qty`` over lines with a positive quantity and
a card name, which equals counting rows after expanding each line ``qty``
times, without materialising the copies.  Cards compare exactly as stored.
Top-k lists order by total descending, then card ascending in binary order,
and carry a 1-based ``rank``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.operators.decks import ALL, ZONES, counted, zone_predicate

TOP_K = 10
NAME_LIST_K = 15

# How a line is weighted: "copies" sums its positive quantity; "rows"
# counts the row itself, which gives copies only on expanded lines (one row
# per copy).  Never sum quantities of expanded rows.
WEIGHTS = ("copies", "rows")


def _weight(weight: str):
    if weight == "copies":
        return counted(), F.col("qty").cast("bigint")
    if weight == "rows":
        return F.col("card").isNotNull(), F.lit(1).cast("bigint")
    raise ValueError(f"weight must be one of {WEIGHTS}, got {weight!r}")


def card_copy_counts(lines: DataFrame, weight: str = "copies") -> DataFrame:
    """(card, total) for every card with at least one counted line."""
    keep, value = _weight(weight)
    return lines.where(keep).groupBy("card").agg(F.sum(value).alias("total"))


def card_line_counts(lines: DataFrame) -> DataFrame:
    """(card, lines): rows naming each card, whatever their quantity."""
    return lines.where(F.col("card").isNotNull()).groupBy("card").agg(F.count(F.lit(1)).alias("lines"))


def _ranked(df: DataFrame, partition: Sequence[str], order: Sequence, k: int) -> DataFrame:
    """Keep the first ``k`` rows of each partition by ``order``, with rank.

    A ``row_number() <= k`` filter lets Spark plan a partial top-k before the
    shuffle (TakeOrderedAndProject without a partition, WindowGroupLimit with
    one), so only k rows per task and group move.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_cards(lines: DataFrame, zone: str = ALL, k: int = TOP_K, weight: str = "copies") -> DataFrame:
    """(rank, card, total) for the ``k`` cards with most copies in ``zone``."""
    counts = card_copy_counts(lines.where(zone_predicate(zone)), weight)
    return _ranked(counts, [], [F.desc("total"), F.asc("card")], k).select("rank", "card", "total")


def cards_by_name(lines: DataFrame, descending: bool = False, k: int = NAME_LIST_K) -> DataFrame:
    """(rank, card, total) for the first ``k`` cards in name order."""
    order = F.desc("card") if descending else F.asc("card")
    return _ranked(card_copy_counts(lines), [], [order], k).select("rank", "card", "total")


def preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines by deck and position, with rank.  Lines read
    from an export without deck and position columns have no order to
    follow, so any ``n`` of them are shown."""
    if {"deck_id", "pos"} <= set(lines.columns):
        return _ranked(lines, [], [F.asc("deck_id"), F.asc("pos")], n).select("rank", *lines.columns)
    some = lines.limit(n).withColumn("_seen", F.monotonically_increasing_id())
    return _ranked(some, [], [F.asc("_seen")], n).select("rank", *lines.columns)


def _zone_totals(lines: DataFrame, keys: Sequence[str], weight: str = "copies") -> DataFrame:
    """One scan, one aggregation: per (keys, card) the total of every zone,
    then one row per zone with a positive total."""
    keep, value = _weight(weight)

    def total(zone: str):
        return F.coalesce(F.sum(F.when(zone_predicate(zone), value)), F.lit(0).cast("bigint")).alias(zone)

    per_card = lines.where(keep).groupBy(*keys, "card").agg(*[total(z) for z in ZONES])
    stacked = per_card.unpivot([*keys, "card"], list(ZONES), "zone", "total")
    return stacked.where(F.col("total") > 0)


def card_report(lines: DataFrame, k: int = TOP_K, weight: str = "copies") -> DataFrame:
    """(zone, rank, card, total): the top ``k`` of all four zones at once."""
    ranked = _ranked(_zone_totals(lines, [], weight), ["zone"], [F.desc("total"), F.asc("card")], k)
    return ranked.select("zone", "rank", "card", "total")


def card_report_by_tournament(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top ``k`` cards of every event and zone, over the whole archive."""
    totals = _zone_totals(lines, ["tournament_number"])
    ranked = _ranked(totals, ["tournament_number", "zone"], [F.desc("total"), F.asc("card")], k)
    return ranked.select("tournament_number", "zone", "rank", "card", "total")


def card_zone_share(lines: DataFrame) -> DataFrame:
    """(card, copies, main_copies, sideboard_copies, sideboard_share): how
    much of each card's play sits in sideboards, in one aggregation."""
    from decklens.operators.decks import MAIN, SIDEBOARD, copies

    agg = lines.where(counted()).groupBy("card").agg(
        copies().alias("copies"),
        copies(zone_predicate(MAIN)).alias("main_copies"),
        copies(zone_predicate(SIDEBOARD)).alias("sideboard_copies"),
    )
    return agg.withColumn("sideboard_share", (F.col("sideboard_copies") / F.col("copies")).cast("double"))


def card_name_key() -> Column:
    """A card name folded for comparison: lower case, outer spaces removed."""
    return F.lower(F.trim(F.col("card")))


def card_name_variants(lines: DataFrame) -> DataFrame:
    """(card_key, card, lines): spellings of card names that differ only in
    case or outer spaces, with the lines naming each spelling.

    Totals treat every spelling as its own card; this report shows where a
    name is split.  Spellings are counted first (map-side combined), then
    only keys with more than one spelling are kept.
    """
    spellings = lines.where(F.col("card").isNotNull()).groupBy(card_name_key().alias("card_key"), "card").agg(
        F.count(F.lit(1)).alias("lines")
    )
    split = spellings.groupBy("card_key").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") > 1)
    return spellings.join(split.select("card_key"), "card_key", "left_semi")
