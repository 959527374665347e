"""Deck-line operators: expansion, export zones, collapsed and text decklists,
size checks, repeats and quarantine of unusable lines.

Input is the compact deck-line table (``decklens.schemas.DECK_LINES``): one
row per listed line, ``qty`` copies of ``card``.  Everything here is a
projection, a filter or a two-level aggregation, so a whole archive runs in a
couple of stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.functions.text import deck_url as _deck_url
from decklens.functions.text import safe_file_stem
from decklens.schemas import DECK_LINE_COLUMNS

MAIN = "main"
SIDEBOARD = "sideboard"
COMPANION = "companion"
ALL = "all"

# Equal lines have equal values here, and a deck's lines differ in them.
LINE_PLACE = ("deck_id", "pos", "card")

# Report zones: the main zone includes the companion line, unlike the export.
ZONES = (ALL, MAIN, SIDEBOARD, COMPANION)


def zone_predicate(zone: str) -> Column:
    """Row filter of one report zone."""
    if zone == ALL:
        return F.lit(True)
    if zone == MAIN:
        return ~F.col("sideboard")
    if zone == SIDEBOARD:
        return F.col("sideboard")
    if zone == COMPANION:
        return F.col("companion")
    raise ValueError(f"zone must be one of {ZONES}, got {zone!r}")


def counted(qty: Column | None = None, card: Column | None = None) -> Column:
    """A line adds copies only with a positive quantity and a card name."""
    qty = F.col("qty") if qty is None else qty
    card = F.col("card") if card is None else card
    return (qty > 0) & card.isNotNull()


def copies(cond: Column | None = None) -> Column:
    """sum(qty) over counted lines (and ``cond``), 0 when there are none."""
    keep = counted() if cond is None else counted() & cond
    return F.coalesce(F.sum(F.when(keep, F.col("qty").cast("bigint"))), F.lit(0).cast("bigint"))


def filter_zone(lines: DataFrame, zone: str) -> DataFrame:
    """Every line of one report zone, unchanged, repeats kept."""
    return lines.where(zone_predicate(zone))


# Copies generated per array: a line with a huge quantity is expanded in
# chunks of this size, so no task builds an array of ``qty`` elements.
EXPAND_CHUNK = 4096


def expand_copies(lines: DataFrame) -> DataFrame:
    """One row per physical copy; ``qty`` keeps its original value.

    Lines with a null, zero or negative quantity give no rows.  Copies are
    generated in two steps (chunks, then copies within a chunk) so memory
    per line stays bounded whatever its quantity.
    """
    qty = F.col("qty")
    n_chunks = (F.floor((qty - 1) / EXPAND_CHUNK) + 1).cast("int")
    chunks = lines.where(qty > 0).select(
        *lines.columns, F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk")
    )
    in_chunk = F.least(F.lit(EXPAND_CHUNK), qty - F.col("_chunk") * EXPAND_CHUNK)
    copies_ = chunks.select(*lines.columns, F.explode(F.array_repeat(F.lit(0), in_chunk)).alias("_copy"))
    return copies_.drop("_copy")


def export_zone(sideboard: Column | None = None) -> Column:
    sb = F.col("sideboard") if sideboard is None else sideboard
    return F.when(sb, F.lit(SIDEBOARD)).otherwise(F.lit(MAIN))


def export_zones(lines: DataFrame) -> DataFrame:
    """Label lines main or sideboard for export; companion lines are left out."""
    return lines.where(~F.col("companion")).select(
        "deck_id", "pos", "qty", "card", "player_name", export_zone().alias("zone")
    )


def distinct_players(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("player_name").isNotNull()).select("player_name").distinct()


def player_file_stems(lines: DataFrame) -> DataFrame:
    """(player_name, file_stem) for every distinct display name."""
    return distinct_players(lines).select("player_name", safe_file_stem(F.col("player_name")).alias("file_stem"))


def collapse_decks(lines: DataFrame, keys: Sequence[str] = ("player_name",)) -> DataFrame:
    """Copies per (keys, export zone, card): the body of each exported list.

    Few lines share a group, and a small file can hold very many lines.  So lines are
    dealt out before they are added up, or the reading tasks would hold all their groups.
    """
    keys = list(keys)
    usable = lines.where(~F.col("companion") & F.col("card").isNotNull() & (F.col("qty") > 0))
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    dealt = usable.select(*keys, export_zone().alias("zone"), "card", "qty").repartition(*keys, "card")
    return dealt.groupBy(*keys, "zone", "card").agg(F.sum(F.col("qty").cast("bigint")).alias("number"))


def _lines_text(entries: Column) -> Column:
    """'number card\\n' for each (card, number) struct, sorted by card."""
    sorted_entries = F.array_sort(entries)
    return F.array_join(
        F.transform(sorted_entries, lambda e: F.concat(e["number"].cast("string"), F.lit(" "), e["card"], F.lit("\n"))),
        "",
    )


def deck_texts(lines: DataFrame, keys: Sequence[str] = ("player_name",),
               carry: Sequence[str] = ()) -> DataFrame:
    """Upload-ready text of every key: main lines, a blank line, 'Sideboard',
    then sideboard lines, each '<number> <card>' sorted by card.

    Every key with at least one row gets a text, even when all its lines are
    companion or unusable lines.  The first aggregation runs on
    (keys, zone, card), so a key holding a large share of the rows is spread
    over many tasks; the second gathers at most one entry per distinct card
    and zone of a key.  As in ``collapse_decks``, lines are dealt out first.
    ``carry`` columns are kept through ``max``.
    """
    keys = list(keys)
    carry = list(carry)
    rows = lines
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    use = ~F.col("companion") & counted()
    dealt = rows.select(
        *keys,
        F.when(use, export_zone()).alias("zone"),
        F.when(use, F.col("card")).alias("card"),
        F.when(use, F.col("qty").cast("bigint")).alias("qty"),
    ).repartition(*keys, "card")
    per_card = dealt.groupBy(*keys, "zone", "card").agg(F.sum("qty").alias("number"))
    entry = F.struct(F.col("card"), F.col("number"))
    per_key = per_card.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("zone") == MAIN, entry)).alias("_main"),
        F.collect_list(F.when(F.col("zone") == SIDEBOARD, entry)).alias("_side"),
    )
    text = F.concat(_lines_text(F.col("_main")), F.lit("\nSideboard\n"), _lines_text(F.col("_side")))
    out = per_key.select(*keys, text.alias("deck_text"))
    for c in carry:
        # dealt out after distinct(), which would else be merged into the sorted max() and leave it all lines
        values = rows.select(*keys, c).distinct().repartition(*keys).groupBy(*keys).agg(F.max(c).alias(c))
        out = out.join(values, keys)
    return out.select(*keys, *carry, "deck_text")


def deck_zone_totals(lines: DataFrame) -> DataFrame:
    """Copies per zone, number of lines and unusable lines of every deck."""
    bad = F.col("card").isNull() | F.col("qty").isNull() | (F.col("qty") <= 0)

    def total(zone: Column) -> Column:
        """Copies on the zone's lines, those without a card name included."""
        return F.coalesce(F.sum(F.when(zone & (F.col("qty") > 0), F.col("qty").cast("bigint"))), F.lit(0).cast("bigint"))

    return lines.groupBy("deck_id").agg(
        total(~F.col("sideboard") & ~F.col("companion")).alias("main_copies"),
        total(F.col("sideboard")).alias("sideboard_copies"),
        total(F.col("companion")).alias("companion_copies"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(bad, F.lit(1))).alias("bad_lines"),
    )


def deck_urls(lines: DataFrame) -> DataFrame:
    return lines.select("deck_id").distinct().select("deck_id", _deck_url(F.col("deck_id")).alias("url"))


def dedupe_deck_lines(lines: DataFrame) -> DataFrame:
    """Distinct rows over all columns; nulls compare equal.

    Nearly all rows differ, so they are dealt out before they are compared."""
    return lines.select(*DECK_LINE_COLUMNS).repartition(*LINE_PLACE).distinct()


def duplicate_deck_exports(lines: DataFrame) -> DataFrame:
    """Decks whose rows repeat, with row, distinct-row and extra-row counts.

    Grouping by all columns first keeps the per-deck step a plain count.
    """
    per_row = lines.select(*DECK_LINE_COLUMNS).repartition(*LINE_PLACE).groupBy(*DECK_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_deck = per_row.groupBy("deck_id").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_deck.withColumn("extra_rows", F.col("rows") - F.col("distinct_rows")).where(F.col("extra_rows") > 0)


def line_problem() -> Column:
    """First reason a line cannot be counted or exported, else null."""
    return (
        F.when(F.col("card").isNull(), F.lit("null_card"))
        .when(F.col("qty").isNull(), F.lit("null_qty"))
        .when(F.col("qty") <= 0, F.lit("bad_qty"))
        .when(F.col("player_name").isNull(), F.lit("null_player"))
        .when(F.col("companion") & (F.col("pos") != 0), F.lit("companion_not_first"))
    )


def split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable lines unchanged, quarantined lines with their reason)."""
    tagged = lines.withColumn("_reason", line_problem())
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "deck_id", "pos", "qty", "card", "player_name", F.col("_reason").alias("reason")
    )
    return good, bad


def deck_changes(archive: DataFrame, new_lines: DataFrame) -> DataFrame:
    """(deck_id, status, old_lines, new_lines) for every deck in
    ``new_lines``: 'added' when the archive has no line of it, 'unchanged'
    when its archive rows equal the new rows as a multiset, else 'replaced'.

    Rows are compared by counting each distinct row on both sides and
    joining the counts null-safely on all columns, so no deck is gathered
    into one array and a deck with very many rows still spreads over tasks.
    """
    cols = DECK_LINE_COLUMNS
    incoming = new_lines.select("deck_id").distinct()
    old = archive.join(incoming, "deck_id", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_old"))
    new = new_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_new"))
    o, n = old.alias("o"), new.alias("n")
    cond = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in cols]
    both = o.join(n, cond, "full_outer").select(
        F.coalesce(F.col("o.deck_id"), F.col("n.deck_id")).alias("deck_id"),
        F.coalesce(F.col("_old"), F.lit(0)).alias("_old"),
        F.coalesce(F.col("_new"), F.lit(0)).alias("_new"),
    )
    per_deck = both.groupBy("deck_id").agg(
        F.sum("_old").cast("bigint").alias("old_lines"),
        F.sum("_new").cast("bigint").alias("new_lines"),
        F.count(F.when(F.col("_old") != F.col("_new"), F.lit(1))).alias("_differs"),
    )
    status = (
        F.when(F.col("old_lines") == 0, F.lit("added"))
        .when(F.col("_differs") == 0, F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return per_deck.select("deck_id", status.alias("status"), "old_lines", "new_lines")
