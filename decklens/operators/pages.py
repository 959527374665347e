"""Stored decklist pages -> cells, header fields, flagged deck lines.

A page is self-contained, so the parse is a single projection over the page
row: the cell arrays, the author and event fields, the sideboard flags (from
one linear walk back over the quantity array) and the companion flag are all computed
in place, and only then exploded into lines.  No shuffle is needed until a
job picks one fetch per address.

Rows are never filtered on a parsed value.  The optimizer pushes such a
filter below the parsing projection, which would run every pattern twice
(once in the filter, once in the projection).  Conditions on parsed values
are folded into the array that is exploded (``explode_outer`` of a null or
empty array gives one null row), and only that generated column is
filtered, which cannot move below the generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.functions import html as H
from decklens.functions.text import deck_id_from_url
from decklens.schemas import DECK_LINE_COLUMNS

COMPANION_LABEL = "Companion"

# Reasons a stored fetch yields no deck lines, in the order they are tested.
PAGE_ERRORS = [
    "http_status",
    "no_html",
    "no_author",
    "no_tournament",
    "no_sections",
    "no_cards",
    "cell_mismatch",
    "bad_quantity",
]

PAGE_HEADER = ["page_id", "url", "fetched_at", "status"]


def usable_pages(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def select_cells(pages: DataFrame) -> DataFrame:
    """(page_id, cell_class, cells): one row per usable page and cell class."""
    found = usable_pages(pages).select("page_id", H.all_cells(F.col("html")).alias("_cells"))
    per_class = F.array(*[
        F.struct(F.lit(c).alias("cell_class"), H.cells_of(F.col("_cells"), c).alias("cells"))
        for c in H.CELL_CLASSES
    ])
    return found.select("page_id", F.inline(per_class)).select("page_id", "cell_class", "cells")


def _suffix_below(qtys: Column, limit: Column) -> Column:
    """Per line: is the sum of the quantities after it below ``limit``?

    Quantities here are non-negative, so those sums only shrink towards the
    end and the flagged lines are the last ``m``.  ``m`` comes from one walk
    back over the array with a fixed-size accumulator (flag the line while
    the running sum is below the limit, then add its quantity), so a page of
    any length costs time linear in its lines.  A null limit gives null
    flags.
    """
    n = F.size(qtys)
    walk = F.aggregate(
        F.reverse(qtys),
        F.struct(F.lit(0).cast("bigint").alias("s"), F.lit(0).alias("m")),
        lambda acc, x: F.when(
            acc["s"] < limit,
            F.struct((acc["s"] + x.cast("bigint")).alias("s"), (acc["m"] + 1).alias("m")),
        ).otherwise(acc),
    )
    m = walk["m"]
    # Built without a per-element lambda: Spark would evaluate the walk again
    # inside such a lambda for every line.
    flags = F.concat(F.array_repeat(F.lit(False), n - m), F.array_repeat(F.lit(True), m))
    return F.when(limit.isNotNull(), flags).otherwise(F.array_repeat(F.lit(None).cast("boolean"), n))


def parse_fields(pages: DataFrame) -> DataFrame:
    """One row per fetch with every extracted field, kept as arrays.

    Columns: the page header, ``deck_id``, ``author`` and ``event`` structs,
    ``qty_cells``, ``labels``, ``qtys``, ``cards``, ``section_qtys``, the cell
    counts ``n_qty`` and ``n_name``, ``error`` (the first of ``PAGE_ERRORS``
    that applies, null when the page parses), the ``sideboard`` flag array
    (null on error) and ``has_companion``.
    """
    html = F.col("html")
    stage0 = pages.select(
        *PAGE_HEADER,
        html.isNull().alias("html_missing"),
        H.author_element(html).alias("author_elem"),
        H.tournament_element(html).alias("event_elem"),
        H.all_cells(html).alias("all_cells"),
    )
    every = F.col("all_cells")
    stage1 = stage0.select(
        *PAGE_HEADER, "html_missing",
        H.author_fields(F.col("author_elem")).alias("author"),
        H.tournament_fields(F.col("event_elem")).alias("event"),
        H.cells_of(every, H.CARD_QUANTITY_CELL).alias("qty_cells"),
        H.cells_of(every, H.CARD_NAME_CELL).alias("name_cells"),
        H.cells_of(every, H.SECTION_LABEL_CELL).alias("labels"),
        H.cells_of(every, H.SECTION_QUANTITY_CELL).alias("section_qty_cells"),
    )
    qtys = F.transform("qty_cells", H.digits_only_int)
    cards = F.transform("name_cells", H.link_text)
    section_qtys = F.transform("section_qty_cells", H.leading_int)
    stage2 = stage1.select(
        *PAGE_HEADER,
        deck_id_from_url(F.col("url")).alias("deck_id"),
        "html_missing", "author", "event", "qty_cells", "labels",
        qtys.alias("qtys"), cards.alias("cards"), section_qtys.alias("section_qtys"),
        F.size("qty_cells").alias("n_qty"), F.size("name_cells").alias("n_name"),
    )
    error = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
        .when(F.col("html_missing"), F.lit("no_html"))
        .when(~F.col("author.found"), F.lit("no_author"))
        .when(~F.col("event.found"), F.lit("no_tournament"))
        .when(F.size("labels") == 0, F.lit("no_sections"))
        .when((F.col("n_qty") == 0) & (F.col("n_name") == 0), F.lit("no_cards"))
        .when(F.col("n_qty") != F.col("n_name"), F.lit("cell_mismatch"))
        .when(F.exists("qtys", lambda q: q.isNull()), F.lit("bad_quantity"))
    )
    last_count = F.try_element_at(F.col("section_qtys"), F.lit(-1))
    stage3 = stage2.withColumn("error", error).drop("html_missing")
    return stage3.select(
        "*",
        F.when(F.col("error").isNull(), _suffix_below(F.col("qtys"), last_count)).alias("sideboard"),
        F.array_contains(F.col("labels"), COMPANION_LABEL).alias("has_companion"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Usable fetches parsed into one row per page with a ``lines`` array.

    Columns: page_id, url, fetched_at, deck_id, player_name, player_username,
    tournament_name, tournament_number, error, lines (array of
    struct<pos, qty, card, sideboard, companion>, empty on error).
    """
    f = parse_fields(usable_pages(pages))
    zipped = F.arrays_zip(F.col("qtys").alias("qty"), F.col("cards").alias("card"), F.col("sideboard").alias("sideboard"))
    lines = F.when(
        F.col("error").isNull(),
        F.transform(
            zipped,
            lambda e, i: F.struct(
                i.cast("int").alias("pos"),
                e["qty"].alias("qty"),
                e["card"].alias("card"),
                e["sideboard"].alias("sideboard"),
                (F.col("has_companion") & (i == 0)).alias("companion"),
            ),
        ),
    ).otherwise(F.array())
    return f.select(
        "page_id", "url", "fetched_at", "deck_id",
        F.col("author.player_name").alias("player_name"),
        F.col("author.player_username").alias("player_username"),
        F.col("event.tournament_name").alias("tournament_name"),
        F.col("event.tournament_number").alias("tournament_number"),
        "error",
        lines.alias("lines"),
    )


def _rows_of(f: DataFrame, keep, values, name: str) -> DataFrame:
    """(page_id, pos, name) for each element of ``values``, null ones included,
    on pages where ``keep`` holds, filtered on the generated column only."""
    wrapped = F.transform(values, lambda v: F.struct(v.alias(name)))
    return (
        f.select("page_id", F.posexplode_outer(F.when(keep, wrapped)).alias("pos", "_row"))
        .where(F.col("_row").isNotNull())
        .select("page_id", F.col("pos").cast("int").alias("pos"), f"_row.{name}")
    )


def extract_card_lines(pages: DataFrame) -> DataFrame:
    """(page_id, pos, qty, card) for pages whose two card-cell counts agree."""
    f = parse_fields(usable_pages(pages))
    z = F.arrays_zip(F.col("qtys").alias("qty"), F.col("cards").alias("card"))
    same = F.col("n_qty") == F.col("n_name")
    return _rows_of(f, same, z, "line").select("page_id", "pos", "line.qty", "line.card")


def extract_sections(pages: DataFrame) -> DataFrame:
    """(page_id, section_pos, label, section_qty), the n-th label with the
    n-th count cell, stopping at the shorter list."""
    f = parse_fields(usable_pages(pages))
    n = F.least(F.size("labels"), F.size("section_qtys"))
    z = F.slice(F.arrays_zip(F.col("labels").alias("label"), F.col("section_qtys").alias("section_qty")), 1, n)
    return (
        f.select("page_id", F.posexplode_outer(z).alias("section_pos", "s"))
        .where(F.col("s").isNotNull())
        .select("page_id", F.col("section_pos").cast("int").alias("section_pos"), "s.label", "s.section_qty")
    )


def extract_player(pages: DataFrame) -> DataFrame:
    elems = usable_pages(pages).select("page_id", H.author_element(F.col("html")).alias("e"))
    a = elems.select("page_id", H.author_fields(F.col("e")).alias("a"))
    return a.select("page_id", "a.player_name", "a.player_username")


def extract_tournament(pages: DataFrame) -> DataFrame:
    elems = usable_pages(pages).select("page_id", H.tournament_element(F.col("html")).alias("e"))
    t = elems.select("page_id", H.tournament_fields(F.col("e")).alias("t"))
    return t.select("page_id", "t.tournament_number", "t.tournament_name")


def flag_sideboard(pages: DataFrame) -> DataFrame:
    """(page_id, pos, sideboard) for pages with sections and integer
    quantities on matching card cells."""
    f = parse_fields(usable_pages(pages))
    ok = (F.size("labels") > 0) & (F.col("n_qty") == F.col("n_name")) & ~F.exists("qtys", lambda q: q.isNull())
    last_count = F.try_element_at(F.col("section_qtys"), F.lit(-1))
    return _rows_of(f, ok, _suffix_below(F.col("qtys"), last_count), "sideboard")


def flag_companion(pages: DataFrame) -> DataFrame:
    """(page_id, pos, companion): pos 0 when a section is labelled Companion."""
    f = parse_fields(usable_pages(pages))
    flags = F.transform(F.col("qtys"), lambda q, i: F.col("has_companion") & (i == 0))
    return _rows_of(f, F.col("n_qty") == F.col("n_name"), flags, "companion")


def explode_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed pages -> one row per card line, or one error row per failed
    page (line fields null)."""
    exploded = parsed.select(
        "page_id", "deck_id", "player_name", "player_username", "tournament_name", "tournament_number",
        "error", F.explode_outer("lines").alias("l"),
    )
    return exploded.select(
        "page_id", "deck_id", "l.pos", "l.qty", "l.card", "l.sideboard", "l.companion",
        "player_name", "player_username", "tournament_name", "tournament_number", "error",
    )


def parse_decklists(pages: DataFrame) -> DataFrame:
    """Every usable fetch parsed into compact lines, or one error row."""
    return explode_parsed(parse_pages(pages))


def page_parse_errors(pages: DataFrame) -> DataFrame:
    """(page_id, url, status, reason) for every fetch that yields no lines."""
    # A fetch without status 200 fails on its status alone; its body is not
    # parsed.
    ok_status = F.coalesce(F.col("status") == 200, F.lit(False))
    f = parse_fields(pages.withColumn("html", F.when(ok_status, F.col("html"))))
    reasons = f.select("page_id", "url", "status", F.explode_outer(F.array(F.col("error"))).alias("reason"))
    return reasons.where(F.col("reason").isNotNull())


def latest_fetches(pages: DataFrame) -> DataFrame:
    """(url, page_id, fetched_at, fetches): the newest usable fetch of every
    address (ties: larger page_id) and how many fetches of any status exist.

    Only (url, fetched_at, page_id) move through the shuffle, and the max is
    combined map-side, so a much re-fetched address costs one row per task.
    """
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    agg = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("_latest"),
    )
    return agg.where(F.col("_latest").isNotNull()).select(
        "url", F.col("_latest.page_id").alias("page_id"), F.col("_latest.fetched_at").alias("fetched_at"), "fetches"
    )


def latest_parsed(parsed: DataFrame) -> DataFrame:
    """The parsed page of the newest usable fetch per url (ties: page_id).

    The winner of each address is found from (url, fetched_at, page_id)
    alone, then the parsed pages are semi-joined to the winning ids: parsed
    payloads are never sorted, and adaptive execution broadcasts the winner
    ids when their measured size is small, leaving the parsed side in place.
    """
    winners = parsed.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_w"))
    return parsed.join(winners.select(F.col("_w.page_id").alias("page_id")), "page_id", "left_semi")


def parsed_to_deck_lines(parsed: DataFrame) -> DataFrame:
    """Successful parsed pages -> rows of the deck-line table (a failed page
    has no lines).  Lines carry the page's ``player_id`` if it has one."""
    player_id = F.col("player_id") if "player_id" in parsed.columns else F.lit(None)
    rows = parsed.select(
        "deck_id", "player_name", "player_username", "tournament_name", "tournament_number", player_id.cast("bigint").alias("player_id"),
        F.explode_outer("lines").alias("l"),
    ).where(F.col("l").isNotNull())
    return rows.select(
        "deck_id", "l.pos", "l.qty", "l.card", "l.sideboard", "l.companion", "player_name",
        "player_id", "tournament_name", "tournament_number", "player_username",
    ).select(*DECK_LINE_COLUMNS)


def with_player_ids(lines: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Fill ``player_id`` of parsed deck lines from a (deck_id, player_id)
    table of the decks requested; decks it does not list keep null.

    The id table is made distinct per deck first, so the left join never
    multiplies lines; adaptive execution broadcasts it when it is small.
    """
    ids = player_ids.groupBy("deck_id").agg(F.max("player_id").alias("_pid"))
    joined = lines.join(ids, "deck_id", "left")
    return joined.withColumn("player_id", F.coalesce(F.col("player_id"), F.col("_pid"))).select(*DECK_LINE_COLUMNS)


def failed_latest(latest: DataFrame) -> DataFrame:
    """(page_id, url, reason) of latest fetches that failed parsing."""
    reasons = latest.select("page_id", "url", F.explode_outer(F.array(F.col("error"))).alias("reason"))
    return reasons.where(F.col("reason").isNotNull())


def ingest_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deck lines from every address's latest usable fetch, failed latest
    fetches as (page_id, url, reason)).  Both derive from one parse; callers
    that use both should store ``latest_parsed(parse_pages(pages))`` once."""
    latest = latest_parsed(parse_pages(pages))
    return parsed_to_deck_lines(latest), failed_latest(latest)


def card_trend_by_month(latest: DataFrame) -> DataFrame:
    """(month, card, copies, decks) from each address's newest parsed fetch:
    copies of each card per calendar month (UTC, 'YYYY-MM') of that fetch,
    and the number of distinct decks playing it that month."""
    ok = latest.select(
        F.date_format(F.to_utc_timestamp("fetched_at", F.current_timezone()), "yyyy-MM").alias("month"), "deck_id", F.explode_outer("lines").alias("l")
    )
    rows = ok.where(F.col("l").isNotNull() & (F.col("l.qty") > 0) & F.col("l.card").isNotNull()).select(
        "month", "deck_id", F.col("l.card").alias("card"), F.col("l.qty").cast("bigint").alias("qty")
    )
    return rows.groupBy("month", "card").agg(F.sum("qty").alias("copies"), F.countDistinct("deck_id").alias("decks"))
