"""Jobs over stored decklist pages: extraction, quarantine, ingest into the
archive, and lookups of the decks listed in workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions.html import DECODED_ENTITIES, cell_pattern
from decklens.functions.text import deck_url
from decklens.operators import edits as E
from decklens.operators import pages as P
from decklens.operators import sheets as S
from decklens.operators.decks import deck_changes
from decklens.operators.players import assign_unique_player_ids
from decklens.sources.archive import create_archive, create_empty_archive, read_archive, upsert_decks
from decklens.sources.tables import read_table
from decklens.workspace import run_folder


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "deck_pages")


def select_cells(spark: SparkSession, tables: str) -> DataFrame:
    return P.select_cells(_pages(spark, tables))


def extract_card_lines(spark: SparkSession, tables: str) -> DataFrame:
    return P.extract_card_lines(_pages(spark, tables))


def extract_sections(spark: SparkSession, tables: str) -> DataFrame:
    return P.extract_sections(_pages(spark, tables))


def extract_player(spark: SparkSession, tables: str) -> DataFrame:
    return P.extract_player(_pages(spark, tables))


def extract_tournament(spark: SparkSession, tables: str) -> DataFrame:
    return P.extract_tournament(_pages(spark, tables))


def parse_decklists(spark: SparkSession, tables: str) -> DataFrame:
    return P.parse_decklists(_pages(spark, tables))


def flag_sideboard(spark: SparkSession, tables: str) -> DataFrame:
    return P.flag_sideboard(_pages(spark, tables))


def flag_companion(spark: SparkSession, tables: str) -> DataFrame:
    return P.flag_companion(_pages(spark, tables))


def latest_deck_pages(spark: SparkSession, tables: str) -> DataFrame:
    return P.latest_fetches(_pages(spark, tables))


def page_parse_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Write the quarantine table of fetches that yield no lines; return it."""
    path = f"{run_folder(spark, 'page_parse_errors')}/quarantine"
    P.page_parse_errors(_pages(spark, tables)).write.parquet(path)
    return spark.read.parquet(path)


def deck_page_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Parse every address's latest usable fetch into deck lines.

    Writes the deck-line table and a quarantine table of failed fetches
    (one row per page), and returns the deck lines.
    """
    out = run_folder(spark, "deck_page_ingest")
    latest = _latest_parsed_table(spark, tables, f"{out}/latest_pages")
    P.failed_latest(latest).write.parquet(f"{out}/quarantine")
    P.parsed_to_deck_lines(latest).write.parquet(f"{out}/deck_lines")
    return spark.read.parquet(f"{out}/deck_lines")


def _latest_parsed_table(spark: SparkSession, tables: str, path: str) -> DataFrame:
    """Parse every usable fetch, keep each address's newest, and store the
    result (compact: no markup) so later steps read it instead of parsing
    again."""
    P.latest_parsed(P.parse_pages(_pages(spark, tables))).write.parquet(path)
    return spark.read.parquet(path)


def deck_ingest_with_ids(spark: SparkSession, tables: str) -> DataFrame:
    """As ``deck_page_ingest``, with the author's player id on every line.

    Authors are looked up in the registry by username; those it lacks get new
    ids.  Also writes the registry with the new authors added, so that a later
    run gives everybody the same id again.
    """
    out = run_folder(spark, "deck_ingest_with_ids")
    latest = _latest_parsed_table(spark, tables, f"{out}/latest_pages")
    P.failed_latest(latest).write.parquet(f"{out}/quarantine")
    registry = read_table(spark, tables, "id_registry")
    authors = latest.where("error is null and player_username is not null").groupBy(F.col("player_username").alias("username")).agg(
        F.min("player_name").alias("display_name"), F.min("fetched_at").alias("registered_at"))
    new = authors.join(registry.select("username").distinct(), "username", "left_anti")
    given = assign_unique_player_ids(new.select("username"), registry).select("username", F.col("new_id").alias("player_id"))
    registry.unionByName(new.join(given, "username").select(registry.columns)).write.parquet(f"{out}/id_registry.parquet")
    ids = read_table(spark, out, "id_registry").groupBy(F.col("username").alias("player_username")).agg(F.min("player_id").alias("player_id"))
    P.parsed_to_deck_lines(latest.join(ids, "player_username", "left")).write.parquet(f"{out}/deck_lines")
    return spark.read.parquet(f"{out}/deck_lines")


def deck_list_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Cards that changed in a decklist between its stored fetches, to catch late edits."""
    path = f"{run_folder(spark, 'deck_list_edits')}/parsed"
    P.parse_pages(_pages(spark, tables)).write.parquet(path)
    return E.deck_list_edits(spark.read.parquet(path))


def card_trend_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Copies and decks per card and month of each deck's newest fetch."""
    return P.card_trend_by_month(P.latest_parsed(P.parse_pages(_pages(spark, tables))))


def listed_urls(rows: DataFrame) -> DataFrame:
    """Clean decklist numbers of every workbook with their page address."""
    return S.clean_deck_ids(rows).withColumn("url", deck_url(F.col("list_number")))


def lookup_deck_pages(spark: SparkSession, tables: str) -> DataFrame:
    listed = listed_urls(read_table(spark, tables, "sheet_rows"))
    latest = P.latest_fetches(_pages(spark, tables)).select("url", "page_id", "fetched_at")
    return listed.join(latest, "url", "left").select(
        "sheet_id", "row_no", "list_number", "url", "page_id", "fetched_at"
    )


def missing_deck_pages(spark: SparkSession, tables: str) -> DataFrame:
    found = lookup_deck_pages(spark, tables)
    return found.where(F.col("page_id").isNull()).groupBy("list_number").agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("sheet_id").alias("sheets")
    )


def deck_archive_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Build an archive from the stored deck lines, merge the freshly parsed
    decks into it twice (the second run must change nothing) and return the
    archive."""
    out = run_folder(spark, "deck_archive_upsert")
    path = f"{out}/archive"
    create_archive(read_table(spark, tables, "deck_lines"), path)
    new_lines = P.parsed_to_deck_lines(_latest_parsed_table(spark, tables, f"{out}/latest_pages"))
    upsert_decks(spark, path, new_lines)
    upsert_decks(spark, path, new_lines)
    return read_archive(spark, path)


def deck_archive_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What merging the freshly parsed decks into the stored deck lines
    would do to each deck: added, replaced or unchanged."""
    out = run_folder(spark, "deck_archive_changes")
    new_lines = P.parsed_to_deck_lines(_latest_parsed_table(spark, tables, f"{out}/latest_pages"))
    return deck_changes(read_table(spark, tables, "deck_lines"), new_lines)


def deck_sheet_ingest(spark: SparkSession, tables: str, archive: str | None = None) -> DataFrame:
    """Decklist numbers from the workbooks -> stored pages -> deck lines.

    Writes a report of listed numbers without a usable page, a quarantine of
    listed pages that fail parsing, and merges the parsed decks into
    ``archive`` (an existing archive folder; a new one in the run folder when
    not given); returns the parsed lines of the listed decks.
    """
    out = run_folder(spark, "deck_sheet_ingest")
    listed = listed_urls(read_table(spark, tables, "sheet_rows"))
    # only the newest fetches of listed addresses are parsed; they are found without reading any page body
    newest = P.latest_fetches(_pages(spark, tables)).join(listed.select("url").distinct(), "url", "left_semi").select("page_id")
    P.parse_pages(_pages(spark, tables).join(newest, "page_id", "left_semi")).write.parquet(f"{out}/listed_pages")
    found = spark.read.parquet(f"{out}/listed_pages")
    listed.join(found.select("url"), "url", "left_anti").groupBy("list_number").agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("sheet_id").alias("sheets")
    ).write.parquet(f"{out}/missing_pages")
    P.failed_latest(found).write.parquet(f"{out}/quarantine")
    lines = P.parsed_to_deck_lines(found)
    if archive is None:
        archive = f"{out}/archive"
        create_empty_archive(spark, archive)
    upsert_decks(spark, archive, lines)
    return lines


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns; the tests compare the jobs with it.

def _cells_sql(cell_class: str) -> str:
    return f"regexp_extract_all(html, '{cell_pattern(cell_class)}', 1)"


def _decoded_sql(expr: str) -> str:
    for entity, text in DECODED_ENTITIES:
        expr = f"replace({expr}, '{entity}', '{text.replace(chr(39), chr(39) * 2)}')"
    return expr


_LINK_SQL = r"(?s)<a\b([^>]*)>(.*?)</a\s*>"
_AUTHOR_SQL = r'(?s)<span\b[^>]*\sclass="(?:[^"]*\s)?decklist-card-title-author(?:\s[^"]*)?"[^>]*>(.*?)</span\s*>'
_EVENT_SQL = r'(?s)<div\b[^>]*\sclass="decklist-card-info-tournament mr-3"[^>]*>(.*?)</div\s*>'
_EVENT_LINK_SQL = r'(?s)<a\b[^>]*\bhref="[^"]*?/Tournament/View/([0-9]+)[^"]*"[^>]*>(.*?)</a\s*>'

PARSED_PAGES_SQL = f"""
WITH raw AS (
  SELECT page_id, url, fetched_at, status, html,
    {_cells_sql("decklist-builder-card-quantity-cell")} AS qty_cells,
    {_cells_sql("decklist-builder-card-name-cell")} AS name_cells,
    {_cells_sql("decklist-builder-section-label-cell")} AS labels,
    {_cells_sql("decklist-builder-section-quantity-cell")} AS sqty_cells,
    regexp_matches(html, '{_AUTHOR_SQL}') AS has_author,
    regexp_extract(html, '{_AUTHOR_SQL}', 1) AS author_inner,
    regexp_matches(html, '{_EVENT_SQL}') AS has_event_element,
    regexp_extract(html, '{_EVENT_SQL}', 1) AS event_inner
  FROM deck_pages
), f AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(url, '/([0-9]+)[^/]*$', 1), '') AS BIGINT) AS deck_id,
    list_transform(qty_cells, lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS qtys,
    list_transform(name_cells, lambda x: CASE WHEN regexp_matches(x, '{_LINK_SQL}')
                                    THEN {_decoded_sql(f"regexp_extract(x, '{_LINK_SQL}', 2)")} END) AS cards,
    list_transform(sqty_cells, lambda x: TRY_CAST(NULLIF(regexp_extract(x, '^([0-9]+)', 1), '') AS INTEGER)) AS sqtys,
    CASE WHEN regexp_matches(author_inner, '{_LINK_SQL}')
         THEN {_decoded_sql(f"regexp_extract(author_inner, '{_LINK_SQL}', 2)")} END AS player_name,
    CASE WHEN regexp_matches(regexp_extract(author_inner, '{_LINK_SQL}', 1), 'href="[^"]*?Index/([^"]*)"')
         THEN regexp_extract(regexp_extract(author_inner, '{_LINK_SQL}', 1), 'href="[^"]*?Index/([^"]*)"', 1) END
         AS player_username,
    has_event_element AND regexp_matches(event_inner, '{_EVENT_LINK_SQL}') AS has_event,
    CASE WHEN has_event_element AND regexp_matches(event_inner, '{_EVENT_LINK_SQL}')
         THEN regexp_extract(event_inner, '{_EVENT_LINK_SQL}', 1) END AS tournament_number,
    CASE WHEN has_event_element AND regexp_matches(event_inner, '{_EVENT_LINK_SQL}')
         THEN {_decoded_sql(f"regexp_extract(event_inner, '{_EVENT_LINK_SQL}', 2)")} END AS tournament_name
  FROM raw
)
SELECT *,
  CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
       WHEN html IS NULL THEN 'no_html'
       WHEN NOT has_author THEN 'no_author'
       WHEN NOT has_event THEN 'no_tournament'
       WHEN len(labels) = 0 THEN 'no_sections'
       WHEN len(qty_cells) = 0 AND len(name_cells) = 0 THEN 'no_cards'
       WHEN len(qty_cells) <> len(name_cells) THEN 'cell_mismatch'
       WHEN list_contains(list_transform(qtys, lambda q: q IS NULL), true) THEN 'bad_quantity'
  END AS error
FROM f
"""

_USABLE = "status = 200 AND html IS NOT NULL"

_LINES_OF = """
SELECT p.*, generate_subscripts(p.qtys, 1) AS i FROM ({source}) p WHERE {where}
"""

_LINE_FIELDS = """
CAST(i - 1 AS INTEGER) AS pos, qtys[i] AS qty, cards[i] AS card,
coalesce(list_sum(list_slice(qtys, i + 1, len(qtys))), 0) < sqtys[-1] AS sideboard,
(list_contains(labels, 'Companion') AND i = 1) AS companion
"""

SELECT_CELLS_SQL = " UNION ALL ".join(
    f"SELECT page_id, '{c}' AS cell_class, {_cells_sql(c)} AS cells FROM deck_pages WHERE {_USABLE}"
    for c in [
        "decklist-builder-card-name-cell", "decklist-builder-card-quantity-cell",
        "decklist-builder-section-label-cell", "decklist-builder-section-quantity-cell",
    ]
)

EXTRACT_CARD_LINES_SQL = f"""
SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, qtys[i] AS qty, cards[i] AS card
FROM ({_LINES_OF.format(source=PARSED_PAGES_SQL, where=_USABLE + " AND len(qty_cells) = len(name_cells)")})
"""

EXTRACT_SECTIONS_SQL = f"""
SELECT page_id, CAST(i - 1 AS INTEGER) AS section_pos, labels[i] AS label, sqtys[i] AS section_qty
FROM (SELECT p.*, generate_subscripts(p.labels, 1) AS i FROM ({PARSED_PAGES_SQL}) p WHERE {_USABLE})
WHERE i <= len(sqtys)
"""

EXTRACT_PLAYER_SQL = f"""
SELECT page_id, player_name, player_username FROM ({PARSED_PAGES_SQL}) WHERE {_USABLE}
"""

EXTRACT_TOURNAMENT_SQL = f"""
SELECT page_id, tournament_number, tournament_name FROM ({PARSED_PAGES_SQL}) WHERE {_USABLE}
"""

FLAG_SIDEBOARD_SQL = f"""
SELECT page_id, CAST(i - 1 AS INTEGER) AS pos,
       coalesce(list_sum(list_slice(qtys, i + 1, len(qtys))), 0) < sqtys[-1] AS sideboard
FROM ({_LINES_OF.format(source=PARSED_PAGES_SQL, where=_USABLE + " AND len(labels) > 0 AND len(qty_cells) = len(name_cells) AND NOT list_contains(list_transform(qtys, lambda q: q IS NULL), true)")})
"""

FLAG_COMPANION_SQL = f"""
SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, (list_contains(labels, 'Companion') AND i = 1) AS companion
FROM ({_LINES_OF.format(source=PARSED_PAGES_SQL, where=_USABLE + " AND len(qty_cells) = len(name_cells)")})
"""

PARSE_DECKLISTS_SQL = f"""
SELECT page_id, deck_id, {_LINE_FIELDS}, player_name, player_username, tournament_name, tournament_number,
       NULL AS error
FROM ({_LINES_OF.format(source=PARSED_PAGES_SQL, where=_USABLE + " AND error IS NULL")})
UNION ALL
SELECT page_id, deck_id, NULL, NULL, NULL, NULL, NULL, player_name, player_username, tournament_name,
       tournament_number, error
FROM ({PARSED_PAGES_SQL}) WHERE {_USABLE} AND error IS NOT NULL
"""

PAGE_PARSE_ERRORS_SQL = f"""
SELECT page_id, url, status, error AS reason FROM ({PARSED_PAGES_SQL}) WHERE error IS NOT NULL
"""

LATEST_DECK_PAGES_SQL = f"""
SELECT url, page_id, fetched_at, fetches FROM (
  SELECT url, page_id, fetched_at, {_USABLE} AS usable,
         count(*) OVER (PARTITION BY url) AS fetches,
         row_number() OVER (PARTITION BY url ORDER BY ({_USABLE}) DESC, fetched_at DESC, page_id DESC) AS rn
  FROM deck_pages)
WHERE rn = 1 AND usable
"""

_WINNERS = f"""
SELECT * FROM ({PARSED_PAGES_SQL}) WHERE {_USABLE}
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
"""

DECK_PAGE_INGEST_SQL = f"""
SELECT deck_id, {_LINE_FIELDS}, player_name, CAST(NULL AS BIGINT) AS player_id, tournament_name,
       tournament_number, player_username
FROM ({_LINES_OF.format(source=_WINNERS, where="error IS NULL")})
"""

_LISTED = f"""
SELECT sheet_id, row_no, list_number, 'https://decklists.example/Decklist/View/' || list_number AS url
FROM (SELECT s.sheet_id, s.row_no, coalesce(s.cells[13], '') AS list_number
      FROM sheet_rows s
      JOIN (SELECT sheet_id, max(tab_index) AS tab_index FROM sheet_rows GROUP BY sheet_id) l
        USING (sheet_id, tab_index))
WHERE list_number <> '' AND list_number NOT IN ('#N/A', 'N/A', 'NA', 'ERROR')
"""

LOOKUP_DECK_PAGES_SQL = f"""
SELECT l.sheet_id, l.row_no, l.list_number, l.url, w.page_id, w.fetched_at
FROM ({_LISTED}) l LEFT JOIN ({LATEST_DECK_PAGES_SQL}) w USING (url)
"""

MISSING_DECK_PAGES_SQL = f"""
SELECT list_number, count(*) AS listings, count(DISTINCT sheet_id) AS sheets
FROM ({LOOKUP_DECK_PAGES_SQL}) WHERE page_id IS NULL GROUP BY list_number
"""

DECK_SHEET_INGEST_SQL = f"""
SELECT deck_id, {_LINE_FIELDS}, player_name, CAST(NULL AS BIGINT) AS player_id, tournament_name,
       tournament_number, player_username
FROM ({_LINES_OF.format(source=_WINNERS, where=f"error IS NULL AND url IN (SELECT url FROM ({_LISTED}))")})
"""

DECK_ARCHIVE_UPSERT_SQL = f"""
WITH fresh AS ({DECK_PAGE_INGEST_SQL})
SELECT * FROM deck_lines WHERE deck_id NOT IN (SELECT deck_id FROM fresh)
UNION ALL
SELECT * FROM fresh
"""

CARD_TREND_BY_MONTH_SQL = f"""
SELECT strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS month, card, CAST(sum(qty) AS BIGINT) AS copies,
       count(DISTINCT deck_id) AS decks
FROM (SELECT deck_id, fetched_at, {_LINE_FIELDS}
      FROM ({_LINES_OF.format(source=_WINNERS, where="error IS NULL")}))
WHERE qty > 0 AND card IS NOT NULL
GROUP BY ALL
"""

DECK_ARCHIVE_CHANGES_SQL = f"""
WITH fresh AS ({DECK_PAGE_INGEST_SQL}),
ids AS (SELECT DISTINCT deck_id FROM fresh),
old AS (SELECT * FROM deck_lines WHERE deck_id IN (SELECT deck_id FROM ids)),
differ AS (SELECT deck_id FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM fresh)
           UNION SELECT deck_id FROM (SELECT * FROM fresh EXCEPT ALL SELECT * FROM old)),
o AS (SELECT deck_id, count(*) AS n FROM old GROUP BY deck_id),
f AS (SELECT deck_id, count(*) AS n FROM fresh GROUP BY deck_id)
SELECT f.deck_id,
       CASE WHEN o.n IS NULL THEN 'added' WHEN f.deck_id IN (SELECT deck_id FROM differ) THEN 'replaced'
            ELSE 'unchanged' END AS status,
       coalesce(o.n, 0) AS old_lines, f.n AS new_lines
FROM f LEFT JOIN o USING (deck_id)
"""

DECK_LIST_EDITS_SQL = f"""
WITH l AS ({PARSE_DECKLISTS_SQL}),
f AS (SELECT page_id, fetched_at, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_page_id
      FROM deck_pages WHERE page_id IN (SELECT page_id FROM l WHERE error IS NULL)),
c AS (SELECT page_id, CASE WHEN sideboard THEN 'sideboard' ELSE 'main' END AS zone, card, CAST(sum(qty) AS BIGINT) AS copies
      FROM l WHERE error IS NULL AND card IS NOT NULL GROUP BY ALL),
k AS (SELECT f.page_id, f.previous_page_id, f.fetched_at, c.zone, c.card
      FROM f JOIN c ON c.page_id IN (f.page_id, f.previous_page_id) WHERE f.previous_page_id IS NOT NULL GROUP BY ALL)
SELECT (SELECT any_value(deck_id) FROM l WHERE l.page_id = k.page_id) AS deck_id, k.page_id, k.previous_page_id, k.fetched_at,
       k.zone, k.card, coalesce(b.copies, 0) AS copies_before, coalesce(a.copies, 0) AS copies_after
FROM k LEFT JOIN c a ON a.page_id = k.page_id AND a.zone = k.zone AND a.card = k.card
       LEFT JOIN c b ON b.page_id = k.previous_page_id AND b.zone = k.zone AND b.card = k.card
WHERE coalesce(b.copies, 0) <> coalesce(a.copies, 0)
"""
