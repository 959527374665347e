"""Jobs over the decklist archive: expansion, export, text decklists and
checks of the stored lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.operators import decks as D
from decklens.sources.deck_files import with_file_names, write_text_files
from decklens.sources.tables import read_table
from decklens.workspace import run_folder


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "deck_lines")


def expand_copies(spark: SparkSession, tables: str) -> DataFrame:
    return D.expand_copies(_lines(spark, tables))


def export_zones(spark: SparkSession, tables: str) -> DataFrame:
    return D.export_zones(_lines(spark, tables))


def distinct_players(spark: SparkSession, tables: str) -> DataFrame:
    return D.distinct_players(_lines(spark, tables))


def collapse_decks(spark: SparkSession, tables: str) -> DataFrame:
    return D.collapse_decks(_lines(spark, tables)).select("player_name", "zone", "card", "number")


def safe_file_stem(spark: SparkSession, tables: str) -> DataFrame:
    return D.player_file_stems(_lines(spark, tables))


def deck_text(spark: SparkSession, tables: str) -> DataFrame:
    return D.deck_texts(_lines(spark, tables), ["player_name"])


def deck_text_by_deck(spark: SparkSession, tables: str) -> DataFrame:
    return D.deck_texts(_lines(spark, tables), ["deck_id"], carry=["player_name"]).select(
        "deck_id", "player_name", "deck_text"
    )


def deck_zone_totals(spark: SparkSession, tables: str) -> DataFrame:
    return D.deck_zone_totals(_lines(spark, tables))


def deck_url(spark: SparkSession, tables: str) -> DataFrame:
    return D.deck_urls(_lines(spark, tables))


def dedupe_deck_lines(spark: SparkSession, tables: str) -> DataFrame:
    return D.dedupe_deck_lines(_lines(spark, tables))


def duplicate_deck_exports(spark: SparkSession, tables: str) -> DataFrame:
    return D.duplicate_deck_exports(_lines(spark, tables))


def filter_zone(spark: SparkSession, tables: str, zone: str = D.SIDEBOARD) -> DataFrame:
    return D.filter_zone(_lines(spark, tables), zone)


def validate_deck_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Split the archive: usable lines go on unchanged to a clean table,
    failing lines with their reason to a quarantine table, which is
    returned."""
    good, bad = D.split_valid_lines(_lines(spark, tables))
    out = run_folder(spark, "validate_deck_lines")
    good.write.parquet(f"{out}/deck_lines")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def write_deck_texts(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write one text decklist per player name and return
    (player_name, file_name, deck_text)."""
    out = run_folder(spark, "write_deck_texts")
    # stored first: names are counted twice, which would add up all lines again each time
    D.deck_texts(_lines(spark, tables), ["player_name"]).write.parquet(f"{out}/unnamed")
    texts = with_file_names(spark.read.parquet(f"{out}/unnamed"))
    table = f"{out}/texts"
    texts.select("player_name", "file_name", "deck_text").write.parquet(table)
    written = spark.read.parquet(table)
    write_text_files(written, folder or f"{out}/files")
    return written


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns; the tests compare the jobs with it.

EXPAND_COPIES_SQL = """
SELECT deck_id, pos, qty, card, sideboard, companion, player_name, player_id,
       tournament_name, tournament_number, player_username
FROM (SELECT *, unnest(range(qty)) AS copy_no FROM deck_lines WHERE qty > 0)
"""

EXPORT_ZONES_SQL = """
SELECT deck_id, pos, qty, card, player_name,
       CASE WHEN sideboard THEN 'sideboard' ELSE 'main' END AS zone
FROM deck_lines WHERE NOT companion
"""

DISTINCT_PLAYERS_SQL = """
SELECT DISTINCT player_name FROM deck_lines WHERE player_name IS NOT NULL
"""

COLLAPSE_DECKS_SQL = """
SELECT player_name, CASE WHEN sideboard THEN 'sideboard' ELSE 'main' END AS zone, card,
       CAST(sum(qty) AS BIGINT) AS number
FROM deck_lines
WHERE NOT companion AND player_name IS NOT NULL AND card IS NOT NULL AND qty > 0
GROUP BY ALL
"""

SAFE_FILE_STEM_SQL = r"""
SELECT DISTINCT player_name,
       rtrim(regexp_replace(player_name, '[^\p{L}\p{N} _-]', '', 'g'), ' ') AS file_stem
FROM deck_lines WHERE player_name IS NOT NULL
"""


def _deck_text_sql(key: str, carry: str = "") -> str:
    """Text decklists keyed by ``key``: main lines, blank line, 'Sideboard',
    sideboard lines; each line '<number> <card>' in binary card order."""
    return f"""
WITH per_card AS (
  SELECT {key} AS k, sideboard, card, sum(qty) AS n
  FROM deck_lines
  WHERE {key} IS NOT NULL AND NOT companion AND qty > 0 AND card IS NOT NULL
  GROUP BY ALL
), keys AS (
  SELECT {key} AS k {carry} FROM deck_lines WHERE {key} IS NOT NULL GROUP BY {key}
)
SELECT keys.k AS {key} {", keys.player_name" if carry else ""},
  coalesce((SELECT string_agg(CAST(n AS VARCHAR) || ' ' || card || chr(10), '' ORDER BY card)
            FROM per_card p WHERE p.k = keys.k AND NOT p.sideboard), '')
  || chr(10) || 'Sideboard' || chr(10) ||
  coalesce((SELECT string_agg(CAST(n AS VARCHAR) || ' ' || card || chr(10), '' ORDER BY card)
            FROM per_card p WHERE p.k = keys.k AND p.sideboard), '') AS deck_text
FROM keys
"""


DECK_TEXT_SQL = _deck_text_sql("player_name")

DECK_TEXT_BY_DECK_SQL = _deck_text_sql("deck_id", ", max(player_name) AS player_name")

DECK_ZONE_TOTALS_SQL = """
SELECT deck_id,
  CAST(coalesce(sum(qty) FILTER (WHERE qty > 0 AND NOT sideboard AND NOT companion), 0) AS BIGINT) AS main_copies,
  CAST(coalesce(sum(qty) FILTER (WHERE qty > 0 AND sideboard), 0) AS BIGINT) AS sideboard_copies,
  CAST(coalesce(sum(qty) FILTER (WHERE qty > 0 AND companion), 0) AS BIGINT) AS companion_copies,
  count(*) AS lines,
  count(*) FILTER (WHERE card IS NULL OR qty IS NULL OR qty <= 0) AS bad_lines
FROM deck_lines GROUP BY deck_id
"""

DECK_URL_SQL = """
SELECT DISTINCT deck_id, 'https://decklists.example/Decklist/View/' || CAST(deck_id AS VARCHAR) AS url
FROM deck_lines
"""

DEDUPE_DECK_LINES_SQL = "SELECT DISTINCT * FROM deck_lines"

DUPLICATE_DECK_EXPORTS_SQL = """
SELECT deck_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS extra_rows
FROM (SELECT deck_id, pos, qty, card, sideboard, companion, player_name, player_id,
             tournament_name, tournament_number, player_username, count(*) AS n
      FROM deck_lines GROUP BY ALL)
GROUP BY deck_id HAVING sum(n) > count(*)
"""

FILTER_ZONE_SQL = "SELECT * FROM deck_lines WHERE sideboard"

VALIDATE_DECK_LINES_SQL = """
SELECT deck_id, pos, qty, card, player_name, reason FROM (
  SELECT *, CASE WHEN card IS NULL THEN 'null_card'
                 WHEN qty IS NULL THEN 'null_qty'
                 WHEN qty <= 0 THEN 'bad_qty'
                 WHEN player_name IS NULL THEN 'null_player'
                 WHEN companion AND pos <> 0 THEN 'companion_not_first' END AS reason
  FROM deck_lines)
WHERE reason IS NOT NULL
"""

WRITE_DECK_TEXTS_SQL = f"""
WITH texts AS ({DECK_TEXT_SQL}),
stems AS (
  SELECT player_name, deck_text,
         rtrim(regexp_replace(player_name, '[^\\p{{L}}\\p{{N}} _-]', '', 'g'), ' ') AS stem
  FROM texts
), named AS (
  SELECT *, count(*) OVER (PARTITION BY stem) AS names FROM stems
), first_try AS (
  SELECT *, CASE WHEN stem <> '' AND names = 1 THEN stem || '_deck.txt'
                 ELSE stem || '_' || substr(sha256(player_name), 1, 12) || '_deck.txt' END AS f
  FROM named
)
SELECT player_name,
       CASE WHEN count(*) OVER (PARTITION BY f) > 1
            THEN stem || '_' || sha256(player_name) || '_deck.txt' ELSE f END AS file_name,
       deck_text
FROM first_try
"""
