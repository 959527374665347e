"""Jobs over exported organizer workbooks: cleaned columns, standings,
qualifiers, match results and the qualifiers' decks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators import decks as D
from decklens.operators import matches as M
from decklens.operators import ratings
from decklens.operators import reports as R
from decklens.operators import sheets as S
from decklens.plans.pages import DECK_ARCHIVE_UPSERT_SQL, deck_archive_upsert
from decklens.sources.sheet_exports import read_sheet_exports
from decklens.sources.tables import read_table
from decklens.workspace import run_folder


def _rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sheet_rows")


def read_sheet_columns(spark: SparkSession, tables: str) -> DataFrame:
    return S.read_sheet_columns(_rows(spark, tables), ["I", "J"], name=S.PLAYER_RESULTS_TAB)


def drop_blank_cells(spark: SparkSession, tables: str) -> DataFrame:
    return S.drop_blank_cells(S.column_values(_rows(spark, tables), "M", last=True))


def drop_header_rows(spark: SparkSession, tables: str) -> DataFrame:
    values = S.column_values(_rows(spark, tables), "I", name=S.PLAYER_RESULTS_TAB)
    return S.drop_header(S.drop_blank_cells(values))


def clean_deck_ids(spark: SparkSession, tables: str) -> DataFrame:
    return S.clean_deck_ids(_rows(spark, tables))


def standings(spark: SparkSession, tables: str) -> DataFrame:
    return S.standings(_rows(spark, tables))


def qualifiers(spark: SparkSession, tables: str) -> DataFrame:
    return S.qualifiers(_rows(spark, tables))


def zip_sheet_columns(spark: SparkSession, tables: str) -> DataFrame:
    return S.zip_sheet_columns(_rows(spark, tables))


def match_results(spark: SparkSession, tables: str) -> DataFrame:
    return M.match_results(_rows(spark, tables))


def result_tally(spark: SparkSession, tables: str) -> DataFrame:
    return M.result_tally(M.match_results(_rows(spark, tables)))


def result_tally_by_round(spark: SparkSession, tables: str) -> DataFrame:
    return M.result_tally_by_round(M.match_results(_rows(spark, tables)))


def player_match_record(spark: SparkSession, tables: str) -> DataFrame:
    return M.player_match_record(M.match_results(_rows(spark, tables)))


def match_standings(spark: SparkSession, tables: str) -> DataFrame:
    """Standings of every workbook worked out from its match results."""
    return M.match_standings(M.match_results(_rows(spark, tables)))


def card_win_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often players win with each card in their deck."""
    return M.card_win_rates(M.match_results(_rows(spark, tables)), read_table(spark, tables, "deck_lines"))


def player_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Every player's strength over all events, from all decided matches."""
    return ratings.player_ratings(spark, M.match_results(_rows(spark, tables)), run_folder(spark, "player_ratings"))


def import_exported_tabs(spark: SparkSession, exports: str) -> DataFrame:
    """Read the workbook tabs exported as files under ``exports``, store them as the
    sheet table and the standings that follow from it, and return the sheet table."""
    out = run_folder(spark, "import_exported_tabs")
    read_sheet_exports(spark, exports).write.parquet(f"{out}/sheet_rows.parquet")
    rows = _rows(spark, out)
    S.standings(rows).write.parquet(f"{out}/standings.parquet")
    return rows


def player_opponents(spark: SparkSession, tables: str) -> DataFrame:
    return M.player_opponents(M.match_results(_rows(spark, tables)))


def event_results(spark: SparkSession, tables: str) -> DataFrame:
    """Every standings row with its player's match record and decks, stored as one table."""
    out = run_folder(spark, "event_results")
    rows = _rows(spark, tables)
    results = M.event_results(S.standings(rows), S.first_event_numbers(rows), M.player_match_record(M.match_results(rows)), deck_archive_upsert(spark, tables))
    results.write.parquet(f"{out}/event_results.parquet")
    return spark.read.parquet(f"{out}/event_results.parquet")


def qualifier_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Deck lines of players who qualified in a workbook of their event.

    Qualifiers are few, one row per (event, player) after de-duplication,
    and the join keys on the exact name and event, so a big event does not
    concentrate in one task.
    """
    quals = S.qualifiers(rows).join(S.event_numbers(rows), "sheet_id").select(
        "tournament_number", F.col("player").alias("player_name")
    ).distinct()
    return lines.join(quals, ["tournament_number", "player_name"], "left_semi")


def qualifier_card_report(spark: SparkSession, tables: str) -> DataFrame:
    lines = qualifier_lines(_rows(spark, tables), read_table(spark, tables, "deck_lines"))
    return R.card_report(lines)


def qualifier_deck_texts(spark: SparkSession, tables: str) -> DataFrame:
    lines = qualifier_lines(_rows(spark, tables), read_table(spark, tables, "deck_lines"))
    return D.deck_texts(lines, ["tournament_number", "player_name"])


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns; the tests compare the jobs with it.

_PLAYER_RESULTS = """
SELECT sheet_id, row_no, coalesce(cells[9], '') AS player, coalesce(cells[10], '') AS points_text
FROM sheet_rows WHERE tab_name = 'Player Results'
"""

_LAST_TAB_M = """
SELECT s.sheet_id, s.row_no, coalesce(s.cells[13], '') AS value
FROM sheet_rows s
JOIN (SELECT sheet_id, max(tab_index) AS tab_index FROM sheet_rows GROUP BY sheet_id) l
  USING (sheet_id, tab_index)
"""

READ_SHEET_COLUMNS_SQL = """
SELECT sheet_id, row_no, coalesce(cells[9], '') AS col_i, coalesce(cells[10], '') AS col_j
FROM sheet_rows WHERE tab_name = 'Player Results'
"""

DROP_BLANK_CELLS_SQL = f"SELECT * FROM ({_LAST_TAB_M}) WHERE value <> ''"

DROP_HEADER_ROWS_SQL = f"""
SELECT sheet_id, row_no, player AS value FROM ({_PLAYER_RESULTS}) p
WHERE player <> ''
  AND row_no > (SELECT min(row_no) FROM ({_PLAYER_RESULTS}) q WHERE q.sheet_id = p.sheet_id AND q.player <> '')
"""

CLEAN_DECK_IDS_SQL = f"""
SELECT sheet_id, row_no, value AS list_number FROM ({_LAST_TAB_M})
WHERE value <> '' AND value NOT IN ('#N/A', 'N/A', 'NA', 'ERROR')
"""

STANDINGS_SQL = f"""
WITH b AS (SELECT * FROM ({_PLAYER_RESULTS}) WHERE player <> ''),
     f AS (SELECT sheet_id, min(row_no) AS first_row FROM b GROUP BY sheet_id),
     t AS (SELECT b.*, regexp_replace(points_text, '^\\s+|\\s+$', '', 'g') AS p FROM b JOIN f USING (sheet_id)
           WHERE row_no > first_row)
SELECT sheet_id, row_no, player,
       CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS points
FROM t
"""

QUALIFIERS_SQL = f"SELECT * FROM ({STANDINGS_SQL}) WHERE points > 18"

ZIP_SHEET_COLUMNS_SQL = f"""
WITH pr AS ({_PLAYER_RESULTS}),
i AS (SELECT sheet_id, row_no, player AS v FROM pr WHERE player <> ''),
j AS (SELECT sheet_id, row_no, points_text AS v FROM pr WHERE points_text <> ''),
ni AS (SELECT sheet_id, v, row_number() OVER (PARTITION BY sheet_id ORDER BY row_no) - 1 AS ordinal FROM i),
nj AS (SELECT sheet_id, v, row_number() OVER (PARTITION BY sheet_id ORDER BY row_no) - 1 AS ordinal FROM j)
SELECT ni.sheet_id, ni.ordinal, ni.v AS player, nj.v AS points
FROM ni JOIN nj USING (sheet_id, ordinal) WHERE ni.ordinal >= 1
"""

MATCH_RESULTS_SQL = """
WITH t AS (
  SELECT sheet_id, row_no, coalesce(cells[1], '') AS tournament_id, coalesce(cells[2], '') AS round,
         coalesce(cells[3], '') AS player_1, coalesce(cells[4], '') AS player_2,
         coalesce(cells[5], '') AS result
  FROM sheet_rows WHERE tab_index = 2
), b AS (SELECT * FROM t WHERE result <> ''),
f AS (SELECT sheet_id, min(row_no) AS first_row FROM b GROUP BY sheet_id)
SELECT sheet_id, row_no, tournament_id, round, player_1, player_2, result,
       CAST(CASE WHEN contains(result, 'was awarded') THEN 4
                 WHEN contains(result, '0-0-3') THEN 3
                 WHEN player_2 <> '' AND contains(result, player_2) THEN 2
                 WHEN player_1 <> '' AND contains(result, player_1) THEN 1
                 ELSE -9 END AS INTEGER) AS result_code
FROM b JOIN f USING (sheet_id) WHERE row_no > first_row
"""

CARD_WIN_RATES_SQL = f"""
WITH m AS (SELECT * FROM ({MATCH_RESULTS_SQL}) WHERE result_code IN (1, 2)),
sides AS (
  SELECT tournament_id, player_1 AS player, result_code = 1 AS won FROM m
  UNION ALL SELECT tournament_id, player_2, result_code = 2 FROM m
), held AS (SELECT DISTINCT tournament_number, player_name, card FROM deck_lines WHERE card IS NOT NULL AND qty > 0)
SELECT card, count(*) AS matches, count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE won) / count(*) AS win_rate
FROM sides JOIN held ON tournament_number = tournament_id AND player_name = player WHERE player <> '' GROUP BY card
"""

RESULT_TALLY_SQL = f"SELECT result_code, count(*) AS matches FROM ({MATCH_RESULTS_SQL}) GROUP BY result_code"

RESULT_TALLY_BY_ROUND_SQL = f"""
SELECT tournament_id, round, result_code, count(*) AS matches FROM ({MATCH_RESULTS_SQL}) GROUP BY ALL
"""

PLAYER_MATCH_RECORD_SQL = f"""
WITH m AS ({MATCH_RESULTS_SQL}),
sides AS (
  SELECT sheet_id, player_1 AS player,
         CASE result_code WHEN 1 THEN 'win' WHEN 2 THEN 'loss' WHEN 3 THEN 'draw' WHEN 4 THEN 'bye'
              ELSE 'unknown' END AS outcome FROM m
  UNION ALL
  SELECT sheet_id, player_2,
         CASE result_code WHEN 1 THEN 'loss' WHEN 2 THEN 'win' WHEN 3 THEN 'draw' WHEN 4 THEN NULL
              ELSE 'unknown' END FROM m
)
SELECT sheet_id, player,
       count(*) FILTER (WHERE outcome = 'win') AS wins, count(*) FILTER (WHERE outcome = 'loss') AS losses,
       count(*) FILTER (WHERE outcome = 'draw') AS draws, count(*) FILTER (WHERE outcome = 'bye') AS byes,
       count(*) FILTER (WHERE outcome = 'unknown') AS unknown
FROM sides WHERE player <> '' GROUP BY ALL
"""

_QUALIFIER_LINES = f"""
SELECT * FROM deck_lines d WHERE EXISTS (
  SELECT 1 FROM ({QUALIFIERS_SQL}) q
  JOIN (SELECT sheet_id, coalesce(cells[2], '') AS tournament_number FROM sheet_rows
        WHERE tab_name = 'Info' AND coalesce(cells[1], '') = 'Number') e USING (sheet_id)
  WHERE e.tournament_number = d.tournament_number AND q.player = d.player_name)
"""

QUALIFIER_CARD_REPORT_SQL = f"""
WITH ql AS ({_QUALIFIER_LINES}),
z AS (
  SELECT 'all' AS zone, card, qty FROM ql
  UNION ALL SELECT 'main', card, qty FROM ql WHERE NOT sideboard
  UNION ALL SELECT 'sideboard', card, qty FROM ql WHERE sideboard
  UNION ALL SELECT 'companion', card, qty FROM ql WHERE companion
), t AS (
  SELECT zone, card, CAST(sum(qty) AS BIGINT) AS total FROM z WHERE qty > 0 AND card IS NOT NULL GROUP BY ALL
)
SELECT zone, CAST(row_number() OVER (PARTITION BY zone ORDER BY total DESC, card) AS INTEGER) AS rank, card, total
FROM t QUALIFY rank <= 10
"""

QUALIFIER_DECK_TEXTS_SQL = f"""
WITH ql AS ({_QUALIFIER_LINES}),
per_card AS (
  SELECT tournament_number, player_name, sideboard, card, sum(qty) AS n FROM ql
  WHERE player_name IS NOT NULL AND NOT companion AND qty > 0 AND card IS NOT NULL GROUP BY ALL
), keys AS (SELECT DISTINCT tournament_number, player_name FROM ql WHERE player_name IS NOT NULL)
SELECT keys.tournament_number, keys.player_name,
  coalesce((SELECT string_agg(CAST(n AS VARCHAR) || ' ' || card || chr(10), '' ORDER BY card) FROM per_card p
            WHERE p.tournament_number = keys.tournament_number AND p.player_name = keys.player_name
              AND NOT p.sideboard), '')
  || chr(10) || 'Sideboard' || chr(10) ||
  coalesce((SELECT string_agg(CAST(n AS VARCHAR) || ' ' || card || chr(10), '' ORDER BY card) FROM per_card p
            WHERE p.tournament_number = keys.tournament_number AND p.player_name = keys.player_name
              AND p.sideboard), '') AS deck_text
FROM keys
"""

PLAYER_OPPONENTS_SQL = f"""
WITH m AS ({MATCH_RESULTS_SQL}),
sides AS (SELECT sheet_id, player_1 AS player, player_2 AS opponent FROM m
          UNION ALL SELECT sheet_id, player_2, player_1 FROM m)
SELECT sheet_id, player, count(*) AS matches, count(DISTINCT opponent) AS opponents
FROM sides WHERE player <> '' AND opponent <> '' GROUP BY ALL
"""

MATCH_STANDINGS_SQL = f"""
WITH m AS (SELECT * FROM ({MATCH_RESULTS_SQL}) WHERE result_code BETWEEN 1 AND 4),
s AS (
  SELECT sheet_id, player_1 AS player, CASE WHEN result_code < 4 THEN player_2 ELSE '' END AS opponent,
         CASE result_code WHEN 1 THEN 3 WHEN 4 THEN 3 WHEN 3 THEN 1 ELSE 0 END AS p FROM m
  UNION ALL
  SELECT sheet_id, player_2, player_1, CASE result_code WHEN 2 THEN 3 WHEN 3 THEN 1 ELSE 0 END FROM m WHERE result_code < 4
), r AS (
  SELECT sheet_id, player, CAST(sum(p) AS BIGINT) AS points, count(*) AS played, greatest(0.33::DOUBLE, sum(p) / (3 * count(*))) AS rate
  FROM s WHERE player <> '' GROUP BY ALL
), o AS (
  SELECT s.sheet_id, s.player, avg(r.rate) AS opponent_rate
  FROM s JOIN r ON s.sheet_id = r.sheet_id AND s.opponent = r.player GROUP BY ALL
), t AS (SELECT r.*, o.opponent_rate FROM r LEFT JOIN o USING (sheet_id, player))
SELECT t.sheet_id, t.player, CAST(1 + count(b.player) AS INTEGER) AS rank, t.points, t.played, t.opponent_rate
FROM t LEFT JOIN t b ON b.sheet_id = t.sheet_id AND (b.points > t.points
  OR b.points = t.points AND coalesce(b.opponent_rate, -1) > coalesce(t.opponent_rate, -1) + 1e-9)
GROUP BY ALL
"""

EVENT_RESULTS_SQL = f"""
WITH e AS (SELECT sheet_id, arg_min(coalesce(cells[2], ''), row_no) AS tournament_number FROM sheet_rows
           WHERE tab_name = 'Info' AND coalesce(cells[1], '') = 'Number' GROUP BY sheet_id),
     d AS (SELECT tournament_number, player_name AS player, list_sort(list(DISTINCT deck_id)) AS deck_ids
           FROM ({DECK_ARCHIVE_UPSERT_SQL}) GROUP BY ALL)
SELECT sheet_id, row_no, tournament_number, player, points, coalesce(wins, 0), coalesce(losses, 0),
       coalesce(draws, 0), coalesce(byes, 0), coalesce(deck_ids, [])
FROM ({STANDINGS_SQL}) LEFT JOIN e USING (sheet_id)
LEFT JOIN ({PLAYER_MATCH_RECORD_SQL}) USING (sheet_id, player)
LEFT JOIN d USING (tournament_number, player)
"""
