"""Most-played-card reports over the decklist archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.operators import reports as R
from decklens.operators.decks import ALL, COMPANION, MAIN, SIDEBOARD
from decklens.sources.csv_export import read_decklists
from decklens.sources.tables import read_table
from decklens.workspace import run_folder


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "deck_lines")


def most_played_all(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_cards(_lines(spark, tables), ALL)


def most_played_main(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_cards(_lines(spark, tables), MAIN)


def most_played_sideboard(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_cards(_lines(spark, tables), SIDEBOARD)


def most_played_companion(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_cards(_lines(spark, tables), COMPANION)


def card_report(spark: SparkSession, tables: str) -> DataFrame:
    return R.card_report(_lines(spark, tables))


def card_copy_counts(spark: SparkSession, tables: str) -> DataFrame:
    return R.card_copy_counts(_lines(spark, tables))


def card_line_counts(spark: SparkSession, tables: str) -> DataFrame:
    return R.card_line_counts(_lines(spark, tables))


def card_counts_name_desc(spark: SparkSession, tables: str) -> DataFrame:
    return R.cards_by_name(_lines(spark, tables), descending=True)


def card_counts_name_asc(spark: SparkSession, tables: str) -> DataFrame:
    return R.cards_by_name(_lines(spark, tables), descending=False)


def deck_lines_preview(spark: SparkSession, tables: str) -> DataFrame:
    return R.preview(_lines(spark, tables))


def card_report_by_tournament(spark: SparkSession, tables: str) -> DataFrame:
    return R.card_report_by_tournament(_lines(spark, tables))


def card_zone_share(spark: SparkSession, tables: str) -> DataFrame:
    return R.card_zone_share(_lines(spark, tables))


def card_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    return R.card_name_variants(_lines(spark, tables))


def report_from_exports(spark: SparkSession, exports: str, k: int = R.TOP_K,
                        out: str | None = None) -> DataFrame:
    """Read headered decklist CSV exports with a declared schema, build the
    four-zone most-played report, write it as a Parquet table and return it."""
    lines = read_decklists(spark, exports, fmt="csv", header=True)
    report = R.card_report(lines, k)
    path = out or f"{run_folder(spark, 'most_played_report')}/report"
    report.write.parquet(path)
    return spark.read.parquet(path)


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns; the tests compare the jobs with it.

CARD_COPY_COUNTS_SQL = """
SELECT card, CAST(sum(qty) AS BIGINT) AS total
FROM deck_lines WHERE qty > 0 AND card IS NOT NULL GROUP BY card
"""

CARD_LINE_COUNTS_SQL = """
SELECT card, count(*) AS lines FROM deck_lines WHERE card IS NOT NULL GROUP BY card
"""


def _top_sql(where: str, k: int = R.TOP_K) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, card) AS INTEGER) AS rank, card, total
FROM (SELECT card, CAST(sum(qty) AS BIGINT) AS total FROM deck_lines
      WHERE qty > 0 AND card IS NOT NULL AND ({where}) GROUP BY card)
QUALIFY rank <= {k}
"""


MOST_PLAYED_ALL_SQL = _top_sql("true")
MOST_PLAYED_MAIN_SQL = _top_sql("NOT sideboard")
MOST_PLAYED_SIDEBOARD_SQL = _top_sql("sideboard")
MOST_PLAYED_COMPANION_SQL = _top_sql("companion")

CARD_COUNTS_NAME_DESC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY card DESC) AS INTEGER) AS rank, card, total
FROM ({CARD_COPY_COUNTS_SQL}) QUALIFY rank <= {R.NAME_LIST_K}
"""

CARD_COUNTS_NAME_ASC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY card) AS INTEGER) AS rank, card, total
FROM ({CARD_COPY_COUNTS_SQL}) QUALIFY rank <= {R.NAME_LIST_K}
"""

DECK_LINES_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY deck_id, pos) AS INTEGER) AS rank, *
FROM deck_lines QUALIFY rank <= 10
"""


def _zone_report_sql(keys: str = "", source: str = "deck_lines", k: int = R.TOP_K) -> str:
    """Top ``k`` cards per zone (and per ``keys``) by copies."""
    key_cols = f"{keys}, " if keys else ""
    return f"""
WITH z AS (
  SELECT {key_cols}'all' AS zone, card, qty FROM {source}
  UNION ALL SELECT {key_cols}'main', card, qty FROM {source} WHERE NOT sideboard
  UNION ALL SELECT {key_cols}'sideboard', card, qty FROM {source} WHERE sideboard
  UNION ALL SELECT {key_cols}'companion', card, qty FROM {source} WHERE companion
), t AS (
  SELECT {key_cols}zone, card, CAST(sum(qty) AS BIGINT) AS total FROM z
  WHERE qty > 0 AND card IS NOT NULL GROUP BY ALL
)
SELECT {key_cols}zone,
       CAST(row_number() OVER (PARTITION BY {key_cols}zone ORDER BY total DESC, card) AS INTEGER) AS rank,
       card, total
FROM t QUALIFY rank <= {k}
"""


CARD_REPORT_SQL = _zone_report_sql()
MOST_PLAYED_REPORT_SQL = CARD_REPORT_SQL
CARD_REPORT_BY_TOURNAMENT_SQL = _zone_report_sql("tournament_number")

CARD_ZONE_SHARE_SQL = """
SELECT card, CAST(sum(qty) AS BIGINT) AS copies,
       CAST(coalesce(sum(qty) FILTER (WHERE NOT sideboard), 0) AS BIGINT) AS main_copies,
       CAST(coalesce(sum(qty) FILTER (WHERE sideboard), 0) AS BIGINT) AS sideboard_copies,
       CAST(coalesce(sum(qty) FILTER (WHERE sideboard), 0) AS DOUBLE) / sum(qty) AS sideboard_share
FROM deck_lines WHERE qty > 0 AND card IS NOT NULL GROUP BY card
"""

CARD_NAME_VARIANTS_SQL = """
WITH s AS (SELECT lower(trim(card)) AS card_key, card, count(*) AS lines FROM deck_lines
           WHERE card IS NOT NULL GROUP BY ALL)
SELECT * FROM s WHERE card_key IN (SELECT card_key FROM s GROUP BY card_key HAVING count(*) > 1)
"""
