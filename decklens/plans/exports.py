"""Decklist export files: append to a headerless archive and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.sources.csv_export import read_decklists, write_decklists
from decklens.sources.tables import read_table
from decklens.workspace import run_folder


def append_decklists(spark: SparkSession, tables: str, fmt: str = "csv", folder: str | None = None) -> DataFrame:
    """Append every stored deck line to a headerless export folder and read
    the folder back by position."""
    target = folder or f"{run_folder(spark, 'append_decklists')}/archive"
    write_decklists(read_table(spark, tables, "deck_lines"), target, fmt=fmt, header=False, mode="append")
    return read_decklists(spark, target, fmt=fmt, header=False)


# Expected-result SQL (DuckDB dialect): one append of the whole table reads back
# as the nine export columns of every stored line.
APPEND_DECKLISTS_SQL = """
SELECT qty, card, sideboard, companion, player_name, player_id, tournament_name, tournament_number,
       player_username
FROM deck_lines
"""
