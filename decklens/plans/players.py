"""Player-id jobs over the id requests and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators import players as PL
from decklens.operators import registration as RG
from decklens.operators import sheets as S
from decklens.operators.names import match_names
from decklens.plans.pages import deck_archive_upsert
from decklens.sources.tables import read_table
from decklens.workspace import run_folder, shared_root


def check_ids(spark: SparkSession, tables: str) -> DataFrame:
    return PL.check_ids(read_table(spark, tables, "id_requests"), read_table(spark, tables, "id_registry"))


def mint_player_id(spark: SparkSession, tables: str) -> DataFrame:
    return PL.mint_player_ids(read_table(spark, tables, "id_requests"))


def assign_unique_player_ids(spark: SparkSession, tables: str) -> DataFrame:
    shared_root(spark)
    keys = PL.id_keys(read_table(spark, tables, "id_requests"))
    return PL.assign_unique_player_ids(keys, read_table(spark, tables, "id_registry"))


def registry_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return PL.registry_conflicts(read_table(spark, tables, "id_registry"))


def register_players(spark: SparkSession, tables: str) -> DataFrame:
    """Settle all id requests in time order, and store the registry with the new accounts in it.

    Run on that registry, the same requests register nobody again."""
    out = run_folder(spark, "register_players")
    requests, registry = read_table(spark, tables, "id_requests"), read_table(spark, tables, "id_registry")
    settled = RG.settle_ids(spark, RG.first_requests(requests, registry), registry, f"{out}/rounds")
    RG.extended_registry(registry, settled).write.parquet(f"{out}/id_registry.parquet")
    return RG.request_outcomes(requests, registry, settled)


def workbook_names(spark: SparkSession, tables: str) -> DataFrame:
    """(tournament_number, typed_name) of every player in the standings of a numbered event."""
    rows = read_table(spark, tables, "sheet_rows")
    numbers = S.event_numbers(rows).where("tournament_number <> ''")
    return S.standings(rows).join(numbers, "sheet_id").select("tournament_number", F.col("player").alias("typed_name")).distinct()


def archive_authors(spark: SparkSession, tables: str) -> DataFrame:
    """(tournament_number, player_name) of every deck author, newly fetched decks included."""
    return deck_archive_upsert(spark, tables).where("player_name is not null").select("tournament_number", "player_name").distinct()


def link_player_names(spark: SparkSession, tables: str) -> DataFrame:
    """The deck author meant by every player name in the workbooks, despite typing errors."""
    return match_names(workbook_names(spark, tables), archive_authors(spark, tables))


# Expected-result SQL (DuckDB dialect) stating what the jobs return.

CHECK_IDS_SQL = """
SELECT request_id,
       new_id IS NULL OR new_id IN (SELECT player_id FROM id_registry) AS taken,
       new_id, name, username
FROM id_requests
"""

MINT_PLAYER_ID_SQL = """
SELECT username, 0 AS attempt,
       1000000001 + CAST(('0x' || substr(md5('5759:' || username || ':0'), 1, 15)) AS BIGINT) % 999999999 AS new_id
FROM (SELECT DISTINCT username FROM id_requests WHERE username IS NOT NULL)
"""

REGISTRY_CONFLICTS_SQL = """
SELECT player_id, count(*) AS rows, count(DISTINCT username) AS usernames
FROM id_registry GROUP BY player_id HAVING count(*) > 1 OR count(DISTINCT username) > 1
"""
