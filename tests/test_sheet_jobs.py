"""Sheet, match and player-id jobs against their expected-result SQL."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from decklens.operators import sheets as S
from decklens.operators.ordinals import number_within
from decklens.operators.players import assign_unique_player_ids
from decklens.plans import players, sheets
from tests.conftest import assert_same_rows, duck_for, tables_dir

CASES = [
    (sheets.read_sheet_columns, sheets.READ_SHEET_COLUMNS_SQL),
    (sheets.drop_blank_cells, sheets.DROP_BLANK_CELLS_SQL),
    (sheets.drop_header_rows, sheets.DROP_HEADER_ROWS_SQL),
    (sheets.clean_deck_ids, sheets.CLEAN_DECK_IDS_SQL),
    (sheets.standings, sheets.STANDINGS_SQL),
    (sheets.card_win_rates, sheets.CARD_WIN_RATES_SQL),
    (sheets.qualifiers, sheets.QUALIFIERS_SQL),
    (sheets.zip_sheet_columns, sheets.ZIP_SHEET_COLUMNS_SQL),
    (sheets.match_results, sheets.MATCH_RESULTS_SQL),
    (sheets.result_tally, sheets.RESULT_TALLY_SQL),
    (sheets.result_tally_by_round, sheets.RESULT_TALLY_BY_ROUND_SQL),
    (sheets.player_match_record, sheets.PLAYER_MATCH_RECORD_SQL),
    (sheets.qualifier_card_report, sheets.QUALIFIER_CARD_REPORT_SQL),
    (sheets.qualifier_deck_texts, sheets.QUALIFIER_DECK_TEXTS_SQL),
    (sheets.player_opponents, sheets.PLAYER_OPPONENTS_SQL),
    (sheets.match_standings, sheets.MATCH_STANDINGS_SQL),
    (sheets.event_results, sheets.EVENT_RESULTS_SQL),
    (players.check_ids, players.CHECK_IDS_SQL),
    (players.mint_player_id, players.MINT_PLAYER_ID_SQL),
    (players.registry_conflicts, players.REGISTRY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)


def _candidate(key: str, attempt: int) -> int:
    h = int(hashlib.md5(f"5759:{key}:{attempt}".encode()).hexdigest()[:15], 16)
    return 1000000001 + h % 999999999


def _assign_by_loop(keys, registered):
    """Brute-force statement of the assignment rounds."""
    accepted, held, attempt = {}, set(), {k: 0 for k in keys}
    while len(accepted) < len(keys):
        proposals = {k: _candidate(k, attempt[k]) for k in keys if k not in accepted}
        first = {}
        for k in sorted(proposals):
            first.setdefault(proposals[k], k)
        for k, v in proposals.items():
            if v not in registered and v not in held and first[v] == k:
                accepted[k] = (attempt[k], v)
        held |= {accepted[k][1] for k in proposals if k in accepted}
        for k in proposals:
            if k not in accepted:
                attempt[k] += 1
    return accepted


def test_assign_unique_ids_matches_loop(spark):
    path = tables_dir("sf0.01")
    got = {r["username"]: (r["attempt"], r["new_id"]) for r in players.assign_unique_player_ids(spark, path).collect()}
    con = duck_for(path)
    keys = [r[0] for r in con.execute("SELECT DISTINCT username FROM id_requests WHERE username IS NOT NULL").fetchall()]
    registered = {r[0] for r in con.execute("SELECT player_id FROM id_registry").fetchall()}
    assert got == _assign_by_loop(keys, registered)
    assert len({v for _, v in got.values()}) == len(got)


def test_assign_unique_ids_resolves_collisions(spark):
    keys = ["ann", "bo", "cy"]
    # Register the first candidates of two keys and force the third key to
    # collide with them at attempt 1 by registering its attempt-0 id too.
    registered = [_candidate("ann", 0), _candidate("bo", 0), _candidate("cy", 0), _candidate("cy", 1)]
    key_df = spark.createDataFrame([(k,) for k in keys], "username string")
    reg_df = spark.createDataFrame([(r,) for r in registered + registered[:1]], "player_id long")
    got = {r["username"]: (r["attempt"], r["new_id"]) for r in assign_unique_player_ids(key_df, reg_df).collect()}
    assert got == _assign_by_loop(keys, set(registered))
    assert got["cy"][0] == 2


def test_number_within_spreads_a_hot_key(spark):
    rows = [("hot", i) for i in range(5000)] + [("a", 3), ("a", 1), ("b", 7)]
    df = spark.createDataFrame(rows, "k string, o long")
    got = {(r["k"], r["o"]): r["ordinal"] for r in number_within(df, "k", "o").collect()}
    for k in ("hot", "a", "b"):
        mine = sorted(o for kk, o in got if kk == k)
        assert [got[(k, o)] for o in mine] == list(range(1, len(mine) + 1))


def test_number_within_handles_ties_and_null_keys(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), (None, 5), (None, 3), ("b", 1)]
    df = spark.createDataFrame(rows, "k string, o long")
    got = sorted((r["k"] or "", r["o"], r["ordinal"]) for r in number_within(df, "k", "o").collect())
    assert got == [("", 3, 1), ("", 5, 2), ("a", 1, 1), ("a", 1, 2), ("a", 2, 3), ("b", 1, 1)]


def test_columns_of_a_workbook_with_a_million_rows_stay_paired(spark):
    rows = spark.range(1, 1_000_002).select(
        F.lit("k").alias("sheet_id"), F.lit(3).alias("tab_index"), F.lit("Player Results").alias("tab_name"), F.col("id").alias("row_no"),
        F.array(F.concat(F.lit("p"), "id", F.repeat(F.lit("x"), F.lit(200))), F.col("id").cast("string")).alias("cells"))
    pairs = S.zip_sheet_columns(rows, "A", "B")
    right = pairs.where(F.col("player").startswith(F.concat(F.lit("p"), "points", F.lit("x"))) & (F.col("ordinal") + 1 == F.col("points").cast("long")))
    assert (pairs.count(), right.count()) == (1_000_000, 1_000_000)
