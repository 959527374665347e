"""Player strengths against a small solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from decklens.operators import ratings
from decklens.plans import sheets
from tests.conftest import duck_for, tables_dir

MATCH = "player_1 string, player_2 string, result_code int"


def strengths(decided: list[tuple[str, str]]) -> dict[str, tuple]:
    """Full Newton steps on log strengths."""
    names = sorted({name for match in decided for name in match})
    place = {name: i for i, name in enumerate(names)}
    games = np.zeros((len(names), len(names)))
    np.add.at(games, ([place[w] for w, _ in decided], [place[x] for _, x in decided]), 1)
    wins, both, log = games.sum(axis=1), games + games.T, np.zeros(len(names))
    for _ in range(60):
        p = 1 / (1 + np.exp(log[None] - log[:, None]))
        q = 1 / (1 + np.exp(-log))
        missing = wins + 1 - (both * p).sum(axis=1) - 2 * q
        spread = both * p * (1 - p)
        log += np.clip(np.linalg.solve(np.diag(spread.sum(axis=1) + 2 * q * (1 - q)) - spread, missing), -1, 1)
    return {name: (int(w), int(x), s) for name, w, x, s in zip(names, wins, games.sum(axis=0), np.exp(log))}


def assert_same(found: list, decided: list[tuple[str, str]]) -> None:
    want = strengths(decided)
    assert len(found) == len(want)
    for r in found:
        wins, losses, strength = want[r["player"]]
        assert (r["wins"], r["losses"]) == (wins, losses) and abs(r["strength"] / strength - 1) < 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strengths_of_all_players(spark, folder):
    path = tables_dir(folder)
    decided = duck_for(path).execute(f"""
        SELECT CASE result_code WHEN 1 THEN player_1 ELSE player_2 END, CASE result_code WHEN 1 THEN player_2 ELSE player_1 END
        FROM ({sheets.MATCH_RESULTS_SQL}) WHERE result_code IN (1, 2) AND player_1 <> '' AND player_2 <> '' AND player_1 <> player_2""").fetchall()
    assert_same(sheets.player_ratings(spark, path).collect(), decided)


@pytest.mark.parametrize("matches", [
    [("a", "b", 1)] * 400, [("a", f"p{i}", 1 + i % 2) for i in range(90)] * 3, [(f"p{i}", f"p{i + 1}", 1) for i in range(30)],
    [("a", "b", 1), ("", "b", 1), ("a", "a", 1), ("a", "c", 3), ("c", "", 4), ("b", "c", -9)], []], ids=["one pair", "hub", "chain", "few", "none"])
def test_strengths_of_made_up_matches(spark, tmp_path, matches):
    decided = [(a, b) if code == 1 else (b, a) for a, b, code in matches if code in (1, 2) and a and b and a != b]
    found = ratings.player_ratings(spark, spark.createDataFrame(matches, MATCH), str(tmp_path))
    assert_same(found.collect(), decided)


def test_rounds_carry_no_names(spark, tmp_path):
    ratings.player_ratings(spark, spark.createDataFrame([("a", "b", 1), ("c", "b", 2)], MATCH), str(tmp_path))
    for table in ("pairs", "round_0"):
        assert "string" not in dict(spark.read.parquet(f"{tmp_path}/{table}").dtypes).values()
