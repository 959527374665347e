"""Crawl runs against their SQL, across restarts, and on times made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from decklens.streaming import fetch_sessions as FS
from tests.conftest import assert_same_rows, duck_for, tables_dir
from tests.test_streaming import _drop_last_commit, _split, _stage


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_runs_of_all_pages(spark, folder):
    assert_same_rows(FS.page_fetch_sessions(spark, tables_dir(folder)), duck_for(tables_dir(folder)), FS.FETCH_SESSIONS_SQL)


def test_runs_survive_restart_and_replay(spark, tmp_path):
    tables = tables_dir("sf0.01")
    files = _split(spark, tables, "deck_pages", str(tmp_path / "all"), 3, "page_id")[::-1]  # late pages come last
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (1, 3):
        _stage(files, src, upto)
        FS.stream_fetch_outcomes(spark, src, out, ck, max_files_per_trigger=1)
        _drop_last_commit(ck)  # the last batch is processed again
    FS.stream_fetch_outcomes(spark, src, out, ck)
    assert_same_rows(FS.current_sessions(spark, out), duck_for(tables), FS.FETCH_SESSIONS_SQL)


def test_runs_across_hours_and_at_the_limit(spark):
    rng = random.Random(4)
    minutes = [0, 0, 29, 58, 88, 117.5, 146, 300, 330, 359.99, 389] + [600 + rng.randint(0, 4000) for _ in range(150)]
    start = dt.datetime(2024, 3, 1, 22, 40)
    rows = [(start + dt.timedelta(minutes=m), i % 3 == 0) for i, m in enumerate(minutes)]
    want: list[list] = []
    for time, failed in sorted(rows):
        if not want or time - want[-1][1] >= dt.timedelta(minutes=30):
            want.append([time, time, 0, 0])
        want[-1][1:] = [time, want[-1][2] + 1, want[-1][3] + failed]
    rng.shuffle(rows)
    found = FS.fetch_sessions(spark.createDataFrame(rows, FS.OUTCOME)).collect()
    assert sorted(list(r)[:4] for r in found) == want and all(r["failure_rate"] == r["failed"] / r["fetches"] for r in found)
    assert FS.fetch_sessions(spark.createDataFrame([], FS.OUTCOME)).count() == 0
