"""The command-line runner lists every job and runs one into Parquet."""

from __future__ import annotations

import pyarrow.parquet as pq

from decklens.__main__ import jobs, main
from tests.conftest import tables_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "card_report" in listed and "deck_page_ingest" in listed and "most_played_report" in listed
    assert set(listed) == set(jobs())


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "report")
    assert main(["most_played_all", tables_dir("sf0.001"), out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["rank", "card", "total"] and table.num_rows == 10
