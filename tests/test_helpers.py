"""Small helpers: column letters, stream paths, run folders."""

from __future__ import annotations

import pytest

from decklens.operators.sheets import column_index
from decklens.sources.tables import stream_path, table_path
from decklens.workspace import run_folder, shared_root


def test_column_letters():
    assert [column_index(c) for c in ("A", "I", "J", "M", "Z", "AA", "az")] == [1, 9, 10, 13, 26, 27, 52]
    with pytest.raises(ValueError):
        column_index("1A")


def test_table_and_stream_paths():
    assert table_path("/data/t/", "deck_lines") == "/data/t/deck_lines.parquet"
    assert stream_path("/data/t", "deck_pages") == "/data/t/{deck_pages.parquet}"


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
