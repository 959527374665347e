"""Alerts of edited decklists against a plain loop over the pages."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from decklens.operators.pages import parse_pages
from decklens.sources.tables import read_table
from decklens.streaming import edit_alerts
from tests.conftest import tables_dir
from tests.test_streaming import _drop_last_commit, _split, _stage


def expected(spark, tables: str) -> set[tuple]:
    newest, alerts = {}, set()
    pages = parse_pages(read_table(spark, tables, "deck_pages")).where("error is null").collect()
    for page in sorted(pages, key=lambda page: page["page_id"]):
        copies = Counter()
        for line in page["lines"]:
            if line["card"] is not None:
                copies[line["sideboard"], line["card"]] += line["qty"]
        turn, (before, old) = (page["fetched_at"], page["page_id"]), newest.get(page["url"], (None, None))
        if before and turn < before:
            continue
        changes = [copies[c] - old[c] for c in {*copies, *old}] if before else []
        if any(changes):
            alerts.add((page["deck_id"], page["page_id"], before[1], sum(c for c in changes if c > 0), -sum(c for c in changes if c < 0)))
        newest[page["url"]] = turn, copies
    return alerts


def test_alerts_survive_restart_and_replay(spark, tmp_path):
    tables = tables_dir("sf0.01")
    files = _split(spark, tables, "deck_pages", str(tmp_path / "all"), 4, "page_id")
    for i, file in enumerate(files):
        os.utime(file, (i + 1, i + 1))  # files arrive in the order of their times
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (2, len(files)):
        _stage(files, src, upto)
        edit_alerts.stream_edit_alerts(spark, src, out, ck, max_files_per_trigger=1)
        _drop_last_commit(ck)  # the last batch is processed again
    edit_alerts.stream_edit_alerts(spark, src, out, ck)
    found = [tuple(r) for r in edit_alerts.raised_alerts(spark, out).collect()]
    want = expected(spark, tables)
    assert want and len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_alerts_of_all_pages(spark, folder):
    found = edit_alerts.deck_edit_alerts(spark, tables_dir(folder)).collect()
    want = expected(spark, tables_dir(folder))
    assert len(found) == len(want) and {tuple(r) for r in found} == want
