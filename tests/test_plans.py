"""Plan checks: one scan for the four-zone report, no row-at-a-time Python,
no single-partition shuffles, a map-only page parse, and results that do not
depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import io

import pytest

from decklens.operators import decks as D
from decklens.operators import pages as P
from decklens.operators import reports as R
from decklens.plans import decks, pages, reports, sheets
from decklens.sources.deck_files import with_file_names
from decklens.sources.tables import read_table
from tests.conftest import spark_rows, tables_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_card_report_scans_once(spark):
    plan = _plan(reports.card_report(spark, tables_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in plan


def test_page_parse_is_map_only(spark):
    pages_df = read_table(spark, tables_dir("sf0.001"), "deck_pages")
    plan = _plan(P.parse_decklists(pages_df))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(html)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.most_played_sideboard(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<qty:int,card:string,sideboard:boolean>" in plan


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, parts):
    lines = read_table(spark, tables_dir("odd"), "deck_lines")
    spread = lines.repartition(parts)
    for op in (R.card_report, D.deck_texts, D.deck_zone_totals, R.card_copy_counts):
        assert spark_rows(op(spread)) == spark_rows(op(lines))


PAGE_JOBS = [pages.select_cells, pages.extract_card_lines, pages.extract_sections, pages.extract_player,
             pages.extract_tournament, pages.flag_sideboard, pages.flag_companion, pages.parse_decklists,
             pages.card_trend_by_month]


@pytest.mark.parametrize("job", PAGE_JOBS, ids=[j.__name__ for j in PAGE_JOBS])
def test_page_patterns_never_run_inside_a_filter(spark, job):
    """A filter on a parsed value must not be pushed below the parse, or
    every pattern would run twice."""
    plan = _plan(job(spark, tables_dir("sf0.001")))
    filters = [line for line in plan.splitlines() if "Filter" in line and "regexp" in line.lower()]
    assert filters == []


def test_ingest_and_error_operators_parse_once(spark):
    pages_df = read_table(spark, tables_dir("sf0.001"), "deck_pages")
    lines, failed = P.ingest_pages(pages_df)
    for df in (lines, failed, P.page_parse_errors(pages_df)):
        plan = _plan(df)
        assert [ln for ln in plan.splitlines() if "Filter" in ln and "regexp" in ln.lower()] == []


@pytest.mark.parametrize("job,name", [
                                      (decks.deck_text_by_deck, "player_name")])
def test_only_the_name_side_sorts(spark, job, name):
    sorts = [ln for ln in _plan(job(spark, tables_dir("sf0.001"))).splitlines() if "SortAggregate" in ln]
    assert sorts and all(f"min({name}" in ln or f"max({name}" in ln for ln in sorts)


def test_held_cards_are_never_broadcast(spark):
    """Repeated card names make the file small, whatever the number of lines."""
    assert "BroadcastHashJoin [tournament_number" not in _plan(sheets.card_win_rates(spark, tables_dir("sf0.001")))


def _before_shuffle(plan: str) -> list[str]:
    """The operators between each file scan and its first exchange."""
    found, lines = [], plan.splitlines()
    for at in (i for i, line in enumerate(lines) if "FileScan" in line):
        while "Exchange" not in lines[at]:
            found.append(lines[at].split("- ")[-1])
            at -= 1
    return found


@pytest.mark.parametrize("job", [D.collapse_decks, D.deck_texts, D.dedupe_deck_lines, D.duplicate_deck_exports], ids=lambda job: job.__name__)
def test_reading_tasks_hold_no_groups_of_lines(spark, job):
    """Nearly every line is a group of its own, and one reading task may get very many lines."""
    steps = _before_shuffle(_plan(job(read_table(spark, tables_dir("sf0.001"), "deck_lines"))))
    assert steps and not [s for s in steps if "Aggregate" in s]


def test_reading_tasks_of_text_files_hold_no_groups_of_lines(spark):
    """Also when files are named after the players."""
    texts = with_file_names(D.deck_texts(read_table(spark, tables_dir("sf0.001"), "deck_lines")))
    steps = _before_shuffle(_plan(texts))
    assert steps and not [s for s in steps if "Aggregate" in s]


def test_reading_tasks_sort_no_names(spark):
    steps = _before_shuffle(_plan(decks.deck_text_by_deck(spark, tables_dir("sf0.001"))))
    assert steps and not [s for s in steps if s.startswith("Sort")]
