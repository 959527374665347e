"""Page jobs against their expected-result SQL on generated and odd tables."""

from __future__ import annotations

import pytest

from decklens.plans import pages
from tests.conftest import assert_same_rows, duck_for, tables_dir

CASES = [
    (pages.select_cells, pages.SELECT_CELLS_SQL),
    (pages.extract_card_lines, pages.EXTRACT_CARD_LINES_SQL),
    (pages.extract_sections, pages.EXTRACT_SECTIONS_SQL),
    (pages.extract_player, pages.EXTRACT_PLAYER_SQL),
    (pages.extract_tournament, pages.EXTRACT_TOURNAMENT_SQL),
    (pages.flag_sideboard, pages.FLAG_SIDEBOARD_SQL),
    (pages.flag_companion, pages.FLAG_COMPANION_SQL),
    (pages.parse_decklists, pages.PARSE_DECKLISTS_SQL),
    (pages.page_parse_errors, pages.PAGE_PARSE_ERRORS_SQL),
    (pages.latest_deck_pages, pages.LATEST_DECK_PAGES_SQL),
    (pages.deck_page_ingest, pages.DECK_PAGE_INGEST_SQL),
    (pages.lookup_deck_pages, pages.LOOKUP_DECK_PAGES_SQL),
    (pages.missing_deck_pages, pages.MISSING_DECK_PAGES_SQL),
    (pages.deck_sheet_ingest, pages.DECK_SHEET_INGEST_SQL),
    (pages.deck_archive_upsert, pages.DECK_ARCHIVE_UPSERT_SQL),
    (pages.deck_archive_changes, pages.DECK_ARCHIVE_CHANGES_SQL),
    (pages.card_trend_by_month, pages.CARD_TREND_BY_MONTH_SQL),
    (pages.deck_list_edits, pages.DECK_LIST_EDITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)
