"""Deck-line jobs against their expected-result SQL on generated and odd tables."""

from __future__ import annotations

import pytest

from decklens.plans import decks
from tests.conftest import assert_same_rows, duck_for, tables_dir

CASES = [
    (decks.expand_copies, decks.EXPAND_COPIES_SQL),
    (decks.export_zones, decks.EXPORT_ZONES_SQL),
    (decks.distinct_players, decks.DISTINCT_PLAYERS_SQL),
    (decks.collapse_decks, decks.COLLAPSE_DECKS_SQL),
    (decks.safe_file_stem, decks.SAFE_FILE_STEM_SQL),
    (decks.deck_text, decks.DECK_TEXT_SQL),
    (decks.deck_text_by_deck, decks.DECK_TEXT_BY_DECK_SQL),
    (decks.deck_zone_totals, decks.DECK_ZONE_TOTALS_SQL),
    (decks.deck_url, decks.DECK_URL_SQL),
    (decks.dedupe_deck_lines, decks.DEDUPE_DECK_LINES_SQL),
    (decks.duplicate_deck_exports, decks.DUPLICATE_DECK_EXPORTS_SQL),
    (decks.filter_zone, decks.FILTER_ZONE_SQL),
    (decks.validate_deck_lines, decks.VALIDATE_DECK_LINES_SQL),
    (decks.write_deck_texts, decks.WRITE_DECK_TEXTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)
