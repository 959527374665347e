"""Author, event, quantity and sideboard fields of awkward pages, made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from decklens.operators import pages as P
from decklens.operators import players
from decklens.operators.decks import deck_zone_totals
from decklens.schemas import DECK_LINES, DECK_PAGES

AUTHOR = '<span class="decklist-card-title-author">{}</span>'
EVENT = '<div class="decklist-card-info-tournament mr-3">{}</div>'
ANN = '<a href="/Profile/Index/ann_1">Ann</a>'
OPEN = '<a href="/Tournament/View/593">Spring</a>'


def page(spark, html: str):
    return spark.createDataFrame([(1, "https://decklists.example/Decklist/View/7", dt.datetime(2026, 1, 1), 200, html)], DECK_PAGES)


@pytest.mark.parametrize("inner, name", [(f"<span>by</span> {ANN}", "Ann"), (f"<span>a<span>b</span></span>{ANN}", "Ann"), (ANN, "Ann"), ("<span>by</span>", None)])
def test_author_link_after_nested_elements(spark, inner, name):
    found = P.extract_player(page(spark, AUTHOR.format(inner) + '<a href="/Profile/Index/other">Other</a>')).first()
    assert found["player_name"] == name


def test_event_link_after_a_nested_element(spark):
    found = P.extract_tournament(page(spark, EVENT.format(f"<div>at</div>{OPEN}") + "<div></div>")).first()
    assert (found["tournament_number"], found["tournament_name"]) == ("593", "Spring")


def cards(quantity: str, count: str) -> str:
    cell = '<td class="decklist-builder-{}-cell">{}</td>'
    return (cell.format("section-label", "Main") + cell.format("section-quantity", count)
            + cell.format("card-quantity", quantity) + cell.format("card-name", '<a href="/c">Owl</a>'))


def test_a_line_feed_after_digits_is_no_number(spark):
    assert P.extract_card_lines(page(spark, cards("4\n", "4"))).first()["qty"] is None


def test_lines_stay_when_the_last_section_has_no_count(spark):
    assert [tuple(r) for r in P.flag_sideboard(page(spark, cards("4", "cards"))).collect()] == [(1, 0, None)]


def test_zone_totals_count_lines_without_a_card(spark):
    rows = [(1, 0, 3, None, False, False, "a", None, "e", "1", "a"), (1, 1, 2, "Owl", True, False, "a", None, "e", "1", "a")]
    assert tuple(deck_zone_totals(spark.createDataFrame(rows, DECK_LINES)).first()) == (1, 3, 2, 0, 2, 1)


def test_ids_are_found_even_when_few_are_free(spark):
    keys = spark.createDataFrame([(f"p{i}",) for i in range(20)], "username string")
    registry = spark.createDataFrame([(1000000001 + i,) for i in range(5)], "player_id long")
    found = players.assign_unique_player_ids(keys, registry, span=25).collect()
    assert sorted(r["new_id"] for r in found) == list(range(1000000006, 1000000026))
    with pytest.raises(ValueError):
        players.assign_unique_player_ids(keys, registry, span=24)
