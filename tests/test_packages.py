"""Groups of cards against all intersections of decks."""

from __future__ import annotations

import random

import pytest

from decklens.operators import packages
from decklens.sources.tables import read_table


def closed_sets(decks: list[frozenset], least: int) -> dict[tuple, int]:
    """A group that no card can join is what its decks have in common."""
    found: set[frozenset] = set()
    for deck in set(decks):
        found |= {deck} | {deck & other for other in found}
    counts = {tuple(sorted(group)): sum(group <= deck for deck in decks) for group in found if len(group) >= 3}
    return {group: n for group, n in counts.items() if n >= least}


@pytest.mark.parametrize("at_once", [7, 4096])
def test_packages_against_all_intersections(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(packages, "GROUPS_AT_ONCE", at_once)
    rng = random.Random(11)
    cards = [f"{c}'é" for c in "abcdefghijk"]
    decks = [frozenset(rng.sample(cards, rng.randint(1, 8))) for _ in range(60)] + [frozenset(cards[:9])] * 38 + [frozenset(["rare 1"]), frozenset(["rare 2"])]
    table = spark.createDataFrame([(i, sorted(deck)) for i, deck in enumerate(decks)], "deck_id long, cards array<string>")
    found = packages.card_packages(spark, table, str(tmp_path), min_share=0.07).collect()
    assert {tuple(r["cards"]): r["decks"] for r in found} == closed_sets(decks, 7)
    assert all(r["size"] == len(r["cards"]) and r["share"] == r["decks"] / 100 for r in found)
    assert len(found) == len({tuple(r["cards"]) for r in found}) and 7 in {r["decks"] for r in found}


def test_packages_without_decks(spark, tmp_path):
    assert packages.card_packages(spark, spark.createDataFrame([], "deck_id long, cards array<string>"), str(tmp_path)).count() == 0
