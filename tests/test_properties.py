"""Randomised checks against brute-force statements of the rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from decklens.functions.results import result_code
from decklens.operators import pages as P
from decklens.schemas import DECK_PAGES


def _flags_by_walk(qtys, count):
    """Walk back from the last line, flagging lines until the flagged
    quantities reach ``count``; an oversized count flags every line."""
    flags = [False] * len(qtys)
    total, i = 0, len(qtys) - 1
    while total < count and i >= 0:
        total += qtys[i]
        flags[i] = True
        i -= 1
    return flags


def _page(qtys, count, companion):
    # Made-up page in the stored markup.
    rows = "".join(
        f'<tr><td class="decklist-builder-card-quantity-cell">{q}</td>'
        f'<td class="decklist-builder-card-name-cell"><a href="/c">C{i}</a></td></tr>'
        for i, q in enumerate(qtys)
    )
    comp = ('<tr><td class="decklist-builder-section-label-cell">Companion</td>'
            '<td class="decklist-builder-section-quantity-cell">1 card</td></tr>') if companion else ""
    return ('<span class="decklist-card-title-author"><a href="/Profile/Index/u">U</a></span>'
            '<div class="decklist-card-info-tournament mr-3"><a href="/Tournament/View/1">E</a></div>'
            f'<table>{comp}<tr><td class="decklist-builder-section-label-cell">Sideboard</td>'
            f'<td class="decklist-builder-section-quantity-cell">{count} cards</td></tr>{rows}</table>')


def test_sideboard_and_companion_flags_match_the_walk(spark):
    rng = random.Random(7)
    cases, rows = {}, []
    for page_id in range(300):
        qtys = [rng.randint(0, 15) for _ in range(rng.randint(1, 30))]
        count = rng.choice([0, rng.randint(0, sum(qtys) + 1), sum(qtys) * 3])
        companion = rng.random() < 0.2
        cases[page_id] = (_flags_by_walk(qtys, count), companion)
        rows.append((page_id, f"https://decklists.example/Decklist/View/{page_id}", dt.datetime(2026, 1, 1), 200,
                     _page(qtys, count, companion)))
    lines = P.parse_decklists(spark.createDataFrame(rows, DECK_PAGES)).collect()
    got = {}
    for r in lines:
        got.setdefault(r.page_id, {})[r.pos] = (r.sideboard, r.companion)
    for page_id, (flags, companion) in cases.items():
        assert [got[page_id][i][0] for i in range(len(flags))] == flags
        assert [got[page_id][i][1] for i in range(len(flags))] == [companion and i == 0 for i in range(len(flags))]


def _code_by_loop(result, p1, p2):
    code = -9
    if p1 and p1 in result:
        code = 1
    if p2 and p2 in result:
        code = 2
    if "0-0-3" in result:
        code = 3
    if "was awarded" in result:
        code = 4
    return code


def test_result_codes_match_the_loop(spark):
    rng = random.Random(11)
    names = ["Ann", "Anna", "Bo", "", "Ann ", "Cy"]
    texts = ["{a} won 2-0-0", "{b} won 2-1-0", "0-0-3 Draw", "{a} was awarded a bye", "1-1-1 Draw", "{a} and {b} 0-0-3",
             "", "Intentional Draw"]
    rows = []
    for _ in range(500):
        a, b = rng.choice(names), rng.choice(names)
        rows.append((a, b, rng.choice(texts).format(a=a, b=b)))
    df = spark.createDataFrame(rows, "p1 string, p2 string, r string")
    got = df.select("p1", "p2", "r", result_code(F.col("r"), F.col("p1"), F.col("p2")).alias("c")).collect()
    for r in got:
        assert r.c == _code_by_loop(r.r, r.p1, r.p2), r


def test_main_plus_sideboard_equals_all(spark):
    from decklens.plans import reports
    from tests.conftest import tables_dir

    for folder in ("sf0.01", "odd"):
        rows = reports.card_zone_share(spark, tables_dir(folder)).collect()
        assert rows and all(r.main_copies + r.sideboard_copies == r.copies for r in rows)


def test_a_very_long_page_parses_with_exact_flags(spark):
    qtys = [(i % 4) + 1 for i in range(20000)]
    count = 1234
    rows = [(1, "https://decklists.example/Decklist/View/1", dt.datetime(2026, 1, 1), 200, _page(qtys, count, False))]
    lines = P.parse_decklists(spark.createDataFrame(rows, DECK_PAGES)).select("pos", "sideboard").collect()
    got = [r.sideboard for r in sorted(lines)]
    assert got == _flags_by_walk(qtys, count)
