"""Rendering stored deck lines as pages and parsing them back returns the
same lines, flags, player and event."""

from __future__ import annotations

import datetime as dt
import html
from collections import defaultdict

from decklens.operators import pages as P
from decklens.schemas import DECK_PAGES
from tests.conftest import duck_for, tables_dir


def _render(deck):
    """Page markup for one deck, as the stored pages lay it out."""
    head = deck[0]
    def e(s):
        return html.escape(s, quote=True)

    out = [f'<span class="decklist-card-title-author"><a href="/Profile/Index/{head["player_username"]}" '
           f'target="_blank">{e(head["player_name"])}</a></span>',
           f'<div class="decklist-card-info-tournament mr-3"><a href="/Tournament/View/{head["tournament_number"]}">'
           f'{e(head["tournament_name"])}</a></div><table>']

    def section(label, count):
        out.append(f'<tr><td class="decklist-builder-section-label-cell">{label}</td>'
                   f'<td class="decklist-builder-section-quantity-cell">{count} cards</td></tr>')

    def line(r):
        out.append(f'<tr><td class="decklist-builder-card-quantity-cell">{r["qty"]}</td>'
                   f'<td class="decklist-builder-card-name-cell"><a href="/c" target="_blank">{e(r["card"])}</a></td></tr>')

    body = deck
    if deck[0]["companion"]:
        section("Companion", deck[0]["qty"])
        line(deck[0])
        body = deck[1:]
    section("Main", sum(r["qty"] for r in body if not r["sideboard"]))
    for r in body:
        if not r["sideboard"]:
            line(r)
    section("Sideboard", sum(r["qty"] for r in body if r["sideboard"]))
    for r in body:
        if r["sideboard"]:
            line(r)
    out.append("</table>")
    return "".join(out)


def _well_formed(deck):
    """Decks the page layout can express: usable lines, the companion only
    first and outside the sideboard, the sideboard a trailing block."""
    if any(r["card"] is None or r["qty"] is None or r["qty"] <= 0 or r["player_name"] is None for r in deck):
        return False
    if any(r["companion"] for r in deck[1:]) or (deck[0]["companion"] and deck[0]["sideboard"]):
        return False
    flags = [r["sideboard"] for r in deck]
    return flags == sorted(flags)


def test_rendered_decks_parse_back(spark):
    con = duck_for(tables_dir("sf0.01"))
    cols = ["deck_id", "pos", "qty", "card", "sideboard", "companion", "player_name", "tournament_name",
            "tournament_number", "player_username"]
    rows = con.execute(f"SELECT DISTINCT {', '.join(cols)} FROM deck_lines ORDER BY deck_id, pos").fetchall()
    decks = defaultdict(list)
    for r in rows:
        decks[r[0]].append(dict(zip(cols, r)))
    chosen = {k: d for k, d in decks.items() if len({r["pos"] for r in d}) == len(d) and _well_formed(d)}
    assert len(chosen) > 1000
    pages = spark.createDataFrame(
        [(k, f"https://decklists.example/Decklist/View/{k}", dt.datetime(2026, 1, 1), 200, _render(d))
         for k, d in chosen.items()], DECK_PAGES)
    parsed = P.parse_decklists(pages).collect()
    assert all(r.error is None for r in parsed)
    got = defaultdict(list)
    for r in parsed:
        got[r.deck_id].append(r)
    for k, deck in chosen.items():
        back = sorted(got[k], key=lambda r: r.pos)
        # Lines come back in page order: companion, main lines, sideboard lines.
        want = sorted(deck, key=lambda r: (not r["companion"], r["sideboard"], r["pos"]))
        assert [(b.qty, b.card, b.sideboard, b.companion) for b in back] == \
            [(w["qty"], w["card"], w["sideboard"], w["companion"]) for w in want]
        assert {(b.player_name, b.player_username, b.tournament_name, b.tournament_number) for b in back} == \
            {(deck[0]["player_name"], deck[0]["player_username"], deck[0]["tournament_name"],
              deck[0]["tournament_number"])}
