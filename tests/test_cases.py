"""Hand-made cases: a sample page, sideboard and companion flags, file
stems, result codes, id minting, sheets and quantities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from decklens.functions.ids import mint_id
from decklens.functions.results import result_code
from decklens.functions.text import safe_file_stem, strict_int
from decklens.operators import decks as D
from decklens.operators import pages as P
from decklens.operators import players as PL
from decklens.operators import reports as R
from decklens.operators import sheets as S
from decklens.operators.matches import match_results
from decklens.schemas import DECK_PAGES, SHEET_ROWS

# A made-up decklist page in the stored markup.
PAGE = """<html><body>
<span class="decklist-card-title-author"><a href="/Profile/Index/ann_1" target="_blank">Ann O&#39;Neil</a></span>
<div class="decklist-card-info-tournament mr-3"><a href="/Tournament/View/593">Spring &amp; Open</a></div>
<table>
<tr><td class="decklist-builder-section-label-cell">Companion</td><td class="decklist-builder-section-quantity-cell">1 card</td></tr>
<tr><td class="decklist-builder-card-quantity-cell">1</td><td class="decklist-builder-card-name-cell"><a href="/c" target="_blank">Owl</a></td></tr>
<tr><td class="decklist-builder-section-label-cell">Main</td><td class="decklist-builder-section-quantity-cell">6 cards</td></tr>
<tr><td class="decklist-builder-card-quantity-cell text-right">4</td><td class="decklist-builder-card-name-cell"><a href="/c">Salt &amp; Ash</a></td></tr>
<tr><td class="decklist-builder-card-quantity-cell">2</td><td class="decklist-builder-card-name-cell"><a href="/c" target="_blank">Fen &amp;lt;x&amp;gt;</a></td></tr>
<tr><td class="decklist-builder-section-label-cell">Sideboard</td><td class="decklist-builder-section-quantity-cell">3</td></tr>
<tr><td class="decklist-builder-card-quantity-cell">2</td><td class="decklist-builder-card-name-cell"><a href="/c" target="_blank">Spark</a></td></tr>
<tr><td class="decklist-builder-card-quantity-cell">1</td><td class="decklist-builder-card-name-cell"><a href="/c" target="_blank">Owl</a></td></tr>
</table></body></html>"""

WHEN = dt.datetime(2026, 1, 1)


def _pages(spark, rows):
    return spark.createDataFrame(rows, DECK_PAGES)


def test_sample_page_parses(spark):
    pages = _pages(spark, [(1, "https://decklists.example/Decklist/View/77", WHEN, 200, PAGE)])
    rows = sorted(P.parse_decklists(pages).collect(), key=lambda r: r["pos"])
    assert [(r.pos, r.qty, r.card, r.sideboard, r.companion) for r in rows] == [
        (0, 1, "Owl", False, True),
        (1, 4, "Salt & Ash", False, False),
        (2, 2, "Fen &lt;x&gt;", False, False),
        (3, 2, "Spark", True, False),
        (4, 1, "Owl", True, False),
    ]
    r = rows[0]
    assert (r.deck_id, r.player_name, r.player_username) == (77, "Ann O'Neil", "ann_1")
    assert (r.tournament_number, r.tournament_name, r.error) == ("593", "Spring & Open", None)
    sections = sorted(P.extract_sections(pages).collect())
    assert [(s.label, s.section_qty) for s in sections] == [("Companion", 1), ("Main", 6), ("Sideboard", 3)]


def test_broken_pages_give_one_error_row_each(spark):
    no_author = PAGE.replace("decklist-card-title-author", "other")
    no_sections = PAGE.replace("decklist-builder-section-label-cell", "x")
    bad_qty = PAGE.replace(">4</td>", ">4x</td>")
    no_event = PAGE.replace("/Tournament/View/593", "/Events/593")
    mismatch = PAGE.replace('<td class="decklist-builder-card-quantity-cell">1</td>', "", 1)
    rows = [(i, f"https://decklists.example/Decklist/View/{i}", WHEN, 200, h)
            for i, h in enumerate([no_author, no_sections, bad_qty, no_event, mismatch], start=1)]
    rows += [(6, "https://decklists.example/Decklist/View/6", WHEN, 404, "<html>gone</html>"),
             (7, "https://decklists.example/Decklist/View/7", WHEN, 200, None)]
    pages = _pages(spark, rows)
    errors = {r.page_id: r.reason for r in P.page_parse_errors(pages).collect()}
    assert errors == {1: "no_author", 2: "no_sections", 3: "bad_quantity", 4: "no_tournament",
                      5: "cell_mismatch", 6: "http_status", 7: "no_html"}
    assert set(errors.values()) <= set(P.PAGE_ERRORS)
    parsed = P.parse_decklists(pages).collect()
    assert sorted(r.page_id for r in parsed) == [1, 2, 3, 4, 5]
    assert all(r.pos is None and r.error for r in parsed)


def test_author_without_link_does_not_borrow_a_later_link(spark):
    html = PAGE.replace('<a href="/Profile/Index/ann_1" target="_blank">Ann O&#39;Neil</a>', "Ann")
    r = P.extract_player(_pages(spark, [(1, "u/1", WHEN, 200, html)])).collect()[0]
    assert (r.player_name, r.player_username) == (None, None)


def test_sideboard_flags_follow_the_last_count(spark):
    def page(count):
        body = "".join(
            f'<tr><td class="decklist-builder-card-quantity-cell">{q}</td>'
            f'<td class="decklist-builder-card-name-cell"><a href="/c">C{i}</a></td></tr>'
            for i, q in enumerate([4, 2, 2])
        )
        return (PAGE.split("<table>")[0] + "<table><tr><td class=\"decklist-builder-section-label-cell\">Main</td>"
                f"<td class=\"decklist-builder-section-quantity-cell\">{count} cards</td></tr>{body}</table>")

    pages = _pages(spark, [(c, f"u/{c}", WHEN, 200, page(c)) for c in (0, 2, 3, 9)])
    flags = {}
    for r in P.flag_sideboard(pages).collect():
        flags.setdefault(r.page_id, {})[r.pos] = r.sideboard
    as_text = {k: "".join("1" if v[i] else "0" for i in range(3)) for k, v in flags.items()}
    assert as_text == {0: "000", 2: "001", 3: "011", 9: "111"}


def test_latest_fetch_wins_even_when_it_arrives_first(spark):
    old, new = WHEN, WHEN + dt.timedelta(days=1)
    rows = [(10, "u/5", new, 200, PAGE), (11, "u/5", old, 200, PAGE), (12, "u/5", new + dt.timedelta(days=1), 404, None)]
    r = P.latest_fetches(_pages(spark, rows)).collect()[0]
    assert (r.page_id, r.fetches) == (10, 3)


def test_file_stems(spark):
    df = spark.createDataFrame([("Ann O'Neil",), ("José #1 !",), ("!!!",), ("  lead  ",)], "n string")
    got = [r[0] for r in df.select(safe_file_stem(F.col("n"))).collect()]
    assert got == ["Ann ONeil", "José 1", "", "  lead"]


def test_result_codes(spark):
    rows = [("Ann", "Bo", "Ann won 2-0-0"), ("Ann", "Bo", "Bo won 2-1-0"), ("Ann", "Bo", "0-0-3 Draw"),
            ("Ann", "", "Ann was awarded a bye"), ("Ann", "Bo", "1-1-1 Draw"), ("Anna", "Ann", "Anna won 2-0-0"),
            ("", "", "something")]
    df = spark.createDataFrame(rows, "p1 string, p2 string, r string")
    got = [r[0] for r in df.select(result_code(F.col("r"), F.col("p1"), F.col("p2"))).collect()]
    assert got == [1, 2, 3, 4, -9, 2, -9]


def test_minted_id_is_reproducible(spark):
    df = spark.createDataFrame([("user1",)], "k string")
    assert df.select(mint_id(F.col("k"), F.lit(0))).first()[0] == 1452713740


def test_check_ids_counts_registry_repeats_once(spark):
    req = spark.createDataFrame([(1, None, "a", "u"), (2, 5, "b", None), (3, 6, "c", "w")],
                                "request_id long, new_id long, name string, username string")
    reg = spark.createDataFrame([(5,), (5,)], "player_id long")
    got = sorted((r.request_id, r.taken) for r in PL.check_ids(req, reg).collect())
    assert got == [(1, True), (2, True), (3, False)]


def _sheet(spark, rows):
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_standings_keep_rows_whole_and_zip_shifts(spark):
    pr = "Player Results"
    rows = [("s", 3, pr, 1, []), ("s", 3, pr, 2, [""] * 8 + ["Player", "Points"]),
            ("s", 3, pr, 3, [""] * 8 + ["A", "21"]), ("s", 3, pr, 4, [""] * 8 + ["B"]),
            ("s", 3, pr, 5, [""] * 8 + ["C", " 19"]), ("s", 3, pr, 6, [""] * 8 + ["D", "18"]),
            ("s", 3, pr, 7, [""] * 8 + ["E", "19.0"]), ("s", 3, pr, 8, [""] * 8 + ["F", "x"])]
    sheet = _sheet(spark, rows)
    got = sorted((r.row_no, r.player, r.points) for r in S.standings(sheet).collect())
    assert got == [(3, "A", 21), (4, "B", None), (5, "C", 19), (6, "D", 18), (7, "E", None), (8, "F", None)]
    assert sorted(r.player for r in S.qualifiers(sheet).collect()) == ["A", "C"]
    zipped = sorted((r.ordinal, r.player, r.points) for r in S.zip_sheet_columns(sheet).collect())
    assert zipped == [(1, "A", "21"), (2, "B", " 19"), (3, "C", "18"), (4, "D", "19.0"), (5, "E", "x")]


def test_clean_deck_ids_use_the_last_tab(spark):
    rows = [("s", 4, "Decklists", i, [""] * 12 + [v]) for i, v in enumerate(["List", "7", "", "#N/A", "na", "#REF!", "7"], 1)]
    rows += [("s", 3, "Player Results", 1, [""] * 12 + ["99"])]
    got = [r.list_number for r in sorted(S.clean_deck_ids(_sheet(spark, rows)).collect(), key=lambda r: r.row_no)]
    assert got == ["List", "7", "na", "#REF!", "7"]


def test_match_results_drop_blank_results_then_header(spark):
    rows = [("s", 2, "Pairings", 1, []), ("s", 2, "Pairings", 2, ["Tournament Id", "Round", "Player 1", "Player 2", "Result"]),
            ("s", 2, "Pairings", 3, ["593", "1", "Ann", "Bo", "Ann won 2-0-0"]),
            ("s", 2, "Pairings", 4, ["593", "1", "Cy", "Di"]),
            ("s", 2, "Pairings", 5, ["593", "1", "Ed", "", "Ed was awarded a bye"])]
    got = sorted((r.row_no, r.tournament_id, r.result_code) for r in match_results(_sheet(spark, rows)).collect())
    assert got == [(3, "593", 1), (5, "593", 4)]


def test_strict_points(spark):
    df = spark.createDataFrame([(" 19",), ("+3",), ("-2",), ("19.0",), ("",), ("x",), ("\t7\n",)], "t string")
    assert [r[0] for r in df.select(strict_int(F.col("t"))).collect()] == [19, 3, -2, None, None, None, 7]


def test_expanding_and_weighting_agree(spark):
    rows = [(1, 0, 3, "Owl"), (1, 1, 0, "Fen"), (1, 2, -1, "Fen"), (1, 3, None, "Owl"), (1, 4, 2, None), (2, 0, 2, "Owl")]
    lines = spark.createDataFrame(rows, "deck_id long, pos int, qty int, card string").withColumn(
        "sideboard", F.lit(False)).withColumn("companion", F.lit(False))
    expanded = D.expand_copies(lines)
    assert expanded.count() == 7
    counted_rows = {r.card: r["count"] for r in expanded.where("card is not null").groupBy("card").count().collect()}
    weighted = {r.card: r.total for r in R.card_copy_counts(lines).collect()}
    assert counted_rows == weighted == {"Owl": 5}


def test_report_zones_and_ties(spark):
    rows = [(1, 0, 1, "Owl", False, True), (1, 1, 4, "Spark", False, False), (1, 2, 2, "Fen", False, False),
            (1, 3, 2, "Spark", True, False), (1, 4, 1, "Owl", True, False), (2, 0, 2, "Fen", True, False)]
    lines = spark.createDataFrame(rows, "deck_id long, pos int, qty int, card string, sideboard boolean, companion boolean")
    report = {(r.zone, r.rank): (r.card, r.total) for r in R.card_report(lines).collect()}
    assert report == {
        ("all", 1): ("Spark", 6), ("all", 2): ("Fen", 4), ("all", 3): ("Owl", 2),
        ("main", 1): ("Spark", 4), ("main", 2): ("Fen", 2), ("main", 3): ("Owl", 1),
        ("sideboard", 1): ("Fen", 2), ("sideboard", 2): ("Spark", 2), ("sideboard", 3): ("Owl", 1),
        ("companion", 1): ("Owl", 1),
    }
    try:
        R.top_cards(lines, "board")
    except ValueError:
        pass
    else:
        raise AssertionError("unknown zone accepted")


def test_expansion_of_large_quantities_is_exact(spark):
    from decklens.operators.decks import EXPAND_CHUNK

    rows = [(1, 0, EXPAND_CHUNK * 2 + 5, "Owl"), (1, 1, EXPAND_CHUNK, "Fen"), (1, 2, 1, "Elk")]
    lines = spark.createDataFrame(rows, "deck_id long, pos int, qty int, card string")
    got = {r.card: r["count"] for r in D.expand_copies(lines).groupBy("card").count().collect()}
    assert got == {"Owl": EXPAND_CHUNK * 2 + 5, "Fen": EXPAND_CHUNK, "Elk": 1}


def test_requests_without_id_are_taken_without_a_join(spark):
    req = spark.createDataFrame([(i, None, "n", "u") for i in range(50)] + [(99, 7, "m", "v")],
                                "request_id long, new_id long, name string, username string")
    reg = spark.createDataFrame([(8,)], "player_id long")
    got = {r.request_id: r.taken for r in PL.check_ids(req, reg).collect()}
    assert len(got) == 51 and all(got[i] for i in range(50)) and got[99] is False


def test_counting_expanded_rows_equals_weighting_by_copies(spark):
    from decklens.sources.tables import read_table
    from tests.conftest import tables_dir

    lines = read_table(spark, tables_dir("odd"), "deck_lines")
    by_rows = R.card_report(D.expand_copies(lines), weight="rows")
    by_copies = R.card_report(lines)
    assert sorted(by_rows.collect()) == sorted(by_copies.collect())
    main_rows = R.top_cards(D.expand_copies(lines), "main", weight="rows").collect()
    assert main_rows == R.top_cards(lines, "main").collect()


def test_deck_changes_classify_each_deck(spark):
    from decklens.schemas import DECK_LINES

    def row(deck, pos, qty, card, pid=None):
        return (deck, pos, qty, card, False, False, "P", pid, "E", "1", "u")

    archive = spark.createDataFrame(
        [row(1, 0, 4, "Owl"), row(1, 0, 4, "Owl"), row(2, 0, 1, "Fen"), row(3, 0, 2, "Elk"), row(4, 0, 1, "Ash")],
        DECK_LINES)
    fresh = spark.createDataFrame(
        [row(1, 0, 4, "Owl"), row(1, 0, 4, "Owl"), row(2, 0, 2, "Fen"), row(3, 0, 2, "Elk", 7), row(5, 0, 1, "Yew")],
        DECK_LINES)
    got = {r.deck_id: (r.status, r.old_lines, r.new_lines) for r in D.deck_changes(archive, fresh).collect()}
    assert got == {1: ("unchanged", 2, 2), 2: ("replaced", 1, 1), 3: ("replaced", 1, 1), 5: ("added", 0, 1)}


def test_player_ids_fill_parsed_lines(spark):
    from decklens.schemas import DECK_LINES

    lines = spark.createDataFrame([(1, 0, 4, "Owl", False, False, "P", None, "E", "1", "u"),
                                   (2, 0, 1, "Fen", False, False, "Q", None, "E", "1", "v")], DECK_LINES)
    ids = spark.createDataFrame([(1, 1000000005), (1, 1000000005)], "deck_id long, player_id long")
    got = {r.deck_id: r.player_id for r in P.with_player_ids(lines, ids).collect()}
    assert got == {1: 1000000005, 2: None}


def test_preview_of_an_export_without_positions(spark):
    df = spark.createDataFrame([(i, f"C{i}") for i in range(30)], "qty int, card string")
    got = R.preview(df).collect()
    assert [r.rank for r in got] == list(range(1, 11)) and got[0].__fields__ == ["rank", "qty", "card"]
