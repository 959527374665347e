"""Page text, archives, languages and quality, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from decklens.llm import html_text, language_id, quality_classifier, quality_rules, warc
from decklens.sources.tables import read_table

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header class="site-header"><a href="/">Home</a></header>
<div id="cookie-banner">We use cookies to make this site work. Please accept them all.</div><nav><ul><li><a href="/a">A</a></li></ul></nav>
<main class="with-sidebar"><h1>Big &amp; small</h1><p>First   paragraph with <a href=x>a link</a> &#8211; and<br>more.</p><p>Yes.<script>var t="</p>";</script>
<form><label>Your name</label></form><div class="comments"><p>Great post, I agree with all of the things said here today!</p></div><ul><li>point</ul></main>
<aside><p>Something else, told at some length to look like an article.</p></aside><footer>(c) x</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == "Big & small\n\nFirst paragraph with a link – and more.\n\nYes.\n\npoint"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


def test_main_text_without_an_article_element():
    story = " ".join(["word"] * 40)
    links = "".join(f"<li><a href='/{i}'>link {i}</a></li>" for i in range(5))
    assert html_text.main_text(f"<body><ul>{links}</ul><div><p>{story}</p><p>{story} end</p></div><ul>{links}</ul></body>") == f"{story}\n\n{story} end"


def test_main_text_under_names_that_only_mention_other_parts():
    story = " ".join(["word"] * 40)
    text = f"<section id='related-work'><h2 id='market-share'>Market share</h2><p>{story}</p></section>"
    want = f"Market share\n\n{story}"
    assert html_text.main_text(f"<article>{text}</article>") == want
    assert html_text.main_text(f"<body><div class='layout sidebar-right'><article>{text}</article></div></body>") == want
    assert html_text.main_text(f"<main><div class='layout sidebar-right'><article>{text}</article></div></main>") == want
    for other in (f"<section id='comments'><p>{story}</p></section>", f"<div class='post-social'><article><p>{story}</p></article></div>"):
        assert html_text.main_text(f"<article>{text}{other}</article>") == want
    for other in ("<div class='related-posts'>", "<div id='comments' class='wide'>", "<aside>"):
        assert html_text.main_text(f"<article>{text}</article>{other}<article><p>{story}</p></article>") == want


def test_main_text_after_a_self_closed_drawing():
    story = " ".join(["word"] * 40)
    page = f"<article><svg class='icon'/><p>{story}</p><math/><p>{story}</p><svg><text>drawn</text></svg></article>"
    assert html_text.main_text(page) == f"{story}\n\n{story}"


def test_archives_read_back_in_order(spark):
    long = "ä" * 80
    rows = [(3, "http://b.example/x", long), (1, "http://www.a.example/Y?q=1 2", long), (2, None, None), (5, "http://b.example/x", "short"),
            (4, "http://b.example/x", "short"), (6, "u\r\nX: 1", "a\r\n\r\nWARC/1.1\r\n" * 20), (None, "u", "x")]
    found = warc.capture_index(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    bodies = {i: (h or "").encode() for i, _, h in rows if i is not None}
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found} == {
        i: (len(b), sha256(b).hexdigest(), *(("revisit", 1) if i == 3 else ("response", None))) for i, b in bodies.items()}
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in found]
    assert keys == sorted(keys) and len(keys) == 6
    assert warc.capture_index(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    runs = [sorted((rng.choice("abc"), "", rng.randint(0, 9)) for _ in range(rng.randint(0, 9))) for _ in range(9)]
    for count in range(10):
        assert list(warc.merge_runs(runs[:count])) == sorted(sum(runs[:count], []))


def test_held_out_languages(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    found = {r["doc_id"]: r for r in language_id.document_languages(spark, docs).collect()}
    held = [(r["lang"], found[r["doc_id"]]["lang_pred"]) for r in docs.collect() if r["lang"] and found[r["doc_id"]]["held_out"]]
    assert len(held) > 100 and sum(a == b for a, b in held) >= 0.98 * len(held)


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !? ½ ² ③", None), (None, "the dog", None)],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(spark, docs, language_id.train(docs)).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, None)] == ["en", "de", "und", "und", "en"]
    empty = language_id.train(docs.where("lang = 'xx'"))
    assert {r["lang_pred"] for r in language_id.identify(spark, docs, empty).collect()} == {"und"}


def test_languages_whose_texts_are_mostly_copies(spark):
    texts = [("the cat and the dog", "en"), ("a house by the sea", "en"), ("der Hund und die Katze", "de"), ("ein Haus am Meer", "de")]
    once = spark.createDataFrame(texts, "text string, lang string")
    copied = spark.createDataFrame(texts + texts[:1] * 3000 + texts[2:] * 5000, "text string, lang string")
    few, many = (language_id.train(docs, sample_texts=2) for docs in (once, copied))
    assert many.languages == ["de", "en"] and many.known == few.known and (many.scores == few.scores).all()


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_against_plain_loops(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b c", "a a a a", "a b c a b c", "é| x\v#y"] + ["".join(rng.choices(["a", "b", "c d", " ", " ", "\n", "#", " "], k=200)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.clean(docs).collect():
        assert tuple(r)[1:6] == plain_counts(texts[r["doc_id"]])


def test_rules_keep_prose_and_drop_menus(spark):
    prose = "\n".join(f"Line{i} has word{i}, item{i} or thing{i} and end{i}." for i in range(12))
    docs = spark.createDataFrame([(1, prose), (2, " | ".join(f"menu{i}" for i in range(90))), (3, prose + "\nHome | News | Sport | Contact"), (4, "too short")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in quality_rules.clean(docs).collect()}
    assert [found[i]["kept"] for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert found[3]["clean_text"] == prose


def test_rules_keep_long_lines_that_mention_boilerplate(spark):
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join([*words[:150], between, *words[150:]]) for between in ("the privacy policy", "one / two / three / four")]
    notice = "Read our privacy policy and terms of use."
    docs = spark.createDataFrame([(0, texts[0]), (1, texts[1]), (2, texts[0] + "\n" + notice)], "doc_id long, text string")
    found = {r["doc_id"]: (r["kept"], r["clean_text"]) for r in quality_rules.clean(docs).collect()}
    assert found == {0: (True, texts[0]), 1: (True, texts[1]), 2: (True, texts[0])}


def test_quality_of_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where("quality is not null")
    scored = quality_classifier.classify(docs, labels.where("doc_id % 3 <> 0"))
    held = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert len(held) > 1000 and sum(r["kept"] == bool(r["quality"]) for r in held) >= 0.98 * len(held)


def test_quality_when_one_part_of_the_labels_has_one_kind():
    rows = np.random.default_rng(6).normal(size=(80, 2))
    labels = (rows[:, 0] > 0).astype(int)
    for held in (np.arange(80) % 4 == 0) & (labels == 0), (labels == 0) | (np.arange(80) % 4 == 0):
        text, page, both = quality_classifier.co_train([rows[:, :1], rows[:, 1:]], labels, held)
        odds = both.odds(np.column_stack([text.odds(rows[:, :1]), page.odds(rows[:, 1:])]))
        assert ((odds > 0) == labels).mean() > 0.9


def test_quality_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, None), (None, "x y")], "doc_id long, text string")
    found = quality_classifier.classify(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int")).collect()
    assert [(r["score"], r["kept"]) for r in found] == [(0.5, True)] * 2


def test_quality_with_clashing_columns_and_a_repeated_id(spark):
    rows = [(i, "a good plain text " * 9 if i % 2 else "$$ | ## " * 20, "m", "h", "t") for i in range(40)]
    docs = spark.createDataFrame(rows + rows[1:2] * 500, "doc_id long, text string, mark string, held string, marked_id string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    found = quality_classifier.classify(docs, labels).collect()
    assert len(found) == 540 and all(r["kept"] == bool(r["doc_id"] % 2) for r in found)


def test_filter_stages_judge_each_row_by_itself(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, folder, "documents")
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.lit(7))).withColumn("n_chars", F.lit(None).cast("int"))
    languages = language_id.with_known_language(spark, odd.union(odd.limit(1).withColumn("text", F.lit("½ 12")).withColumn("doc_id", F.lit(7))))
    assert languages.columns == docs.columns and languages.where("text = '½ 12'").count() == 0 and languages.count() > 900
    verdict = quality_classifier.classify(docs, read_table(spark, folder, "labels"))
    good = quality_classifier.with_good_quality(spark, docs, folder)
    assert {r["doc_id"] for r in good.collect()} == {r["doc_id"] for r in verdict.collect() if r["kept"]}


def test_pipeline_stages_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 500


def test_main_text_of_malformed_pages():
    story = " ".join(["word"] * 40)
    for page, want in {
        f"<article><p title=it's>First {story}<p>b isn't</p></article>": f"First {story}\n\nb isn't",
        '<article><p class="ad">Buy now<p>First text<p>Second text</article>': "First text\n\nSecond text",
        "<article><ul><li class=ad>buy<li>one<li>two</ul><table><tr><td class=ad>x<td>y<tr><td>z</table><p>end</article>": "one\n\ntwo\n\ny\n\nz\n\nend",
        "<article><p>One<script>var x = '<p>code</p>';": "One",
        "<article><p>One</p><button class=x>press<p>me</button><svg><text>drawn</svg><p a='>'>Two</article>": "One\n\nTwo",
        "<article><p>a < b <3 &lt;c&gt;</p><!-- x > y --><!doctype x><p>d<!-- never ended": "a < b <3 <c>\n\nd",
        f"<head><title>T</title><body><ul><li><a href=x>Home</a><li><a>News</a></ul><h1>The title</h1><p>A short first line.</p><p>{story}</p><p>{story}</p>":
            f"The title\n\nA short first line.\n\n{story}\n\n{story}",
    }.items():
        assert html_text.main_text(page) == want


def test_time_for_broken_markup_grows_with_the_page():
    for part in ("<a ", "<p title=\"", "<title>", "<!", "<!--", "</x>", "<a b=", "<div><p><table>", "<li><span class=ad>"):
        start = time.perf_counter()
        html_text.main_text(part * (1_000_000 // len(part)))
        assert time.perf_counter() - start < 10  # a second at most; hours if parts were read again and again


def test_page_texts_of_a_table(spark):
    rows = [(1, "u", "<article><p>a&amp;b 😀</p></article>", "x"), (1, "u", "<article><p>a&amp;b 😀</p></article>", "y"), (None, None, None, "x"), (2, "v", "", "x"), (3, "w", "no markup", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, html_text.extract_text(pages).collect()), key=str)
    assert found == sorted([(1, "u", "a&b 😀", 5), (1, "u", "a&b 😀", 5), (None, None, "", 0), (2, "v", "", 0), (3, "w", *found[2][2:])], key=str)
    assert html_text.extract_text(pages.where("page_id > 9")).count() == 0
