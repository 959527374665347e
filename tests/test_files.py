"""File sources and sinks: export round trips, text files, archive merges."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from decklens.operators import decks as D
from decklens.plans import decks, exports
from decklens.schemas import DECK_LINES
from decklens.sources.archive import create_archive, ranges_of, read_archive, upsert_decks
from decklens.sources.csv_export import read_decklists, write_decklists
from decklens.sources.deck_files import full_address, with_file_names, write_text_files
from tests.conftest import assert_same_rows, duck_for, spark_rows, tables_dir

# Invented deck lines with the awkward characters exports must survive.
ODD_LINES = [
    (1, 0, 2, 'Ash, "the Bold"', False, False, "Ann O'Neil", 1000000002, "Spring  Open ", "593", "ann_1"),
    (1, 1, 1, "NA", True, False, "Ann O'Neil", 1000000002, "Spring  Open ", "593", "ann_1"),
    (2, 0, 3, "Salt & Ash", False, True, "José #1 !", None, "Spring  Open ", "593", "jose"),
    (2, 1, None, "", False, False, "José #1 !", None, "Spring  Open ", "593", "jose"),
    (3, 0, 1, "Łódź Tower ", True, False, None, None, "Winter", "594", "x y"),
]


@pytest.mark.parametrize("fmt", ["csv", "txt"])
def test_export_round_trip_appends(spark, tmp_path, fmt):
    lines = spark.createDataFrame(ODD_LINES, DECK_LINES)
    target = str(tmp_path / "exports")
    write_decklists(lines, target, fmt=fmt)
    write_decklists(lines, target, fmt=fmt)
    back = read_decklists(spark, target, fmt=fmt)
    # The export writes null and the empty string alike as an empty field,
    # and only an empty field reads back as null.
    expected = lines.select(*back.columns).withColumn("card", F.expr("nullif(card, '')"))
    want = spark_rows(expected)
    assert spark_rows(back) == want + want


@pytest.mark.parametrize("fmt", ["csv", "txt"])
def test_exports_survive_line_breaks_in_every_text_field(spark, tmp_path, fmt):
    odd = 'a\nb "c", d\r\ne  f'
    lines = spark.createDataFrame([(1, 0, 2, odd, False, False, odd, 1000000002, odd, "593", odd)], DECK_LINES)
    target = str(tmp_path / "exports")
    for _ in range(2):
        write_decklists(lines, target, fmt=fmt)
    back = read_decklists(spark, target, fmt=fmt)
    assert back.collect() == lines.select(*back.columns).collect() * 2


def test_archive_merge_reads_only_the_given_ranges(spark, tmp_path):
    path = str(tmp_path / "archive")
    create_archive(spark.createDataFrame(ODD_LINES, DECK_LINES), path, range_width=2)
    found = ranges_of(spark, path, [1])
    assert {r.deck_id for r in found.collect()} == {2, 3}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(deck_range" in plan and "(deck_range" in plan.split("PartitionFilters")[1]


def test_append_decklists_job_reads_back_the_table(spark):
    tables = tables_dir("odd")
    assert_same_rows(exports.append_decklists(spark, tables), duck_for(tables), exports.APPEND_DECKLISTS_SQL)


def test_text_files_hold_exactly_the_texts_and_are_replaced(spark, tmp_path):
    rows = [("A.B", "1 Owl\n\nSideboard\n"), ("AB", "2 Fen\n\nSideboard\n"), ("!!!", "\nSideboard\n")]
    texts = with_file_names(spark.createDataFrame(rows, "player_name string, deck_text string"))
    names = {r["player_name"]: r["file_name"] for r in texts.collect()}
    assert len(set(names.values())) == 3
    assert names["A.B"] != names["AB"] and names["!!!"].endswith("_deck.txt")
    folder = str(tmp_path / "files")
    write_text_files(texts, folder)
    changed = texts.where("player_name = 'AB'").selectExpr("player_name", "file_name", "'9 Fen\n\nSideboard\n' AS deck_text")
    write_text_files(changed, folder)
    for name, file_name in names.items():
        with open(os.path.join(folder, file_name), encoding="utf-8") as file:
            body = file.read()
        want = "9 Fen\n\nSideboard\n" if name == "AB" else dict(rows)[name]
        assert body == want


def test_write_deck_texts_job_writes_one_file_per_player(spark):
    tables = tables_dir("odd")
    written = decks.write_deck_texts(spark, tables)
    assert_same_rows(written, duck_for(tables), decks.WRITE_DECK_TEXTS_SQL)


def test_archive_upsert_replaces_decks_and_is_idempotent(spark, tmp_path):
    lines = spark.createDataFrame(ODD_LINES, DECK_LINES)
    path = str(tmp_path / "archive")
    create_archive(lines, path, range_width=2)
    fresh = spark.createDataFrame(
        [(2, 0, 4, "Owl", False, False, "José", None, "Spring", "593", "jose"),
         (9, 0, 1, "Fen", False, False, "Bo", None, "Spring", "593", "bo")], DECK_LINES)
    upsert_decks(spark, path, fresh, range_width=2)
    once = spark_rows(read_archive(spark, path))
    upsert_decks(spark, path, fresh, range_width=2)
    assert spark_rows(read_archive(spark, path)) == once
    want = spark_rows(lines.where("deck_id <> 2")) + spark_rows(fresh)
    assert once == want


def test_deck_texts_of_a_sample_deck(spark):
    rows = [(1, 0, 1, "Owl", False, True, "Ann"), (1, 1, 4, "Spark", False, False, "Ann"),
            (1, 2, 2, "Fen", False, False, "Ann"), (1, 3, 2, "Spark", True, False, "Ann"),
            (1, 4, 1, "Owl", True, False, "Ann"), (2, 0, 1, "Owl", False, True, "Cy")]
    lines = spark.createDataFrame(
        rows, "deck_id long, pos int, qty int, card string, sideboard boolean, companion boolean, player_name string")
    texts = dict((r[0], r[1]) for r in D.deck_texts(lines).collect())
    assert texts == {"Ann": "2 Fen\n4 Spark\n\nSideboard\n1 Owl\n2 Spark\n", "Cy": "\nSideboard\n"}


def test_archive_merge_rewrites_only_touched_ranges(spark, tmp_path):
    lines = spark.createDataFrame(ODD_LINES, DECK_LINES)
    path = str(tmp_path / "archive")
    create_archive(lines, path, range_width=2)
    before = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "deck_range=*", "*.parquet"))}
    fresh = spark.createDataFrame([(9, 0, 1, "Fen", False, False, "Bo", None, "Spring", "593", "bo")], DECK_LINES)
    upsert_decks(spark, path, fresh, range_width=2)
    after = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "deck_range=*", "*.parquet"))}
    assert {p: t for p, t in after.items() if "deck_range=4" not in p} == before
    assert any("deck_range=4" in p for p in after)


def test_exports_go_to_the_default_store(spark):
    settings = spark._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    try:
        settings.set("fs.defaultFS", "hdfs://127.0.0.1:8020")  # named only, never reached
        assert full_address(spark, "/decks/texts") == "hdfs://127.0.0.1:8020/decks/texts"
        assert full_address(spark, "file:/decks/texts") == "file:/decks/texts"
    finally:
        settings.set("fs.defaultFS", before)


def test_names_too_long_for_a_file(spark, tmp_path):
    names = ["界" * 180, "界" * 180 + "!", "界" * 82, "x" * 246, "x" * 247]
    files = with_file_names(spark.createDataFrame([(n, n[-3:]) for n in names], "player_name string, deck_text string"))
    write_text_files(files, str(tmp_path / "texts"))
    found = {r["player_name"]: r["file_name"] for r in files.collect()}
    assert len(set(found.values())) == 5 and set(os.listdir(tmp_path / "texts")) == set(found.values())
    assert [found[n] == n + "_deck.txt" for n in names] == [False, False, True, True, False]
