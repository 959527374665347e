"""Streaming jobs: results after all input has arrived equal the batch
results, across restarts and replayed batches."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from decklens.plans import pages, players, reports
from decklens.sources.tables import read_table
from decklens.streaming import card_counts, id_checks, page_ingest
from tests.conftest import assert_same_rows, duck_for, tables_dir


def _split(spark, tables, name, folder, parts, order):
    """Write table ``name`` as ``parts`` files under ``folder``, in ``order``."""
    df = read_table(spark, tables, name).repartitionByRange(parts, order).sortWithinPartitions(order)
    df.write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def _stage(files, target, upto):
    os.makedirs(target, exist_ok=True)
    for f in files[:upto]:
        dst = os.path.join(target, os.path.basename(f))
        if not os.path.exists(dst):
            os.link(f, dst)


def _drop_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_card_counts_survive_restart_and_replay(spark, tmp_path):
    tables = tables_dir("odd")
    files = _split(spark, tables, "deck_lines", str(tmp_path / "all"), 4, "deck_id")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _stage(files, src, 2)
    card_counts.stream_card_totals(spark, src, out, ck, max_files_per_trigger=1)
    _stage(files, src, len(files))
    _drop_last_commit(ck)  # the last batch is processed again after restart
    card_counts.stream_card_totals(spark, src, out, ck, max_files_per_trigger=1)
    card_counts.stream_card_totals(spark, src, out, ck, max_files_per_trigger=1)
    assert_same_rows(card_counts.current_totals(spark, out), duck_for(tables), reports.CARD_COPY_COUNTS_SQL)


def test_page_stream_keeps_latest_fetch_across_restarts(spark, tmp_path):
    tables = tables_dir("sf0.01")
    files = _split(spark, tables, "deck_pages", str(tmp_path / "all"), 5, "page_id")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _stage(files, src, 3)
    page_ingest.stream_latest_pages(spark, src, out, ck, max_files_per_trigger=1, range_width=40)
    _drop_last_commit(ck)  # the last batch is processed again after restart
    _stage(files, src, len(files))
    page_ingest.stream_latest_pages(spark, src, out, ck, max_files_per_trigger=1, range_width=40)
    assert_same_rows(page_ingest.current_lines(spark, out), duck_for(tables), pages.DECK_PAGE_INGEST_SQL)
    failed = page_ingest.failed_pages(spark, out)
    assert failed.count() == failed.select("page_id").distinct().count()


def test_a_batch_of_pages_changes_only_its_own_decks(spark, tmp_path):
    page = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "deck_pages.parquet")).where("status = 200 and html is not null").limit(1)
    numbered = lambda number, day: page.withColumn("url", F.lit(f"https://decks.test/View/{number}")).withColumn("page_id", F.lit(100 * number + day)).withColumn(
        "fetched_at", F.lit(f"2024-01-0{day} 00:00:00").cast("timestamp"))
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    files = lambda: {path: os.path.getmtime(path) for path in glob.glob(os.path.join(out, "deck_range=*", "*.parquet"))}
    numbered(1, 5).union(numbered(11, 5)).write.parquet(src)
    page_ingest.stream_latest_pages(spark, src, out, ck, range_width=10)
    before = files()
    numbered(11, 4).union(numbered(12, 4)).write.mode("append").parquet(src)  # deck 11 came late
    page_ingest.stream_latest_pages(spark, src, out, ck, range_width=10)
    assert {path for path in before if before[path] == files().get(path)} == {path for path in before if "deck_range=0" in path}
    assert {r["page_id"] for r in page_ingest.current_winners(spark, out).collect()} == {105, 1105, 1204}


def test_id_checks_stream_equals_batch(spark, tmp_path):
    tables = tables_dir("sf0.01")
    files = _split(spark, tables, "id_requests", str(tmp_path / "all"), 3, "request_id")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    registry = read_table(spark, tables, "id_registry")
    _stage(files, src, 1)
    id_checks.stream_id_checks(spark, src, registry, out, ck, max_files_per_trigger=1)
    _stage(files, src, len(files))
    _drop_last_commit(ck)
    id_checks.stream_id_checks(spark, src, registry, out, ck, max_files_per_trigger=1)
    result = id_checks.checked_requests(spark, out)
    assert_same_rows(result, duck_for(tables), players.CHECK_IDS_SQL)
    assert result.where(F.col("request_id").isNull()).count() == 0


def test_registered_stream_jobs_read_whole_tables(spark):
    tables = tables_dir("odd")
    assert_same_rows(card_counts.card_counts_stream(spark, tables), duck_for(tables), card_counts.CARD_COUNTS_STREAM_SQL)
    assert_same_rows(id_checks.id_request_stream_check(spark, tables), duck_for(tables),
                     id_checks.ID_REQUEST_STREAM_CHECK_SQL)
    assert_same_rows(page_ingest.deck_page_stream_ingest(spark, tables), duck_for(tables),
                     page_ingest.DECK_PAGE_STREAM_INGEST_SQL)
