"""Player ids on ingested decks."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from decklens.plans import pages
from decklens.sources.tables import read_table, table_path
from decklens.workspace import shared_root
from tests.conftest import assert_same_rows, duck_for, tables_dir


def test_authors_keep_their_ids(spark, tmp_path):
    tables = tables_dir("sf0.01")
    before = set(glob.glob(f"{shared_root(spark)}/decklens/deck_ingest_with_ids/*"))
    lines = pages.deck_ingest_with_ids(spark, tables)
    assert_same_rows(lines.withColumn("player_id", F.lit(None).cast("long")), duck_for(tables), pages.DECK_PAGE_INGEST_SQL)
    registered = dict(duck_for(tables).execute("SELECT username, min(player_id) FROM id_registry GROUP BY username").fetchall())
    found = {(r["player_username"], r["player_id"]) for r in lines.select("player_username", "player_id").distinct().collect()}
    ids = dict(found)
    assert len(ids) == len(found) and ids.pop(None, None) is None
    assert all(i == registered[name] for name, i in ids.items() if name in registered)
    new = {name: i for name, i in ids.items() if name not in registered}
    assert new and len(set(new.values())) == len(new) and not set(new.values()) & set(registered.values())
    # a second run with the extended registry adds nobody
    (folder,) = set(glob.glob(f"{shared_root(spark)}/decklens/deck_ingest_with_ids/*")) - before
    read_table(spark, tables, "deck_pages").write.parquet(table_path(str(tmp_path), "deck_pages"))
    extended = read_table(spark, folder, "id_registry")
    extended.write.parquet(table_path(str(tmp_path), "id_registry"))
    again = pages.deck_ingest_with_ids(spark, str(tmp_path))
    assert {(r[0], r[1]) for r in again.select("player_username", "player_id").distinct().collect()} == found
    assert extended.count() == read_table(spark, tables, "id_registry").count() + len(new)
