"""Player registration against a plain loop over the requests in time order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from decklens.functions.ids import ID_BASE
from decklens.operators import registration as RG
from decklens.plans import players
from decklens.sources.tables import read_table
from tests.conftest import tables_dir
from tests.test_sheet_jobs import _candidate

REGISTRY = "player_id long, username string, display_name string, registered_at timestamp"
REQUESTS = "request_id long, new_id long, name string, username string, requested_at timestamp"


def settled_in_turn(requests, registry, candidate) -> dict:
    known, held = {}, {r["player_id"] for r in registry}
    for r in registry:
        known[r["username"]] = min(r["player_id"], known.get(r["username"], r["player_id"]))
    found = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        name = r["username"]
        if name is None:
            found[r["request_id"]] = (None, "no_username", None)
            continue
        how = "known"
        if name not in known:
            how = "accepted" if r["new_id"] is not None and r["new_id"] not in held else "minted"
            attempt = 0
            while how == "minted" and candidate(name, attempt) in held:
                attempt += 1
            known[name] = r["new_id"] if how == "accepted" else candidate(name, attempt)
            held.add(known[name])
        found[r["request_id"]] = (name, how, known[name])
    return found


def outcomes(df) -> dict:
    rows = df.collect()
    found = {r["request_id"]: (r["username"], r["outcome"], r["player_id"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_requests(spark, folder):
    path = tables_dir(folder)
    requests, registry = (read_table(spark, path, t).collect() for t in ("id_requests", "id_registry"))
    assert outcomes(players.register_players(spark, path)) == settled_in_turn(requests, registry, _candidate)


def test_many_collisions_and_a_second_run(spark, tmp_path):
    """Made-up accounts share 60 ids, so later ones are often pushed aside by earlier ones."""
    rng, span = random.Random(4), 60
    day = dt.datetime(2024, 1, 1)
    registry = [(ID_BASE + i, f"old{i % 3}", "x", day) for i in range(5)]
    requests = [(i, rng.choice([None, ID_BASE + rng.randrange(span), 7]), f"n{i}", rng.choice([None, "old1", *(f"u{k}" for k in range(45))]),
                 day + dt.timedelta(hours=rng.randrange(30))) for i in range(150)]
    registry, requests = spark.createDataFrame(registry, REGISTRY), spark.createDataFrame(requests, REQUESTS)
    settled = RG.settle_ids(spark, RG.first_requests(requests, registry), registry, f"{tmp_path}/first", span=span)
    found = outcomes(RG.request_outcomes(requests, registry, settled))
    small = lambda name, attempt: ID_BASE + (_full(name, attempt) % span)
    assert found == settled_in_turn(requests.collect(), registry.collect(), small)
    assert {how for _, how, _ in found.values()} == {"no_username", "known", "accepted", "minted"}
    extended = RG.extended_registry(registry, settled)
    assert RG.first_requests(requests, extended).isEmpty()
    again = RG.settle_ids(spark, RG.first_requests(requests, extended), extended, f"{tmp_path}/second", span=span)
    second = outcomes(RG.request_outcomes(requests, extended, again))
    assert all(second[i] == (name, how if name is None else "known", given) for i, (name, how, given) in found.items())
    with pytest.raises(ValueError):
        RG.settle_ids(spark, RG.first_requests(requests, registry), registry, f"{tmp_path}/third", span=20)


def _full(key: str, attempt: int) -> int:
    import hashlib

    return int(hashlib.md5(f"5759:{key}:{attempt}".encode()).hexdigest()[:15], 16)
