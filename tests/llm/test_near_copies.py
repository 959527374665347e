"""Near copies of texts and vectors, compared with every pair."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from decklens.llm import embeddings, simhash
from decklens.llm.components import components, spanning_links


def groups(ids: list, linked) -> dict:
    """The smallest id that each id reaches over the pairs that ``linked`` accepts."""
    label = {i: i for i in ids}
    for _ in ids:
        for i in ids:
            for j in ids:
                if linked(i, j):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_fingerprint_bits_against_a_plain_vote():
    from xxhash import xxh64_intdigest

    for text in ("a b c d", "a b c d e", "The cat sat on the mat. The cat sat on the mat!", "é É x\u00a0y z\tq " * 9):
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").split(" ") if w]
        hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
        bits = [sum(h >> bit & 1 for h in hashes) * 2 > len(hashes) for bit in range(64)]
        assert simhash.fingerprint(text) == sum(1 << bit for bit, on in enumerate(bits) if on)


def test_fingerprint_of_short_and_empty_texts():
    from xxhash import xxh64_intdigest

    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One  TWO") == xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint("É b c") == xxh64_intdigest("É b c".encode(), 42)


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**64, 50, dtype=np.uint64)
    for _ in range(3):
        keys = np.unique(np.r_[keys, keys ^ (np.uint64(1) << rng.integers(0, 64, len(keys)).astype(np.uint64))])
    want = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys)) if int(keys[i] ^ keys[j]).bit_count() <= 2}
    found = set()
    for order in simhash.block_orders(2):
        moved = simhash.reorder(keys, order)
        rank = np.argsort(moved)
        for a, b in simhash.trie_join(moved[rank], 32, 2):
            found |= {tuple(sorted(pair)) for pair in zip(rank[a].tolist(), rank[b].tolist())}
    assert found == want


def test_near_copies_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base), (9, base + " end"), (4, "something else entirely here"), (7, None), (8, ""), (None, base), (3, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("clash")).withColumn("rep", F.lit(1))
    found = simhash.near_duplicates(spark, docs).collect()
    prints = {i: simhash.fingerprint(t) for i, t in rows if i is not None}
    want = groups(sorted(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert sorted((r["doc_id"], r["component_id"]) for r in found if r["doc_id"] is not None) == sorted((i, want[i]) for i, _ in rows if i is not None)
    assert len(found) == len(rows) and want[5] == 3 and want[8] == 7
    kept = simhash.first_of_each_group(spark, docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {None, *want.values()}
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(101, 161), 100), **dict.fromkeys(range(200, 260), 7)}


def test_spanning_links_connect_the_same_nodes():
    a, b = spanning_links(np.array([4, 2, 9, 9]), np.array([2, 1, 8, 9]))
    assert sorted(zip(a.tolist(), b.tolist())) == [(2, 1), (4, 1), (9, 8)]


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_vectors_against_every_pair(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % 12] + 0.2 * rng.normal(size=8))], i % 2) for i in range(150)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, [None] * 8, 0), (304, rows[0][1], None), (305, [], 0), (306, [1.0, 2.0], 0)]
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    near = {(i, j) for i in unit for j in unit if i != j and label[i] == label[j] and unit[i] @ unit[j] >= 0.93}
    want = groups(sorted(unit), lambda i, j: (i, j) in near)
    assert near and len(found) == len(rows) + len(odd)
    for i in unit:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (sum(a == i for a, _ in near), want[i], want[i] == i)
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i, _, _ in odd)


def test_vectors_without_structure_meet_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(4)
    rows = [(i, "a", 1, [float(x) for x in rng.normal(size=32)]) for i in range(300)]
    vectors = spark.createDataFrame(rows, "rep long, label string, copies long, vector array<float>")
    met = Counter()
    for _, group in embeddings.meetings(vectors, embeddings.fit_centres(vectors, 300, 300), 0.93).drop("vector").toPandas().groupby(["i", "j"]):
        first, second = (group["rep"][group["first"] == side].tolist() for side in (True, False))
        met.update(frozenset(pair) for pair in (combinations(first, 2) if group["i"].iat[0] == group["j"].iat[0] else product(first, second)))
    assert set(met.values()) == {1} and len(met) > 20_000


def test_no_vectors(spark):
    assert embeddings.near_duplicates(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
