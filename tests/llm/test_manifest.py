"""The Merkle manifest against plain loops, on rows made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from decklens.llm import merkle

ROWS = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's path."""
    paths = [[] for _ in leaves]
    nodes = [(node, [i]) for i, node in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            digests = [node for node, _ in run]
            for k, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append(("".join(digests[:k]), "".join(digests[k + 1:])))
            parents.append((digest(*digests), [i for _, members in run for i in members]))
        nodes = parents
    return nodes[0][0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    nulls_first = lambda value, least: (value is not None, least if value is None else value)
    keyed = sorted(((r[2], r[0], leaf(r)) for r in rows), key=lambda r: (nulls_first(r[0], ""), nulls_first(r[1], 0), r[2]))
    languages = [list(group) for _, group in groupby(keyed, key=lambda r: r[0])]
    trees = [tree([r[2] for r in group]) for group in languages]
    root, tops = tree([subroot for subroot, _ in trees])
    return [(doc_id, node, subroot, root, path + top) for group, (subroot, paths), top in zip(languages, trees, tops)
            for (_, doc_id, node), path in zip(group, paths)]


def found(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame(rows, ROWS).select("*", merkle.leaf([F.col(c) for c in merkle.FIELDS]).alias("leaf"), F.lit(1).alias("digest"), F.lit(2).alias("tree"))
    proofs = merkle.manifest(spark, docs)
    assert proofs.columns == [*docs.columns, "path", "subroot", "root"]
    checked = proofs.withColumn("again", merkle.folded(F.col("leaf"), F.col("path"))).withColumn("other", merkle.folded(F.sha2("leaf", 256), F.col("path"))).collect()
    assert all(r["again"] == r["root"] != r["other"] for r in checked)
    return [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(step) for step in r["path"]]) for r in checked]


def by_text(rows: list[tuple]) -> list[str]:
    return sorted(map(repr, rows))


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_against_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.WIDTH ** levels)
    rng = random.Random(5)
    sizes = {"en": 521, "de": 64, "fr": 9, "es": 8, "é": 1, "": 65, None: 17} | {f"l{i}": 2 for i in range(6)}
    rows = [(rng.choice([i * 10**15, i]), rng.choice(["a", None]), lang, rng.choice([None, 7]), f"t{i}ä") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, None, None, None, None), (None, None, "en", None, ""), (3, "a", "en", 1, "x"), (3, "a", "en", 1, "x"), (3, "a", "en", 1, "y")]
    rng.shuffle(rows)
    assert by_text(found(spark, rows)) == by_text(plain_manifest(rows))


def test_one_document_and_none(spark):
    row = (1, "a:b", None, -5, "\0")
    assert found(spark, [row]) == [(1, leaf(row), leaf(row), leaf(row), [])]
    assert found(spark, []) == []
