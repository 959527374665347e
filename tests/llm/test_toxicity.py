"""Toxicity scores: held-out labels, and rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np

from decklens.llm import toxicity
from decklens.sources.tables import read_table


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, folder, "labels").where("toxic is not null")
    scored = toxicity.document_toxicity(spark, read_table(spark, folder, "documents"), labels)
    held = scored.where("held_out").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in held if r["toxic"]]
    assert len(toxic) > 80 and np.mean(toxic) >= 0.85
    assert np.mean([r["predicted"] for r in held if not r["toxic"]]) <= 0.01


def test_pairs_of_terms_that_single_weights_miss():
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for _ in range(400):
        found = np.flatnonzero(rng.random(6) < 0.5)
        rows.append((found, np.ones(len(found))))
        labels.append(float((0 in found) == (1 in found)))
    machine = toxicity.fit(rows, np.array(labels), 6)
    assert np.mean([(machine.odds(*row) > 0) == label for row, label in zip(rows, labels)]) >= 0.98
    single = machine._replace(vectors=np.zeros((6, toxicity.FACTORS)))
    assert np.mean([(single.odds(*row) > 0) == label for row, label in zip(rows, labels)]) < 0.8


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(i, "you lousy rascal" if i % 2 else "a fine day", "x") for i in range(100)] + [(None, "rascal", "x"), (200, None, "x"), (201, "", "x"), (7, "you lousy rascal", "x")],
                                 "doc_id long, text string, toxic string")
    texts = spark.createDataFrame([(i, f"{'you lousy rascal' if i % 2 else 'a fine day'} w{i}") for i in range(200)], "doc_id long, text string")
    given = [(i, i % 2) for i in range(200)] + [(None, 1), (3, None), (1, 1), (999, 0)]
    marks = "doc_id long, toxic int"
    found = toxicity.score(spark, docs, *toxicity.train(texts, spark.createDataFrame(given, marks))).collect()
    assert len(found) == 104 and all(r["predicted"] == (r["doc_id"] is None or r["doc_id"] % 2 if r["doc_id"] not in (200, 201) else r["predicted"]) for r in found)
    assert all(0 <= r["score"] <= 1 for r in found)
    for labels, want in (([], 0), ([(1, 0)], 0), ([(1, 1)], 1)):
        scored = toxicity.score(spark, docs, *toxicity.train(docs, spark.createDataFrame(labels, marks)))
        assert {r["predicted"] for r in scored.collect()} == {want}
    assert toxicity.document_toxicity(spark, docs.where("doc_id < 0"), spark.createDataFrame(given, marks)).count() == 0
