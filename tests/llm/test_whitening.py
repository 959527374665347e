"""Whitened vectors against NumPy's own solver, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from decklens.llm import whitening

VECTORS = "vec_id long, embedding array<float>, x int, rows int"


def reduced(rows: np.ndarray) -> np.ndarray:
    centred = rows - rows.mean(axis=0)
    return np.linalg.qr(np.vstack([centred, np.zeros((rows.shape[1],) * 2)]), mode="r")


def matrices() -> list[np.ndarray]:
    rng = np.random.default_rng(8)
    turn = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    both = lambda rows: np.vstack([rows, -rows])
    found = [rng.normal(size=(90, 24)), rng.normal(size=(60, 9)) * 4.0 ** -np.arange(9), rng.normal(size=(50, 2)) @ rng.normal(size=(2, 8)),
             rng.normal(size=(3, 12)), np.ones((4, 3)), rng.normal(size=(9, 1)), both(np.eye(7)), both(turn)]
    return found + [both(np.diag(rng.integers(0, 4, size=9)) @ turn) for _ in range(30)]


@pytest.mark.parametrize("rows", matrices(), ids=lambda rows: f"{rows.shape[0]}x{rows.shape[1]}")
def test_directions_against_numpy(rows):
    centred = rows - rows.mean(axis=0)
    covariance = centred.T @ centred / len(rows)
    want = np.linalg.eigvalsh(covariance)[::-1]
    found = whitening.principal_directions(reduced(rows), len(rows), rows.shape[1])
    count = len(found.variances)
    assert count == (want > 1e-12 * max(want[0], 1e-9)).sum()
    assert np.allclose(found.variances, want[:count], rtol=0, atol=1e-13 * want[0])
    assert np.allclose(covariance @ found.directions, found.directions * found.variances, rtol=0, atol=1e-12 * want[0])
    assert np.allclose(found.directions.T @ found.directions, np.eye(count), atol=1e-12)
    assert np.isclose(found.total, np.trace(covariance))


def test_whitened_rows_against_plain_numbers(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(c) for c in rng.normal(size=6) * [5, 4, 3, 2, 1, 1] / 8], 0, 0) for i in range(200)]
    rows += [(1000 + i, rows[7][1], 0, 0) for i in range(300)] + [(None, rows[8][1], 0, 0), (8, rows[8][1], 0, 0)]
    odd = [(2000, None, 0, 0), (2001, [], 0, 0), (2002, [float("nan")] * 6, 0, 0), (2003, [1.0, None] * 3, 0, 0), (2004, [float("-inf")] * 6, 0, 0), (2005, [1.0], 0, 0)]
    found = whitening.whitened(spark, spark.createDataFrame(rows + odd, VECTORS)).collect()
    x = np.floor(256 * np.array([r[1] for r in rows], dtype=np.float32).astype(float)).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums, mean = len(fitted), fitted.sum(axis=0), fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(found) == 4 * len(rows) and {r["n"] for r in found} == {n} and found[0]["identity_error"] < 1e-9
    whole = {(r[0], tuple(v)): sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for r, v in zip(rows, x)}
    assert sorted(map(repr, {(r["vec_id"], r["deviation"]) for r in found})) == sorted(map(repr, {(i, d) for (i, _), d in whole.items()}))
    for k in range(1, 5):
        mine = [r for r in found if r["component"] == k]
        want = (x - mean) @ vectors[:, -k] / np.sqrt(values[-k])
        got = dict((r["vec_id"], r["whitened"]) for r in mine)
        sign = np.sign(got[0] * want[0])
        assert np.allclose([got[r[0]] for r in rows], sign * want, atol=1e-7)
        assert np.allclose([r["explained"] for r in mine], values[-k] / values.sum())


def test_equal_vectors_and_none(spark):
    for rows in ([], [(1, None, 0, 0)], [(1, [0.5, 1.0], 0, 0), (2, [0.5, 1.0], 0, 0)]):
        assert whitening.whitened(spark, spark.createDataFrame(rows, VECTORS)).count() == 0


def test_distances_that_a_long_cannot_hold(spark):
    found = whitening.whitened(spark, spark.createDataFrame([(1, [1e9], 0, 0), (2, [-1e9], 0, 0)], VECTORS)).collect()
    assert [(r["deviation"], round(abs(r["whitened"]), 9), r["explained"]) for r in found] == [(None, 1, 1)] * 2
