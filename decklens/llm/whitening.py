"""Embedding whitening by singular values of the centred rows.

Each task reduces its centred rows, block after block, to one triangular matrix R
that has the same covariance.  Householder reflections make R bidiagonal, the dqds
iteration finds its singular values to high relative accuracy, and twisted
factorisations give the matching directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.workspace import run_folder

COMPONENTS = 4
#: Fraction steps in 1: entries are counted in whole steps of 1 / SCALE.
SCALE = 256
BLOCK_ROWS = 4096
#: The R matrices of all tasks are reduced again in so many tasks before the driver joins them.
LAST_TASKS = 8
EPS = np.finfo(float).eps
#: Variances below this share of the largest one count as zero: no row differs in that direction.
ZERO_SHARE = 1e-14


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right transformation V of ``r``: r = U B V^T."""
    b, size = r.astype(float), len(r)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection turns ``x`` into a multiple of its first axis."""
        largest = np.abs(x).max()
        if not largest:
            return np.zeros_like(x)
        x = x / largest
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        return x / np.linalg.norm(x)

    for k in range(size):
        u = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < size - 1:
            w = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One quotient-difference transformation, and its smallest pivot; nothing if ``shift`` was
    larger than the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for coupling, following in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + coupling
        ratio = following / total if total else 1.0
        new_q.append(total)
        new_e.append(coupling * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return ([*new_q, d], new_e, least) if d >= 0 else None


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first.

    Where a coupling has vanished the matrix falls into parts, and a part of one row is a
    value.  Shifts add up to just below the smallest value of a part."""
    found = []
    parts = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0, 0.0)]
    while parts:
        q, e, shifted, shift = parts.pop()
        cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (shifted + q[i + 1])), None)
        if cut is not None:
            parts += [(q[:cut + 1], e[:cut], shifted, 0.0), (q[cut + 1:], e[cut + 1:], shifted, 0.0)]
        elif not e:
            found.append(shifted + q[0])
        else:
            while (moved := qd_step(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * (shifted + q[-1]) else 0.0
            q, e, least = moved
            # the smallest value is at most the smallest pivot, and the last coupling tells how much less
            parts.append((q, e, shifted + shift, max(0.0, least - (e[-1] * q[-1]) ** 0.5)))
    return np.array(sorted(found, reverse=True))


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The unit eigenvector of B^T B for ``value``, at right angles to ``others``.

    The matrix less ``value`` is factorised from the top and from the bottom.  The two meet
    in a twist, where the vector is large; solving outwards from there needs no iteration.
    Equal values take further twists, so that each gets a direction of its own."""
    size = len(diagonal)
    middle = diagonal**2 - value
    middle[1:] += upper**2
    beside = diagonal[:-1] * upper
    scale = np.abs(diagonal).max() ** 2
    tiny = EPS**2 * scale
    down, up = np.empty(size), np.empty(size)
    down[0], up[-1] = middle[0], middle[-1]
    for i in range(1, size):
        down[i] = middle[i] - beside[i - 1] ** 2 / (down[i - 1] or tiny)
        j = size - 1 - i
        up[j] = middle[j] - beside[j] ** 2 / (up[j + 1] or tiny)
    best, least = np.zeros(size), np.inf
    for twist in np.argsort(np.abs(down + up - middle), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -beside[i] * z[i + 1] / (down[i] or tiny)
        for i in range(twist + 1, size):
            z[i] = -beside[i - 1] * z[i - 1] / (up[i] or tiny)
        z /= np.abs(z).max()
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= (other @ z) * other
        if (length := np.linalg.norm(z)) < 1e-3:
            continue  # a direction found before
        z /= length
        error = middle * z
        error[1:] += beside * z[:-1]
        error[:-1] += beside * z[1:]
        if (error := np.abs(error).max()) < least:
            best, least = z, error
        if least <= 10 * size * EPS * scale:
            break
    return best


class Whitening(NamedTuple):
    """``directions`` has one column per component, by falling ``variances``; ``total`` is the sum of all variances."""

    directions: np.ndarray
    variances: np.ndarray
    total: float


def principal_directions(r: np.ndarray, rows: int, components: int) -> Whitening:
    """The directions of largest variance of ``rows`` centred rows that ``r`` stands for."""
    r = r / np.sqrt(rows)
    diagonal, upper, v = bidiagonal(r)
    # couplings within the rounding error part the matrix, so equal values stay apart
    upper[np.abs(upper) <= len(r) * EPS * np.abs(diagonal).max()] = 0
    values = dqds(diagonal, upper)
    kept = values[:components][values[:components] > ZERO_SHARE * values[0]]
    vectors: list[np.ndarray] = []
    for value in kept:
        vectors.append(twisted_vector(diagonal, upper, value, vectors))
    return Whitening(v @ np.array(vectors).reshape(-1, len(r)).T, kept, float(values.sum()))


def steps(vector: Column) -> Column:
    """The entries as whole numbers of 1 / ``SCALE``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def usable(vector: Column) -> Column:
    """Not null or empty, and without null, infinite or NaN entries."""
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))), F.lit(False))


def matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy())


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The column ``x`` as matrices of at most ``BLOCK_ROWS`` rows."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield matrix(batch["x"].iloc[start:start + BLOCK_ROWS])


def triangle(found: Iterator[np.ndarray]) -> np.ndarray | None:
    """R of all rows below each other, holding one block at a time."""
    r = None
    for rows in found:
        r = np.linalg.qr(rows if r is None else np.vstack([r, rows]), mode="r")
    return r


def column_sums(rows: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """The number of rows and the exact sum of every column, as Python's whole numbers."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in blocks(batches):
            yield pd.DataFrame({"place": np.arange(size), "part": x.sum(axis=0), "rows": len(x)})

    parts = rows.mapInPandas(compute, "place int, part long, rows long")
    sums = parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("rows").alias("rows")).collect()
    totals = {r["place"]: int(r["total"]) for r in sums}
    return (sums[0]["rows"] if sums else 0), np.array([totals.get(i, 0) for i in range(size)], dtype=object)


def fit(rows: DataFrame, count: int, mean: np.ndarray, components: int) -> Whitening:
    """Whitening of the rows ``x``, centred before anything is multiplied."""
    def reduce(found: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
        r = triangle(found)
        if r is not None:
            yield pd.DataFrame({"x": list(r)})

    schema = "x array<double>"
    first = rows.mapInPandas(lambda batches: reduce(x - mean for x in blocks(batches)), schema)
    last = first.repartition(LAST_TASKS).mapInPandas(lambda batches: reduce(blocks(batches)), schema).toPandas()
    r = triangle(iter([matrix(last["x"])]))
    # fewer rows than columns leave R short
    return principal_directions(np.vstack([r, np.zeros((len(mean) - len(r), len(mean)))]), count, components)


def identity_error(rows: DataFrame, count: int, whiten: np.ndarray, mean: np.ndarray) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    size = whiten.shape[1]

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in blocks(batches):
            y = (x - mean) @ whiten
            yield pd.DataFrame({"place": np.arange(size * size + size), "part": np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])})

    parts = rows.mapInPandas(compute, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).collect()
    sums = np.array([r["part"] for r in sorted(parts, key=lambda r: r["place"])]) / count
    products, means = sums[:size * size].reshape(size, size), sums[size * size:]
    return float(np.abs(products - np.outer(means, means) - np.eye(size)).max())


def whitened(spark: SparkSession, embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``embeddings`` and component: ``vec_id``, ``component`` (from 1,
    by falling variance), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Entries count in whole steps of 1 / ``SCALE``.  The ``n`` different vectors are learned from
    once each, however often they occur.  ``deviation`` is the exact squared distance from the mean,
    times n squared; it is null where a long cannot hold it.  ``explained`` is the component's
    share of all variance.

    Vectors that are null or empty or hold null or non-finite entries are left out, and so are
    vectors of another length than most (of equally frequent lengths, the shortest counts).
    Components without variance are left out: equal vectors and an empty table give no rows.
    Repeated ids are kept, and other columns are not read.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    folder = run_folder(spark, "whitening")
    vector = F.col("embedding")
    rows = embeddings.where(usable(vector)).select(F.col("vec_id").cast("long"), steps(vector).alias("x"))
    rows.groupBy("x").agg(F.count("*").alias("rows")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    sizes = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), "size").head()
    if sizes is None:
        return spark.createDataFrame([], schema)
    size = sizes["size"]
    distinct = distinct.where(F.size("x") == size).select("x")
    n, sums = column_sums(distinct, size)
    mean = (sums / n).astype(float)
    found = fit(distinct, n, mean, components)
    whiten = found.directions / np.sqrt(found.variances)
    if not whiten.shape[1]:
        return spark.createDataFrame([], schema)
    error = identity_error(distinct, n, whiten, mean)
    explained = found.variances / found.total
    count = len(explained)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["x"])
            # whole numbers of any size where a long could overflow
            largest = n * int(np.abs(x).max()) + int(np.abs(sums).max())
            exact = (x * n - sums.astype(np.int64) if size * largest**2 < 2**63 else x.astype(object) * n - sums)
            deviation = [int(d) if d < 2**63 else None for d in (exact**2).sum(axis=1)]
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(count), "component": np.tile(np.arange(1, count + 1), len(x)), "n": n,
                "deviation": pd.array(deviation, dtype="Int64").repeat(count), "whitened": ((x - mean) @ whiten).ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": error})

    return rows.where(F.size("x") == size).mapInPandas(place, schema)
