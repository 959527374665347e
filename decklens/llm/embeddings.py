"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Every vector lives in the cell of its nearest centre and also visits each cell
that could hold a vector within the required cosine: one whose border is no
further away than the angle of that cosine.  So comparing what lives in one cell
with what visits it from another finds every pair, however the sample behind the
centres was drawn.  Each pair meets once, so vectors without structure, which
visit nearly all cells, cost no more than comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.components import components, spanning_links
from decklens.workspace import run_folder

MIN_COSINE = 0.93
#: The centres are fitted on about this many vectors, drawn by a hash of the vector.
SAMPLE_ROWS = 20_000
MAX_CELLS = 1024
#: Rows of a label's cell; a fuller one is cut into blocks.
BLOCK_ROWS = 32_768
#: A vector longer than this counts as several rows, so that a block fits into memory.
ROW_VALUES = 64
#: Rows on each side of one cosine product.
PRODUCT_ROWS = 1024


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors scaled to length 1, in double precision."""
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large and small numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors, or of as many as there are rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def visited_cells(rows: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, and a table of the cells that may hold a row within ``min_cosine``.

    A neighbour in cell j lies nearer to centre j than to the own centre i, so the
    row is at most the neighbour's angle away from the plane between the two."""
    near = rows @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
    to_border = near.max(axis=1, keepdims=True) - near
    return home, to_border <= np.sqrt(1 - min_cosine**2) * apart + 1e-9


def fit_centres(vectors: DataFrame, rows: int, most: int) -> np.ndarray:
    """Centres for ``rows`` vectors, ``most`` of one label, fitted on a bounded sample of them."""
    share = min(1.0, SAMPLE_ROWS / max(1, rows))
    drawn = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < share * 1_000_000).select("vector").toPandas()
    if drawn.empty:
        drawn = vectors.select("vector").limit(1).toPandas()
    by_size = drawn.groupby(drawn["vector"].map(len))["vector"]
    # vectors of another length than most have cells of their own
    sample = unit(max((g for _, g in by_size), key=len))
    return spherical_kmeans(sample, min(MAX_CELLS, max(4, int(most * max(1, sample.shape[1] / ROW_VALUES) / BLOCK_ROWS))))


def linked_rows(rows: np.ndarray, copies: np.ndarray, first: np.ndarray, second: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (a, b) that connect all similar rows of ``first`` and ``second``, and how many
    copies each row is linked with.  Both are positions in ``rows``, either equal or disjoint."""
    # single precision is faster and rules out most pairs; its error is below this margin
    single, margin = rows.astype(np.float32), (rows.shape[1] + 4) * 2.0**-23
    within = first is second
    linked, links = np.zeros(len(rows), dtype=np.int64), [(first[:0], first[:0])]
    for s in range(0, len(first), PRODUCT_ROWS):
        for t in range(s if within else 0, len(second), PRODUCT_ROWS):
            i, j = first[s:s + PRODUCT_ROWS], second[t:t + PRODUCT_ROWS]
            close = single[i] @ single[j].T >= min_cosine - margin
            i, j = i[close.any(axis=1)], j[close.any(axis=0)]
            similar = rows[i] @ rows[j].T >= min_cosine
            if within:
                similar &= i[:, None] < j
            linked[i] += similar @ copies[j]
            linked[j] += copies[i] @ similar
            left, right = np.nonzero(similar)
            links.append(spanning_links(i[left], j[right]))
    a, b = (np.concatenate(side) for side in zip(*links))
    return *spanning_links(a, b), linked


def meetings(vectors: DataFrame, centres: np.ndarray, min_cosine: float) -> DataFrame:
    """The vectors under every two blocks ``i`` and ``j`` of a label that may hold similar ones.

    ``first`` tells the vectors of block i from those of block j.  Every two vectors meet once at most."""
    size = centres.shape[1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["vector"].map(len)):
                if length == size:
                    home, visits = visited_cells(unit(rows["vector"]), centres, min_cosine)
                    yield rows.assign(home=home, cell=[np.flatnonzero(v) for v in visits])
                else:
                    yield rows.assign(home=-length, cell=[[-length]] * len(rows))

    placed = vectors.mapInPandas(place, "rep long, label string, copies long, vector array<float>, home long, cell array<long>")
    # few cells are so full that they are cut into blocks: at most one for every BLOCK_ROWS rows
    blocks = F.ceil(F.sum(F.greatest(F.lit(1.0), F.size("vector") / ROW_VALUES)) / BLOCK_ROWS)
    full = placed.groupBy("label", F.col("home").alias("cell")).agg(blocks.alias("blocks")).where("blocks > 1")
    own = full.toDF("label", "home", "own_blocks")
    visits = (placed.join(F.broadcast(own), ["label", "home"], "left").withColumn("cell", F.explode("cell"))
              .join(F.broadcast(full), ["label", "cell"], "left")
              .withColumn("own", F.struct("home", F.pmod(F.xxhash64("rep"), F.coalesce("own_blocks", F.lit(1))).alias("block")))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
              .withColumn("other", F.struct(F.col("cell").alias("home"), "block")))
    return visits.select("label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         (F.col("own") <= F.col("other")).alias("first"), "rep", "copies", "vector")


def compared(vectors: DataFrame, centres: np.ndarray, min_cosine: float) -> DataFrame:
    """``a``, ``b`` and ``n``: links that connect all similar vectors (n = 0), and for each
    vector the rows it is linked with (b = a), in parts to be added up."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rep, first = group["rep"].to_numpy(), np.flatnonzero(group["first"])
        second = first if group["within"].iat[0] else np.flatnonzero(~group["first"])
        a, b, linked = linked_rows(unit(group["vector"]), group["copies"].to_numpy(), first, second, min_cosine)
        some = linked > 0
        return pd.concat([pd.DataFrame({"a": rep[a], "b": rep[b], "n": 0}), pd.DataFrame({"a": rep[some], "b": rep[some], "n": linked[some]})])

    met = meetings(vectors, centres, min_cosine).withColumn("within", F.col("i") == F.col("j"))
    return met.groupBy("label", "i", "j").applyInPandas(compare, "a long, b long, n long")


def near_duplicates(spark: SparkSession, embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``embeddings``.

    Rows with the same label are linked when their cosine is ``min_cosine`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    vec_id reachable, and the row that has it is kept.  Equal vectors are compared as
    one.  Rows with a null label or vec_id, and vectors that are null, empty, zero or hold
    null or non-finite components, link with nothing: 0 links, their own component, kept.
    Vectors of different lengths are not compared.  Other columns are not read.
    """
    folder = run_folder(spark, "embeddings")
    vector, biggest = F.col("vector"), F.lit(float("inf"))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<float>").alias("vector"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull())
              & (F.array_max(F.transform(vector, F.abs)) > 0) & (F.array_max(F.transform(vector, F.abs)) < biggest))
    rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct").select("rep", "label", "copies", "vector")
    count, most = distinct.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    if count:
        compared(distinct, fit_centres(distinct, count, most), min_cosine).write.parquet(f"{folder}/links")
        links = spark.read.parquet(f"{folder}/links")
    else:
        links = spark.createDataFrame([], "a long, b long, n long")
    counts = links.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("linked"))
    found = components(spark, links.where("a <> b").select("a", "b"))
    classes = (distinct.join(counts, "rep", "left").join(found, distinct["rep"] == found["node"], "left")
               .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.withColumn("label", F.when(usable, F.col("label"))).join(classes, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))
