"""Connected components of a graph held as a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.workspace import run_folder


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the links (a, b) connect: each node with
    the smallest of its component.  Keeps a task's output linear in its nodes."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while len(left):
        low, high = np.minimum(label[left], label[right]), np.maximum(label[left], label[right])
        open_ = low != high
        if not open_.any():
            break
        left, right = left[open_], right[open_]
        np.minimum.at(label, high[open_], low[open_])
        while (label[label] != label).any():
            label = label[label]
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, of every linked node
    but the smallest ones themselves.

    ``links`` has two long columns, ``a`` and ``b``; nulls and loops are ignored
    and an empty table gives an empty result.  Alternates the large-star and
    small-star steps, which shorten every path to its smallest node, until
    nothing changes.  Each step is stored in the shared folder, so a lost
    executor costs one step at most; only a checksum reaches the driver.
    """
    folder = run_folder(spark, "components")

    def stored(links: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        links.distinct().write.parquet(f"{folder}/{step}")
        table = spark.read.parquet(f"{folder}/{step}")
        # 31-bit hashes: their sum cannot overflow a long
        return table, tuple(table.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    low, high = F.least("a", "b"), F.greatest("a", "b")
    now, seen = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")), 0)
    step = 0
    while seen[0]:
        step += 1
        both = now.union(now.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(nearest, "a").where("b <> m").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
                 .union(nearest.select("a", F.col("m").alias("b"))))
        before = seen
        now, seen = stored(small, step)
        if seen == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
