"""A Merkle manifest of a dataset: a digest for every document, one root for all of
them, and for each document the proof that ties it to that root.

Documents of one language form a tree in doc_id order, and the languages' roots form
the last tree.  A document's place in its tree, written in base ``WIDTH``, says which
nodes it lies under.  Grouping these digits away one by one nests every node in its
parent, until one row holds a whole block of ``WIDTH ** LEVELS`` leaves.  The blocks'
own digests are the leaves of the next tree above, so no row grows with the data.
Opening the nested nodes again gives every leaf the digests beside its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.workspace import run_folder

#: Nodes under one parent.
WIDTH = 8
#: Levels of the tree that are nested in one row.
LEVELS = 4
BLOCK = WIDTH ** LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, as lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf(fields: list[Column]) -> Column:
    """The digest of a row.  Each field counts as its size in bytes, a colon and its
    value, or as ``-`` if null, so that no two different rows look the same."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its ``path``."""
    return F.aggregate(path, start, lambda node, step: digest(step["before"], node, step["after"]))


def proof(path: Column) -> Column:
    """The digests beside a path, joined from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def ranked(spark: SparkSession, leaves: DataFrame, folder: str) -> DataFrame:
    """``tree``, ``rank`` (from 0), ``size``, ``digest`` and ``item`` of every leaf.

    Rows are sorted by language, doc_id and digest over all tasks.  A row's rank is its
    place in its task plus the rows that earlier tasks hold of its language, so neither
    a common language nor sparse ids fill one task."""
    order = ["lang", "doc_id", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    task = F.shiftright("place", 33)
    tree = Window.partitionBy("lang")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("lang", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    (runs.select(F.col("lang").alias("run_lang"), "task", F.min("first").over(tree).alias("tree"), F.sum("rows").over(tree).alias("size"),
                 (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
     .write.parquet(f"{folder}/runs"))
    runs = spark.read.parquet(f"{folder}/runs")
    return (placed.join(runs, placed["lang"].eqNullSafe(runs["run_lang"]) & (task == runs["task"]))
            .select("tree", (F.col("place") + F.col("shift")).alias("rank"), "size", "digest", "item"))


def blocks(nodes: DataFrame) -> DataFrame:
    """``tree``, ``block``, ``size``, ``digest`` and the nested nodes ``under`` it, of every block.

    A level is hashed only if the tree has several nodes there; the last one left is the root."""
    digits = [f"digit_{level}" for level in range(LEVELS)]
    rows = nodes.select("tree", "size", F.expr(f"rank div {BLOCK}").alias("block"), "digest", F.col("item").alias("under"),
                        *(F.expr(f"rank div {WIDTH ** level} % {WIDTH}").alias(name) for level, name in enumerate(digits)))
    # one shuffle: all later groups lie within a block
    rows = rows.repartition("tree", "block")
    for level, digit in enumerate(digits):
        rows = rows.groupBy("tree", "size", "block", *digits[level + 1:]).agg(F.array_sort(F.collect_list(F.struct(digit, "digest", "under"))).alias("under"))
        joined = F.array_join(F.col("under.digest"), "")
        rows = rows.withColumn("digest", F.when(F.col("size") > WIDTH ** level, F.sha2(joined, 256)).otherwise(joined))
    return rows


def opened(rows: DataFrame) -> DataFrame:
    """The ``item`` and ``digest`` of every leaf of the given blocks, with its whole ``path``.

    ``path`` holds, from the leaf up, the digests before and after each node under its parent."""
    carried = [c for c in rows.columns if c not in ("under", "digest", "path")]
    for level in reversed(range(LEVELS)):
        beside = F.col("under.digest")
        nodes = F.transform("under", lambda node, i: F.struct(node.alias("node"), F.struct(
            F.array_join(F.slice(beside, F.lit(1), i), "").alias("before"), F.array_join(F.slice(beside, i + 2, F.lit(WIDTH)), "").alias("after")).alias("step")))
        path = F.when(F.col("size") > WIDTH ** level, F.concat(F.array("step"), "path")).otherwise(F.col("path"))
        rows = rows.select(*carried, "path", F.inline(nodes)).select(*carried, path.alias("path"), "node.digest", "node.under")
    return rows.withColumnRenamed("under", "item")


def rolled_up(spark: SparkSession, nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Stored blocks of all trees, from the leaves up; in the last table each tree is one row."""
    stored = []
    while True:
        path = f"{folder}/{len(stored)}"
        blocks(nodes).write.parquet(path)
        stored.append(spark.read.parquet(path))
        if not stored[-1].where(F.col("size") > BLOCK).head(1):
            return stored
        nodes = stored[-1].select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest", F.struct(F.col("block").alias("id")).alias("item"))


def down_to_leaves(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of all ``levels`` with their whole paths; ``above`` has the path of each tree's
    last block, with any columns to pass on."""
    for level in levels[:0:-1]:
        found = opened(level.join(above, ["tree", "block"]))
        above = found.select(*(F.col("item.id").alias("block") if c == "block" else c for c in above.columns))
    return opened(levels[0].join(above, ["tree", "block"]))


def manifest(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Every row of ``leaves`` with its ``path``, its language's ``subroot`` and the ``root``.

    ``leaves`` has ``lang``, ``doc_id``, ``leaf`` (a digest) and any other columns, which
    are passed on.  Null languages and null ids come first; rows with equal ids are ordered
    by digest, so the root does not depend on the order of the input.  A tree of one leaf
    has that leaf as its root, and an empty table gives an empty result.

    The only joins add one row per block or language, never one per document.
    """
    folder = run_folder(spark, "merkle")
    names = leaves.columns
    leaves.select("lang", "doc_id", F.col("leaf").alias("digest"), F.struct(*(F.col(f"`{c}`") for c in names)).alias("item")).write.parquet(f"{folder}/leaves")
    levels = rolled_up(spark, ranked(spark, spark.read.parquet(f"{folder}/leaves"), folder), f"{folder}/documents")

    # the languages' roots, one row each, in the order of the languages
    roots = levels[-1].select("tree", "digest")
    rank = F.row_number().over(Window.orderBy("tree")) - 1
    top = roots.select(F.lit(0).alias("tree"), rank.cast("long").alias("rank"), F.lit(roots.count()).alias("size"), "digest", F.struct(F.col("tree").alias("id")).alias("item"))
    tops = rolled_up(spark, top, f"{folder}/languages")
    block = F.lit(0).cast("long").alias("block")
    start = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    languages = down_to_leaves(tops, tops[-1].select("tree", block, F.col("digest").alias("root"), start))
    above = languages.select(F.col("item.id").alias("tree"), block, F.col("digest").alias("subroot"), "root", "path")
    return down_to_leaves(levels, above).select(*(F.col("item")[c].alias(c) for c in names), "path", "subroot", "root")
