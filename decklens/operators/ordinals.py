"""Skew-safe numbering of rows within a group.

``row_number()`` over a whole group sends it to one task, which stalls when one
key holds a large share of the rows.  Here each group is cut into buckets of
consecutive order values.  Rows are numbered within their bucket, and a small
table of bucket counts tells how many rows of the group come before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 10_000


def number_within(df: DataFrame, key: str | Sequence[str], order: str, name: str = "ordinal", width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``key`` by ascending ``order``.

    ``key`` is one column or several, ``order`` an integer column.  Rows equal in
    (key, order) get consecutive numbers in an arbitrary order among themselves.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = df.withColumn("_bucket", F.floor(F.col(order) / width))
    counts = rows.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in [*keys, "_bucket"]], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # Null-safe: a null key is a group like any other.
    same = [rows[k].eqNullSafe(offsets[f"_k_{k}"]) for k in [*keys, "_bucket"]]
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order))
    return rows.withColumn(name, within).join(offsets, same).withColumn(name, (F.col(name) + F.col("_before")).cast("bigint")).select(*df.columns, name)
