"""Read this project's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``base_dir`` and select its declared columns.

    Selecting by name (instead of trusting file order) keeps the column
    order stable and lets the scan prune everything a job does not use.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_path(base_dir: str, name: str) -> str:
    """Path for a file-stream source over table ``name``.

    The file source treats a plain path as its partition base, which must
    be a folder; a one-alternative glob (``{name.parquet}``) matches both a
    single-file table and a folder of part files without that restriction.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"
