"""Binary files written and read by Spark's own file sources.

Tasks never open files themselves, so any store that Spark reaches will do,
and a lost task's half-written file is never committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(contents: DataFrame, folder: str) -> None:
    """One file per row of the binary column ``content``.

    The text sink copies a string's bytes unchanged and ends each file with a
    line feed: formats either end in one (pass the content without it) or
    ignore what follows their last record.
    """
    (contents.select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(folder))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and whole ``content`` of every file in ``folder``."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")
