"""One plain-text decklist file per player, written by the executors under the
player's own file name.  Other files in the folder are left alone."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions.text import safe_file_stem

FILE_SUFFIX = "_deck.txt"
#: File systems hold names of so many bytes; longer stems keep their first characters.
LONGEST_NAME = 255
LONGEST_STEM = 40


def with_file_names(texts: DataFrame, name: str = "player_name") -> DataFrame:
    """Add ``file_name``: stem + '_deck.txt' when the stem is non-empty and
    belongs to this name only, else stem + '_' + a hash of the name; names
    are made distinct even in the unlikely case of a hash clash.  A stem that is
    too long for a file name is cut and gets the hash as well."""
    stem = safe_file_stem(F.col(name))
    with_stem = texts.withColumn("_stem", stem).withColumn("_long", F.octet_length("_stem") + len(FILE_SUFFIX) > LONGEST_NAME)
    shared = with_stem.groupBy("_stem").agg(F.count(F.lit(1)).alias("_names"))
    named = with_stem.join(shared, "_stem").withColumn("_stem", F.when(F.col("_long"), F.substring("_stem", 1, LONGEST_STEM)).otherwise(F.col("_stem")))
    short = F.substring(F.sha2(F.col(name), 256), 1, 12)
    plain = (F.col("_stem") != "") & (F.col("_names") == 1) & ~F.col("_long")
    first = F.when(plain, F.concat(F.col("_stem"), F.lit(FILE_SUFFIX))).otherwise(
        F.concat(F.col("_stem"), F.lit("_"), short, F.lit(FILE_SUFFIX))
    )
    first_named = named.withColumn("file_name", first)
    clashes = first_named.groupBy("file_name").agg(F.count(F.lit(1)).alias("_uses"))
    full = F.concat(F.col("_stem"), F.lit("_"), F.sha2(F.col(name), 256), F.lit(FILE_SUFFIX))
    resolved = first_named.join(clashes, "file_name").withColumn(
        "file_name", F.when(F.col("_uses") > 1, full).otherwise(F.col("file_name"))
    )
    return resolved.drop("_stem", "_names", "_uses", "_long")


def full_address(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme of its file system; a path without one lies on the cluster's default store."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def write_text_files(texts: DataFrame, folder: str, file_name: str = "file_name", text: str = "deck_text") -> None:
    """Write each row's text to ``<folder>/<file_name>``, replacing that file if it exists.

    The executors write the files through the folder's own file system (a shared
    path, or a store that pyarrow knows).  A file appears under its name only when
    complete, so a task may fail and run again."""
    address = full_address(texts.sparkSession, folder).replace("s3a://", "s3://")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = FileSystem.from_uri(address)
        store.create_dir(root, recursive=True)
        for batch in batches:
            for name, body in batch.itertuples(index=False):
                unfinished = f"{root}/.{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished) as out:
                    out.write(body.encode())
                store.move(unfinished, f"{root}/{name}")
            yield pd.DataFrame({"files": [len(batch)]})

    texts.select(file_name, text).mapInPandas(write, "files long").write.format("noop").mode("overwrite").save()
