"""Check proposed player ids against the registry as requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.operators.players import check_ids
from decklens.plans.players import CHECK_IDS_SQL
from decklens.schemas import ID_REQUESTS
from decklens.sources.tables import read_table, stream_path
from decklens.streaming.sinks import BATCH, batch_writer, run_to_end
from decklens.workspace import run_folder


def stream_id_checks(spark: SparkSession, source: str, registry: DataFrame, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Stream-static join of every arriving request with the registry.

    The check holds no state, so late requests are checked like any other.
    """
    reader = spark.readStream.schema(ID_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    checked = check_ids(reader.parquet(source), registry)
    run_to_end(checked, checkpoint, batch_writer(out))


def checked_requests(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop(BATCH)


def id_request_stream_check(spark: SparkSession, tables: str) -> DataFrame:
    root = run_folder(spark, "id_request_stream_check")
    registry = read_table(spark, tables, "id_registry")
    stream_id_checks(spark, stream_path(tables, "id_requests"), registry, f"{root}/checked", f"{root}/checkpoint")
    return checked_requests(spark, f"{root}/checked")


# Expected-result SQL: after every request has arrived the checks equal the batch check.
ID_REQUEST_STREAM_CHECK_SQL = CHECK_IDS_SQL
