"""Player ids: check proposals against the registry, mint reproducible
candidates, and assign collision-free ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.functions.ids import ID_BASE, ID_SEED, ID_SPAN, mint_id
from decklens.workspace import run_folder


def registered_ids(registry: DataFrame) -> DataFrame:
    """Distinct registered ids: a repeated registry row counts once."""
    return registry.select("player_id").where(F.col("player_id").isNotNull()).distinct()


def check_ids(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per request: taken when the id is null or registered.

    Requests without an id are taken outright and never enter the join, so
    a large share of null ids cannot pile onto one join task.  The rest
    meet the distinct registry ids in a left join, which keeps exactly one
    row per request; adaptive execution broadcasts the registry when its
    measured size is small and sort-merge joins it otherwise.
    """
    cols = ["request_id", "taken", "new_id", "name", "username"]
    reg = registered_ids(registry).select(F.col("player_id").alias("_reg"))
    with_id = requests.where(F.col("new_id").isNotNull())
    joined = with_id.join(reg, with_id["new_id"] == reg["_reg"], "left")
    checked = joined.select("request_id", F.col("_reg").isNotNull().alias("taken"), "new_id", "name", "username")
    no_id = requests.where(F.col("new_id").isNull()).select(
        "request_id", F.lit(True).alias("taken"), "new_id", "name", "username"
    )
    return checked.select(*cols).unionByName(no_id.select(*cols))


def id_keys(requests: DataFrame, key: str = "username") -> DataFrame:
    return requests.where(F.col(key).isNotNull()).select(F.col(key).alias("username")).distinct()


def mint_player_ids(requests: DataFrame, attempt: int = 0, seed: int = ID_SEED) -> DataFrame:
    """(username, attempt, new_id) for every distinct non-null username."""
    keys = id_keys(requests)
    return keys.select(
        "username", F.lit(attempt).cast("int").alias("attempt"),
        mint_id(F.col("username"), F.lit(attempt), seed).alias("new_id"),
    )


def assign_unique_player_ids(keys: DataFrame, registry: DataFrame, seed: int = ID_SEED, span: int = ID_SPAN) -> DataFrame:
    """Give every key an id held by no other key and not registered.

    Each round every pending key proposes ``mint_id(key, attempt)``.  A
    proposal loses when the id is registered, already accepted, or proposed
    in the same round by a smaller key; losers retry with ``attempt + 1``
    until every key has an id.  Only the ids accepted in a round are stored
    then.  Raises ValueError when there are more keys than free ids.
    """
    spark = keys.sparkSession
    folder = run_folder(spark, "assigned_ids")
    taken = registered_ids(registry).select(F.col("player_id").alias("new_id")).where(F.col("new_id").between(ID_BASE, ID_BASE + span - 1))
    keys.select("username", F.lit(0).alias("attempt")).write.parquet(f"{folder}/pending/0")
    pending = spark.read.parquet(f"{folder}/pending/0")
    if pending.count() > span - taken.count():
        raise ValueError("there are more players than free ids")
    turn = 0
    while True:
        proposals = pending.select("username", "attempt", mint_id(F.col("username"), F.col("attempt"), seed, span).alias("new_id"))
        first = proposals.groupBy("new_id").agg(F.min_by(F.struct("username", "attempt"), "username").alias("_first"))
        free = first.join(taken, "new_id", "left_anti")
        if turn:
            free = free.join(spark.read.parquet(f"{folder}/accepted/*").select("new_id"), "new_id", "left_anti")
        free.select("_first.username", "_first.attempt", "new_id").write.parquet(f"{folder}/accepted/{turn}")
        accepted = spark.read.parquet(f"{folder}/accepted/{turn}")
        turn += 1
        (pending.join(accepted, "username", "left_anti").select("username", (F.col("attempt") + 1).alias("attempt"))
         .write.parquet(f"{folder}/pending/{turn}"))
        pending = spark.read.parquet(f"{folder}/pending/{turn}")
        if pending.isEmpty():
            return spark.read.parquet(f"{folder}/accepted/*")


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Registry ids listed more than once or under several usernames."""
    agg = registry.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("username").alias("usernames")
    )
    return agg.where((F.col("rows") > 1) | (F.col("usernames") > 1))
