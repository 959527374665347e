"""Give every requesting account one player id, as if requests were settled one after another.

Settling them in a loop would need one task for all requests.  But each account only wants the
first free id of its own list (the id it proposed, then its minted candidates), and the earlier
account always goes first.  So all accounts can ask at once: an id goes to the earliest that asks
for it, the others ask for their next one, and an account that loses its id to an earlier one
moves on too.  This ends with the same ids as the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions.ids import ID_SEED, ID_SPAN, mint_id
from decklens.operators.players import registered_ids

#: The attempt that stands for the id proposed in the request.
PROPOSED = -1


def first_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """The earliest request of every account that is not registered yet."""
    asked = requests.where(F.col("username").isNotNull())
    when = F.struct("requested_at", "request_id")
    first = asked.groupBy("username").agg(F.min_by(F.struct(when.alias("turn"), "new_id", "name"), when).alias("first"))
    return first.select("username", "first.*").join(registry.select("username").distinct(), "username", "left_anti")


def settle_ids(spark: SparkSession, accounts: DataFrame, registry: DataFrame, folder: str,
               seed: int = ID_SEED, span: int = ID_SPAN) -> DataFrame:
    """Add ``attempt`` and ``player_id`` to ``accounts`` (``username``, ``turn``, ``new_id``, ...).

    An account without a proposed id starts with its first minted one.  Each round is stored under
    ``folder``.  Raises ValueError when there are more accounts than free ids."""
    taken = registered_ids(registry)
    start = F.when(F.col("new_id").isNull(), 0).otherwise(PROPOSED)
    accounts.withColumn("attempt", start).write.parquet(f"{folder}/round_0")
    now, turn = spark.read.parquet(f"{folder}/round_0"), 0
    if now.count() > span - taken.count():
        raise ValueError("there are more accounts than free ids")
    while True:
        wanted = F.when(F.col("attempt") == PROPOSED, F.col("new_id")).otherwise(mint_id(F.col("username"), F.col("attempt"), seed, span))
        asking = now.withColumn("player_id", wanted)
        winners = asking.groupBy("player_id").agg(F.min("turn").alias("winner")).join(taken, "player_id", "left_anti")
        settled = asking.join(winners, "player_id", "left").withColumn("won", F.coalesce(F.col("turn") == F.col("winner"), F.lit(False)))
        turn += 1
        (settled.withColumn("attempt", F.col("attempt") + (~F.col("won")).cast("int"))
         .select(*now.columns, "player_id", "won").write.parquet(f"{folder}/round_{turn}"))
        table = spark.read.parquet(f"{folder}/round_{turn}")
        if table.where("not won").isEmpty():
            return table.drop("won")
        now = table.drop("player_id", "won")


def request_outcomes(requests: DataFrame, registry: DataFrame, settled: DataFrame) -> DataFrame:
    """(request_id, username, outcome, player_id) of every request.

    ``outcome`` is 'no_username', 'known' (the account had an id by then), 'accepted' (it got the
    proposed id) or 'minted'.  Requests without a username never enter the join."""
    known = registry.groupBy("username").agg(F.min("player_id").alias("player_id"))
    given = settled.select("username", "player_id", F.col("turn.request_id").alias("first_id"),
                           F.when(F.col("attempt") == PROPOSED, "accepted").otherwise("minted").alias("how"))
    ids = given.unionByName(known, allowMissingColumns=True)
    named = requests.where(F.col("username").isNotNull()).join(ids, "username")
    outcome = F.when(F.col("request_id") == F.col("first_id"), F.col("how")).otherwise("known")
    nameless = requests.where(F.col("username").isNull()).select(
        "request_id", "username", F.lit("no_username").alias("outcome"), F.lit(None).cast("bigint").alias("player_id"))
    return named.select("request_id", "username", outcome.alias("outcome"), "player_id").unionByName(nameless)


def extended_registry(registry: DataFrame, settled: DataFrame) -> DataFrame:
    """The registry with a row for each newly registered account."""
    return registry.unionByName(settled.select(
        "player_id", "username", F.col("name").alias("display_name"), F.col("turn.requested_at").alias("registered_at")))
