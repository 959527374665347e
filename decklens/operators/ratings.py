"""Player strengths from match results, allowing for the strength of the opponents met."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions import results as RC

#: Largest error of a log strength; 0.005 keeps every strength within 0.5%.
MAX_ERROR = 0.005
#: Earlier rounds that the next one learns from.
MEMORY = 3
#: Longest change of a log strength that one round proposes.
LONGEST_STEP = 2.0
MOST_ROUNDS = 200


def decided_matches(matches: DataFrame) -> DataFrame:
    """``winner`` and ``loser`` of every match between two different named players."""
    first = F.col("result_code") == RC.PLAYER_1_WIN
    named = (F.col("player_1") != "") & (F.col("player_2") != "") & (F.col("player_1") != F.col("player_2"))
    return matches.where(F.col("result_code").isin(RC.PLAYER_1_WIN, RC.PLAYER_2_WIN) & named).select(
        F.when(first, F.col("player_1")).otherwise(F.col("player_2")).alias("winner"),
        F.when(first, F.col("player_2")).otherwise(F.col("player_1")).alias("loser"))


def match_tables(decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each player's ``wins`` and ``losses``, and the ``games`` of every two players who met."""
    sides = F.array(F.struct(F.col("winner").alias("player"), F.lit(1).alias("won")), F.struct(F.col("loser").alias("player"), F.lit(0).alias("won")))
    records = decided.select(F.inline(sides)).groupBy("player").agg(F.sum("won").alias("wins"), F.sum(1 - F.col("won")).alias("losses"))
    pairs = decided.groupBy(F.least("winner", "loser").alias("a"), F.greatest("winner", "loser").alias("b")).agg(F.count("*").alias("games"))
    return records, pairs


def with_steps(players: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to each player the change that the results ask for.

    ``logs`` and ``steps`` hold the newest log strengths and changes first.  ``error`` bounds how
    far the largest log strength can be from its solution."""
    now = players.select("player", F.col("log").alias("at"))
    met = (pairs.join(now.toDF("a", "at_a"), "a").join(now.toDF("b", "at_b"), "b")
           .withColumn("chance", 1 / (1 + F.exp(F.col("at_b") - F.col("at_a")))))
    sides = F.array(F.struct(F.col("a").alias("player"), F.col("chance").alias("p")), F.struct(F.col("b").alias("player"), (1 - F.col("chance")).alias("p")))
    expected = (met.select("games", F.inline(sides)).groupBy("player")
                .agg(F.sum(F.col("games") * F.col("p")).alias("expected"), F.sum(F.col("games") * F.col("p") * (1 - F.col("p"))).alias("spread")))
    # the win and the loss against the reference player
    reference = 1 / (1 + F.exp(-F.col("log")))
    own_spread = 2 * reference * (1 - reference)
    missing = F.col("wins") + 1 - F.col("expected") - 2 * reference
    step = F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), missing / (F.col("spread") + own_spread)))

    def newest(value: Column, earlier: str) -> Column:
        return F.slice(F.concat(F.array(value), earlier), 1, MEMORY + 1).alias(earlier)

    return players.join(expected, "player").select(
        "player", "wins", "losses", newest(F.col("log"), "logs"), newest(step, "steps"), F.abs(missing / own_spread).alias("error"))


def next_logs(players: DataFrame, known: int) -> tuple[float, Column]:
    """The largest error, and the log strengths to try next.

    The changes of the last rounds tell how far a change carries, so their best combination
    is taken instead of the last change alone.  Only its few sums reach the driver."""
    step = lambda i: F.col("steps")[i]
    turns = [step(i) - step(i + 1) for i in range(known - 1)]
    sums = [F.sum(x * y) for x in turns for y in [*turns, step(0)]]
    found = players.agg(F.max("error"), *sums).first()
    after = F.col("logs")[0] + step(0)
    if turns:
        products = np.array(found[1:], dtype=float).reshape(len(turns), known)
        shares = np.linalg.pinv(products[:, :-1], rcond=1e-12, hermitian=True) @ products[:, -1]
        after -= sum(float(share) * (F.col("logs")[i] - F.col("logs")[i + 1] + turn) for i, (share, turn) in enumerate(zip(shares, turns)))
    return found[0], after


def player_ratings(spark: SparkSession, matches: DataFrame, folder: str) -> DataFrame:
    """(player, wins, losses, strength) over all matches that one of two players won.

    A player of strength a beats one of strength b with probability a / (a + b).  The strengths
    make the results likeliest, together with one more win and loss of every player against a
    reference player of strength 1.  Matches are counted once into pairs of players; each round
    then reads only those, and is stored under ``folder``.  Rounds move every pair several times,
    so players are numbers in them and get their names back at the end."""
    records, pairs = match_tables(decided_matches(matches))
    # stored, because a second run could number otherwise
    records.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    names = records.select("player", "id")
    (pairs.join(names.toDF("a", "id_a"), "a").join(names.toDF("b", "id_b"), "b")
     .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "games").write.parquet(f"{folder}/pairs"))
    pairs, empty = spark.read.parquet(f"{folder}/pairs"), F.array().cast("array<double>")
    players = records.select(F.col("id").alias("player"), "wins", "losses", F.lit(0.0).alias("log"), empty.alias("logs"), empty.alias("steps"))
    for turn in range(MOST_ROUNDS):
        with_steps(players, pairs).write.parquet(f"{folder}/round_{turn}")
        players = spark.read.parquet(f"{folder}/round_{turn}")
        error, after = next_logs(players, min(turn, MEMORY) + 1)
        if error is None or error <= MAX_ERROR:
            found = players.select(F.col("player").alias("id"), F.exp(F.col("logs")[0]).alias("strength"))
            return records.join(found, "id").select("player", "wins", "losses", "strength")
        players = players.withColumn("log", after)
    raise RuntimeError(f"strengths still {error} off after {MOST_ROUNDS} rounds")
