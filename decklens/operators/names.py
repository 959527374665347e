"""Link names that are spelled a little differently.

Comparing every typed name with every author of an event grows with the square of the
event.  But if a name is cut into one part more than it may have errors, one part at least
is free of them and stands near its place in the other spelling.  So only names that share
such a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2
#: A name needs so many characters for each error.
CHARACTERS_PER_ERROR = 4
#: Authors that share a part are compared in groups of about this size.
GROUP_ROWS = 1000
KEYS = ["tournament_number", "key"]


def simplified(name: Column) -> Column:
    """Lower case, without outer spaces and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def part_of(text: Column, length: Column, part: Column, shift: Column | int) -> Column:
    """The part with that number of a name of that length, looked for ``shift`` characters further on in ``text``."""
    cuts = F.lit(MAX_DISTANCE + 1)
    start, end = F.floor(part * length / cuts), F.floor((part + 1) * length / cuts)
    # an empty part says nothing, unless the whole name is empty
    found = F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))
    return F.when((start + shift >= 0) & (end + shift <= F.length(text)) & ((end > start) | (length == 0)), found)


def part_key(length: Column, part: Column, text: Column) -> Column:
    """A part as one number.  Parts that share one by chance only cost a comparison of the names."""
    return F.when(text.isNotNull(), F.xxhash64(length.cast("int"), part.cast("int"), text))


def typed_parts(typed: DataFrame) -> DataFrame:
    length, part = F.col("length"), F.col("part")
    parts = typed.select("*", F.length("typed").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(MAX_DISTANCE))).alias("part"))
    return parts.withColumn("key", part_key(length, part, part_of(F.col("typed"), length, part, 0))).where("key is not null").drop("part")


def author_parts(authors: DataFrame) -> DataFrame:
    """Every part that a typed name near the author's can share with it.

    The errors before a part move it and those after it make up the rest of the difference in
    length, so both together are at most ``MAX_DISTANCE``."""
    reach = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    moves = F.array(*(F.struct(F.lit(longer).alias("longer"), F.lit(shift).alias("shift"), F.lit(part).alias("part"))
                      for longer in reach for shift in reach if abs(shift) + abs(longer - shift) <= MAX_DISTANCE for part in range(MAX_DISTANCE + 1)))

    def key(move: Column) -> Column:
        length = F.length("known") - move["longer"]
        return F.when(length >= 0, part_key(length, move["part"], part_of(F.col("known"), length, move["part"], move["shift"])))

    # repeats are dropped inside each author's row, which needs no shuffle
    return authors.withColumn("key", F.explode(F.array_distinct(F.transform(moves, key)))).where("key is not null")


def match_names(typed: DataFrame, authors: DataFrame) -> DataFrame:
    """(tournament_number, typed_name, author, distance): the nearest author of the same event.

    ``typed`` has ``tournament_number`` and ``typed_name``, ``authors`` has ``tournament_number`` and
    ``player_name``; repeated rows count once and null names are left out.  Names may differ by
    ``MAX_DISTANCE`` characters, and by one for every ``CHARACTERS_PER_ERROR`` of the typed name.
    Without such an author, ``author`` and ``distance`` are null.  Of equally near authors, the one
    spelled exactly like the typed name comes first, then the smallest.
    """
    typed = typed.select("tournament_number", "typed_name").where("typed_name is not null").distinct()
    names = typed_parts(typed.withColumn("typed", simplified(F.col("typed_name"))))
    # simplified before the distinct, so that it is not worked out again for every part
    known = author_parts(authors.where("player_name is not null")
                         .select("tournament_number", F.col("player_name").alias("author"), simplified(F.col("player_name")).alias("known")).distinct())
    # authors with a common part are dealt over groups, so that no task compares them all
    groups = known.groupBy(*KEYS).agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("groups"))
    # only the few parts with several groups are broadcast, so the authors' parts are shuffled once
    known = known.join(F.broadcast(groups.where("groups > 1")), KEYS, "left").withColumn("group", F.pmod(F.xxhash64("author"), F.coalesce("groups", F.lit(1))).cast("int")).drop("groups")
    names = names.join(groups, KEYS).withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
    distance = F.levenshtein("typed", "known", MAX_DISTANCE)
    near = names.join(known, [*KEYS, "group"]).withColumn("distance", distance).where(
        (F.col("distance") >= 0) & (F.col("distance") * CHARACTERS_PER_ERROR <= F.col("length")))
    best = near.groupBy("tournament_number", "typed_name").agg(F.min(F.struct("distance", (F.col("author") != F.col("typed_name")).alias("other"), "author")).alias("best"))
    return typed.join(best, ["tournament_number", "typed_name"], "left").select("tournament_number", "typed_name", "best.author", "best.distance")
