"""Reproducible player-id candidates.

An id is a hash of ``seed:key:attempt``, so a retried task mints the same id
and a collision is resolved by moving only the losing key to the next attempt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SEED = 5759
ID_BASE = 1000000001
ID_SPAN = 999999999  # ids run from ID_BASE to ID_BASE + ID_SPAN - 1


def mint_id(key: Column, attempt: Column, seed: int = ID_SEED, span: int = ID_SPAN) -> Column:
    """ID_BASE + (H mod span), H = first 15 hex digits of md5(seed:key:attempt)."""
    text = F.concat_ws(":", F.lit(str(seed)), key, attempt.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
    return (F.lit(ID_BASE) + F.pmod(h, F.lit(span))).cast("bigint")
