"""Classification of free-text match results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result codes.
PLAYER_1_WIN = 1
PLAYER_2_WIN = 2
DRAW = 3
BYE = 4
UNKNOWN = -9

# Markers in the result text: a draw and a bye.
DRAW_MARK = "0-0-3"
BYE_MARK = "was awarded"


def result_code(result: Column, player_1: Column, player_2: Column) -> Column:
    """Case-sensitive substring tests where a later test overrides an
    earlier one: player 1's name, player 2's name, the draw mark, the bye
    mark.  Written as a CASE in reverse so the first match wins."""
    return (
        F.when(result.contains(F.lit(BYE_MARK)), F.lit(BYE))
        .when(result.contains(F.lit(DRAW_MARK)), F.lit(DRAW))
        .when((player_2 != "") & result.contains(player_2), F.lit(PLAYER_2_WIN))
        .when((player_1 != "") & result.contains(player_1), F.lit(PLAYER_1_WIN))
        .otherwise(F.lit(UNKNOWN))
        .cast("int")
    )
