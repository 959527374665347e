"""Decklist CSV exports in the nine-column layout.

Layout: Qty, Card, Sideboard (0/1), Companion (True/False), Player_Name,
Player_Id, Tournament_Name, Tournament_Number, Player_Username.  A field
holding the separator, a quote or a line break is quoted with inner quotes
doubled; null is an empty field.  Files are read back by position with a
declared all-string schema and typed explicitly, so only an empty field is
null and a card named ``NA`` stays ``NA``.  An empty string is written as an
empty field too, so it reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.schemas import EXPORT_COLUMNS, EXPORT_FILE, EXPORT_HEADER

# Field separator of each export format.
SEPARATORS = {"csv": ",", "txt": " "}


FILE_LINES = 1_000_000


def _separator(fmt: str) -> str:
    if fmt not in SEPARATORS:
        raise ValueError(f"fmt must be one of {sorted(SEPARATORS)}, got {fmt!r}")
    return SEPARATORS[fmt]


def to_export_fields(lines: DataFrame) -> DataFrame:
    """The nine export fields of every line, as text."""
    sb = F.when(F.col("sideboard"), F.lit("1")).when(~F.col("sideboard"), F.lit("0"))
    comp = F.when(F.col("companion"), F.lit("True")).when(~F.col("companion"), F.lit("False"))
    fields = {
        "Qty": F.col("qty").cast("string"),
        "Card": F.col("card"),
        "Sideboard": sb,
        "Companion": comp,
        "Player_Name": F.col("player_name"),
        "Player_Id": F.col("player_id").cast("string"),
        "Tournament_Name": F.col("tournament_name"),
        "Tournament_Number": F.col("tournament_number"),
        "Player_Username": F.col("player_username"),
    }
    return lines.select(*[fields[h].alias(h) for h in EXPORT_HEADER])


def _csv_options(fmt: str, header: bool) -> dict[str, str]:
    return {
        "sep": _separator(fmt),
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def write_decklists(lines: DataFrame, path: str, fmt: str = "csv", header: bool = False,
                    mode: str = "append") -> None:
    """Write lines in the export layout.  The default appends new files and
    never touches earlier ones.  A file holds a million lines at most: fields may
    have line breaks, so a file is read by one task."""
    to_export_fields(lines).write.mode(mode).option("maxRecordsPerFile", FILE_LINES).options(**_csv_options(fmt, header)).csv(path)


def read_decklists(spark: SparkSession, path: str, fmt: str = "csv", header: bool = False) -> DataFrame:
    """Read export files by position and type the nine fields.

    Returns qty, card, sideboard, companion, player_name, player_id,
    tournament_name, tournament_number, player_username.
    """
    raw = spark.read.schema(EXPORT_FILE).options(**_csv_options(fmt, header)).option("mode", "PERMISSIVE").option("multiLine", "true").csv(path)
    sb = F.when(F.col("Sideboard") == "1", True).when(F.col("Sideboard") == "0", False)
    comp = F.when(F.col("Companion") == "True", True).when(F.col("Companion") == "False", False)
    typed = {
        "qty": F.trim(F.col("Qty")).try_cast("int"),
        "card": F.col("Card"),
        "sideboard": sb,
        "companion": comp,
        "player_name": F.col("Player_Name"),
        "player_id": F.trim(F.col("Player_Id")).try_cast("bigint"),
        "tournament_name": F.col("Tournament_Name"),
        "tournament_number": F.col("Tournament_Number"),
        "player_username": F.col("Player_Username"),
    }
    return raw.select(*[typed[c].alias(c) for c in EXPORT_COLUMNS])
