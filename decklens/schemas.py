"""Declared schemas of the tables this library reads and writes.

Nothing is inferred: every reader passes one of these, and every job selects
the columns it needs by name so that Parquet scans prune the rest.
"""

from pyspark.sql import types as T

DECK_LINE_COLUMNS = [
    "deck_id", "pos", "qty", "card", "sideboard", "companion", "player_name",
    "player_id", "tournament_name", "tournament_number", "player_username",
]

DECK_LINES = T.StructType([
    T.StructField("deck_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("card", T.StringType()),
    T.StructField("sideboard", T.BooleanType()),
    T.StructField("companion", T.BooleanType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("tournament_name", T.StringType()),
    T.StructField("tournament_number", T.StringType()),
    T.StructField("player_username", T.StringType()),
])

DECK_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("sheet_id", T.StringType()),
    T.StructField("tab_index", T.IntegerType()),
    T.StructField("tab_name", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

ID_REGISTRY = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

ID_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("new_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLES = {
    "deck_lines": DECK_LINES,
    "deck_pages": DECK_PAGES,
    "sheet_rows": SHEET_ROWS,
    "id_registry": ID_REGISTRY,
    "id_requests": ID_REQUESTS,
}

# The nine columns of the headered decklist export, in file order.
EXPORT_HEADER = [
    "Qty", "Card", "Sideboard", "Companion", "Player_Name", "Player_Id",
    "Tournament_Name", "Tournament_Number", "Player_Username",
]

# The same nine columns under this library's names.
EXPORT_COLUMNS = [
    "qty", "card", "sideboard", "companion", "player_name", "player_id",
    "tournament_name", "tournament_number", "player_username",
]

# How the export file stores each field before it is typed again on read.
EXPORT_FILE = T.StructType([
    T.StructField(name, T.StringType()) for name in EXPORT_HEADER
])

# A deck line parsed from one page, kept nested inside the page row.
PARSED_LINE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("card", T.StringType()),
    T.StructField("sideboard", T.BooleanType()),
    T.StructField("companion", T.BooleanType()),
])
