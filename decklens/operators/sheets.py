"""Exported spreadsheet tabs -> cleaned columns, standings and qualifiers.

Input is ``sheet_rows``: one row per sheet row, ``cells[0]`` is column A and
trailing empty cells are cut off.  A missing cell reads as the empty string.
Per-workbook steps (the last tab, the header row) are computed as one small
aggregate per workbook joined back, never as a window over a whole workbook,
so a very large workbook does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.functions.text import strict_int
from decklens.operators.ordinals import number_within

PLAYER_RESULTS_TAB = "Player Results"
INFO_TAB = "Info"
PAIRINGS_TAB_INDEX = 2

# Spreadsheet error markers and placeholders dropped from decklist-number
# columns; the test is exact and case-sensitive.
DECK_ID_SENTINELS = ["#N/A", "N/A", "NA", "ERROR"]

QUALIFYING_POINTS = 18


def column_index(letter: str) -> int:
    """1-based index of a column letter: A -> 1, M -> 13, AA -> 27."""
    n = 0
    for ch in letter.strip().upper():
        if not "A" <= ch <= "Z":
            raise ValueError(f"not a column letter: {letter!r}")
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def cell(column: str | int) -> Column:
    """Text of one cell by letter or 1-based number; '' when missing."""
    idx = column if isinstance(column, int) else column_index(column)
    return F.coalesce(F.try_element_at(F.col("cells"), F.lit(idx)), F.lit(""))


def select_tab(rows: DataFrame, name: str | None = None, index: int | None = None,
               last: bool = False) -> DataFrame:
    """Rows of one tab of every workbook: by exact name, by 0-based index,
    or the last tab (largest ``tab_index`` per workbook)."""
    if sum(x is not None and x is not False for x in (name, index, last)) != 1:
        raise ValueError("choose the tab by exactly one of name, index or last")
    if name is not None:
        return rows.where(F.col("tab_name") == name)
    if index is not None:
        return rows.where(F.col("tab_index") == index)
    last_tab = rows.groupBy("sheet_id").agg(F.max("tab_index").alias("tab_index"))
    return rows.join(last_tab, ["sheet_id", "tab_index"], "left_semi")


def read_sheet_columns(rows: DataFrame, columns: Sequence[str], name: str | None = None,
                       index: int | None = None, last: bool = False) -> DataFrame:
    """(sheet_id, row_no, col_<letter>...) for every row of the chosen tab,
    blank and header rows included; cells as written, '' when missing."""
    tab = select_tab(rows, name=name, index=index, last=last)
    return tab.select("sheet_id", "row_no", *[cell(c).alias(f"col_{c.lower()}") for c in columns])


def drop_blank_cells(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose ``value`` is not the empty string; white space stays."""
    return df.where(F.col(value).isNotNull() & (F.col(value) != ""))


def drop_header(df: DataFrame, group: str = "sheet_id", order: str = "row_no") -> DataFrame:
    """Drop the first row (smallest ``order``) of every ``group``."""
    first = df.groupBy(group).agg(F.min(order).alias("_first"))
    return df.join(first, group).where(F.col(order) > F.col("_first")).drop("_first")


def column_values(rows: DataFrame, column: str, name: str | None = None, index: int | None = None,
                  last: bool = False, value: str = "value") -> DataFrame:
    """(sheet_id, row_no, value) of one column of the chosen tab."""
    tab = select_tab(rows, name=name, index=index, last=last)
    return tab.select("sheet_id", "row_no", cell(column).alias(value))


def clean_deck_ids(rows: DataFrame, column: str = "M", sentinels: Sequence[str] = tuple(DECK_ID_SENTINELS)) -> DataFrame:
    """(sheet_id, row_no, list_number) from the last tab's decklist column,
    without blanks and error markers; order and repeats stay."""
    values = column_values(rows, column, last=True, value="list_number")
    return drop_blank_cells(values, "list_number").where(~F.col("list_number").isin(list(sentinels)))


def standings(rows: DataFrame, player_col: str = "I", points_col: str = "J") -> DataFrame:
    """(sheet_id, row_no, player, points) of the Player Results tab.

    Rows stay whole: blank players are dropped before the header, and points
    are read per row, so a blank points cell never shifts values.
    """
    tab = select_tab(rows, name=PLAYER_RESULTS_TAB).select(
        "sheet_id", "row_no", cell(player_col).alias("player"), cell(points_col).alias("_points")
    )
    body = drop_header(drop_blank_cells(tab, "player"))
    return body.select("sheet_id", "row_no", "player", strict_int(F.col("_points")).alias("points"))


def qualifiers(rows: DataFrame, threshold: int = QUALIFYING_POINTS) -> DataFrame:
    """Standings rows with more than ``threshold`` points."""
    return standings(rows).where(F.col("points") > threshold)


def zip_sheet_columns(rows: DataFrame, left: str = "I", right: str = "J", name: str = PLAYER_RESULTS_TAB,
                      left_as: str = "player", right_as: str = "points") -> DataFrame:
    """Pair the n-th non-blank cells of two columns after dropping each
    column's header separately, stopping at the shorter column.

    Both columns are stacked with a tag and numbered in one pass within
    (workbook, tag); one aggregation on (workbook, position) then puts the
    two values side by side, keeping positions both columns reach.
    """
    tab = select_tab(rows, name=name)
    stacked = tab.select(
        "sheet_id", "row_no",
        F.inline(F.array(
            F.struct(F.lit(left_as).alias("_side"), cell(left).alias("value")),
            F.struct(F.lit(right_as).alias("_side"), cell(right).alias("value")),
        )),
    ).where(F.col("value") != "")
    first = stacked.groupBy("sheet_id", "_side").agg(F.min("row_no").alias("_first"))
    body = stacked.join(first, ["sheet_id", "_side"]).where(F.col("row_no") > F.col("_first")).drop("_first")
    numbered = number_within(body, ["sheet_id", "_side"], "row_no")
    both = numbered.groupBy("sheet_id", "ordinal").agg(F.collect_list(F.struct("_side", "value")).alias("_v"))

    def pick(tag: str):
        return F.try_element_at(F.filter("_v", lambda e: e["_side"] == tag), F.lit(1))["value"]

    paired = both.select("sheet_id", "ordinal", pick(left_as).alias(left_as), pick(right_as).alias(right_as))
    return paired.where(F.col(left_as).isNotNull() & F.col(right_as).isNotNull())


def event_numbers(rows: DataFrame) -> DataFrame:
    """(sheet_id, tournament_number) from the Info tab's 'Number' row."""
    info = select_tab(rows, name=INFO_TAB).where(cell(1) == "Number")
    return info.select("sheet_id", cell(2).alias("tournament_number")).distinct()


def first_event_numbers(rows: DataFrame) -> DataFrame:
    """(sheet_id, tournament_number) from the first 'Number' row of each Info tab."""
    info = select_tab(rows, name=INFO_TAB).where(cell(1) == "Number")
    return info.groupBy("sheet_id").agg(F.min_by(cell(2), "row_no").alias("tournament_number"))
