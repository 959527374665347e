"""Spreadsheet tabs exported as CSV files, read into the sheet-row table.

Layout: ``<root>/sheet_id=<key>/tab_index=<n>/tab_name=<title>/<file>.csv``,
one file per tab.  Each file is read whole (a tab is bounded by the
spreadsheet's own size limits) and split into records with Python's CSV reader,
which knows quoted cells with separators and line breaks.  The result has the
shape of ``sheet_rows``, so every sheet operator runs on either source.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The file text plus the folder-encoded workbook, tab position and title.
_EXPORT_FILE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("sheet_id", T.StringType()),
    T.StructField("tab_index", T.IntegerType()),
    T.StructField("tab_name", T.StringType()),
])
_SHEET_ROW = "sheet_id string, tab_index int, tab_name string, row_no long, cells array<string>"
_LONGEST_CELL = 2**31 - 1


def _records(text: str) -> list[list[str]]:
    """Cells of every record, without the empty ones at its end."""
    csv.field_size_limit(_LONGEST_CELL)
    records = list(csv.reader(io.StringIO(text, newline="")))
    for cells in records:
        while cells and cells[-1] == "":
            cells.pop()
    return records


def read_sheet_exports(spark: SparkSession, root: str) -> DataFrame:
    """(sheet_id, tab_index, tab_name, row_no, cells) from exported tabs.

    ``row_no`` counts a file's records from 1, blank ones included.  Cells stay as
    written; empty cells at the end of a record are cut off."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, sheet_id, tab_index, tab_name in batch.itertuples(index=False):
                records = _records(text)
                if records:
                    yield pd.DataFrame({"sheet_id": sheet_id, "tab_index": tab_index, "tab_name": tab_name,
                                        "row_no": range(1, len(records) + 1), "cells": records})

    return spark.read.format("text").schema(_EXPORT_FILE).option("wholetext", "true").load(root).mapInPandas(split, _SHEET_ROW)
