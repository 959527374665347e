"""Exported tab files read back into the sheet-row table."""

from __future__ import annotations

import csv
import os
from collections import defaultdict

from decklens.operators import sheets as S
from decklens.sources.sheet_exports import read_sheet_exports
from decklens.sources.tables import read_table
from tests.conftest import spark_rows, tables_dir


def _trimmed(cells):
    cells = list(cells)
    while cells and cells[-1] == "":
        cells.pop()
    return tuple(cells)


def test_exported_tabs_read_back_as_sheet_rows(spark, tmp_path):
    table = read_table(spark, tables_dir("odd"), "sheet_rows")
    tabs = defaultdict(dict)
    for r in table.collect():
        tabs[(r.sheet_id, r.tab_index, r.tab_name)][r.row_no] = r.cells
    for (sheet, index, name), rows in tabs.items():
        folder = tmp_path / "tabs" / f"sheet_id={sheet}" / f"tab_index={index}" / f"tab_name={name}"
        os.makedirs(folder)
        with open(folder / "tab.csv", "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh, lineterminator="\n")
            for row_no in range(1, max(rows) + 1):
                writer.writerow(rows.get(row_no, []))
    back = read_sheet_exports(spark, str(tmp_path / "tabs"))
    got = {(r.sheet_id, r.tab_index, r.tab_name, r.row_no): tuple(r.cells) for r in back.collect()}
    for (sheet, index, name), rows in tabs.items():
        for row_no, cells in rows.items():
            assert got[(sheet, index, name, row_no)] == _trimmed(cells)
    assert spark_rows(S.standings(back)) == spark_rows(S.standings(table))


def test_quoted_fields_and_blank_rows(spark, tmp_path):
    folder = tmp_path / "t" / "sheet_id=k1" / "tab_index=2" / "tab_name=Pairings"
    os.makedirs(folder)
    # Made-up pairings text with commas, doubled quotes and a blank row.
    (folder / "tab.csv").write_text('A,"B, Jr.",,\n\n"say ""hi""", x ,\n', encoding="utf-8")
    got = sorted((r.row_no, tuple(r.cells)) for r in read_sheet_exports(spark, str(tmp_path / "t")).collect())
    assert got == [(1, ("A", "B, Jr.")), (2, ()), (3, ('say "hi"', " x "))]


def test_leading_blanks_line_breaks_and_long_cells(spark, tmp_path):
    folder = tmp_path / "t" / "sheet_id=k1" / "tab_index=0" / "tab_name=Info"
    os.makedirs(folder)
    long = "z," * 50_000
    (folder / "tab.csv").write_text(f',b,c\n"two\nlines",x\n"{long}"\n', encoding="utf-8")
    got = sorted((r.row_no, tuple(r.cells)) for r in read_sheet_exports(spark, str(tmp_path / "t")).collect())
    assert got == [(1, ("", "b", "c")), (2, ("two\nlines", "x")), (3, (long,))]
