"""String helpers for decklist exports and page addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address stem of a stored decklist page; the deck number follows it.
DECK_URL_STEM = "https://decklists.example/Decklist/View/"

# Characters a file stem keeps: Unicode letters and digits, space, '_' and '-'.
_UNSAFE_FILE_CHARS = r"[^\p{L}\p{N} _-]"


def deck_url(deck_number: Column, stem: str = DECK_URL_STEM) -> Column:
    """Page address of a deck number (a string or an integer column)."""
    return F.concat(F.lit(stem), deck_number.cast("string"))


def deck_id_from_url(url: Column) -> Column:
    """The digits right after the last '/' of a page address, as a bigint."""
    return F.regexp_extract(url, r"/([0-9]+)[^/]*$", 1).try_cast("bigint")


def safe_file_stem(name: Column) -> Column:
    """Drop every character but letters, digits, space, '_' and '-', then
    trailing spaces; leading spaces stay."""
    return F.regexp_replace(F.regexp_replace(name, _UNSAFE_FILE_CHARS, ""), r" +$", "")


def strict_int(text: Column) -> Column:
    """An optional sign and digits after trimming white space, else null."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))
