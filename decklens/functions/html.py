"""Pattern-based extraction from stored decklist pages.

The pages are flat, machine-written markup, so a handful of regular
expressions evaluated by Spark's JVM regex engine replaces a DOM parser and
keeps the whole parse inside one narrow stage.  The patterns accept double
quoted attributes, extra classes and links with or without ``target``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names of the four kinds of table cell on a decklist page.
CARD_NAME_CELL = "decklist-builder-card-name-cell"
CARD_QUANTITY_CELL = "decklist-builder-card-quantity-cell"
SECTION_LABEL_CELL = "decklist-builder-section-label-cell"
SECTION_QUANTITY_CELL = "decklist-builder-section-quantity-cell"
CELL_CLASSES = [CARD_NAME_CELL, CARD_QUANTITY_CELL, SECTION_LABEL_CELL, SECTION_QUANTITY_CELL]

# Class of the element holding the author link, and the exact class
# attribute of the element holding the event link.
AUTHOR_CLASS = "decklist-card-title-author"
TOURNAMENT_CLASS_ATTR = "decklist-card-info-tournament mr-3"

# Entities decoded in link texts, in the order they are replaced; '&amp;'
# comes last so that an escaped entity such as '&amp;lt;' stays '&lt;'.
DECODED_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&#x27;", "'"),
    ("&amp;", "&"),
]

_LINK = r"(?s)<a\b[^>]*>(.*?)</a\s*>"


def _class_word(name: str) -> str:
    """Regex for a class attribute that lists ``name`` as a whole word."""
    return r'class="(?:[^"]*\s)?' + re.escape(name) + r'(?:\s[^"]*)?"'


def cell_pattern(cell_class: str) -> str:
    """Inner markup (group 1) of every ``td`` whose class lists ``cell_class``."""
    return r"(?s)<td\b[^>]*\s" + _class_word(cell_class) + r"[^>]*>(.*?)</td\s*>"


def element_start(class_regex: str) -> str:
    """The first element whose class matches: its tag name (group 1) and all that follows its opening tag (group 2)."""
    return r"(?s)<([A-Za-z][A-Za-z0-9]*)\b[^>]*\s" + class_regex + r"[^>]*>(.*)"


AUTHOR_START = element_start(_class_word(AUTHOR_CLASS))
TOURNAMENT_START = element_start(r'class="' + re.escape(TOURNAMENT_CLASS_ATTR) + r'"')
FIRST_LINK = r"(?s)<a\b([^>]*)>(.*?)</a\s*>"
USERNAME_IN_HREF = r'href="[^"]*?Index/([^"]*)"'
TOURNAMENT_LINK = r'(?s)<a\b[^>]*\bhref="[^"]*?/Tournament/View/([0-9]+)[^"]*"[^>]*>(.*?)</a\s*>'


def decode_entities(c: Column) -> Column:
    for entity, text in DECODED_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(text))
    return c


def cells(html: Column, cell_class: str) -> Column:
    """``array<string>`` of the cells of one class, in document order."""
    return F.regexp_extract_all(html, F.lit(cell_pattern(cell_class)), 1)


# Every table cell: its attributes (group 1) and inner markup (group 2).
ANY_CELL = r"(?s)<td\b([^>]*)>(.*?)</td\s*>"


def all_cells(html: Column) -> Column:
    """array<struct<attrs, inner>> of every ``td`` in document order.

    Two passes over the page (attributes, inner markup) whose matches line
    up one to one; cells of a class are then picked with ``cells_of`` by a
    test on the short attribute strings, instead of one page pass per class.
    """
    return F.arrays_zip(
        F.regexp_extract_all(html, F.lit(ANY_CELL), 1).alias("attrs"),
        F.regexp_extract_all(html, F.lit(ANY_CELL), 2).alias("inner"),
    )


def cells_of(all_cells_col: Column, cell_class: str) -> Column:
    """The inner markup of the cells whose class attribute lists ``cell_class``."""
    has_class = r"\s" + _class_word(cell_class)
    picked = F.filter(all_cells_col, lambda c: c["attrs"].rlike(has_class))
    return F.transform(picked, lambda c: c["inner"])


def link_text(cell: Column) -> Column:
    """Decoded text of the first link inside ``cell``; null without a link."""
    return F.when(cell.rlike(_LINK), decode_entities(F.regexp_extract(cell, _LINK, 1)))


def digits_only_int(text: Column) -> Column:
    """The text as an int when it is digits only, else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def leading_int(text: Column) -> Column:
    """All leading digits of the text as an int; null without one."""
    return F.when(text.rlike(r"^[0-9]"), F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("int"))


def _element(html: Column, start: str) -> Column:
    """Inner markup of the first element that starts with ``start``; null without one.

    The rest of the page is cut at the closing tags of the element's name.  The
    element ends at the first one that leaves no tag of that name open; without
    such a tag it reaches to the page's end.
    """
    tag, rest = F.regexp_extract(html, start, 1), F.regexp_extract(html, start, 2)
    opening = F.concat(F.lit(r"(?i)<"), tag, F.lit(r"\b"))
    parts = F.split(rest, F.concat(F.lit(r"(?i)</"), tag, F.lit(r"\s*>")))
    walk = F.aggregate(
        parts,
        F.struct(F.lit(1).alias("open"), F.lit(0).alias("parts")),
        lambda acc, part: F.when(
            acc["open"] > 0,
            F.struct((acc["open"] + F.regexp_count(part, opening) - 1).alias("open"), (acc["parts"] + 1).alias("parts")),
        ).otherwise(acc),
    )
    inner = F.array_join(F.slice(parts, F.lit(1), walk["parts"]), "</>")
    return F.when(tag != "", inner)


def author_element(html: Column) -> Column:
    """Inner markup of the first author element; null when the page has none.

    The fields below are read from this short string, so the page is never
    scanned once per field.
    """
    return _element(html, AUTHOR_START)


def tournament_element(html: Column) -> Column:
    """Inner markup of the first event element; null when the page has none."""
    return _element(html, TOURNAMENT_START)


def author_fields(element: Column) -> Column:
    """struct(found, player_name, player_username) from an author element's inner markup."""
    inner = F.coalesce(element, F.lit(""))
    found = element.isNotNull()
    has_link = found & inner.rlike(FIRST_LINK)
    attrs = F.regexp_extract(inner, FIRST_LINK, 1)
    name = decode_entities(F.regexp_extract(inner, FIRST_LINK, 2))
    user = F.when(attrs.rlike(USERNAME_IN_HREF), F.regexp_extract(attrs, USERNAME_IN_HREF, 1))
    return F.struct(
        found.alias("found"),
        F.when(has_link, name).alias("player_name"),
        F.when(has_link, user).alias("player_username"),
    )


def tournament_fields(element: Column) -> Column:
    """struct(found, tournament_number, tournament_name) from an event element's inner markup."""
    inner = F.coalesce(element, F.lit(""))
    found = element.isNotNull() & inner.rlike(TOURNAMENT_LINK)
    return F.struct(
        found.alias("found"),
        F.when(found, F.regexp_extract(inner, TOURNAMENT_LINK, 1)).alias("tournament_number"),
        F.when(found, decode_entities(F.regexp_extract(inner, TOURNAMENT_LINK, 2))).alias("tournament_name"),
    )
