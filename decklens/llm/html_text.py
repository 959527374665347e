"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into text blocks at its block-level tags.  Each block is described
by its word count and link density, those of its neighbours, and whether it
stands in an article or in a part that pages use for other things.  A decision
tree, trained on the labelled blocks below, tells main text from the rest.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags that do not end a text block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is not markup; without an end tag they run to the end of the page.
RAW = "script style textarea title iframe noscript xmp".split()
#: Elements whose content is never text of the page.
HIDDEN = set("template svg math object select button".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of a page that hold menus, notices, forms and the like.
OTHER_PARTS = {"nav", "footer", "aside", "form", "menu", "dialog"}
OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!has-)(?<!no-)(?<!with-)(?:ads?|adverts?|advertisements?|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|menu|nav|navbar|navigation|breadcrumbs?|sidebar|widget|footer|"
    r"cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|comments?|disqus|"
    r"replies|respond|pagination|pager|copyright|disclaimer|toolbar|search)(?:$|[\s_-]|\d)", re.I)
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
#: Classes and ids that name a part beside the main text as a whole, not just a word of a layout or a heading.
PART_NAMES = re.compile(
    r"(?:.*\s)?(?:(?:post|article|entry|page|site)[_-])?(?:comments?|disqus|replies|respond|related|recommended|newsletter|subscribe|share|sharing|"
    r"footer|ads?|adverts?|advertisements?|sponsored|promo)(?:[_-](?:area|section|thread|posts?|articles|stories|list|box|block|links|form|buttons))?(?:\s.*)?|sidebar", re.I | re.S)
#: Elements whose ids are often made from the words of a heading.
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"} | INLINE
MAIN_PARTS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: End tags that may be missing: the elements that each start tag ends ...
ENDED = dict.fromkeys("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), ("p",)) | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
    "tbody": ("thead", "tbody"), "tfoot": ("thead", "tbody")}
ENDABLE = {tag for tags in ENDED.values() for tag in tags}
#: ... unless they stand outside one of these.
FENCES = dict.fromkeys(["table", "button", "object", "template"], ENDABLE) | dict.fromkeys(["td", "th", "caption"], {"p", "li", "dt", "dd"}) | dict.fromkeys(["ul", "ol", "menu"], {"li"}) | {"dl": {"dt", "dd"}}
#: How sure an element is beside the main text: by a word in its class or id, or by its kind or whole name.
HINTED, NAMED = 1, 2
#: Comments, tags, declarations and text.  Quotes count only after an equals sign, and what is not
#: ended runs to the end of the page, so no character is read more than a few times.
PIECES = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)|[^<]++|<""", re.S)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>|\Z", re.I) for tag in RAW}

#: Labelled blocks: words, link density, words and link density of the block before and
#: of the block after, in an article, in another part of the page, a heading; and 1 for main text.
LABELLED = np.array([
    # paragraphs, headings and short lines of articles
    (60, 0.0, 12, 0.0, 45, 0.0, 1, 0, 0, 1), (12, 0.0, 5, 1.0, 60, 0.0, 1, 0, 0, 1), (2, 0.0, 45, 0.0, 30, 0.0, 1, 0, 0, 1), (1, 0.0, 2, 0.0, 3, 0.0, 1, 0, 0, 1),
    (30, 0.2, 20, 0.0, 25, 0.1, 1, 0, 0, 1), (5, 1.0, 40, 0.0, 35, 0.0, 1, 0, 0, 1), (150, 0.05, 8, 0.0, 0, 0.0, 1, 0, 0, 1), (3, 0.0, 80, 0.0, 9, 0.3, 1, 0, 0, 1),
    (3, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0, 1), (2, 0.0, 2, 1.0, 2, 0.0, 1, 0, 0, 1), (4, 1.0, 3, 1.0, 2, 1.0, 1, 0, 0, 1), (11, 0.0, 2, 1.0, 70, 0.0, 1, 0, 0, 1),
    (2, 1.0, 2, 1.0, 55, 0.0, 1, 0, 0, 1), (6, 0.8, 60, 0.0, 4, 1.0, 1, 0, 0, 1), (3, 0.0, 4, 0.0, 2, 1.0, 1, 0, 0, 1), (40, 0.9, 3, 1.0, 5, 0.0, 1, 0, 0, 1),
    (3, 0.0, 4, 0.0, 0, 0.0, 1, 0, 0, 1), (1, 0.0, 30, 0.0, 0, 0.0, 1, 0, 0, 1), (2, 0.0, 0, 0.0, 0, 0.0, 1, 0, 0, 1), (5, 1.0, 3, 1.0, 0, 0.0, 1, 0, 0, 1),
    (4, 0.0, 2, 1.0, 0, 0.0, 1, 0, 0, 1), (2, 0.0, 60, 0.0, 2, 1.0, 1, 0, 1, 1),
    # the same in pages that mark no article
    (70, 0.0, 10, 0.0, 50, 0.0, 0, 0, 0, 1), (45, 0.1, 60, 0.0, 40, 0.05, 0, 0, 0, 1), (25, 0.0, 30, 0.0, 45, 0.0, 0, 0, 0, 1), (9, 0.0, 2, 1.0, 55, 0.0, 0, 0, 0, 1),
    (4, 0.0, 40, 0.0, 35, 0.0, 0, 0, 0, 1), (90, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 1), (18, 0.0, 50, 0.0, 12, 0.0, 0, 0, 0, 1), (35, 0.15, 5, 0.0, 4, 0.9, 0, 0, 0, 1),
    (40, 0.0, 40, 0.0, 0, 0.0, 0, 0, 0, 1), (42, 0.0, 41, 0.0, 2, 1.0, 0, 0, 0, 1), (40, 0.0, 2, 1.0, 41, 0.0, 0, 0, 0, 1), (30, 0.0, 5, 0.0, 0, 0.0, 0, 0, 0, 1),
    (28, 0.0, 28, 0.0, 3, 1.0, 0, 0, 0, 1), (33, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0, 1), (55, 0.0, 70, 0.0, 0, 0.0, 0, 0, 0, 1), (22, 0.0, 26, 0.0, 0, 0.0, 0, 0, 0, 1),
    # headings and the short lines below them there, and headings of link lists
    (3, 0.0, 1, 1.0, 5, 0.0, 0, 0, 1, 1), (6, 0.0, 2, 1.0, 40, 0.0, 0, 0, 1, 1), (2, 0.0, 50, 0.0, 30, 0.0, 0, 0, 1, 1), (4, 0.0, 0, 0.0, 9, 0.0, 0, 0, 1, 1),
    (2, 0.0, 1, 1.0, 4, 0.0, 0, 0, 1, 1), (3, 0.0, 2, 1.0, 3, 0.0, 0, 0, 1, 1), (5, 0.0, 0, 0.0, 2, 0.0, 0, 0, 1, 1), (1, 0.0, 20, 0.0, 4, 0.0, 0, 0, 1, 1),
    (5, 0.0, 3, 0.0, 40, 0.0, 0, 0, 0, 1), (7, 0.0, 4, 0.0, 25, 0.0, 0, 0, 0, 1), (8, 0.0, 6, 0.0, 60, 0.1, 0, 0, 0, 1), (6, 0.0, 30, 0.0, 25, 0.0, 0, 0, 0, 1),
    (2, 0.0, 60, 0.0, 2, 1.0, 0, 0, 1, 0), (2, 0.0, 1, 1.0, 2, 1.0, 0, 0, 1, 0), (1, 1.0, 1, 1.0, 3, 1.0, 0, 0, 1, 0), (3, 0.0, 35, 0.0, 4, 0.9, 0, 0, 1, 0),
    # menus and link lists outside marked parts
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0, 0), (2, 1.0, 1, 1.0, 10, 0.0, 0, 0, 0, 0), (3, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0, 0), (12, 0.9, 3, 1.0, 4, 1.0, 0, 0, 0, 0),
    (2, 1.0, 2, 1.0, 45, 0.0, 0, 0, 0, 0), (4, 1.0, 3, 1.0, 70, 0.0, 0, 0, 0, 0), (2, 1.0, 50, 0.0, 2, 1.0, 0, 0, 0, 0),
    (25, 0.8, 5, 0.0, 2, 1.0, 0, 0, 0, 0), (6, 0.7, 60, 0.0, 5, 0.8, 0, 0, 0, 0), (40, 0.9, 10, 0.5, 12, 0.6, 0, 0, 0, 0),
    # single short lines between links: dates, labels, copyright
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0), (5, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0, 0), (4, 0.0, 1, 1.0, 3, 0.0, 0, 0, 0, 0), (6, 0.0, 4, 0.0, 0, 0.0, 0, 0, 0, 0),
    # menus, notices, adverts, forms, comments and footers in marked parts, of any length
    (12, 0.0, 2, 1.0, 60, 0.0, 0, 1, 0, 0), (3, 0.0, 0, 0.0, 45, 0.0, 0, 1, 0, 0), (9, 0.0, 50, 0.0, 30, 0.0, 0, 1, 0, 0), (5, 0.2, 8, 0.0, 90, 0.0, 0, 1, 0, 0),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 1, 0, 0), (15, 0.0, 1, 1.0, 12, 0.0, 0, 1, 0, 0), (60, 0.0, 40, 0.0, 50, 0.0, 0, 1, 0, 0), (12, 0.0, 60, 0.0, 0, 0.0, 0, 1, 0, 0),
    (40, 0.0, 60, 0.0, 70, 0.0, 1, 1, 0, 0), (8, 0.0, 45, 0.0, 50, 0.0, 1, 1, 0, 0), (5, 1.0, 50, 0.0, 4, 1.0, 1, 1, 0, 0), (90, 0.1, 30, 0.0, 20, 0.0, 1, 1, 0, 0),
])


class Leaf(NamedTuple):
    main: bool


class Branch(NamedTuple):
    feature: int
    limit: float
    below: "Branch | Leaf"
    above: "Branch | Leaf"


def train_tree(rows: np.ndarray, depth: int = 6) -> Branch | Leaf:
    """A decision tree with the smallest Gini impurity at each split; the last column is the label."""
    label = rows[:, -1]
    if depth == 0 or label.min() == label.max():
        return Leaf(bool(label.mean() >= 0.5))
    best = (2.0, 0, 0.0)
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (label[below], label[~below])) / len(rows)
            best = min(best, (impurity, feature, float(limit)))
    _, feature, limit = best
    if best[0] > 1:
        return Leaf(bool(label.mean() >= 0.5))
    below = rows[:, feature] < limit
    return Branch(feature, limit, train_tree(rows[below], depth - 1), train_tree(rows[~below], depth - 1))


@functools.cache
def block_tree() -> Branch | Leaf:
    return train_tree(LABELLED)


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    in_article: bool
    in_other: bool
    heading: bool


def other_part(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element holds something beside the main text: 0, ``HINTED`` or ``NAMED``.
    An article's own header has its title, and ids of its headings and sections tell their topic."""
    if tag in OTHER_PARTS or tag == "header" and not in_article:
        return NAMED
    if not attributes or tag in ("html", "body", "main", "article"):
        return 0
    part = 0
    for name, *values in NAMES.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value.lower() in OTHER_ROLES:
            return NAMED
        if name in ("class", "id") and (OTHER_NAMES.search(value) or not in_article and HEADER_NAMES.search(value)):
            if PART_NAMES.fullmatch(value):
                return NAMED
            if not (name == "id" and in_article and tag in TITLED):
                part = HINTED
    return part


class Open(NamedTuple):
    """An open element, and what holds for the text in it."""

    tag: str
    in_article: bool = False
    in_other: int = 0
    hidden: bool = False
    heading: bool = False
    #: Where the elements are open that a start tag may end here.
    ended: dict[str, int] = {}


def text_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    texts: list[str] = []
    linked: list[str] = []
    opened = [Open("")]
    counts: Counter[str] = Counter()
    in_link = False
    at = 0

    def end_block() -> None:
        if texts:
            words = "".join(texts).split()
            if words:
                links, here = len("".join(linked).split()), opened[-1]
                blocks.append(Block(" ".join(words), len(words), min(1.0, links / len(words)), here.in_article, here.in_other > 0, here.heading))
            texts.clear()
            linked.clear()

    def close(place: int) -> None:
        """End the element at that place and all inside it."""
        end_block()
        counts.subtract(element.tag for element in opened[place:])
        del opened[place:]

    while at < len(html):
        found = PIECES.match(html, at)
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            piece = found[0]
            if (piece[0] != "<" or piece == "<") and not opened[-1].hidden:
                piece = unescape(piece) if "&" in piece else piece
                texts.append(piece)
                if in_link:
                    linked.append(piece)
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
            linked.append(" ")
        elif tag == "br":
            texts.append(" ")
        if tag not in INLINE:
            end_block()
        if closing:
            if counts[tag]:
                close(next(i for i in range(len(opened) - 1, 0, -1) if opened[i].tag == tag))
            continue
        if tag in RAW_END:
            at = RAW_END[tag].search(html, at).end()
            continue
        for other in ENDED.get(tag, ()):
            if other in opened[-1].ended:
                close(opened[-1].ended[other])
        if tag in VOID or attributes.endswith("/"):
            continue
        here = opened[-1]
        part = other_part(tag, attributes, here.in_article)
        hidden = tag in HIDDEN
        if tag in INLINE and not part:
            continue
        end_block()
        # the page's article stands in a layout, an article inside another one is a comment or the like
        clears = tag == "main" or tag == "article" and here.in_other == HINTED and not counts["article"]
        ended = here.ended
        if tag in FENCES:
            ended = {name: place for name, place in ended.items() if name not in FENCES[tag]}
        if tag in ENDABLE:
            ended = ended | {tag: len(opened)}
        opened.append(Open(tag, here.in_article or tag in MAIN_PARTS, 0 if clears else max(here.in_other, part), here.hidden or hidden, here.heading or tag in HEADINGS, ended))
        counts[tag] += 1
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The blocks that the tree takes for main text, joined by empty lines."""
    blocks = text_blocks(html or "")
    around = [(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)]
    kept = []
    for i, block in enumerate(blocks):
        features = (*around[i + 1], *around[i], *around[i + 2], block.in_article, block.in_other, block.heading)
        node = block_tree()
        while isinstance(node, Branch):
            node = node.below if features[node.feature] < node.limit else node.above
        if node.main:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Null or empty html, and pages without main text, give an empty text.  Repeated rows
    and null ids or URLs are kept; an empty table gives no rows; other columns are not read.
    """

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": list(map(main_text, batch["html"]))})

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInPandas(compute, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
