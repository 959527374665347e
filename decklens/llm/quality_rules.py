"""Line-first cleaning: drop bad lines, then documents that lost too much text.

Each line is judged alone by its punctuation, navigation and boilerplate.  What
remains is the cleaned text; a document that keeps less than half of its
characters, or breaks the limits on length and repetition, is rejected.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space, as characters of a pattern: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
#: Most of the words, in percent, that may stand in windows of three words found twice or more.
MAX_REPEATED = 50
MIN_KEPT_TEXT = 0.5
#: Most symbols and exclamation marks of a line, for each of its words.
MAX_MARKS = 0.3
#: Fields between bars, arrows or bullets that make a line navigation.
MIN_FIELDS = 4
NAVIGATION = r"(?: [|»>•·/] [^|»>•·/]*){%d}" % (MIN_FIELDS - 1)
SEPARATOR = r" [|»>•·/](?= )"
#: Most words of a line for each separator, and for each boilerplate phrase.  A longer line only mentions them.
SEPARATOR_WORDS = 8
PHRASE_WORDS = 25
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|terms (?:of (?:use|service)|and conditions)|privacy policy|cookie policy|we use cookies|accept (?:all )?cookies|"
    r"enable javascript|javascript is (?:disabled|required)|click here to|sign up for our newsletter|subscribe to our newsletter|share (?:this )?on (?:facebook|twitter)|"
    r"skip to (?:main )?content|back to top|lorem ipsum)\b")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more.

    The windows' 64-bit hashes are sorted with their positions, which brings equal windows
    together; the positions found are sorted again, and each adds the words that the one
    before did not cover."""
    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))

    def equal_neighbours(w: Column) -> Column:
        return F.filter(w, lambda x, k: (F.get(w, k - 1)["h"] == x["h"]) | (F.coalesce(F.get(w, k + 1)["h"] == x["h"], F.lit(False))))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                           lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    positions = let(F.array_sort(windows), lambda w: F.array_sort(F.transform(equal_neighbours(w), lambda x: x["i"])))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(covered(positions)).cast("long")


def bad_line(line: Column) -> Column:
    """Whether a line fails the rule for punctuation, navigation or boilerplate.
    Menus and phrases count only where they make up much of the line."""
    words = F.regexp_count(line, F.lit(f"[^{SPACE}]+"))
    marks = F.regexp_count(line, F.lit(r"[#*$%&|<>!{}\[\]=~^\\]"))
    menu = line.rlike(NAVIGATION) & (words <= SEPARATOR_WORDS * F.regexp_count(line, F.lit(SEPARATOR)))
    notice = line.rlike(BOILERPLATE) & (words <= PHRASE_WORDS * F.regexp_count(line, F.lit(BOILERPLATE)))
    return (marks > MAX_MARKS * words) | menu | notice


def clean(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of every text, ``base_failed``, ``kept`` and the ``clean_text``.

    A null text counts as empty: no words, failed, not kept, and an empty clean text.
    Blank lines are neither judged nor counted as lost.  Repeated rows and null doc_ids are
    kept; an empty table gives no rows; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = lambda lines: F.aggregate(lines, F.lit(0), lambda n, line: n + F.length(line))
    counted = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", "text",
        F.filter(F.split("text", f"[{SPACE}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"))
    return counted.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        size(F.col("words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        size(F.col("lines")).alias("line_chars"),
        F.filter("lines", lambda line: ~bad_line(line)).alias("good_lines"),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (size(F.col("good_lines")) >= MIN_KEPT_TEXT * F.col("line_chars"))).alias("kept"),
        F.array_join("good_lines", "\n").alias("clean_text"))
