"""Language identification by known words, backing off to character n-grams.

A known word scores its log frequency in each language.  An unseen word is
scored by its character n-grams, from the longest size that has any known ones
down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: About so many different labelled texts of each language, drawn by a hash of the text, are learned from.
SAMPLE_TEXTS = 1000
#: The most frequent words and n-grams kept of each language; they bound the model's size.
KEPT_WORDS = 10_000
KEPT_GRAMS = 10_000
LONGEST_GRAM = 5
TEXTS_AT_ONCE = 100
CACHE_ENTRIES = 200_000
MIN_SCORE = 0.5


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between blanks; single letters without them."""
    padded = f" {word} " if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


class LanguageModel:
    """Log frequencies of words and character n-grams in every language.

    Known words and n-grams are rows of one table of scores; unseen words get rows of
    their own when they first occur."""

    def __init__(self, words: dict[str, Counter]):
        """``words`` has each language's word counts."""
        self.languages = sorted(words)
        self.known, scores = {}, []
        self._learn(self.known, scores, {lang: words[lang] for lang in self.languages}, KEPT_WORDS)
        self.grams: dict[str, int] = {}
        for size in range(LONGEST_GRAM, 0, -1):
            counts: dict[str, Counter] = {lang: Counter() for lang in self.languages}
            for lang in self.languages:
                for word, n in words[lang].items():
                    for gram in grams(word, size):
                        counts[lang][gram] += n
            self._learn(self.grams, scores, counts, KEPT_GRAMS)
        self.scores = np.concatenate([*scores, np.zeros((1, len(self.languages)))])  # the last row: nothing known
        self.rows = dict(self.known)
        self.table = self.scores

    def _learn(self, rows: dict[str, int], scores: list, counts: dict[str, Counter], kept: int) -> None:
        """Add the most frequent keys of each language, with the log of their smoothed shares."""
        most = [dict(counts[lang].most_common(kept)) for lang in self.languages]
        keys = sorted({key for c in most for key in c})
        first = sum(map(len, scores))
        rows.update(zip(keys, range(first, first + len(keys))))
        found = np.full((len(keys), len(most)), 0.5)
        for i, c in enumerate(most):
            found[[rows[key] - first for key in c], i] += list(c.values())
        scores.append(np.log(found / np.maximum(found.sum(axis=0), 1e-9)))

    def _back_off(self, word: str) -> list[int]:
        """Rows of an unseen word's longest n-grams that have any known ones."""
        for size in range(LONGEST_GRAM, 0, -1):
            found = [self.grams[g] for g in grams(word, size) if g in self.grams]
            if found:
                return found
        return [len(self.scores) - 1]

    def _add(self, words: list[str]) -> None:
        """Give unseen words the mean score of their n-grams."""
        found = [self._back_off(word) for word in words]
        sizes = np.array(list(map(len, found)))
        sums = np.add.reduceat(self.scores[[row for rows in found for row in rows]], np.cumsum(sizes) - sizes)
        self.rows.update(zip(words, range(len(self.table), len(self.table) + len(words))))
        self.table = np.concatenate([self.table, sums / sizes[:, None]])

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its probability; ``und`` and 0 without letters."""
        split = [LETTERS.findall(text.lower()) if text and self.languages else [] for text in texts]
        if len(self.rows) > len(self.known) + CACHE_ENTRIES:
            self.rows, self.table = dict(self.known), self.scores
        new = list(set().union(*split).difference(self.rows))
        if new:
            self._add(new)
        results = []
        for text, words in zip(texts, split):
            if not words:
                results.append((UNKNOWN, 0.0))
                continue
            total = self.table[list(map(self.rows.__getitem__, words))].sum(axis=0)
            if not total.any() and not any(map(str.isalpha, text)):  # number signs such as ½ or ²
                results.append((UNKNOWN, 0.0))
                continue
            best = int(total.argmax())
            results.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return results


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """A model from the rows of ``docs`` that have a ``text`` with letters and a ``lang``.

    Copies of a text count once, so each language with such rows gives a sample, whatever
    is repeated.  The words of this bounded sample are counted on the executors, and each
    language's most frequent words reach the driver."""
    labelled = docs.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("text", "lang")
    different = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, sample_texts / n))), F.col("lang"))
    drawn = (labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40) < share).distinct()
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word")))
    counts = drawn.groupBy("lang", "word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    words: dict[str, Counter] = {}
    for row in counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= KEPT_WORDS).collect():
        words.setdefault(row["lang"], Counter())[row["word"]] = row["n"]
    return LanguageModel(words)


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text alone.

    A null text and one without letters are ``und`` with score 0; so is every text if the
    model has no languages.  Repeated rows and null doc_ids are kept, and an empty table gives
    an empty result."""
    shared = spark.sparkContext.broadcast(model)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                lang, score = zip(*shared.value.predict(part["text"]))
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": lang, "score": score})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(compute, "doc_id long, lang_pred string, score double")


def held_out() -> F.Column:
    """A fifth of all documents, by a checksum of the doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and predict all:
    ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    found = identify(spark, docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def with_known_language(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language cannot be told: no letters, or no language
    with a probability of ``MIN_SCORE``.  Each row is judged by its own text and keeps its
    place, so no text is shuffled, and repeated or missing doc_ids do not matter."""
    shared = spark.sparkContext.broadcast(train(docs.where(~held_out())))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = shared.value.predict(part.column("text").to_pylist())
                yield part.filter(pa.array([lang != UNKNOWN and score >= MIN_SCORE for lang, score in found]))

    return docs.mapInArrow(compute, docs.schema)
