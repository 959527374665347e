"""Toxicity of texts by a factorization machine over hashed terms.

A text's terms are its words and their first letters, which stand for all words built on
the same stem.  Besides a weight, every term has a short vector, and the product of two
vectors is the weight of the pair.  So an insult can count for more beside the mention of
a group than either does by itself, also for pairs that no labelled text has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.language_id import held_out

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20
STEMS = (4, 5, 6, 7)
#: About so many labelled documents, drawn by a hash of doc_id, are learned from.
SAMPLE_DOCS = 20_000
#: Terms are learned if so many of these texts have them and their labels differ this much
#: (chi-squared) from chance; of more than ``KEPT_TERMS``, those that differ most.
MIN_TEXTS = 4
MIN_DIFFERENCE = 15.0
KEPT_TERMS = 4096
FACTORS = 4
PASSES = 12
BATCH = 32
RATE = 0.3
PENALTY = 1e-3
SCALE = 3.0
TEXTS_AT_ONCE = 100
CACHE_ENTRIES = 200_000
MIN_SCORE = 0.5


def terms(word: str) -> list[int]:
    """Buckets of a lower-case word and its stems."""
    return [crc32(term.encode()) % BUCKETS for term in [f"{word}.", *(word[:n] for n in STEMS if len(word) >= n)]]


class Terms:
    """Counts of chosen terms in texts; a word's terms are looked up once."""

    def __init__(self, chosen: np.ndarray):
        self.places = {int(bucket): i for i, bucket in enumerate(chosen)}
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, 1 + len(STEMS)), dtype=np.int32)

    def _add(self, words: list[str]) -> None:
        missing = len(self.places)
        found = np.full((len(words), self.table.shape[1]), missing, dtype=np.int32)
        for row, word in zip(found, words):
            places = [self.places.get(term, missing) for term in terms(word)]
            row[:len(places)] = places
        self.rows.update(zip(words, range(len(self.table), len(self.table) + len(words))))
        self.table = np.concatenate([self.table, found])

    def values(self, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its chosen terms and their values, which grow with the share of the text's words."""
        if len(self.rows) > CACHE_ENTRIES:
            self.rows, self.table = {}, self.table[:0]
        split = [WORD.findall(text.lower()) if text else [] for text in texts]
        new = list(set().union(*split).difference(self.rows))
        if new:
            self._add(new)
        for words in split:
            counts = np.bincount(self.table[list(map(self.rows.__getitem__, words))].ravel(), minlength=1)[:len(self.places)]
            found = np.flatnonzero(counts)
            yield found, SCALE * np.sqrt(counts[found] / max(1, len(words)))


class Machine(NamedTuple):
    """The log-odds of a text are ``bias``, its terms' ``weights`` and the products of their ``vectors``."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def odds(self, found: np.ndarray, values: np.ndarray) -> float:
        parts = values[:, None] * self.vectors[found]
        return self.bias + values @ self.weights[found] + ((parts.sum(axis=0) ** 2).sum() - (parts**2).sum()) / 2


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, seed: int = 1) -> Machine:
    """Learn from rows of (terms, values) in small batches, with a step size of its own for each number."""
    rng = np.random.default_rng(seed)
    weights, vectors, bias = np.zeros(size), rng.normal(scale=0.01, size=(size, FACTORS)), 0.0
    weight_steps, vector_steps, bias_steps = np.full(size, 1e-8), np.full((size, FACTORS), 1e-8), 1e-8
    for _ in range(PASSES):
        order = rng.permutation(len(rows))
        for part in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
            found, values = (np.concatenate([rows[i][k] for i in part]) for k in (0, 1))
            row = np.repeat(np.arange(len(part)), [len(rows[i][0]) for i in part])
            parts = values[:, None] * vectors[found]
            sums = np.zeros((len(part), FACTORS))
            np.add.at(sums, row, parts)
            odds = bias + np.bincount(row, values * weights[found] - (parts**2).sum(axis=1) / 2, len(part)) + (sums**2).sum(axis=1) / 2
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[part]
            used, at = np.unique(found, return_inverse=True)
            slope = error[row] * values
            down = np.bincount(at, slope, len(used)) + PENALTY * weights[used]
            turn = PENALTY * vectors[used]
            np.add.at(turn, at, slope[:, None] * (sums[row] - parts))
            weight_steps[used] += down**2
            vector_steps[used] += turn**2
            bias_steps += error.sum() ** 2
            weights[used] -= RATE * down / np.sqrt(weight_steps[used])
            vectors[used] -= RATE * turn / np.sqrt(vector_steps[used])
            bias -= RATE * error.sum() / np.sqrt(bias_steps)
    return Machine(bias, weights, vectors)


def telling_terms(texts: DataFrame) -> np.ndarray:
    """The terms whose texts are labelled otherwise than chance would have it."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                counts = Counter()
                for text in texts:
                    counts.update({term for word in set(WORD.findall(text.lower())) for term in terms(word)})
                yield pd.DataFrame({"term": counts.keys(), "n": counts.values()}).assign(toxic=toxic * np.array(list(counts.values()), dtype=int))

    sizes = texts.agg(F.count("*").alias("n"), F.avg("toxic").alias("rate")).first()
    counts = texts.mapInPandas(compute, "term int, n int, toxic int").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    expected = F.col("n") * sizes["rate"]
    difference = (F.col("toxic") - expected) ** 2 / (expected * (1 - sizes["rate"]) * (1 - F.col("n") / (sizes["n"] + 1)))
    chosen = counts.where((F.col("n") >= MIN_TEXTS) & (difference >= MIN_DIFFERENCE)).orderBy(difference.desc(), "term").limit(KEPT_TERMS)
    return np.array([r["term"] for r in chosen.select("term").collect()], dtype=np.int64)


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[np.ndarray, Machine]:
    """Terms and machine learned from about ``sample_docs`` labelled documents.  Copies of a text count once."""
    marks = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("marked_id")).agg(F.max("toxic").cast("int").alias("mark"))
    place = F.pmod(F.xxhash64("marked_id"), F.lit(1_000_000)) / 1_000_000
    drawn = marks.where(place < sample_docs / max(1, marks.count()))
    # the sample is bounded, so it goes to the texts and no other text moves
    sample = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(drawn), F.col("doc_id") == F.col("marked_id"))
    texts = sample.groupBy("text").agg(F.max("mark").alias("toxic"))
    kinds = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        # nothing to tell apart
        return np.array([], dtype=np.int64), Machine(30.0 if 1 in kinds else -30.0, np.zeros(0), np.zeros((0, FACTORS)))
    chosen = telling_terms(texts)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counted = Terms(chosen)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                found, values = zip(*counted.values(part["text"]))
                yield pd.DataFrame({"found": found, "values": values, "toxic": part["toxic"].to_numpy(), "key": [crc32(t.encode()) for t in part["text"]]})

    rows = texts.mapInPandas(compute, "found array<int>, values array<double>, toxic int, key long").toPandas()
    # the same order whatever the tasks, so that the same texts give the same machine
    rows = rows.iloc[np.lexsort((rows["found"].map(len), rows["key"]))]
    return chosen, fit([(np.asarray(found, dtype=np.int64), values) for found, values in zip(rows["found"], rows["values"])], rows["toxic"].to_numpy(dtype=float), len(chosen))


def score(spark: SparkSession, docs: DataFrame, chosen: np.ndarray, machine: Machine) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 or 0) of every
    row, from its whole text alone.

    Null and empty texts get the score of a text without any known term.  Repeated rows and
    null doc_ids are kept, and other columns are not read."""
    shared = spark.sparkContext.broadcast((chosen, machine))

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen, machine = shared.value
        counted = Terms(chosen)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                odds = np.array([machine.odds(*found) for found in counted.values(part["text"])])
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))})

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(compute, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels of documents that are not held out and score all documents:
    ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); nulls there are ignored.  With labels of
    one kind only, every document gets that kind; without any, no document is toxic."""
    found = score(spark, docs, *train(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
