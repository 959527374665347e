"""Text quality by co-training on two views of each document.

One classifier sees only statistics of the text, the other only the page's
metadata.  In each round both label the unlabelled documents they are sure of,
and each learns from the other's labels.  Held-out labels then calibrate the two
scores and weigh them against each other, so a view that tells nothing counts for
nothing.  Training runs on bounded samples; scoring is a Spark expression over
every whole document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.sources.tables import read_table

#: About so many labelled, and as many unlabelled, documents are learned from, drawn by a hash of doc_id.
SAMPLE_DOCS = 20_000
ROUNDS = 4
#: Calibrated probability from which a view hands on its own label.
SURE = 0.98
MIN_SCORE = 0.5
PAGE_COLUMNS = ["source", "lang", "n_chars"]
SOURCE_BUCKETS = 32
LANG_BUCKETS = 8


def text_features(text: Column) -> list[Column]:
    """Statistics of the whole text; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.split(F.trim(text), r"\s+")
    lines = F.split(text, "\n")
    n_words = F.size(words).cast("double")
    per_word = lambda pattern: F.log1p(100 * F.regexp_count(text, F.lit(pattern)) / n_words)
    return [
        F.log1p(n_words),
        F.length(text) / n_words / 10,
        F.size(F.array_distinct(words)) / n_words,
        F.size(F.array_distinct(lines)) / F.size(lines),
        F.log1p(F.size(lines) / n_words),
        per_word(r"[#*$%&<>{}\[\]=~^\\@+_]"),
        per_word(r"\|"),
        per_word("!"),
        per_word(r"\p{Lu}{2,}"),
        per_word(r"\p{Nd}+"),
        per_word(r"[.,;:?]"),
    ]


def page_features(docs: DataFrame) -> list[Column]:
    """Source and language, each as one of a fixed number of buckets, and the stated length;
    missing columns and nulls have a bucket of their own."""
    def column(name: str, kind: str) -> Column:
        return F.col(name).cast(kind) if name in docs.columns else F.lit(None).cast(kind)

    def buckets(value: Column, count: int) -> list[Column]:
        bucket = F.when(value.isNull(), 0).otherwise(F.pmod(F.xxhash64(value), F.lit(count - 1)) + 1)
        return [(bucket == i).cast("double") for i in range(count)]

    length = F.log1p(F.greatest(F.coalesce(column("n_chars", "double"), F.lit(0.0)), F.lit(0.0)))
    return [length, length * length / 10, *buckets(column("source", "string"), SOURCE_BUCKETS), *buckets(column("lang", "string"), LANG_BUCKETS)]


class Linear(NamedTuple):
    """A logistic regression: the log-odds are ``bias`` plus the weighted features."""

    weights: np.ndarray
    bias: float

    def odds(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(rows @ self.weights + self.bias, -30, 30)


def fit(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> Linear:
    """Logistic regression by Newton steps, with a squared penalty on standardized weights.
    With labels of one kind only, a constant."""
    if not len(labels) or labels.min() == labels.max():
        return Linear(np.zeros(rows.shape[1]), 0.0 if not len(labels) else 10.0 * (2 * float(labels[0]) - 1))
    mean, spread = rows.mean(axis=0), rows.std(axis=0)
    spread[spread < 1e-9] = np.inf
    scaled = np.column_stack([(rows - mean) / spread, np.ones(len(rows))])
    ridge = np.diag([penalty] * rows.shape[1] + [1e-6])
    w = np.zeros(scaled.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(scaled @ w, -30, 30)))
        hessian = (scaled * (p * (1 - p) + 1e-9)[:, None]).T @ scaled + ridge
        step = np.linalg.solve(hessian, scaled.T @ (labels - p) - ridge @ w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    weights = w[:-1] / spread
    return Linear(weights, float(w[-1] - weights @ mean))


def co_train(views: list[np.ndarray], labels: np.ndarray, held: np.ndarray, rounds: int = ROUNDS) -> list[Linear]:
    """Classifiers of two views and, last, the one that combines their log-odds.

    ``labels`` has 1, 0 or, for unlabelled rows, -1; labelled rows in ``held`` only calibrate.
    If they or the others have labels of one kind only, all labelled rows serve both ends."""
    known, checked = (labels >= 0) & ~held, (labels >= 0) & held
    if any(len(np.unique(labels[part])) < 2 for part in (known, checked)):
        known = checked = labels >= 0
    given = [np.where(known, labels, -1) for _ in views]
    for turn in range(rounds + 1):
        models = [fit(rows[own >= 0], own[own >= 0]) for rows, own in zip(views, given)]
        if turn == rounds:
            break
        for i, (rows, model) in enumerate(zip(views, models)):
            calibrated = fit(model.odds(rows[checked])[:, None], labels[checked])
            odds = calibrated.odds(model.odds(rows)[:, None])
            sure = (labels < 0) & (np.abs(odds) > np.log(SURE / (1 - SURE)))
            given[1 - i] = np.where(sure, odds > 0, given[1 - i])
    both = np.column_stack([m.odds(rows) for m, rows in zip(models, views)])
    return [*models, fit(both[checked], labels[checked])]


def train(docs: DataFrame, labels: DataFrame) -> list[Linear]:
    """Co-train on bounded samples of the labelled and the other documents."""
    marks = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("marked_id")).agg(F.min("quality").cast("int").alias("mark"))
    total, marked = docs.count(), marks.count()
    docs = docs.select("doc_id", "text", *(c for c in PAGE_COLUMNS if c in docs.columns))
    place = F.pmod(F.xxhash64("marked_id"), F.lit(1_000_000)) / 1_000_000
    text, page = text_features(F.col("text")), page_features(docs)
    # a document's id decides whether it is drawn, before any text is read
    ids = docs.select(F.col("doc_id").alias("marked_id")).where("marked_id is not null").distinct().join(marks, "marked_id", "left")
    share = F.when(F.col("mark").isNull(), SAMPLE_DOCS / max(1, total - marked)).otherwise(SAMPLE_DOCS / max(1, marked))
    drawn = ids.where(place < share).select("marked_id", F.coalesce("mark", F.lit(-1)).alias("mark"), (F.crc32(F.col("marked_id").cast("string")) % 4 == 0).alias("held"))
    # the sample is bounded, so it goes to the texts and no text moves
    found = docs.join(F.broadcast(drawn), docs["doc_id"] == drawn["marked_id"]).select("marked_id", "mark", "held", F.array(*text).alias("text_view"), F.array(*page).alias("page_view"))
    # an id counts once, however often it is repeated
    rows = found.dropDuplicates(["marked_id"]).toPandas()
    view = lambda name, size: np.array(rows[name].tolist(), dtype=float).reshape(len(rows), size)
    return co_train([view("text_view", len(text)), view("page_view", len(page))], rows["mark"].to_numpy(), rows["held"].to_numpy(dtype=bool))


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The probability of good quality of each row of ``docs``, learned from ``labels``."""
    text_model, page_model, both = train(docs, labels)

    def odds(model: Linear, features: list[Column]) -> Column:
        terms = [float(w) * f for w, f in zip(model.weights, features) if w]
        return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), sum(terms, F.lit(float(model.bias)))))

    return 1 / (1 + F.exp(-odds(both, [odds(text_model, text_features(F.col("text"))), odds(page_model, page_features(docs))])))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (probability of good quality) and ``kept`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); nulls there are ignored, and
    without any label every score is 0.5 and every document is kept.  Null and empty texts
    are scored like any other; repeated rows and null doc_ids are kept, other columns are not
    read, and an empty table gives an empty result.
    """
    return docs.select("doc_id", quality_score(docs, labels).alias("score")).withColumn("kept", F.col("score") >= MIN_SCORE)


def with_good_quality(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """``docs`` without those that the classifier rejects.  Each row is judged by itself, so no
    text is shuffled, and repeated or missing doc_ids do not matter."""
    return docs.where(quality_score(docs, read_table(spark, tables_folder, "labels")) >= MIN_SCORE)
