"""Packing tokenized documents into fixed windows by minimum bin slack.

Every document is cut into full windows and one shorter tail.  Tails are packed
by their lengths alone: for the longest tail left, a subset-sum over bitsets
finds the other lengths that fill its window closest to capacity.  One such
pattern serves as many windows as the counts allow, so the plan grows with the
number of different lengths (fewer than the window), not with the documents.
Tails that no combination fills exactly are laid end to end and cut.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.tokens import default_tokenizer, encoder
from decklens.workspace import run_folder

WINDOW = 1024
END_ID = 0
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def closest_fill(counts: dict[int, int], room: int) -> Counter:
    """How many tails of which lengths add up to the largest sum within ``room``.

    ``reach[i]`` has bit s set if the first i lengths can add up to s."""
    lengths = sorted((n for n in counts if counts[n] and n <= room), reverse=True)
    reach, mask = [1], (1 << (room + 1)) - 1
    for length in lengths:
        sums, left, step = reach[-1], min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            step = min(step, left)
            sums |= sums << (length * step) & mask
            left, step = left - step, step * 2
        reach.append(sums)
        if sums >> room & 1:
            break
    total, chosen = reach[-1].bit_length() - 1, Counter()
    for i in range(len(reach) - 1, 0, -1):
        while not reach[i - 1] >> total & 1:
            total -= lengths[i - 1]
            chosen[lengths[i - 1]] += 1
    return chosen


class Plan(NamedTuple):
    """Where the k-th tail of each length goes, as ranges of k sorted by (length, first k)."""

    length: np.ndarray
    first: np.ndarray
    per_window: np.ndarray  # tails of this length in one window; 0: laid end to end from ``offset``
    sequence: np.ndarray
    offset: np.ndarray


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> Plan:
    """Patterns for all tails; ``counts`` has the number of tails of each length."""
    left, used, ranges, sequence, rest = dict(counts), Counter(), [], 0, []
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            pattern = closest_fill(left, window - longest)
            left[longest] += 1
            pattern[longest] += 1
            if sum(n * k for n, k in pattern.items()) < window:
                rest.append((longest, left[longest]))
                left[longest] = 0
                break
            times, offset = min(left[n] // k for n, k in pattern.items()), 0
            for n, k in pattern.items():
                ranges.append((n, used[n], k, sequence, offset))
                used[n] += k * times
                left[n] -= k * times
                offset += n * k
            sequence += times
    laid = 0
    for n, count in rest:
        ranges.append((n, used[n], 0, sequence, laid))
        laid += n * count
    return Plan(*np.array(sorted(ranges), dtype=np.int64).reshape(-1, 5).T)


def place(plan: Plan, length: np.ndarray, nth: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the nth tails of the given lengths (from 0)."""
    # one sorted key for (length, nth): lengths are below the window, counts below 2^50
    at = np.searchsorted((plan.length << 50) + plan.first, (length << 50) + nth, side="right") - 1
    k, per = nth - plan.first[at], plan.per_window[at]
    exact, per = per > 0, np.maximum(per, 1)
    laid = plan.offset[at] + k * length
    return (plan.sequence[at] + np.where(exact, k // per, laid // window),
            np.where(exact, plan.offset[at] + k % per * length, laid % window))


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """Every document's ids with the end id, as full windows and a tail.

    ``task`` numbers the task that made the row, ``nth`` counts its earlier tails of
    the same length and ``windows_before`` its earlier full windows."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, tails, windows = encoder(tokenizer).encode, TaskContext.get().partitionId(), Counter(), 0
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += end
                n = len(ids) // 4
                tail = n % window
                cut = 4 * (n - tail)
                rows.append((doc_id, n, ids[:cut], ids[cut:], tail, task, tails[tail], windows))
                tails[tail] += 1
                windows += n // window
            yield pd.DataFrame(rows, columns=["doc_id", "n", "full", "tail", "tail_length", "task", "nth", "windows_before"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        compute, "doc_id long, n long, full binary, tail binary, tail_length long, task long, nth long, windows_before long")


def full_windows(docs: DataFrame, window: int) -> DataFrame:
    """The pieces that fill a sequence alone.  Their sequence ids start at 2^40, above
    those of tails, and count on within each task."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count = batch["n"].to_numpy() // window
            row = np.repeat(np.arange(len(batch)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            size = 4 * window
            rows = batch.iloc[row]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "start": nth * window, "length": window,
                "ids": [ids[i:i + size] for ids, n in zip(batch["full"], count) for i in range(0, n * size, size)],
                "doc_tokens": rows["n"].to_numpy(), "offset": 0,
                "sequence_id": ((rows["task"].to_numpy() + 1) << 40) + rows["windows_before"].to_numpy() + nth})

    return docs.where("n >= %d" % window).select("doc_id", "n", "full", "task", "windows_before").mapInPandas(compute, PIECES)


def placed_tails(tails: DataFrame, plan: Plan, window: int) -> DataFrame:
    """The pieces of all tails; a tail laid across a window's end gives two."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch["tail_length"].to_numpy()
            sequence, offset = place(plan, length, batch["nth"].to_numpy(), window)
            first = np.minimum(length, window - offset)
            out = pd.DataFrame({"doc_id": batch["doc_id"], "start": batch["n"] - length, "length": first,
                                "ids": [x[: 4 * n] for x, n in zip(batch["tail"], first)], "doc_tokens": batch["n"],
                                "sequence_id": sequence, "offset": offset})
            yield out
            cut = first < length
            if cut.any():
                yield out[cut].assign(start=out["start"] + first, length=length[cut] - first[cut], sequence_id=out["sequence_id"] + 1, offset=0,
                                      ids=[x[4 * n:] for x, n in zip(batch["tail"][cut], first[cut])])

    return tails.mapInPandas(compute, PIECES)


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``window`` tokens.

    A piece has its document's id, its start there, its ids (little-endian unsigned
    32-bit), the document's tokens with the end id, and its sequence and offset.
    At most one sequence of the whole result is not full.  Null and empty texts are
    documents of the end id alone; repeated rows and rows without a doc_id are
    packed like any other; an empty table gives no pieces; other columns are not read.
    """
    folder = run_folder(spark, "packing")
    (tokenized(docs, tokenizer or default_tokenizer(), end_id, window)
     .write.option("compression", "zstd").parquet(f"{folder}/tokens"))
    docs = spark.read.parquet(f"{folder}/tokens")
    tails = docs.where("tail_length > 0")
    by_task = tails.groupBy("tail_length", "task").agg(F.count("*").alias("n_tails"))
    earlier = Window.partitionBy("tail_length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # the tasks' counts become offsets, so that each length is numbered through without gathering its tails
    offsets = by_task.select("tail_length", "task", F.coalesce(F.sum("n_tails").over(earlier), F.lit(0)).alias("before"))
    counts = {r["tail_length"]: r["n"] for r in by_task.groupBy("tail_length").agg(F.sum("n_tails").alias("n")).collect()}
    numbered = (tails.select("doc_id", "n", "tail", "tail_length", "task", "nth").join(offsets, ["tail_length", "task"])
                .select("doc_id", "n", "tail", "tail_length", (F.col("nth") + F.col("before")).alias("nth")))
    return full_windows(docs, window).union(placed_tails(numbered, plan_windows(counts, window), window))
