"""Near-duplicate texts by SimHash fingerprints and a binary trie self-join.

Every text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes of
its word shingles.  Texts whose fingerprints differ in few bits are copies with
small edits.  Fingerprints that share their first 32 bits form the top of a
binary trie; the join walks pairs of its nodes together, counts the bits in
which they differ, and leaves a pair as soon as it has too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.components import components, spanning_links
from decklens.workspace import run_folder

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Node pairs walked at once, and fingerprints joined at once (or one trie top, if larger).
PAIRS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 for a text without words.
    A text with fewer words has one shingle, the whole sequence."""
    from xxhash import xxh64_intdigest

    # bytes.lower() and bytes.split() know ASCII letters and white space only
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.array([xxh64_intdigest(x, HASH_SEED) for x in shingles], dtype=">u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's 64 bits as a signed long) of every row."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(compute, "doc_id long, fp long")


def block_orders(max_bits: int) -> list[list[int]]:
    """Orders of a fingerprint's blocks of bits such that any two fingerprints within
    ``max_bits`` bits agree on the first half of one order at least:
    ``2 * max_bits`` blocks, of which ``max_bits`` may differ."""
    blocks = range(2 * max_bits)
    return [[*lead, *(b for b in blocks if b not in lead)] for lead in combinations(blocks, max_bits)]


def reorder(fp: np.ndarray, order: list[int]) -> np.ndarray:
    """The fingerprints' bits with their blocks put into another order."""
    bounds = np.linspace(0, 64, len(order) + 1).astype(int)
    out = np.zeros_like(fp)
    for block in order:
        width = int(bounds[block + 1] - bounds[block])
        part = (fp >> np.uint64(64 - bounds[block + 1])) & np.uint64((1 << width) - 1)
        out = (out << np.uint64(width)) | part
    return out


def trie_join(keys: np.ndarray, top: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of the sorted, distinct ``keys`` that share their first
    ``top`` bits and differ in ``max_bits`` bits at most.

    A trie node is a range of sorted keys.  Pairs of nodes are kept in arrays and
    walked down one bit at a time, the deepest first, so that memory stays bounded.
    """
    starts = np.flatnonzero(np.r_[True, np.diff(keys >> np.uint64(64 - top)) != 0]) if len(keys) else np.zeros(0, int)
    ends = np.r_[starts[1:], len(keys)].astype(int)
    several = ends - starts > 1
    tops = starts[several], ends[several]
    waiting = [(top, *tops, *tops, np.zeros(several.sum(), dtype=np.int8))]
    while waiting:
        depth, a0, a1, b0, b1, errors = waiting.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            left, right = a0[single], b0[single]
            near = (left != right) & (np.bitwise_count(keys[left] ^ keys[right]) <= max_bits)
            if near.any():
                yield left[near], right[near]
            a0, a1, b0, b1, errors = (x[~single] for x in (a0, a1, b0, b1, errors))
        if not len(a0) or depth == 64:
            continue
        if len(a0) > PAIRS_AT_ONCE:
            waiting += [(depth, *(x[i:i + PAIRS_AT_ONCE] for x in (a0, a1, b0, b1, errors))) for i in range(0, len(a0), PAIRS_AT_ONCE)]
            continue
        a_mid, b_mid = (split(keys, start, end, depth) for start, end in ((a0, a1), (b0, b1)))
        same = a0 == b0
        children = [(a0, a_mid, b0, b_mid, errors), (a_mid, a1, b_mid, b1, errors), (a0, a_mid, b_mid, b1, errors + 1)]
        children.append(tuple(x[~same] for x in (a_mid, a1, b0, b_mid, errors + 1)))  # of a node with itself, this is the one before
        a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*children))
        kept = (a1 > a0) & (b1 > b0) & (errors <= max_bits)
        waiting.append((depth + 1, *(x[kept] for x in (a0, a1, b0, b1, errors))))


def split(keys: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Where the bit at ``depth`` turns 1 in each range of keys that agree above it."""
    shift = np.uint64(63 - depth)
    first_one = ((keys[start] >> shift) | np.uint64(1)) << shift
    at = np.searchsorted(keys, first_one)
    return np.clip(at, start, end)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the ``rep`` ids of distinct fingerprints ``fp``, enough
    to connect all pairs within ``max_bits`` bits."""
    orders = block_orders(max_bits)
    top = int(np.linspace(0, 64, 2 * max_bits + 1)[max_bits])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy().view(np.uint64)
            for i, order in enumerate(orders):
                yield pd.DataFrame({"tree": np.int32(i), "key": reorder(fp, order).view(np.int64), "rep": batch["rep"]})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tops(batches, top):
            for _, tree in rows.groupby("tree"):
                keys, reps = tree["key"].to_numpy().view(np.uint64), tree["rep"].to_numpy()
                order = np.argsort(keys)
                keys, reps = keys[order], reps[order]
                for left, right in trie_join(keys, top, max_bits):
                    a, b = spanning_links(reps[left], reps[right])
                    yield pd.DataFrame({"a": a, "b": b})

    placed = prints.mapInPandas(place, "tree int, key long, rep long")
    lead = F.shiftrightunsigned("key", 64 - top)
    return placed.repartition("tree", lead).sortWithinPartitions("tree", lead).mapInPandas(join, "a long, b long")


def whole_tops(batches: Iterator[pd.DataFrame], top: int) -> Iterator[pd.DataFrame]:
    """Sorted rows in chunks that never part rows of one tree and top."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            rows = pd.concat(held, ignore_index=True)
            lead = rows["key"].to_numpy().view(np.uint64) >> np.uint64(64 - top)
            open_ = (rows["tree"].to_numpy() == rows["tree"].iat[-1]) & (lead == lead[-1])
            if not open_.all():
                yield rows[~open_]
            held = [rows[open_]]
    if held:
        yield pd.concat(held, ignore_index=True)


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.  Texts with equal fingerprints are first reduced
    to one, so a text with millions of copies costs one comparison.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Rows without
    a doc_id keep their fingerprint, link nothing and get the component of their
    equals, if any.  Repeated rows stay, an empty table gives an empty result, and
    other columns are not read.
    """
    folder = run_folder(spark, "simhash")
    fingerprints(docs, words).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    distinct = prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("rep"))
    found = components(spark, near_links(distinct, max_bits))
    classes = distinct.join(found, distinct["rep"] == found["node"], "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(classes, "fp", "left").select("doc_id", "fp", "component_id")


def first_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the smallest doc_id.
    Rows without a doc_id stay."""
    later = near_duplicates(spark, docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
