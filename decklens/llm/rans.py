"""Compressed token files with a static range asymmetric numeral system (rANS).

A file holds the ids of consecutive documents.  One frequency table serves all
its blocks of 1,024 ids; each block has its own coder state, words and checksum,
so any block can be decoded alone, and all of them are decoded side by side in
NumPy.  Layout, little-endian: the header fields of ``HEADER``, then the arrays
of ``ARRAYS`` one after the other.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.files import read_files, write_files
from decklens.llm.tokens import default_tokenizer, encoder
from decklens.workspace import run_folder

MAGIC = b"RANS0001"
#: magic, task and number within the task (the files' order), documents, tokens, symbols, blocks, words
HEADER = struct.Struct("<8s7Q")
BLOCK = 1024
#: Frequencies add up to 2^20; states stay in [2^31, 2^63) and move 32 bits at a time.
SCALE = 20
LOW = np.uint64(1 << 31)
FILE_TOKENS = 1 << 22
END_ID = 2


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2^SCALE, each 1 at least."""
    scaled = np.maximum(1, counts * (1 << SCALE) // max(1, counts.sum()))
    over = int(scaled.sum()) - (1 << SCALE)
    if over < 0:
        scaled[np.argmax(scaled)] -= over
    while over > 0:
        most = np.argsort(-scaled)[:over]
        most = most[scaled[most] > 1]
        scaled[most] -= 1
        over -= len(most)
    return scaled.astype(np.uint64)


def compress(ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbols, their frequencies, and each block's state, number of words, checksum and words."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    code_of = np.zeros(len(counts), dtype=np.uint32)
    code_of[symbols] = np.arange(len(symbols))
    codes = code_of[ids]
    freq = frequencies(counts[symbols])
    start = np.cumsum(freq) - freq
    blocks = -(-len(ids) // BLOCK)
    # the last block is filled up with symbol 0; the token count tells where it ends
    codes = np.pad(codes, (0, blocks * BLOCK - len(ids))).reshape(blocks, BLOCK)
    state, used = np.full(blocks, LOW), np.zeros(blocks, dtype=np.int64)
    words = np.zeros((blocks, BLOCK * SCALE // 32 + 2), dtype=np.uint32)
    for column in np.ascontiguousarray(codes.T)[::-1]:
        f = freq[column]
        full = np.flatnonzero(state >= f << np.uint64(63 - SCALE))
        words[full, used[full]] = state[full].astype(np.uint32)
        used[full] += 1
        state[full] >>= np.uint64(32)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + start[column]
    raw = ids.astype("<u4").tobytes()
    sums = np.array([zlib.crc32(raw[i:i + 4 * BLOCK]) for i in range(0, len(raw), 4 * BLOCK)], dtype="<u4")
    # a decoder reads the words last in, first out
    kept = np.arange(words.shape[1]) < used[:, None]
    return symbols.astype("<u4"), freq.astype("<u4"), state, used.astype("<u4"), sums, words[kept]


def decompress(n: int, symbols: np.ndarray, freq: np.ndarray, state: np.ndarray, used: np.ndarray, sums: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ``n`` ids of consecutive blocks; an error if a checksum differs."""
    freq, state = freq.astype(np.uint64), state.astype(np.uint64)
    start = np.cumsum(freq) - freq
    symbol_at = np.repeat(np.arange(len(freq)), freq.astype(np.int64))
    at = np.cumsum(used, dtype=np.int64)
    codes = np.empty((BLOCK, len(state)), dtype=np.int64)
    for column in codes:
        slot = state & np.uint64((1 << SCALE) - 1)
        column[:] = symbol_at[slot]
        state = freq[column] * (state >> np.uint64(SCALE)) + slot - start[column]
        empty = np.flatnonzero(state < LOW)
        at[empty] -= 1
        state[empty] = (state[empty] << np.uint64(32)) | words[at[empty]]
    ids = symbols[codes.T.ravel()[:n]]
    raw = ids.astype("<u4").tobytes()
    if any(zlib.crc32(raw[4 * BLOCK * i: 4 * BLOCK * (i + 1)]) != s for i, s in enumerate(sums)):
        raise ValueError("damaged token file: a block's checksum differs")
    return ids


def pack_file(task: int, number: int, doc_ids: list, lengths: list[int], ids: np.ndarray) -> bytes:
    symbols, freq, state, used, sums, words = compress(ids)
    header = HEADER.pack(MAGIC, task, number, len(doc_ids), len(ids), len(symbols), len(state), len(words))
    known = np.array([d is not None for d in doc_ids], dtype="u1")
    named = np.array([d or 0 for d in doc_ids], dtype="<i8")
    return b"".join([header, *(x.tobytes() for x in (known, named, np.array(lengths, dtype="<u4"), symbols, freq, state.astype("<u8"), used, sums, words.astype("<u4")))])


def unpack_file(content: bytes) -> tuple[int, int, list, np.ndarray, np.ndarray]:
    """Task, number, document ids, document lengths and all ids of one file."""
    magic, task, number, docs, tokens, symbols, blocks, words = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    arrays, at = [], HEADER.size
    for kind, size in (("u1", docs), ("<i8", docs), ("<u4", docs), ("<u4", symbols), ("<u4", symbols), ("<u8", blocks), ("<u4", blocks), ("<u4", blocks), ("<u4", words)):
        arrays.append(np.frombuffer(content, kind, size, at))
        at += arrays[-1].nbytes
    known, named, lengths, *coded = arrays
    return task, number, [int(d) if k else None for k, d in zip(known, named)], lengths, decompress(tokens, *coded)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID, file_tokens: int = FILE_TOKENS) -> None:
    """Write the ids of all texts, an end id after each, in ascending order of doc_id."""
    path, end = tokenizer or default_tokenizer(), np.array([end_id], dtype="<u4").tobytes()

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, number = encoder(path).encode, TaskContext.get().partitionId(), 0
        doc_ids, parts, held = [], [], 0

        def file() -> pd.DataFrame:
            return pd.DataFrame({"content": [pack_file(task, number, doc_ids, [len(p) // 4 for p in parts], np.frombuffer(b"".join(parts), "<u4"))]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= file_tokens:
                    yield file()
                    number, doc_ids, parts, held = number + 1, [], [], 0
        if parts:
            yield file()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_files(ordered.mapInPandas(compute, "content binary"), folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, with ``task``, ``number`` (its file) and ``start_in_file``."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                task, number, doc_ids, lengths, ids = unpack_file(content)
                ends = np.cumsum(lengths, dtype=np.int64)
                yield pd.DataFrame({"doc_id": pd.Series(doc_ids, dtype="object"), "task": task, "number": number, "start_in_file": ends - lengths,
                                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, lengths)]})

    return read_files(spark, folder).select("content").mapInPandas(compute, "doc_id long, task long, number long, start_in_file long, ids binary")


def token_index(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs``, read them back and return each document's
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    Null and empty texts hold the end id alone; rows without a doc_id come first;
    repeated rows are written as often as they occur; an empty table gives no rows;
    other columns are not read.
    """
    folder = run_folder(spark, "token-files")
    write_tokens(docs, f"{folder}/ids", tokenizer)
    (read_tokens(spark, f"{folder}/ids").select("doc_id", "task", "number", "start_in_file", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
     .write.parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")
    # running totals over the files of a task, then over the tasks: both are short lists
    files = index.groupBy("task", "number").agg(F.sum("n_tokens").alias("n"))
    before = (Window.unboundedPreceding, -1)
    tasks = files.groupBy("task").agg(F.sum("n").alias("n")).select("task", F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(*before)), F.lit(0)).alias("task_start"))
    files = (files.select("task", "number", F.coalesce(F.sum("n").over(Window.partitionBy("task").orderBy("number").rowsBetween(*before)), F.lit(0)).alias("file_start"))
             .join(tasks, "task"))
    return index.join(files, ["task", "number"]).select("doc_id", (F.col("task_start") + F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
