"""Byte-pair encoding and decoding by dynamic programming over prefixes.

For every prefix of a word there is exactly one token that can end its encoding.
An automaton over the vocabulary lists the tokens that end at each position; the
right one is the token whose predecessor is compatible with it, that is, whose
encoding next to it would not be merged across their border.  Following the last
tokens back from the word's end gives the same ids as merging pairs by rank.
"""

from __future__ import annotations

import functools
import json
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.llm.tokens import TEXTS_AT_ONCE, WORDS, PieceEncoder, default_tokenizer

#: Remembered answers to whether two tokens may stand side by side.
PAIR_ENTRIES = 1_000_000
#: Remembered words and pieces of text; each takes longer to encode here than in the library.
WORD_ENTRIES = 1_500_000
NEVER = float("inf")


class BytePairs(PieceEncoder):
    """Vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        import ahocorasick
        import regex

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, split = settings["model"], settings.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or settings.get("normalizer") or model.get("ignore_merges"):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        super().__init__(settings, WORD_ENTRIES)
        byte_of = {c: i for i, c in self.letters.items()}
        vocabulary = model["vocab"]
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary.items() if t not in self.specials}
        self.bytes_of |= {i: t.encode() for t, i in self.specials.items()}
        self.length = {i: len(t) for t, i in vocabulary.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in self.specials:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.rank[pair] = rank
            self.parts.setdefault(token, pair)
            self.born.setdefault(token, rank)
        self.word_pattern = regex.compile(WORDS)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.compatible = functools.lru_cache(maxsize=PAIR_ENTRIES)(self._compatible)

    def _border(self, token: int, side: int) -> list[tuple[int, float, float]]:
        """The tokens at one end of a token while it is merged, each with the rank
        that makes it and the rank that takes it up."""
        found, until = [], NEVER
        while True:
            born = self.born.get(token, -1)
            found.append((token, born, until))
            if token not in self.parts:
                return found
            token, until = self.parts[token][side], born

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves these two neighbours apart.  Of equal merges the
        leftmost goes first, so one inside the left token beats one across the border."""
        others = self._border(right, 0)
        for a, a_from, a_until in self._border(left, 1):
            for b, b_from, b_until in others:
                rank = self.rank.get((a, b))
                if rank is not None and a_from < rank < a_until and b_from < rank <= b_until:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the vocabulary's letters."""
        last = [-1] * len(word)
        compatible = self.compatible
        for end, (token, length) in self.automaton.iter(word):
            if last[end] < 0:  # a prefix has one last token only
                start = end - length  # the prefix before the token ends here
                if start < 0 or compatible(last[start], token):
                    last[end] = token
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last[end])
            end -= self.length[last[end]]
        return ids[::-1]

    def _encode_words(self, words: list[str]) -> Iterable[bytes]:
        return (array("I", self.encode_word(word)).tobytes() for word in words)

    def _whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts between and at their special tokens."""
        def parts(text: str) -> Iterator[bytes]:
            for part in self.special_pattern.split(text) if self.special_pattern else [text]:
                if part in self.specials:
                    yield array("I", [self.specials[part]]).tobytes()
                else:
                    yield from self._encode_words([w.encode().decode("latin-1").translate(self.letters) for w in self.word_pattern.findall(part)])

        return [b"".join(parts(text)) for text in texts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One vocabulary per Python worker and tokenizer file."""
    return BytePairs(path)


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text.  A null or empty text has no
    ids; repeated rows and null doc_ids are kept; other columns are not read."""
    path = tokenizer or default_tokenizer()

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [np.frombuffer(ids, "<i4") for ids in byte_pairs(path).encode(batch["text"])]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(compute, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and their ``text``; null or no ids give an empty text."""
    path = tokenizer or default_tokenizer()

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=["" if x is None else byte_pairs(path).decode(np.asarray(x)) for x in batch["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(compute, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode all texts: ``doc_id``, ``n_tokens`` and the SHA-256 of the ids
    (decimal, joined by commas) and of the decoded text.

    One pass does both, so each task holds one vocabulary and only checksums leave it.
    A null text counts as empty.  Repeated rows and null doc_ids are kept, and an empty table
    gives an empty result."""
    path = tokenizer or default_tokenizer()

    def checksums(raw: bytes) -> tuple[int, str, str]:
        ids = np.frombuffer(raw, "<u4")
        return len(ids), sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(), sha256(byte_pairs(path).decode(ids).encode()).hexdigest()

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                n_tokens, ids, decoded = zip(*map(checksums, byte_pairs(path).encode(part["text"])))
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_tokens": n_tokens, "ids_sha256": ids, "decoded_sha256": decoded})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        compute, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
