"""Token ids, packed sequences and token files, against the library and by round trips."""

from __future__ import annotations

import random
import sys
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from decklens.llm import bpe, packing, rans, tokens

PARTS = [" ", "  ", "\n", "a", "b ", ".", "'s", "don't", "1", "é", " ", "<|endoftext|>", "漢", "\x1c", "\x85", "́", "²", "Ċ", " word,", "x.\nY", "aaaa"]
# Made-up documents: null, empty, repeated, several windows long, and with the special token as text.
DOCS = [(4, None), (2, ""), (9, "to be or not to be"), (9, "to be or not to be"), (1, "long words of nonsense \n" * 1500), (3, "<|endoftext|> a"), (None, "no id")]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.default_tokenizer())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in DOCS], "doc_id long, text string, ids string, n int")


def test_both_encoders_equal_the_library_on_random_texts(library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(5000)]
    pairs = bpe.byte_pairs(tokens.default_tokenizer())
    for text, a, b in zip(texts, tokens.encoder(tokens.default_tokenizer()).encode(texts), pairs.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(a, "<u4").tolist() == np.frombuffer(b, "<u4").tolist() == want
        assert pairs.decode(np.array(want, dtype=int)) == library.decode(want, skip_special_tokens=False)


def test_forgotten_pieces_are_encoded_again(library, monkeypatch):
    monkeypatch.setattr(tokens, "CHARS_AT_ONCE", 40)
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(1000)]
    found = tokens.TextEncoder(tokens.default_tokenizer(), known_pieces=5).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_cost_no_python_call_each():
    # made-up text of 20,000 different words
    text, calls = " ".join(f"w{i}" for i in range(20_000)), []
    encoder = tokens.TextEncoder(tokens.default_tokenizer())
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        encoder.encode([text])
    finally:
        sys.setprofile(None)
    assert len(calls) < 2_000


def test_checksums_of_the_round_trip(docs, library):
    def expected(text: str | None) -> tuple:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        return len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(back.encode()).hexdigest()

    found = [tuple(r) for r in bpe.round_trip(docs).collect()]
    assert sorted(found, key=str) == sorted([(i, *expected(text)) for i, text in DOCS], key=str)
    assert bpe.round_trip(docs.where("doc_id > 99")).count() == 0


def test_round_trip_of_documents(docs, library):
    found = bpe.decode(bpe.encode(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["text"], len(r["ids"])) for r in found) == sorted(
        (i or 0, t or "", len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in DOCS)


@pytest.mark.parametrize("counts", [{600: 1000}, {1: 5}, {1023: 10, 1: 3}, {512: 7, 100: 9, 600: 500}, {n: n % 7 + 1 for n in range(1, 1024, 3)}])
def test_windows_are_full_and_without_gaps(counts):
    plan = packing.plan_windows(counts)
    length = np.repeat(list(counts), list(counts.values()))
    sequence, offset = packing.place(plan, length, np.concatenate([np.arange(n) for n in counts.values()]))
    windows = defaultdict(list)
    for n, s, o in zip(length.tolist(), sequence.tolist(), offset.tolist()):
        first = min(n, packing.WINDOW - o)
        windows[s].append((o, first))
        if first < n:
            windows[s + 1].append((0, n - first))
    for pieces in windows.values():
        end = 0
        for start, size in sorted(pieces):
            assert start == end
            end += size
    assert len(windows) == -(-sum(n * k for n, k in counts.items()) // packing.WINDOW)


def test_closest_fill_leaves_the_smallest_slack():
    assert packing.closest_fill({5: 2, 3: 1}, 9) == {5: 1, 3: 1}
    assert packing.closest_fill({4: 9}, 3) == {}


def test_packed_pieces_rebuild_every_document(spark, docs, library):
    pieces = packing.pack(spark, docs).collect()
    rebuilt = defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(p["ids"]) == 4 * p["length"] and p["offset"] + p["length"] <= packing.WINDOW
        if p["doc_id"] != 9:
            rebuilt[p["doc_id"]] += bytes(p["ids"])
    for i, t in DOCS:
        if i != 9:
            assert np.frombuffer(rebuilt[i], "<u4").tolist() == [*library.encode(t or "", add_special_tokens=False).ids, 0]
    assert sum(p["doc_id"] == 9 for p in pieces) >= 2
    assert packing.pack(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 1023, 1024, 1025, 70_000])
def test_token_file_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50257, n), np.full(n, 7), rng.zipf(1.3, n) % 50257):
        content = rans.pack_file(3, 1, [None], [n], ids.astype("<u4"))
        task, number, doc_ids, lengths, back = rans.unpack_file(content + b"\n")
        assert (task, number, doc_ids, lengths.tolist()) == (3, 1, [None], [n]) and (back == ids).all()


def test_a_damaged_token_file_is_noticed():
    content = bytearray(rans.pack_file(0, 0, [1], [3000], np.arange(3000, dtype="<u4")))
    content[-40] ^= 1
    with pytest.raises(ValueError):
        rans.unpack_file(bytes(content))


def test_token_index_counts_all_ids_before(spark, docs, library):
    found = rans.token_index(spark, docs).orderBy("start").collect()
    at = 0
    for row, (i, t) in zip(found, sorted(DOCS, key=lambda d: d[0] or 0), strict=True):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert tuple(row) == (i, at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
    assert rans.token_index(spark, docs.limit(0)).count() == 0
