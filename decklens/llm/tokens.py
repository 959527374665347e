"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space followed by white space or the end belongs to a longer run, which must stay whole.
LONG_RUN = re.compile(r" (?:\s|\Z)")
#: How byte-level tokenizers split a text into words: contractions, then letters,
#: numbers or signs with one space before them, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
TEXTS_AT_ONCE = 100
#: Pieces of text whose ids a ``TextEncoder`` remembers, about 45 bytes each.
KNOWN_PIECES = 1_000_000
#: Characters whose pieces are numbered together, and new pieces per text for the library.
CHARS_AT_ONCE = 1 << 24
PIECES_AT_ONCE = 500


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others from code point 256 on, in order."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@functools.cache
def _word_pattern():
    import regex

    return regex.compile(WORDS)


#: Most pieces: letters, perhaps signs, perhaps letters of the next line.
PLAIN = re.compile(r"([^\W\d_]+)([^\w\s]+)?(?:\n([^\W\d_]+))?")


def words_of(piece: str) -> list[str]:
    """The words of a piece of text that follows a space, the space included."""
    if piece.isalpha():
        return [" " + piece]
    plain = PLAIN.fullmatch(piece)
    if plain:
        letters, signs, more = plain.groups()
        if letters.isalpha() and (more is None or more.isalpha()):
            return [" " + letters, *([signs] if signs else []), *(["\n", more] if more else [])]
    return _word_pattern().findall(" " + piece)


def cut_at_spaces(settings: dict) -> bool:
    """Whether the tokenizer starts a new word at every space before a letter, digit or sign."""
    split = settings.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not settings.get("normalizer")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in settings["added_tokens"]))


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each distinct word once.

    A byte-level tokenizer always starts a new word at a space that is followed by a
    letter, digit or sign, so texts are cut there.  Texts with longer white-space runs
    before a space, pieces with special tokens, and tokenizers of another kind are
    encoded whole.  Subclasses say how: ``_whole`` for texts, ``_encode_words`` for words.
    """

    def __init__(self, settings: dict, cache_entries: int):
        self.specials = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.by_word = cut_at_spaces(settings)
        self.letters = dict(enumerate(byte_letters()))
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.cache_entries = cache_entries

    def _whole(self, texts: list[str]) -> list[bytes]:
        raise NotImplementedError

    def _encode_words(self, words: list[str]) -> Iterable[bytes]:
        """Ids of words written in the vocabulary's letters."""
        raise NotImplementedError

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces, each with a space before it."""
        whole = [p for s in self.specials for p in pieces if s in p]
        self.pieces.update(zip(whole, self._whole([" " + p for p in whole])))
        split = {p: words_of(p) for p in pieces.difference(whole)}
        if len(self.words) > self.cache_entries:
            self.words.clear()
        new = list(set(chain.from_iterable(split.values())).difference(self.words))
        if new:
            written = [w.encode().decode("latin-1").translate(self.letters) for w in new]
            self.words.update(zip(new, self._encode_words(written)))
        known = self.words.__getitem__
        for piece, words in split.items():
            self.pieces[piece] = known(words[0]) if len(words) == 1 else b"".join(map(known, words))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of every text; none for a null or empty one."""
        return [ids for i in range(0, len(texts), TEXTS_AT_ONCE) for ids in self._encode(list(texts[i:i + TEXTS_AT_ONCE]))]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        cut: list[list[str] | None] = [text.split(" ") if text and self.by_word and not LONG_RUN.search(text) else None for text in texts]
        firsts = self._whole([pieces[0] if pieces else text or "" for text, pieces in zip(texts, cut)])
        if len(self.pieces) > self.cache_entries:
            self.pieces.clear()
        rests = [pieces[1:] if pieces else [] for pieces in cut]
        new = set().union(*rests).difference(self.pieces)
        if new:
            self._learn(new)
        return [first + b"".join(map(self.pieces.__getitem__, rest)) for first, rest in zip(firsts, rests)]


class TextEncoder:
    """Ids as the ``tokenizers`` library gives them, without special tokens around the text.

    Texts are cut at spaces as in ``PieceEncoder``.  Arrow numbers the different pieces
    of many texts at once, and only those not seen before go through the library.
    """

    def __init__(self, path: str, known_pieces: int = KNOWN_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            text = file.read()
        settings = json.loads(text)
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary, specials = self.tokenizer.get_vocab(), {t["content"] for t in settings["added_tokens"]}
        letters = byte_letters()
        self.by_piece = cut_at_spaces(settings) and settings["model"].get("type") == "BPE" and vocabulary.keys() >= set(letters)
        #: Tokens that begin with a space, by id.
        self.after_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.after_space[[i for t, i in vocabulary.items() if t.startswith(letters[ord(" ")]) and t not in specials]] = True
        self.known_pieces = known_pieces
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.piece_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _in_parts(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of whole texts from the library, a few texts at once."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(texts[i:i + TEXTS_AT_ONCE], add_special_tokens=False):
                yield np.array(found.ids, dtype="<u4").tobytes()

    def _after_spaces(self, pieces: pa.Array) -> pa.Array:
        """Ids of pieces that each follow a space: in a text of many, the next piece
        starts with the next token that begins with a space."""
        cuts = pa.array([*range(0, len(pieces), PIECES_AT_ONCE), len(pieces)], pa.int32())
        texts = [" " + t for t in pc.binary_join(pa.ListArray.from_arrays(cuts, pieces), pa.scalar(" ", pieces.type)).to_pylist()]
        ids = np.frombuffer(b"".join(self._in_parts(texts)), dtype="<u4")
        ends = np.append(np.flatnonzero(self.after_space[ids]), len(ids)).astype("<i8") * 4
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of every text; none for a null or empty one."""
        found, group, held = [], [], 0
        for text in texts:
            group.append(text or "")
            held += len(group[-1])
            if held >= CHARS_AT_ONCE:
                found += self._encode(group)
                group, held = [], 0
        return found + self._encode(group)

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.by_piece and not LONG_RUN.search(text) for text in texts]
        # no space stands before a text's first piece, nor before a text that stays whole
        firsts = self._in_parts([text.split(" ", 1)[0] if c else text for text, c in zip(texts, cut)])
        split = pc.split_pattern(pa.array([text if c else "" for text, c in zip(texts, cut)], pa.large_string()), " ")
        starts = split.offsets.to_numpy()
        later = np.ones(len(split.values), dtype=bool)
        later[starts[:-1]] = False
        if not later.any():
            return list(firsts)
        if len(self.pieces) > self.known_pieces:
            self._forget()
        # known pieces keep their numbers, new ones count on
        known = len(self.pieces)
        numbered = pa.chunked_array([self.pieces, split.values.filter(pa.array(later))]).dictionary_encode().combine_chunks()
        self.pieces = numbered.dictionary
        if len(self.pieces) > known:
            self.piece_ids = pa.concat_arrays([self.piece_ids, self._after_spaces(self.pieces[known:])])
        _, offsets, ids = self.piece_ids.take(numbered.indices[known:]).buffers()
        # each text has one piece less than the split gave
        ends = np.frombuffer(offsets, "<i8")[starts - np.arange(len(starts))].tolist()
        ids = memoryview(ids)
        return [first + ids[a:b] for first, a, b in zip(firsts, ends, ends[1:])]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer file."""
    return TextEncoder(path)
