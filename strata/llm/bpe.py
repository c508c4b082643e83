"""Byte-pair encoding of whole texts, exact and in linear time, and decoding.

A sequence of tokens is what merging by rank would give if and only if every
two neighbours are compatible: merging their joined text never crosses the
border between them.  So a word is encoded by taking the longest token at
each place (found for all places by one Aho-Corasick pass), checking it
against the token before, and stepping back to shorter tokens where a pair
does not fit.

Texts repeat words, so every worker remembers the tokens of recent words.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.words import blocks

#: Words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 700_000
#: Pairs of tokens whose compatibility a worker remembers.
REMEMBERED_PAIRS = 500_000
_LAST = 0x2000
#: White space that ends a word; str.split() would also cut at the controls 1C-1F.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_CONTROLS = re.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    chars = dict(zip(shown, map(chr, shown))) | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [chars[b] for b in range(256)]


class _Fits(dict):
    """Which pairs of tokens are compatible, filled in as pairs are met."""

    def __init__(self, vocabulary: "Vocabulary"):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > REMEMBERED_PAIRS:
            self.clear()
        self[pair] = fit = self.vocabulary.compatible(*pair)
        return fit


class Vocabulary:
    """Tables of a word-end BPE vocabulary given as the JSON text of its tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab, self.suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = {a + b if not a.endswith(self.suffix) else None for a, b in merges}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {ord(c): b for b, c in enumerate(byte_characters())}
        names = [t for t in vocab if t not in made and t not in special] + [a + b for a, b in merges]
        number = {t: i for i, t in enumerate(names)}
        self.ids = [vocab[t] for t in names]
        self.keys = [self._key(t) for t in names]
        base = len(names) - len(merges)
        self.left, self.right = list(range(base)), list(range(base))
        self.merged: dict[tuple[int, int], int] = {}
        self.matches = ahocorasick.Automaton()
        for a, b in merges:
            pair = number[a], number[b]
            self.merged[pair] = len(self.left)
            self.left.append(pair[0])
            self.right.append(pair[1])
        by_key = {key: i for i, key in enumerate(self.keys)}
        for key, i in by_key.items():
            self.matches.add_word(key, (i, len(key)))
        self.matches.make_automaton()
        self.shorter = [next((by_key[k[:n]] for n in range(len(k) - 1, 0, -1) if k[:n] in by_key), -1) for k in self.keys]
        self.lengths = list(map(len, self.keys))
        self.fits = _Fits(self)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = special
        self.special_start = os.path.commonprefix(list(special))
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.known: dict[str, bytes] = {}
        shown = {i: t for t, i in (vocab | special).items()}
        joined = [(shown.get(i, "") + " ").encode() for i in range(max(shown) + 1)]
        self.offsets = np.cumsum([0, *map(len, joined)])
        self.shown = np.frombuffer(b"".join(joined), np.uint8)

    def _key(self, token: str) -> str:
        """The token's bytes as characters, with its word end folded into the last one."""
        ends = token.endswith(self.suffix) and token != self.suffix
        key = token.removesuffix(self.suffix).translate(self.bytes_of) if ends else token.translate(self.bytes_of)
        return key[:-1] + chr(ord(key[-1]) + _LAST) if ends else key

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the joined text of two tokens keeps the border between them."""
        limit = len(self.left)
        while True:
            if self.merged.get((a, b), limit) < limit:
                return False
            if a > b:
                limit, a = a, self.right[a]
                if a == limit:
                    limit, b = b + 1, self.left[b]
                    if b + 1 == limit:
                        return True
            else:
                limit, b = b + 1, self.left[b]
                if b + 1 == limit:
                    limit, a = a, self.right[a]
                    if a == limit:
                        return True

    def encode_piece(self, piece: str) -> list[int]:
        """Token numbers of one piece of a word, as merging by rank gives them."""
        key = piece if piece.isascii() else piece.encode().decode("latin-1")
        key = key[:-1] + chr(ord(key[-1]) + _LAST)
        size = len(key)
        longest = [0] * size
        for end, (token, length) in self.matches.iter(key):  # ends ascend, so the longest match stays
            longest[end + 1 - length] = token
        lengths, fits = self.lengths, self.fits
        tokens, closed = [], set()
        place, token = 0, longest[0]
        while True:
            end = place + lengths[token]
            if end not in closed and (not tokens or fits[tokens[-1], token]):
                tokens.append(token)
                if end == size:
                    return tokens
                place, token = end, longest[end]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                closed.add(place)
                token = tokens.pop()
                place -= lengths[token]

    def encode_word(self, word: str) -> bytes:
        """Packed ids of the text between two white spaces."""
        out, known, ids = [], self.known, self.ids
        for part in self.special_pattern.split(word) if self.special_start in word else (word,):
            if part in self.special:
                out.append(array("H", [self.special[part]]).tobytes())
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for piece in self.pieces.findall(part.lower()):
                packed = known.get(piece)  # a piece is a word of its own
                if packed is None:
                    packed = known[piece] = array("H", [ids[token] for token in self.encode_piece(piece)]).tobytes()
                out.append(packed)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        known = self.known
        words = _SPACE.split(text) if _CONTROLS.search(text) else text.split()
        try:
            packed = b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self.encode_word(word)
            packed = b"".join(map(known.__getitem__, words))
        return np.frombuffer(packed, np.uint16)

    def decode(self, ids: np.ndarray) -> bytes:
        """Written tokens joined by a space, cut out of one buffer by their offsets."""
        if not len(ids):
            return b""
        starts, ends = self.offsets[ids], self.offsets[ids.astype(np.int64) + 1]
        lengths = ends - starts
        stops = np.cumsum(lengths)
        return self.shown[np.arange(stops[-1]) + np.repeat(starts - stops + lengths, lengths)][:-1].tobytes()


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: token ids of every whole text, and the text they decode to.

    ``tokenizer_file`` is read where this is called and its tables travel with
    the tasks.  A null or empty text has no tokens and decodes to an empty
    text.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition.value)
        for block in blocks(batches):
            ids = [words.encode(text or "") for text in block["text"].to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
            decoded = pa.array([words.decode(x) for x in ids], pa.binary()).cast(pa.string())
            yield pa.record_batch([block["doc_id"], lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
