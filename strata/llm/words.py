"""Words of whole Arrow text batches, hashed with numpy.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  Texts stay the UTF-8 bytes that Arrow holds:
word borders and 64-bit word hashes come from a few passes over all bytes of
a batch, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; bounds memory whatever the batch size.
BLOCK_BYTES = 1 << 20
#: Texts worked on at once; their number and a hash share 64 bits.
BLOCK_TEXTS = (1 << 14) - 1
_TEXT_BITS, _HASH_BITS = np.uint64(14), np.uint64(50)

_RNG = np.random.default_rng(20_240_101)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest block needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, BLOCK_BYTES + 1)
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
                for b in (_BASE, _BASE_INVERSE)
            )
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def runs_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, the same wherever the run lies."""
    up, down = _POWERS.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block of texts; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of parts of the text, equal to that of a word with the same bytes."""
        return runs_hash(_BYTE_CODES[self.data], starts, ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every window of ``n`` words that lies in one text."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= n)
        return at, runs_hash(self.hashes, at, at + n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and the offset of each; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False, separators: np.ndarray = IS_SPACE) -> Words:
    """Words of every text; ``lower`` maps A-Z to a-z before hashing, ``separators`` marks bytes between words."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.r_[False, inside]
    after = np.r_[inside, False]
    starts = np.flatnonzero(inside & (~before[:-1] | border[:-1]))
    ends = np.flatnonzero(inside & (~after[1:] | border[1:])) + 1
    hashes = runs_hash(_BYTE_CODES[data], starts, ends)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``BLOCK_BYTES`` of text each; a longer text stands alone."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES, "right")))
            end = min(end, start + BLOCK_TEXTS)
            yield batch.slice(start, end - start)
            start = end


def distinct_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``n``-word shingles of each text, sorted, and the bounds of each text.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    at, hashes = words.windows(n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    starts = words.bounds[short]
    hashes = np.r_[hashes, runs_hash(words.hashes, starts, words.bounds[short + 1])]
    text = np.r_[np.searchsorted(words.bounds, at, "right") - 1, short].astype(np.uint64)
    # the text's number leads each key, so one sort groups the texts and their equal shingles
    keys = np.sort((text << _HASH_BITS) | (hashes >> _TEXT_BITS))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(words.counts) + 1, dtype=np.uint64) << _HASH_BITS)
    return keys << _TEXT_BITS, bounds


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold whole groups of ``key`` each, from batches sorted by it."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key]
        cut = batch.num_rows - 1
        last = keys[cut]
        same = pc.equal(keys, last).to_numpy(zero_copy_only=False)
        cut = int(np.argmax(same))
        if cut or (kept and kept[-1][key][-1] != last):
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)
