"""Benchmark items that leaked into documents, by greedy string tiling.

A document and a test item that share a seed of a few consecutive words are
compared: the longest common passage is marked in both, then the longest of
what is left, and so on.  Passages never overlap and may come in any order, so
an item whose parts were shuffled is still found.  An item counts as leaked
when enough of its words are marked.

Seeds are rolling (Karp-Rabin) hashes; neighbouring seeds at the same distance
make up the longer passages.  The benchmark is read in blocks of bounded size
and every document is compared with every block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, blocks, runs_hash, split_words
from strata.session import checkpoint_root

SEED_WORDS = 5
#: Share of an item's words found in a document that makes it a leak.
MIN_COVERAGE = 0.5
#: Characters of benchmark text that tasks hold at once.
BLOCK_CHARS = 20_000_000

_NO_WORD = np.ones(256, bool)
_NO_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


#: First and last character, in UTF-8, of scripts written without spaces: Thai to Tibetan,
#: Burmese, Khmer, kana, ideographs, their compatibility forms, halfwidth kana, rarer ideographs.
_UNSPACED = [("\u0e00", "\u0fff"), ("\u1000", "\u109f"), ("\u1780", "\u17ff"), ("\u3040", "\u30ff"),
             ("\u3400", "\u9fff"), ("\uf900", "\ufaff"), ("\uff66", "\uff9f"), ("\U00020000", "\U0003ffff")]


def item_words(column: pa.Array) -> Words:
    """Runs of letters and digits; each character of a script without spaces is a word of its own."""
    words = split_words(column, lower=True, separators=_NO_WORD)
    lead = np.flatnonzero(words.data >= 0xE0)
    size = 3 + (words.data[lead] >= 0xF0)
    code = np.zeros(len(lead), np.int64)
    for k in range(4):
        code = code << 8 | np.where(k < size, words.data[np.minimum(lead + k, len(words.data) - 1)], 0)
    number = lambda char: int.from_bytes(char.encode().ljust(4, b"\0"), "big")
    alone = np.zeros(len(lead), bool)
    for first, last in _UNSPACED:
        alone |= (code >= number(first)) & (code <= number(last))
    if not alone.any():
        return words
    cuts = np.union1d(lead[alone], lead[alone] + size[alone])
    starts = np.union1d(words.starts, np.setdiff1d(cuts, words.ends, assume_unique=True))
    ends = np.union1d(words.ends, np.setdiff1d(cuts, words.starts, assume_unique=True))
    return Words(words.data, words.offsets, starts, ends, np.searchsorted(starts, words.offsets), words.hash_bytes(starts, ends))


def tile(pairs: list[tuple[int, int]], seed: int) -> int:
    """Words of the item that greedy tiling marks.

    ``pairs`` are ``(item place, document place)`` of equal windows of ``seed`` words.
    """
    runs: list[tuple[int, int, int]] = []
    for distance, i in sorted((j - i, i) for i, j in pairs):
        if runs and runs[-1][1] == distance and runs[-1][2] == i + seed - 1:
            runs[-1] = (runs[-1][0], distance, i + seed)
        else:
            runs.append((i, distance, i + seed))
    heap = [(a - b, a, distance) for a, distance, b in runs]
    heapq.heapify(heap)
    in_item, in_document = set(), set()
    while heap:
        size, start, distance = heapq.heappop(heap)
        free = [p for p in range(start, start - size) if p not in in_item and p + distance not in in_document]
        if len(free) == -size:
            in_item.update(free)
            in_document.update(p + distance for p in free)
            continue
        for piece in np.split(free, np.flatnonzero(np.diff(free) > 1) + 1):  # what earlier tiles left of it
            if len(piece) >= seed:
                heapq.heappush(heap, (-len(piece), int(piece[0]), distance))
    return len(in_item)


class BenchmarkIndex:
    """Seeds of a block of test items; an item with fewer words than a seed is looked for as a whole."""

    def __init__(self, item_ids: list[int], texts: list[str], min_words: int = 1):
        words = item_words(pa.array(texts, pa.string()))
        at, hashes = words.windows(SEED_WORDS)
        order = np.argsort(hashes, kind="stable")
        self.hashes, at = hashes[order], at[order]
        self.item = np.searchsorted(words.bounds, at, "right") - 1
        self.place = at - words.bounds[self.item]
        self.sizes, self.ids = words.counts, np.array(item_ids, np.int64)
        #: By number of words: sorted hashes of the short items, and the smallest id of each.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in range(min_words, SEED_WORDS):
            own = np.flatnonzero(words.counts == n)
            if len(own):
                own = own[np.argsort(self.ids[own], kind="stable")]
                whole, first = np.unique(runs_hash(words.hashes, words.bounds[own], words.bounds[own] + n), return_index=True)
                self.short[n] = whole, self.ids[own[first]]
        self.listed = np.zeros(1 << 20, bool)
        self.listed[(self.hashes & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def leaks(self, column: pa.Array) -> dict[int, tuple[float, int]]:
        """Best ``(coverage, item id)`` of every text that holds enough of an item."""
        words = item_words(column)
        at, hashes = words.windows(SEED_WORDS)
        near = self.listed[(hashes & np.uint64(0xFFFFF)).astype(np.int64)]
        at, hashes = at[near], hashes[near]
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        many = high - low
        seeds = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
        at = np.repeat(at, many)
        text, item, place = np.searchsorted(words.bounds, at, "right") - 1, self.item[seeds], self.place[seeds]
        order = np.lexsort((place, item, text))
        text, item, place, at = text[order], item[order], place[order], at[order]
        cuts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (item[1:] != item[:-1])]) if len(text) else []
        best: dict[int, tuple[float, int]] = {}
        for a, b in zip(cuts, [*cuts[1:], len(text)]):
            size, own = self.sizes[item[a]], place[a:b]
            reach = SEED_WORDS + np.minimum(np.diff(own), SEED_WORDS).sum()
            if reach >= MIN_COVERAGE * size:  # else no tiling can cover enough
                coverage = tile(list(zip(own.tolist(), at[a:b].tolist())), SEED_WORDS) / size
                found = (coverage, -int(self.ids[item[a]]))
                if coverage >= MIN_COVERAGE:
                    best[int(text[a])] = max(found, best.get(int(text[a]), found))
        for n, (whole, ids) in self.short.items():
            at, hashes = words.windows(n)
            near = np.minimum(np.searchsorted(whole, hashes), len(whole) - 1)
            hit = whole[near] == hashes
            text, ids = np.searchsorted(words.bounds, at[hit], "right") - 1, ids[near[hit]]
            order = np.lexsort((ids, text))
            held, first = np.unique(text[order], return_index=True)
            for k, i in zip(held.tolist(), ids[order][first].tolist()):
                best[k] = max((1.0, -i), best.get(k, (0.0, 0)))
        return {k: (c, -i) for k, (c, i) in best.items()}


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """``(doc_id, contaminated, item_id, coverage)`` of every row of ``docs``.

    ``item_id`` is the test item with the largest share of its words in the
    document, the smallest id among equals, and null for clean documents.
    Words are runs of letters and digits with A-Z lower-cased; in scripts
    without spaces every character is one.  An item of fewer than
    ``SEED_WORDS`` words counts only if all of it is found in one piece, so an
    item of one common word marks every document with that word; ``min_words`` leaves
    such items out, up to the length of a seed.  Null and empty
    texts are clean; benchmark rows with a null id or text are ignored, as are
    columns other than ``doc_id``, ``item_id`` and ``text``.
    """
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if n_blocks > 1:  # stored, so that a row has the same number for every block
        checkpoint_root(docs.sparkSession)
        texts = texts.checkpoint()
    found = []
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows], min_words))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in blocks(batches):
                leaks = index.value.leaks(part["text"])
                best = [leaks.get(i, (0.0, None)) for i in range(part.num_rows)]
                columns = [part["row"], part["doc_id"], pa.array([b[1] for b in best], pa.int64()), pa.array([b[0] for b in best], pa.float64())]
                yield pa.record_batch(columns, ["row", "doc_id", "item_id", "coverage"])

        found.append(texts.mapInArrow(search, "row long, doc_id long, item_id long, coverage double"))
    out = found[0]
    if n_blocks > 1:
        best = F.max(F.struct("coverage", -F.col("item_id"), "item_id")).alias("best")
        out = reduce(DataFrame.union, found).groupBy("row", "doc_id").agg(best).select("doc_id", "best.item_id", "best.coverage")
    return out.select("doc_id", F.col("item_id").isNotNull().alias("contaminated"), "item_id", "coverage")
