"""Ranked lexical search of many texts in all documents, hybrid of term- and document-at-a-time.

Each task indexes the documents it reads, shard by shard, for the terms of the
searched items only.  For one item, the short posting lists of a shard are added up
term by term.  Their sums then act as one more list with a known greatest value, and
the long lists and it are passed over document by document: lists that together
cannot lift a document among the best are only looked up for documents that the
others brought forward, and lookups stop as soon as a document falls behind.

Every task returns its best documents of each item, so what is shuffled depends on
the number of tasks and items and not on how many documents match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import blocks, split_words

#: Characters of searched items that tasks hold at once.
BLOCK_CHARS = 2_000_000
#: Postings after which a shard is searched and let go.
SHARD_POSTINGS = 2_000_000
#: Lists are short while all of them together hold at most this share of a shard's documents.
SHORT_SHARE = 0.5
#: Documents passed over between two updates of the least score that counts.
STRIDE = 4096
#: Parts in which the best documents of one item are first ranked.
PARTS = 64

_NO_ID = np.iinfo(np.int64).max
_NO_TERM = np.ones(256, bool)
_NO_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Items:
    """A block of searched items; their terms are places in ``vocabulary``."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None]) -> "Items":
        words = split_words(pa.array(texts, pa.string()), lower=True, separators=_NO_TERM)
        vocabulary, place = np.unique(words.hashes, return_inverse=True)
        own = [np.unique(place[a:b], return_counts=True) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        return cls(ids, vocabulary, [t for t, _ in own], [n for _, n in own])

    def postings(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Term, text and number of occurrences of every listed term, and the length of every text."""
        words = split_words(column, lower=True, separators=_NO_TERM)
        if not len(self.vocabulary):
            return *[np.zeros(0, np.int64)] * 3, words.counts
        term = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        hit = self.vocabulary[term] == words.hashes
        keys, times = np.unique(words.text_of_word()[hit] * len(self.vocabulary) + term[hit], return_counts=True)
        return keys % len(self.vocabulary), keys // len(self.vocabulary), times, words.counts


@dataclass
class Corpus:
    """Number of documents with a term, all their terms, and documents per listed term."""

    documents: int
    terms: int
    weights: np.ndarray


def _measure(docs: DataFrame, items: Items) -> Corpus:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value.vocabulary)
        total = np.zeros(size + 2, np.int64)
        for block in blocks(batches):
            term, _, _, lengths = shared.value.postings(block["text"])
            total[:size] += np.bincount(term, minlength=size)
            total[size:] += [(lengths > 0).sum(), lengths.sum()]
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(total[held])], ["term", "n"])

    size = len(items.vocabulary)
    sums = np.zeros(size + 2, np.int64)
    for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[r.term] = r.n
    documents, terms = int(sums[size]), int(sums[size + 1])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in sums[:size]]
    return Corpus(documents, terms, np.array(weights, np.int64))


@dataclass
class Best:
    """The highest scores of one item so far, equal ones by smaller document id."""

    top: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def least(self) -> int:
        """A lower score cannot be among the best any more."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores, scores], np.r_[self.ids, ids]
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]


class Shard:
    """Posting lists of some documents, by term and then by document."""

    def __init__(self, corpus: Corpus, parts: list[tuple[np.ndarray, ...]]):
        term, doc, times, lengths, ids = (list(x) for x in zip(*parts))
        starts = np.cumsum([0, *map(len, ids)])
        term, doc = np.concatenate(term), np.concatenate([d + s for d, s in zip(doc, starts)])
        times, lengths, self.ids = np.concatenate(times), np.concatenate(lengths), np.concatenate(ids)
        order = np.argsort(term, kind="stable")
        self.docs, times = doc[order], times[order]
        self.starts = np.searchsorted(term[order], np.arange(len(corpus.weights) + 1))
        room = 75 + 25 * lengths.astype(np.int64) * corpus.documents // max(corpus.terms, 1)
        self.worth = 1_000_000_000 * times // (1000 * times + 12 * room[self.docs])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Put the documents of this shard that belong there into ``best``."""
        lists = []
        for term, weight in zip(terms.tolist(), weights.tolist()):
            a, b = self.starts[term], self.starts[term + 1]
            if weight and b > a:
                lists.append((self.docs[a:b], self.worth[a:b] * weight))
        lists.sort(key=lambda x: len(x[0]))
        room, sums = SHORT_SHARE * len(self.ids), np.zeros(len(self.ids), np.int64)
        short = 0
        while short < len(lists) and len(lists[short][0]) <= room:
            docs, scores = lists[short]
            sums[docs] += scores
            room -= len(docs)
            short += 1
        docs = np.flatnonzero(sums)
        merged = [(docs, sums[docs])] if len(docs) else []
        self._pass_over([(int(s.max()), d, s) for d, s in merged + lists[short:]], best)

    def _pass_over(self, lists: list[tuple[int, np.ndarray, np.ndarray]], best: Best) -> None:
        lists.sort(key=lambda x: -x[0])
        rest = np.r_[np.cumsum([x[0] for x in lists][::-1])[::-1], 0]  # greatest sum of a list and all weaker ones
        for start in range(0, len(self.ids), STRIDE):
            least = best.least
            leading = int((rest[:-1] >= least).sum())  # the others cannot reach it by themselves
            if not leading:
                return
            scores = np.zeros(min(STRIDE, len(self.ids) - start), np.int64)
            for _, docs, worth in lists[:leading]:
                a, b = np.searchsorted(docs, (start, start + STRIDE))
                scores[docs[a:b] - start] += worth[a:b]
            alive = np.flatnonzero(scores)
            scores = scores[alive]
            for k in range(leading, len(lists)):
                near = scores + rest[k] >= least
                alive, scores = alive[near], scores[near]
                if not len(alive):
                    break
                _, docs, worth = lists[k]
                at = np.minimum(np.searchsorted(docs, alive + start), len(docs) - 1)
                scores = scores + np.where(docs[at] == alive + start, worth[at], 0)
            near = scores >= least
            if near.any():
                best.add(scores[near], self.ids[alive[near] + start])


def _search_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, _measure(docs, items)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, corpus = shared.value
        best = [Best(top) for _ in items.ids]
        parts, size = [], 0

        def finish() -> None:
            shard = Shard(corpus, parts)
            for terms, repeats, found in zip(items.terms, items.repeats, best):
                shard.search(terms, corpus.weights[terms] * repeats, found)

        for block in blocks(batches):
            ids = pc.fill_null(block["doc_id"].cast(pa.int64()), _NO_ID).to_numpy(zero_copy_only=False)
            parts.append((*items.postings(block["text"]), ids))
            size += len(parts[-1][0])
            if size >= SHARD_POSTINGS:
                finish()
                parts, size = [], 0
        if parts:
            finish()
        sizes = [len(b.ids) for b in best]
        if sum(sizes):
            ids, scores = np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])
            item = np.repeat(np.arange(len(best)), sizes)
            item_ids = pa.array(items.ids, pa.int64()).take(pa.array(item))
            columns = [pa.array(item, pa.int64()), item_ids, pa.array(ids, mask=ids == _NO_ID), pa.array(scores)]
            yield pa.record_batch(columns, ["item", "item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "item long, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)`` of the ``top`` best documents for the text of every item.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII, with A-Z
    lower-cased.  A term counts more the fewer documents hold it, the more often a
    document repeats it and the shorter the document is; scores are whole numbers, the
    same on any cluster.  Only scores above 0 count, and equal ones rank by ascending
    ``doc_id``, null last.  Null and empty texts have no terms: such documents are never
    found, such items find nothing.  Every row of ``items`` is an item of its own, also
    when it repeats another, and every row of ``docs`` a document.  Columns other than
    ``item_id``, ``doc_id`` and ``text`` are ignored.
    """
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = []
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).select("item_id", "text").collect()
        part = _search_block(docs, Items.of([r.item_id for r in rows], [r.text for r in rows]), top)
        found.append(part.withColumn("block", F.lit(block)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")
    near = Window.partitionBy("block", "item", "part").orderBy(*order)
    final = Window.partitionBy("block", "item").orderBy(*order)
    best = reduce(DataFrame.union, found).select("*", part).withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
