"""Removal of long word passages that also occur earlier in the corpus.

Two equal passages of ``MATCH`` words need not start at the same offset
modulo anything, but a difference cover makes them meet: the offsets in
``COVER`` hold every difference modulo ``PERIOD``, so within the first
``PERIOD`` words of the match there is a place whose offset is in the cover
in both documents.  Only windows of ``ANCHOR`` words at cover offsets, four in
thirteen, are hashed and compared over the whole corpus.

Passages around a shared anchor are then extended: every ``MATCH``-word window
that holds one is hashed and only its earliest occurrence stays.

Hashes travel packed, one row for each input slice and bucket.  Before they
do, equal hashes of a slice are merged, so a passage that a third of all
documents share costs each bucket one entry per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, blocks, mix, runs_hash, split_words

MATCH = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = MATCH - PERIOD + 1
#: Hashes that a task gathers before it packs and sends them.
SLICE = 1_500_000
#: Parts that hashes are dealt over at least; more come with more shuffle partitions and more text.
MIN_BUCKETS = 32
#: Bytes of text for each part at most, as a task holds all hashes of a part at once.
BUCKET_BYTES = 32_000_000

_ENTRIES = "bucket long, docs binary, counts binary, positions binary, hashes binary"
_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _pack(bucket: np.ndarray, doc: np.ndarray, position: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    """One row per bucket with its documents, their numbers of entries, and the entries."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc, position = bucket[order], doc[order], position[order].astype(np.uint32)
    cuts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)] if len(bucket) else np.zeros(1, int)
    hashes = hashes if hashes is None else hashes[order]
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        runs = np.r_[0, np.flatnonzero(doc[a + 1 : b] != doc[a : b - 1]) + 1]
        counts = np.diff(np.r_[runs, b - a]).astype(np.uint32)
        own = None if hashes is None else hashes[a:b].tobytes()
        rows.append((int(bucket[a]), doc[a:b][runs].tobytes(), counts.tobytes(), position[a:b].tobytes(), own))
    columns = list(zip(*rows)) or [()] * 5
    types = [pa.int64(), *[pa.binary()] * 4]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "docs", "counts", "positions", "hashes"])


def _unpack(table: pa.Table, hash_type: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    joined = lambda name, kind: np.frombuffer(b"".join(table[name].drop_null().to_pylist()), kind)
    return np.repeat(joined("docs", np.int64), joined("counts", np.uint32)), joined("positions", np.uint32), joined("hashes", hash_type)


def _by_document(doc: np.ndarray, position: np.ndarray) -> pa.Table:
    order = np.argsort(doc, kind="stable")
    doc, position = doc[order], position[order]
    cuts = np.r_[0, np.flatnonzero(doc[1:] != doc[:-1]) + 1, len(doc)] if len(doc) else np.zeros(1, int)
    lists = [position[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({"doc": pa.array(doc[cuts[:-1]], pa.int64()), "positions": pa.array(lists, pa.binary())})


def _gather(
    batches: Iterator[pa.RecordBatch],
    entries: Callable[[pa.RecordBatch, Words], tuple[np.ndarray, np.ndarray]],
    send: Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    """Collect ``(word number, hash)`` entries of many texts and send them by slices."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for block in blocks(batches):
        words = split_words(block["text"])
        at, hashes = entries(block, words)
        text = np.searchsorted(words.bounds, at, "right") - 1
        held.append((block["doc"].to_numpy()[text], at - words.bounds[text], hashes))
        if sum(len(x[0]) for x in held) >= SLICE:
            yield from send(*map(np.concatenate, zip(*held)))
            held = []
    if held:
        yield from send(*map(np.concatenate, zip(*held)))


def _first_of_equal(hashes: np.ndarray, *ties: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order, whether each sorted entry is the first of its hash, and whether it has equals."""
    order = np.lexsort((*ties[::-1], hashes)) if ties else np.argsort(hashes)
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]] if len(order) else np.zeros(0, bool)
    return order, new, ~new | ~np.r_[new[1:], True][: len(new)]


def _shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """``(doc, positions)``: where anchors lie that occur at least twice in the corpus."""

    def cover(_: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
        at, _ = np.arange(len(words.hashes)), None
        place = at - np.repeat(words.bounds[:-1], words.counts)
        left = np.repeat(words.bounds[1:], words.counts) - at
        long = np.repeat(words.counts >= MATCH, words.counts)
        at = at[_IN_COVER[place % PERIOD] & (left >= ANCHOR) & long]
        return at, runs_hash(words.hashes, at, at + ANCHOR)

    def send(doc: np.ndarray, position: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, new, shared = _first_of_equal(hashes)
        ask, known = np.sort(order[new]), np.sort(order[shared])
        bucket = (hashes[ask] >> np.uint64(32)) % np.uint64(buckets)
        yield _pack(bucket.astype(np.int64), doc[ask], position[ask], hashes[ask].astype(np.uint32))
        yield _pack(mix(doc[known].view(np.uint64)).astype(np.int64) % buckets, doc[known], position[known], None)

    def meet(table: pa.Table) -> pa.Table:
        doc, position, hashes = _unpack(table.filter(table["hashes"].is_valid()), np.uint32)
        order, _, shared = _first_of_equal(hashes)
        known_doc, known_position, _ = _unpack(table.filter(table["hashes"].is_null()), np.uint32)
        hit = order[shared]
        return _by_document(np.r_[doc[hit], known_doc], np.r_[position[hit], known_position])

    packed = docs.mapInArrow(lambda batches: _gather(batches, cover, send), _ENTRIES)
    return packed.groupBy("bucket").applyInArrow(meet, "doc long, positions binary")


def _marks(block: pa.RecordBatch, words: Words) -> np.ndarray:
    """Word numbers of the positions that the block lists for its texts."""
    found = []
    for start, lists in zip(words.bounds, block["lists"].to_pylist()):
        if lists:
            found.append(start + np.frombuffer(b"".join(lists), np.uint32))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _around(marks: np.ndarray, n: int, before: int, after: int) -> np.ndarray:
    """Whether each of ``n`` places lies in ``[mark - before, mark + after)`` of any mark."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.maximum(marks - before, 0), 1)
    np.add.at(edges, np.minimum(marks + after, n), -1)
    return np.cumsum(edges[:n]) > 0


def _later_windows(docs: DataFrame, anchors: DataFrame, buckets: int) -> DataFrame:
    """``(doc, positions)``: starts of windows whose words also start earlier in the corpus."""

    def windows(block: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
        near = _around(_marks(block, words), len(words.hashes), PERIOD - 1, 1)
        left = np.repeat(words.bounds[1:], words.counts) - np.arange(len(near))
        at = np.flatnonzero(near & (left >= MATCH))
        return at, runs_hash(words.hashes, at, at + MATCH)

    def send(doc: np.ndarray, position: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, new, _ = _first_of_equal(hashes, doc, position)
        ask, later = np.sort(order[new]), np.sort(order[~new])
        yield _pack((hashes[ask] % np.uint64(buckets)).astype(np.int64), doc[ask], position[ask], hashes[ask])
        yield _pack(mix(doc[later].view(np.uint64)).astype(np.int64) % buckets, doc[later], position[later], None)

    def meet(table: pa.Table) -> pa.Table:
        doc, position, hashes = _unpack(table.filter(table["hashes"].is_valid()), np.uint64)
        order, new, _ = _first_of_equal(hashes, doc, position)
        known_doc, known_position, _ = _unpack(table.filter(table["hashes"].is_null()), np.uint64)
        return _by_document(np.r_[doc[order[~new]], known_doc], np.r_[position[order[~new]], known_position])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # filtered here, not in the plan, so that this join and the last one share one shuffle of the texts
        yield from _gather((b.filter(b["lists"].is_valid()) for b in batches), windows, send)

    packed = _with_lists(docs, anchors).mapInArrow(search, _ENTRIES)
    return packed.groupBy("bucket").applyInArrow(meet, "doc long, positions binary")


def _with_lists(docs: DataFrame, positions: DataFrame) -> DataFrame:
    lists = positions.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("positions").alias("lists"))
    return docs.join(lists, docs["doc"] == F.col("_doc"), "left").drop("_doc")


def bucket_count(docs: DataFrame) -> int:
    """Parts to deal the hashes of all texts over, so that none outgrows a task."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(MIN_BUCKETS, partitions // 4, -(-size // BUCKET_BYTES))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: texts without the passages that occur earlier.

    A word goes if any window of ``MATCH`` words around it also starts earlier:
    in a document with a smaller id, or before it in the same document.
    Windows are judged on the texts as given.  Words that stay are joined by
    one space; a null text has no words.  ``doc_id`` must be unique; rows with a
    null id keep all their words and do not count as earlier.  Other columns
    are ignored.
    """
    buckets = bucket_count(docs)
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    named = texts.filter("doc IS NOT NULL")
    later = _later_windows(texts, _shared_anchors(named, buckets), buckets)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block["text"])
            gone = _around(_marks(block, words), len(words.hashes), 0, MATCH)
            removed = np.diff(np.r_[0, np.cumsum(gone)][words.bounds])
            kept = []
            for text, n, a, b in zip(block["text"].cast(pa.binary()).to_pylist(), removed, words.bounds[:-1], words.bounds[1:]):
                own = (text or b"").split()
                kept.append(b" ".join(own if not n else [w for w, x in zip(own, gone[a:b].tolist()) if not x]))
            yield pa.record_batch(
                [block["doc"], pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return _with_lists(texts, later).mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")
