"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

A text's features are its words and the beginnings of its words, hashed.  One
weight vector serves all grades; ordered thresholds cut its sum into grades,
so the chance of exceeding grade k is ``sigmoid(w x - t_k)`` and the expected
severity is the sum of those chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import blocks, split_words

#: Labelled documents that the model is fitted on at most, and features it keeps.
SAMPLE_DOCUMENTS = 8000
FEATURES = 1500
#: Beginnings of words that are features, in bytes.
BEGINNINGS = (4, 5, 6)
#: Documents of the sample that must hold a feature.
MIN_SUPPORT = 3

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, feature)`` of every word and word beginning, with repeats."""
    words = split_words(column, lower=True, separators=_NO_LETTER)
    text, found = words.text_of_word(), [words.hashes]
    texts = [text]
    for size in BEGINNINGS:
        long = np.flatnonzero(words.ends - words.starts > size)
        found.append(words.hash_bytes(words.starts[long], words.starts[long] + size) + np.uint64(size))
        texts.append(text[long])
    return np.concatenate(texts), (np.concatenate(found) >> np.uint64(32)).astype(np.uint32)


@dataclass
class SeverityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, column: pa.Array) -> np.ndarray:
        """Chance of each text to exceed each grade but the last."""
        sums = np.zeros(len(column))
        if len(self.features):
            text, feature = text_features(column)
            listed = np.zeros(1 << 16, bool)
            listed[self.features & 0xFFFF] = True
            near = listed[feature & 0xFFFF]
            text, feature = text[near], feature[near]
            at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
            hit = self.features[at] == feature
            pairs = np.unique(text[hit] * len(self.features) + at[hit])
            sums = np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], len(column))
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -50, 50)))


def _fit(x: np.ndarray, grades: np.ndarray, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by Adam on the summed log loss of all thresholds."""
    top = int(grades.max())
    above = (grades[:, None] > np.arange(top)).astype(np.float32)
    params = np.zeros(x.shape[1] + top, np.float32)
    params[x.shape[1] :] = [2.0, *[0.0] * (top - 1)]  # first threshold, then logarithms of the gaps
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, raw = params[: x.shape[1]], params[x.shape[1] :]
        thresholds = np.cumsum(np.r_[raw[0], np.exp(raw[1:])])
        error = (1 / (1 + np.exp(thresholds - (x @ weights)[:, None])) - above) / len(x)
        down = -error.sum(0)[::-1].cumsum()[::-1]
        slope = np.r_[x.T @ error.sum(1) + decay * weights, down[0], down[1:] * np.exp(raw[1:])].astype(np.float32)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        params -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    raw = params[x.shape[1] :]
    return params[: x.shape[1]], np.cumsum(np.r_[raw[0], np.exp(raw[1:])])


def fit_severity(labelled: DataFrame) -> SeverityModel:
    """Fit grades on ``labelled (doc_id, text, toxic)``; null texts and labels are left out.

    ``toxic`` holds grades from 0 up.  Labels that only tell toxic from clean
    are refined first: toxic documents with more than the median number of
    terms that no clean document has form the upper of two grades.  At most
    about ``SAMPLE_DOCUMENTS`` documents are used, drawn by a hash of their ids.
    Without any toxic document the model calls nothing toxic.
    """
    known = labelled.filter("doc_id IS NOT NULL AND text IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, feature = text_features(block["text"])
            pairs = np.unique((text.astype(np.uint64) << np.uint64(32)) | feature)
            cuts = np.searchsorted(pairs, np.arange(block.num_rows + 1, dtype=np.uint64) << np.uint64(32))
            own = [pairs[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([block["toxic"].cast(pa.int32()), pa.array(own, pa.binary())], ["toxic", "features"])

    rows = drawn.select("toxic", "text").mapInArrow(features, "toxic int, features binary").collect()
    grades = np.array([r.toxic for r in rows], int)
    if not len(rows) or not grades.any():
        return SeverityModel(np.zeros(0, np.uint32), np.zeros(0), np.array([50.0]))
    sets = [np.frombuffer(r.features, np.uint32) for r in rows]
    names = np.unique(np.concatenate([s for s, g in zip(sets, grades) if g]))
    at = [np.searchsorted(names, s[np.isin(s, names, assume_unique=True)]) for s in sets]
    bad = np.bincount(np.concatenate([a for a, g in zip(at, grades) if g]), minlength=len(names))
    clean = np.bincount(np.concatenate([np.zeros(0, int), *(a for a, g in zip(at, grades) if not g)]), minlength=len(names))
    n_bad, n_clean = (grades > 0).sum(), (grades == 0).sum()
    odds = np.log((bad + 0.5) / (n_bad + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    worth = np.where((bad >= MIN_SUPPORT) & (odds > 1), bad * odds, 0)
    chosen = np.sort(np.argsort(-worth, kind="stable")[:FEATURES])
    chosen = chosen[worth[chosen] > 0]
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(rows), len(chosen)), np.float32)
    for i, a in enumerate(at):
        own = place[a]
        x[i, own[own >= 0]] = 1
    if grades.max() == 1:
        telling = x[:, clean[chosen] == 0].sum(1)
        grades = grades + (grades * (telling > np.median(telling[grades > 0]))).astype(int)
    weights, thresholds = _fit(x, grades)
    return SeverityModel(names[chosen], weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``(doc_id, severity, grade, toxic)`` of every document.

    ``severity`` is the expected grade, ``grade`` the highest one that is more
    likely reached than not, and ``toxic`` whether that is above 0.  Null and
    empty texts have no features and come out clean.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            exceed = shared.value.exceed(block["text"])
            grade = (exceed > 0.5).sum(1)
            columns = [block["doc_id"], pa.array(exceed.sum(1)), pa.array(grade, pa.int32()), pa.array(grade > 0)]
            yield pa.record_batch(columns, ["doc_id", "severity", "grade", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, severity double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs``, all columns, without the documents that the model grades above 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.filter(pa.array(~(shared.value.exceed(block["text"]) > 0.5).any(1)))

    return docs.mapInArrow(keep, docs.schema)
