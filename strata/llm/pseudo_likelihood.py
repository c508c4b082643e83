"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the words on both sides of it; the
summed log-probabilities of all words are the document's score.  Predicting
one of millions of words is cut in two: the network predicts the word's class,
and the word's share of its class comes from its own count in the whole corpus.
Classes hold about equal parts of the running text.

The counts are a table with a row for every distinct word.  Frequent words,
whose number is bounded, are looked up in memory; the others are joined.

Training is spread over the corpus.  Every task fits the network to the words
of its documents, then the tasks' parameters are averaged, and the next round
starts from the average and takes other words.  After the last round every
word of every text has been a training example once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, blocks, mix, split_words
from strata.session import checkpoint_root

#: Parts of the vocabulary that classes are made of.
BUCKETS = 1 << 16
CLASSES = 128
INPUTS = 1 << 11
WIDTH = 16
WINDOW = 2
#: Words of one training step lie so far apart, so that they come from many texts.
STRIDE = 16
ROUNDS = 2
BATCH = 256
RATE = 0.1
#: A word is frequent if it is at least one in so many running words; so there are no more than that.
FREQUENT = 1 << 22
#: Words that a task gathers before it counts them.
SLICE = 1_500_000

_SIDES = np.array([[d] for d in range(-WINDOW, WINDOW + 1) if d])


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(48)).astype(np.int64)


def _spaced_inputs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Input numbers of all words with "no word" between the texts, and where each word is among them."""
    places = np.arange(len(words.hashes)) + WINDOW * (words.text_of_word() + 1)
    inputs = np.full(len(places) + WINDOW * len(words.bounds), INPUTS, np.int16)
    inputs[places] = _buckets(words) % INPUTS
    return inputs, places


@dataclass
class WindowModel:
    """Word classes, and the network's parameters in one vector."""

    word_class: np.ndarray
    params: np.ndarray

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views of the parameters: inputs, their scale on each side, outputs, output bias."""
        cuts = np.cumsum([(INPUTS + 1) * WIDTH, len(_SIDES) * WIDTH, WIDTH * CLASSES])
        a, b, c, d = np.split(self.params, cuts)
        return a.reshape(-1, WIDTH), b.reshape(-1, WIDTH), c.reshape(WIDTH, -1), d

    def hidden(self, sides: np.ndarray) -> np.ndarray:
        """Hidden layer for the input numbers of the words on each side."""
        inputs, scale, _, _ = self.parts()
        return np.tanh(sum(inputs.take(side, 0) * s for side, s in zip(sides, scale)))

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Log-probability of every word's class given the words around it."""
        _, _, outputs, bias = self.parts()
        buckets = _buckets(words)
        inputs, places = _spaced_inputs(words)
        out = np.empty(len(buckets))
        for start in range(0, len(buckets), 1024):
            at = slice(start, start + 1024)
            logits = self.hidden(inputs[places[at] + _SIDES]) @ outputs + bias
            logits -= logits.max(1, keepdims=True)
            own = logits[np.arange(len(logits)), self.word_class[buckets[at]]]
            out[at] = own - np.log(np.exp(logits, out=logits).sum(1))
        return out

    def train(self, words: Words, turn: int) -> None:
        """Gradient steps over the words whose turn it is; over all ``ROUNDS`` turns that is every word once."""
        inputs, scale, outputs, bias = self.parts()
        flat, cells = inputs.reshape(-1), np.arange(inputs.size).reshape(inputs.shape)
        targets = self.word_class[_buckets(words)]
        around, places = _spaced_inputs(words)
        ones = np.ones(max(BATCH, CLASSES), np.float32)
        # judged by the place in the text, so that it holds in whatever order the texts come
        own = np.flatnonzero((np.arange(len(targets)) - np.repeat(words.bounds[:-1], words.counts)) % ROUNDS == turn)
        for first in range(STRIDE):
            for start in range(first, len(own), STRIDE * BATCH):
                at = own[start : start + STRIDE * BATCH : STRIDE]
                sides, target = around[places[at] + _SIDES], targets[at]
                near = inputs.take(sides, 0)
                hidden = np.tanh(np.einsum("kbw,kw->bw", near, scale))
                error = hidden @ outputs
                error += bias
                error -= error.max(1, keepdims=True)
                np.exp(error, out=error)
                error *= (1 / (error @ ones[:CLASSES]))[:, None]
                error[np.arange(len(target)), target] -= 1
                step = np.float32(RATE / np.sqrt(len(target)))
                back = (error @ outputs.T) * (1 - hidden**2) * step
                outputs -= step * (hidden.T @ error)
                bias -= step * (ones[: len(target)] @ error)
                change = back * scale[:, None]
                scale -= np.einsum("kbw,bw->kw", near, back)
                np.subtract.at(flat, cells.take(sides, 0).reshape(-1), change.reshape(-1))


@dataclass
class CorpusModel:
    """The network, the log of each class's size, and the counts of words: all in a table, frequent ones in memory."""

    network: WindowModel
    log_size: np.ndarray
    frequent: np.ndarray
    log_times: np.ndarray
    counts: DataFrame


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, times)``: the 64-bit hash of every distinct word and how often it occurs in all texts."""

    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(found.view(np.int64)), pa.array(times)], ["word", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for block in blocks(batches):
            held.append(split_words(block["text"], lower=True).hashes)
            if sum(map(len, held)) >= SLICE:
                yield tally(held)
                held = []
        if held:
            yield tally(held)

    checkpoint_root(docs.sparkSession)
    found = docs.select("text").mapInArrow(count, "word long, times long")
    return found.groupBy("word").agg(F.sum("times").alias("times")).checkpoint()


def _corpus_classes(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Class of each word bucket, the log of each class's size, and the number of running words."""
    bucket = F.shiftrightunsigned("word", 48).alias("bucket")
    rows = counts.groupBy(bucket).agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("words")).collect()
    # every word counts once more than it occurs, and each bucket has a word that never does
    sizes = np.ones(BUCKETS)
    for row in rows:  # at most one row per bucket
        sizes[row.bucket] += row.times + row.words
    order = np.argsort(-sizes, kind="stable")
    share = np.cumsum(sizes[order]) - sizes[order] / 2
    classes = np.empty(BUCKETS, np.int64)
    classes[order] = (share / sizes.sum() * CLASSES).astype(np.int64).clip(max=CLASSES - 1)
    return classes, np.log(np.maximum(np.bincount(classes, sizes, CLASSES), 1)), sum(row.times for row in rows)


def fit_window_model(docs: DataFrame) -> CorpusModel:
    """Train on all ``docs (text)``; a corpus without words gives the untrained network."""
    counts = count_words(docs)
    classes, log_size, total = _corpus_classes(counts)
    rng = np.random.default_rng(3)
    size = (INPUTS + 1) * WIDTH, len(_SIDES) * WIDTH, WIDTH * CLASSES, CLASSES
    params = np.concatenate([rng.normal(0, 0.3, size[0]), np.ones(size[1]), rng.normal(0, 0.1, size[2]), np.zeros(size[3])])
    model = WindowModel(classes, params.astype(np.float32))
    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own, seen = WindowModel(shared.value.word_class, shared.value.params.copy()), 0
            for block in blocks(batches):
                words = split_words(block["text"], lower=True)
                own.train(words, turn)
                seen += len(words.hashes)
            if seen:
                part = TaskContext.get().partitionId()
                yield pa.record_batch([pa.array([part]), pa.array([float(seen)]), pa.array([own.params.tobytes()])], ["part", "words", "params"])

        def average(table: pa.Table) -> pa.Table:
            weights = table["words"].to_numpy()
            total = sum(w * np.frombuffer(p, np.float32) for w, p in zip(weights, table["params"].to_pylist()))
            mean = (total / weights.sum()).astype(np.float32)
            return pa.table({"part": table["part"][:1], "words": pa.array([weights.sum()]), "params": pa.array([mean.tobytes()])})

        schema = "part long, words double, params binary"
        fitted = docs.select("text").mapInArrow(train, schema)
        for groups in (1024, 32, 1):  # average in steps, so no task meets all others' parameters
            fitted = fitted.groupBy(F.pmod("part", F.lit(groups))).applyInArrow(average, schema)
        for row in fitted.collect():
            model = WindowModel(classes, np.frombuffer(row.params, np.float32).copy())
    frequent = counts.filter(F.col("times") * FREQUENT >= total).toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return CorpusModel(model, log_size, words[order], np.log1p(frequent["times"].to_numpy()[order]), counts)


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """``(doc_id, n_words, log_likelihood, mean_log_probability)`` of every whole text.

    Texts without words, null ones too, have a likelihood of 0 and a null
    mean.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.network, model.log_size, model.frequent, model.log_times))
    names = ["row", "word", "n", "doc_id", "n_words", "part"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, log_size, frequent, log_times = shared.value
        first = TaskContext.get().partitionId() << 40
        for block in blocks(batches):
            words = split_words(block["text"], lower=True)
            logs = network.log_probabilities(words) - log_size[network.word_class[_buckets(words)]]
            at = np.searchsorted(frequent, words.hashes)
            known = np.r_[frequent, np.uint64(0)][at] == words.hashes
            known &= at < len(frequent)
            logs[known] += log_times[at[known]]
            row = first + np.arange(block.num_rows)
            first += block.num_rows
            sums = np.diff(np.r_[0.0, np.cumsum(logs)][words.bounds])
            # a text's own row asks for no word; its number, mixed, deals these rows out evenly
            own = [pa.array(x) for x in (row, mix(row.view(np.uint64)).view(np.int64), np.zeros(len(row), np.int64))]
            yield pa.record_batch([*own, block["doc_id"].cast(pa.int64()), pa.array(words.counts, pa.int64()), pa.array(sums)], names)
            text, rare = words.text_of_word()[~known], words.hashes[~known]
            order = np.lexsort((rare, text))
            text, rare = text[order], rare[order]
            cuts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (rare[1:] != rare[:-1])][: len(text)])
            asked = [pa.array(x) for x in (row[text[cuts]], rare[cuts].view(np.int64), np.diff(np.r_[cuts, len(text)]))]
            yield pa.record_batch([*asked, *[pa.nulls(len(cuts), t) for t in (pa.int64(), pa.int64(), pa.float64())]], names)

    parts = docs.select("doc_id", "text").mapInArrow(score, "row long, word long, n long, doc_id long, n_words long, part double")
    share = F.col("n") * F.log1p(F.coalesce("times", F.lit(0)))
    scored = parts.join(model.counts, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.sum(F.coalesce("part", F.lit(0.0)) + share).alias("log_likelihood"),
    )
    return scored.drop("row").withColumn("mean_log_probability", F.try_divide("log_likelihood", "n_words"))
