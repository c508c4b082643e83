"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a bounded
sample of labelled documents.  A new text is read left to right, always taking
the longest stretch that the sample contains; the fewer such phrases it
needs, the closer it is to that language.  Counts are weighted by the logarithm
of the sample size, as the cross entropy estimate asks, and the cheapest
language wins.

The automata are dense tables, so numpy reads thousands of text segments in
step with one lookup per character and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import blocks, text_bytes
from strata.operators.ranking import top_k_with_ties

UNKNOWN = "und"
#: Labelled documents per language that the sample is taken from, and its bytes.
SAMPLE_DOCUMENTS = 60
SAMPLE_BYTES = 40_000
SEGMENT = 256

_BLANK, _PAD = 0, 1
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Bytes as symbols: letters in lower case and UTF-8 sequences as they are, all else blank.
_SYMBOLS = np.zeros(256, np.uint8)
_SYMBOLS[97:123] = _SYMBOLS[65:91] = np.arange(2, 28)
_SYMBOLS[128:] = np.arange(28, 156)
_N_SYMBOLS = 156


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts with runs of blanks joined, and the bounds of each text."""
    data, offsets = text_bytes(column)
    codes = _SYMBOLS[data]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)
    return codes[keep], np.r_[0, np.cumsum(keep)][offsets]


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    return moves


@dataclass
class LanguageModel:
    """Automata of all languages in one table; a negative entry ends a phrase and starts the next."""

    languages: list[str]
    roots: np.ndarray
    weights: np.ndarray
    codes: np.ndarray
    table: np.ndarray

    @classmethod
    def from_samples(cls, samples: dict[str, np.ndarray]) -> "LanguageModel":
        languages = sorted(samples)
        used = np.unique(np.concatenate([np.array([_BLANK, _PAD], np.uint8), *samples.values()]))
        # symbols that no sample has share the last column
        codes = np.full(_N_SYMBOLS, len(used))
        codes[used] = np.arange(len(used))
        roots, tables, size = [], [], 0
        for language in languages:
            moves = suffix_automaton(codes[samples[language]])
            table = np.full((len(moves), len(used) + 1), -1, np.int64)
            for state, own in enumerate(moves):
                table[state, list(own)] = list(own.values())
            start = np.where(table[0] < 0, 0, table[0])
            table = np.where(table < 0, -(start + size) - 1, table + size)
            table[:, codes[_PAD]] = np.arange(len(moves)) + size
            roots.append(size)
            tables.append(table.astype(np.int32))
            size += len(moves)
        weights = np.array([np.log(len(samples[x]) + 2) for x in languages])
        return cls(languages, np.array(roots), weights, codes.astype(np.int32), np.concatenate(tables) if tables else np.zeros((0, 0)))

    def phrases(self, text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Weighted number of phrases that each text needs in each language."""
        sizes = np.diff(bounds)
        segments = np.maximum(1, -(-sizes // SEGMENT))
        first = np.cumsum(segments) - segments
        padded = np.full(segments.sum() * SEGMENT, self.codes[_PAD], np.int32)
        padded[np.arange(len(text)) + np.repeat(first * SEGMENT - bounds[:-1], sizes)] = self.codes[text]
        steps = np.ascontiguousarray(padded.reshape(-1, SEGMENT).T)
        flat, width = self.table.reshape(-1), self.table.shape[1]
        state = np.repeat(self.roots[:, None], steps.shape[1], axis=1)
        count = np.ones(state.shape, np.int64)
        for step in steps:
            state = flat.take(state * width + step)
            ends = state < 0
            count += ends
            state = np.where(ends, -state - 1, state)
        return np.add.reduceat(count, first, axis=1).T * self.weights


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn every non-null ``lang`` of ``labelled (doc_id, text, lang)`` from a bounded sample.

    The sample takes whole texts of up to ``SAMPLE_DOCUMENTS`` documents per
    language, in an order drawn from their ids, until ``SAMPLE_BYTES`` are
    reached.  Of a text longer than that, only its first ``SAMPLE_BYTES`` are
    learned from, so a sample stays below twice that size.
    """
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    ranked = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    chosen = top_k_with_ties(ranked, ["lang"], "draw", SAMPLE_DOCUMENTS)
    start = F.substring(F.col("text").cast("binary"), 1, SAMPLE_BYTES).alias("start")
    texts = known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("doc_id", "lang", start)
    samples: dict[str, list[np.ndarray]] = {}
    for row in sorted(texts.collect(), key=lambda r: (r.lang, r.doc_id)):
        own = samples.setdefault(row.lang, [])
        if sum(map(len, own)) < SAMPLE_BYTES:
            own.append(symbols(pa.array([row.start.decode(errors="ignore") + "\n"]))[0])
    return LanguageModel.from_samples({k: np.concatenate(v) for k, v in samples.items()})


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)``: the language whose sample explains the whole text best.

    ``score`` is 0.5 for a tie with the second best language and nears 1 as
    the second needs more phrases.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for block in blocks(batches):
            data, offsets = text_bytes(block["text"])
            lettered = np.diff(np.r_[0, np.cumsum(_IS_LETTER[data])][offsets]) > 0
            for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
                lettered[i] = any(map(str.isalpha, block["text"][int(i)].as_py()))
            best, score = np.full(len(lettered), -1), np.zeros(len(lettered))
            if model.languages:
                costs = model.phrases(*symbols(block["text"]))
                winner = costs.argmin(1)
                ordered = np.sort(costs, axis=1)
                second = ordered[:, 1] if len(model.languages) > 1 else ordered[:, 0] * 0 + np.inf
                share = 1 / (1 + ordered[:, 0] / second)
                best, score = np.where(lettered, winner, -1), np.where(lettered, share, 0.0)
            yield pa.record_batch(
                [block["doc_id"], pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
