"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document when a measure of its text exceeds a cutoff.  For
every measure and text-length stratum the cutoff is the lowest one for which
an exact binomial test on the documents labelled good shows that it rejects
at most the allowed share of them.  The level of the tests is divided by
their number, so all cutoffs hold together; where the labels are too few to
prove anything, there is no cutoff and nothing is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import IS_SPACE, blocks, split_words

MEASURES = ("symbol_share", "repeat_share", "duplicate_line_share", "capital_share")
#: Upper word counts of the strata; the last has no end.
STRATA = (200, 1000)
#: Cutoffs tried for each measure: shares of 1/GRID apart.
GRID = 20
MIN_WORDS = 50

_SYMBOL, _CAPITAL = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[65:91] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole text that the rules use; a null text counts nothing.

    ``n_dup_lines`` are lines with a word that equal an earlier line;
    ``n_repeat_words`` are words in three-word windows found at least twice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block["text"])
            total = lambda marks: np.diff(np.r_[0, np.cumsum(marks)][words.offsets])
            begins = (words.data & 0xC0) != 0x80
            at, hashes = words.windows(3)
            text = np.searchsorted(words.bounds, at, "right") - 1
            keys = hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            again = at[order[np.r_[False, same] | np.r_[same, False]]] if len(at) else at
            repeated = np.zeros(len(words.hashes) + 2, bool)
            for k in range(3):
                repeated[again + k] = True
            lines, doubles = [], []
            for value in block["text"].cast(pa.binary()).to_pylist():
                own = [x for x in (value or b"").split(b"\n") if x.strip()]
                lines.append(len(own))
                doubles.append(len(own) - len(set(own)))
            columns = [
                words.counts, total(begins & ~IS_SPACE[words.data]), total(_SYMBOL[words.data]), doubles,
                np.diff(np.r_[0, np.cumsum(repeated)][words.bounds]), lines, total(_CAPITAL[words.data]),
            ]
            yield pa.record_batch([block["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *_COUNTS])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS))


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "capital_share": share("n_capitals", "word_chars"),
    }


def _stratum() -> Column:
    return reduce(lambda column, limit: column + (F.col("n_words") >= limit).cast("int"), STRATA, F.lit(0))


def binomial_tail(n: int, k: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    terms = (
        math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p))
        for i in range(k + 1)
    )
    return min(1.0, math.fsum(terms))


def certified_cutoffs(good: DataFrame, max_false_rejection: float = 0.02, level: float = 0.05) -> dict[tuple[int, str], float]:
    """Cutoff of each ``(stratum, measure)`` that some labelled evidence supports.

    ``good`` has the counts of all documents labelled good.  With confidence
    ``1 - level``, all rules together reject at most ``max_false_rejection`` of
    the good documents of any stratum.
    """
    each = max_false_rejection / len(MEASURES)
    tests = GRID * len(MEASURES) * (len(STRATA) + 1)
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in _measures().items())))
    cells = (
        good.select(_stratum().alias("stratum"), pairs.alias("pair"))
        .groupBy("stratum", "pair.measure", F.ceil(F.col("pair.value") * GRID).cast("int").alias("cell"))
        .count()
        .collect()
    )
    cutoffs = {}
    for key in {(r.stratum, r.measure) for r in cells}:
        counts = {r["cell"]: r["count"] for r in cells if (r.stratum, r.measure) == key}
        total = sum(counts.values())
        for cell in range(1, GRID + 1):  # a value above cell / GRID lies in a later cell
            rejected = sum(n for c, n in counts.items() if c > cell)
            if rejected <= each * total and binomial_tail(total, rejected, each) <= level / tests:
                cutoffs[key] = cell / GRID
                break
    return cutoffs


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the text counts, ``base_failed`` and ``kept`` of every document.

    ``base_failed`` marks texts under fifty words or mostly made of repeated
    three-word windows.  ``labels`` has ``doc_id`` and ``quality``, 1 for good;
    the labelled documents must be among ``docs``.  Null and empty texts fail
    the base rule.  Other columns are ignored.
    """
    counts = text_counts(docs)
    good = labels.filter("quality = 1").select("doc_id").distinct()
    # joined after counting, so that counts are shuffled and texts are not
    cutoffs = certified_cutoffs(counts.join(good, "doc_id", "left_semi").filter(f"n_words >= {MIN_WORDS}"))
    measures = _measures()
    broken = [(_stratum() == stratum) & (measures[name] > cutoff) for (stratum, name), cutoff in sorted(cutoffs.items())]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn(
        "kept", ~(F.col("base_failed") | reduce(lambda a, b: a | b, broken, F.lit(False)))
    )
