"""Ranked search against scoring every document on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import search
from strata.llm.search import Best, Corpus, Items, Shard, rank_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS = "doc_id long, text string, score string, part string"  # the last two clash with working columns


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        found = []
        for i, bag in bags:
            room = 75 + 25 * sum(bag.values()) * n_docs // total
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                score += weight * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * room)) if bag[t] else 0
            if score > 0:
                found.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    rnd = random.Random(11)
    words = ["".join(rnd.choice("abcdeéo7日") for _ in range(rnd.randint(1, 4))) for _ in range(300)]
    say = lambda n: " ".join(rnd.choice(words[: rnd.choice([5, 40, 300])]) for _ in range(n))
    docs = [None, "", "...", "A", "a-a, a!", say(4000)] + [say(rnd.randint(1, 60)) for _ in range(700)]
    docs += docs[-30:]  # equal texts have equal scores
    items = [None, "", "unheard", say(3), "a a a " + say(5)] + [say(25).upper() for _ in range(12)]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("chars", [2_000_000, 300])
def test_ranking_equals_scoring_every_document(spark, tables, monkeypatch, chars):
    docs, items = tables
    monkeypatch.setattr(search, "BLOCK_CHARS", chars)
    rows = rank_documents(
        spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        top=20,
    ).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in rows) == score_all(docs, items, 20)


@pytest.mark.parametrize("stride, short_share", [(16, 0.5), (16, 0.0), (100, 50.0)])
def test_skipping_loses_no_document(tables, monkeypatch, stride, short_share):
    docs, queries = tables
    monkeypatch.setattr(search, "STRIDE", stride)
    monkeypatch.setattr(search, "SHORT_SHARE", short_share)
    items = Items.of(*map(list, zip(*queries)))
    parts = [(*items.postings(pa.array([t for _, t in d])), np.array([i for i, _ in d])) for d in (docs[:300], docs[300:])]
    held = np.bincount(np.concatenate([p[0] for p in parts]), minlength=len(items.vocabulary))
    lengths = np.concatenate([p[3] for p in parts])
    n = int((lengths > 0).sum())
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(h) + 1))) for h in held])
    corpus = Corpus(n, int(lengths.sum()), weights)
    best = [Best(5) for _ in queries]
    for part in parts:
        shard = Shard(corpus, [part])
        for found, own, repeats in zip(best, items.terms, items.repeats):
            shard.search(own, weights[own] * repeats, found)
    rows = [(i, k + 1, int(d), int(s)) for (i, _), b in zip(queries, best) for k, (d, s) in enumerate(zip(b.ids, b.scores))]
    assert sorted(rows) == score_all(docs, queries, 5)


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "red apple"), (4, "red apple"), (4, "green pear")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "apple"), (1, "apple"), (1, "apple")], "item_id long, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, items).collect()]
    assert sorted(found, key=str) == sorted([(None, 1, 4), (None, 2, None), *[(1, 1, 4), (1, 2, None)] * 2], key=str)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
