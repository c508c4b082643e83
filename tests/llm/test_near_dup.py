"""Near-duplicates in dense regions against a comparison of all pairs, on made-up texts."""

import random

import pytest

from strata.llm import near_dup


def all_pairs(texts):
    """The smallest id reachable from each text over links of similarity 0.8 or more."""
    sets = [{tuple(w[i : i + 2]) for i in range(len(w) - 1)} for w in (t.split() for t in texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return dict(enumerate(label))


@pytest.fixture(scope="module")
def dense_texts():
    """One text edited lightly and heavily many times, so that all copies share regions but not all are linked."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    base, out = [rnd.choice(words) for _ in range(120)], []
    for edits in [2] * 150 + [9] * 60 + [16] * 60 + [30] * 30:
        copy = list(base)
        for at in rnd.sample(range(len(copy)), edits):
            copy[at] = rnd.choice(words)
        out += [" ".join(copy), " ".join([*copy[:-1], "end"])]
    rnd.shuffle(out)
    return out


@pytest.mark.parametrize("docs_at_once", [16, 2048])
def test_regions_of_any_size_find_the_same_links(spark, monkeypatch, dense_texts, docs_at_once):
    monkeypatch.setattr(near_dup, "BLOCK_DOCS", docs_at_once)
    monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", docs_at_once * 240)
    docs = spark.createDataFrame(list(enumerate(dense_texts)), "doc_id long, text string")
    rows = near_dup.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in rows} == all_pairs(dense_texts)
