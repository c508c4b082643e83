"""Each operator against a plain version on small made-up texts, with odd rows."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, language, pseudo_likelihood, quality, substring_dedup, toxicity, url_filter
from strata.llm.bpe import encode_documents
from strata.llm.cuckoo import CuckooFilter
from strata.llm.line_dedup import LineIndex
from strata.llm.near_dup import near_duplicates
from strata.llm.pseudo_likelihood import fit_window_model, score_documents
from strata.llm.substring_dedup import drop_repeated_passages
from strata.llm.words import split_words

WORD = "[^\x20\x09-\x0d]+"
SCHEMA = "doc_id long, text string, kept string, n_lines string"  # the last two clash with result columns


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, edited copies, shared lines and passages, and odd rows."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeéhinost") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    say = lambda n: [rnd.choice(words) for _ in range(n)]
    out = [None, "", " \n\t ", "one", "ONE", "two words", "\n\n", "x " * 3000, "日本語 テキスト", "123 456 !!"]
    passage, line = say(45), "A line that many documents hold, again"
    for _ in range(12):
        base = say(120)
        out.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            for _ in range(rnd.randint(0, 9)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            out.append(" ".join(copy[:60]) + "\n" + " ".join(copy[60:]))
        out.append(" ".join(say(30) + passage + say(9)) + "\n  " + line.upper() + "\t\n" + line)
    return out


def test_near_duplicates_match_all_pairs(spark, texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = []
    for text in texts:
        w = re.findall(WORD, lower(text))
        sets.append({tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = near_duplicates(frame(spark, texts), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)
    }


def test_near_duplicates_of_an_empty_table_and_null_ids(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")).collect()
    assert [(r.component_id, r.kept) for r in rows] == [(None, True)] * 2


def cleaned(texts):
    """Expected texts after repeated lines go; ``texts`` maps ids to texts."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in texts.items():
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, set()).add(i)
    gone = lambda i, k: len(k) >= 20 and len(holders[k]) >= 3 and i != max(holders[k])
    return {i: t and "\n".join(x for x in t.split("\n") if not gone(i, key(x))) for i, t in texts.items()}


def test_line_dedup_is_reversible(spark, texts):
    all_docs = dict(enumerate(texts))
    docs = frame(spark, texts)
    read = lambda index, some: {r.doc_id: r.text for r in index.clean(some).collect()}
    index = LineIndex.build(docs.filter("doc_id < 40"))
    assert read(index, docs.filter("doc_id < 40")) == cleaned({i: t for i, t in all_docs.items() if i < 40})
    index = index.insert(docs.filter("doc_id >= 30"))
    assert read(index, docs) == cleaned(all_docs)
    index = index.delete(docs.filter("doc_id >= 20"))
    assert read(index, docs.filter("doc_id < 20")) == cleaned({i: t for i, t in all_docs.items() if i < 20})


def test_cuckoo_filter_holds_what_was_inserted():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 30_000)
    held = CuckooFilter()
    held.insert(keys)
    held = CuckooFilter(held.to_bytes())
    assert held.contains(keys).all()
    held.delete(keys[:20_000])
    assert held.contains(keys[20_000:]).all() and held.contains(keys[:20_000]).mean() < 0.01


def test_repeated_passages_match_a_scan_of_all_windows(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        w = re.findall(WORD, text or "")
        gone = set()
        for p in range(len(w) - 19):
            window = tuple(w[p : p + 20])
            gone |= set(range(p, p + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    rows = drop_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected
    assert drop_repeated_passages(frame(spark, [])).count() == 0


def test_repeated_passages_are_dealt_over_more_parts_as_texts_grow(spark, texts, monkeypatch):
    docs = frame(spark, texts)
    read = lambda: sorted((r.doc_id, r.n_removed, r.text) for r in drop_repeated_passages(docs).collect())
    few = read()
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 500)
    assert substring_dedup.bucket_count(docs) >= sum(len((t or "").encode()) for t in texts) / 500 > substring_dedup.MIN_BUCKETS
    assert read() == few


def test_tokens_equal_those_of_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["It's <|endoftext|>x", "ΑΣ Σ", "a\x1cb\x85c", "e\u0301 É", "don't  STOP... 12½", "👩‍👧!"]
    for row in encode_documents(frame(spark, texts + odd), path).collect():
        ids = library.encode((texts + odd)[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_benchmark_items_are_found_in_any_order(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(6))
    item, other = [word() for _ in range(40)], [word() for _ in range(40)]
    filler = [word() for _ in range(30)]
    docs = [
        " ".join(filler + item), " ".join(item[20:] + filler + item[:20]).upper(), " ".join(filler + item[:12]),
        " ".join(filler), None, "", " ".join(other + item),
    ]
    bench = spark.createDataFrame([(7, " ".join(item)), (3, " ".join(other)), (1, "short"), (2, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.find_leaks(frame(spark, docs), bench).collect()}
    assert [rows[i].item_id for i in range(7)] == [7, 7, None, None, None, None, 3]
    assert rows[0].coverage == rows[1].coverage == 1.0
    assert not any(r.contaminated for r in decontaminate.find_leaks(frame(spark, docs), bench.limit(0)).collect())


def test_short_and_unspaced_benchmark_items_are_found(spark):
    items = [(5, "Paris, France"), (6, "水は百度で沸騰し零度で凍る"), (7, "น้ำเดือดที่ร้อยองศา"), (4, "paris france"), (8, "blue")]
    docs = ["In Paris France is near", "France Paris", "昔から水は百度で沸騰し零度で凍ると言う", "ว่าน้ำเดือดที่ร้อยองศานะ", "a Blue sky", "bluebell", None]
    found = decontaminate.find_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.item_id, r.coverage) for r in found.collect()} == {
        0: (4, 1.0), 1: (None, 0.0), 2: (6, 1.0), 3: (7, 1.0), 4: (8, 1.0), 5: (None, 0.0), 6: (None, 0.0)
    }


def test_leaks_are_the_same_however_many_blocks_the_benchmark_has(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(9)]
    rows = [(None, items[2][1]), (None, "clean"), (3, items[4][1] + " " + items[7][1]), (3, "clean"), (3, "clean"), (5, None)]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    read = lambda: sorted(map(str, decontaminate.find_leaks(docs, bench).collect()))
    whole = read()
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 200)
    assert len(whole) == 6 and read() == whole


def test_quality_counts_and_certified_cutoffs(spark):
    text = "a b c # a b c\nsame line\nsame line\n\n\n"
    row = quality.text_counts(frame(spark, [text, None])).orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].word_chars, row[0].n_symbols, row[0].n_dup_lines, row[0].n_repeat_words) == (11, 23, 1, 1, 6)
    assert row[1].n_words == row[1].n_dup_lines == 0
    assert quality.binomial_tail(10, 10, 0.3) > 1 - 1e-9 and abs(quality.binomial_tail(3, 0, 0.5) - 0.125) < 1e-12
    good = " ".join(f"w{i}" for i in range(60))
    docs = frame(spark, [good] * 3 + [good + " ###" * 90])
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, None)], "doc_id long, quality int")
    assert all(r.kept or r.base_failed for r in quality.judge_quality(docs, labels).collect())  # too few labels to reject


def test_toxicity_finds_terms_of_labelled_texts(spark):
    rnd = random.Random(2)  # "zorgle" and "vexid" stand for insults; all texts are made up
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        own = rnd.sample(plain, 30) + (rnd.choices(["zorgle", "vexidan", "vexidor"], k=rnd.randint(1, 6)) if i % 4 == 0 else [])
        rnd.shuffle(own)
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    labelled = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(labelled.filter("doc_id < 400"))
    got = toxicity.score_severity(labelled.filter("doc_id >= 400"), model).collect()
    assert all(r.toxic == (r.doc_id % 4 == 0) for r in got)
    assert (np.diff(model.thresholds) > 0).all()
    assert not toxicity.score_severity(frame(spark, [None, ""]), model).filter("toxic").count()
    assert toxicity.drop_toxic(labelled, model).filter("toxic = 1").isEmpty()
    nothing = toxicity.fit_severity(labelled.limit(0))
    assert not toxicity.score_severity(labelled, nothing).filter("toxic").count()


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ö"], "cc": ["eau", "ille", "é", "ch"]}
    make = lambda lang: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(40))
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(syllables) * 20)]
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(learned.filter("doc_id < 30"))
    got = language.predict_languages(learned.filter("doc_id >= 30"), model).collect()
    assert all(r.lang_pred == list(syllables)[r.doc_id % 3] and 0.5 <= r.score <= 1 for r in got)
    odd = language.predict_languages(frame(spark, [None, "", "12 !", "я"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]


def test_language_sample_of_a_very_long_text_is_bounded(spark):
    rnd = random.Random(5)
    long = "é" + "".join(rnd.choices("abcdefgh ", k=8 * language.SAMPLE_BYTES))
    learned = spark.createDataFrame([(1, long, "aa"), (2, "xyz zyx " * 20, "bb")], "doc_id long, text string, lang string")
    model = language.fit_languages(learned)
    assert len(model.table) < 4 * language.SAMPLE_BYTES  # at most two states a byte
    assert [r.lang_pred for r in language.predict_languages(learned, model).orderBy("doc_id").collect()] == ["aa", "bb"]


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = np.array([1, 2, 1, 1, 2, 3, 1, 2, 1])
    moves = language.suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(9) for j in range(i + 1, 10)}

    def accepts(word):
        state = 0
        for symbol in word:
            state = moves[state].get(symbol)
            if state is None:
                return False
        return True

    rnd = random.Random(1)
    for word in [*inside, *(tuple(rnd.choices([1, 2, 3], k=4)) for _ in range(200))]:
        assert accepts(word) == (word in inside)


def test_pseudo_likelihood_prefers_known_order(spark):
    rnd = random.Random(6)
    chain = [" ".join(f"w{(start + i) % 40}" for i in range(200)) for start in range(300)]
    mixed = [" ".join(rnd.sample(t.split(), 200)) for t in chain[:20]]
    model = fit_window_model(frame(spark, chain))
    rows = {r.doc_id: r for r in score_documents(frame(spark, chain[:20] + mixed + [None, ""]), model).collect()}
    assert min(rows[i].mean_log_probability for i in range(20)) > max(rows[i].mean_log_probability for i in range(20, 40))
    assert rows[40].mean_log_probability is None and rows[41].log_likelihood == 0


def test_pseudo_likelihood_learns_from_short_texts(spark):
    rnd = random.Random(7)
    chain = [[f"w{(start + i) % 40}" for i in range(9)] for start in range(6000)]
    mixed = [" ".join(rnd.sample(t, 9)) for t in chain[:200]]
    known = [" ".join(t) for t in chain]
    rows = score_documents(frame(spark, known[:200] + mixed), fit_window_model(frame(spark, known))).collect()
    mean = lambda some: np.mean([r.mean_log_probability for r in some])
    assert mean(r for r in rows if r.doc_id < 200) > mean(r for r in rows if r.doc_id >= 200) + 0.5


def test_pseudo_likelihood_counts_each_word_by_itself(spark, monkeypatch):
    known = "common " * 3000
    bucket = lambda w: int(split_words(pa.array([w])).hashes[0] >> np.uint64(48))
    unseen = next(w for w in (f"x{i}" for i in range(10**7)) if bucket(w) == bucket("common"))
    for frequent in (pseudo_likelihood.FREQUENT, 1):  # counts looked up in memory, and joined
        monkeypatch.setattr(pseudo_likelihood, "FREQUENT", frequent)
        model = fit_window_model(frame(spark, [known, "other words " * 9]))
        rows = {r.doc_id: r.log_likelihood for r in score_documents(frame(spark, ["common", unseen]), model).collect()}
        assert rows[0] - rows[1] == pytest.approx(np.log(3001))


def test_url_rules_and_classifier(spark):
    rules = [("allow", "net/"), ("block", "bad.net/x/")]
    urls = [
        "http://WWW.Bad.net/x/1?q", "https://bad.net/y", "http://notbad.net", None, "no scheme", "",
        "http://casino-bets.example.com/en/1", "http://library.example.com/en/1#a://b",
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    model = url_filter.fit_urls(url_filter.labelled_urls(spark))
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, model).orderBy("page_id").collect()]
    assert got == [
        ("www.bad.net", "/x/1", "bad.net/x/", "block"), ("bad.net", "/y", "net/", "allow"), ("notbad.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("casino-bets.example.com", "/en/1", None, "block"), ("library.example.com", "/en/1", None, "allow"),
    ]


def test_url_classifier_on_held_out_sites(spark):
    """Sites whose whole name was never seen are told apart by the words in it."""
    table = url_filter.labelled_urls(spark)
    held = F.crc32("site") % 3 == 0
    model = url_filter.fit_urls(table.filter(~held))
    judged = url_filter.judge_urls(table.filter(held).withColumn("page_id", F.col("label").cast("long")), [], model)
    counts = {(r.page_id, r.verdict): r["count"] for r in judged.groupBy("page_id", "verdict").count().collect()}
    blocked, missed, wrong = counts[1, "block"], counts.get((1, "allow"), 0), counts.get((0, "block"), 0)
    print(f"recall {blocked / (blocked + missed):.2f}, precision {blocked / (blocked + wrong):.2f}")
    assert blocked / (blocked + missed) >= 0.7 and blocked / (blocked + wrong) >= 0.9


def test_line_dedup_with_clashing_columns(spark):
    line = "a line that three documents hold"
    docs = spark.createDataFrame([(i, line, i, "d") for i in range(3)], "doc_id long, text string, _doc int, _drops string")
    cleaned = LineIndex.build(docs).clean(docs).orderBy("doc_id").collect()
    assert [(r.text, r["_doc"], r["_drops"]) for r in cleaned] == [("", 0, "d"), ("", 1, "d"), (line, 2, "d")]


def test_items_too_short_to_tell_can_be_left_out(spark):
    docs = spark.createDataFrame([(1, "the end of the long story")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "the")], "item_id long, text string")
    assert decontaminate.find_leaks(docs, items).first().contaminated
    assert not decontaminate.find_leaks(docs, items, min_words=decontaminate.SEED_WORDS).first().contaminated
