"""Main text of web pages: block reading, the chain model against all paths, and held-out pages."""

import itertools

import numpy as np
import pytest

from strata.llm.main_text import Extractor, _expected, extract_main_text, fit_extractor, text_blocks
from strata.llm.page_layouts import labelled_pages

PAGE = """<!doctype html><HTML><head><title>Not this</title><style>p{x:"<p>no"}</style></head><body>
<nav><ul><li><a href="/a>b">Home</a><li><a href=/c>News</a></ul></nav><script>var t = "</p><p>no";</script>
<div class="cookie-notice"><p>We use cookies.</p><button>Fine</button></div>
<article><h1>Rivers &amp; lakes</h1><p>First  <b>para</b>graph,\n with a <a href="#">link</a>.<p>Second&nbsp;one &lt;here&gt;.<br>Same block.</p>
<!-- <p>hidden</p> --></article>
<section id="comments"><div class="comment"><p>I liked it a lot, thank you.</p></div></section>
<footer>&copy; 2024 Somebody</footer><!-- open"""


def test_blocks_of_a_page():
    assert [text for text, _ in text_blocks(PAGE)] == [
        "Home", "News", "We use cookies.", "Fine", "Rivers & lakes", "First paragraph, with a link.",
        "Second one <here>. Same block.", "I liked it a lot, thank you.", "© 2024 Somebody",
    ]
    for odd in ("", "  \n", "<", "<p", "a < b", "</p></div>", "<script>x", "<p class='a>b</p>", "<!--", "<" * 9999, "<a '" * 9999, "<div>" * 9999 + "x"):
        text_blocks(odd)
    assert text_blocks("a < b <3 &unknown; &#65;")[0][0] == "a < b <3 &unknown; A"


def test_chain_model_equals_all_paths():
    rnd = np.random.default_rng(4)
    steps, scores = rnd.normal(size=(2, 2)), rnd.normal(size=(3, 5))
    sizes = [5, 1, 3]
    real = np.arange(5) < np.array(sizes)[:, None]
    main, moves = _expected(scores, real, steps)
    all_moves = np.zeros((2, 2))
    for page, size in enumerate(sizes):
        paths = list(itertools.product((0, 1), repeat=size))
        value = lambda p: sum(scores[page, k] for k in range(size) if p[k]) + sum(steps[a, b] for a, b in zip(p, p[1:]))
        chance = np.exp([value(p) for p in paths])
        chance /= chance.sum()
        assert np.allclose(main[page, :size], np.array(paths).T @ chance)
        for p, c in zip(paths, chance):
            for a, b in zip(p, p[1:]):
                all_moves[a, b] += c
        best = max(paths, key=value)
        blocks = [(str(k), [str(k)]) for k in range(size)]
        model = Extractor({str(k): float(scores[page, k]) for k in range(size)}, steps)
        assert model.main_blocks(blocks) == [str(k) for k in range(size) if best[k]]
    assert np.allclose(moves, all_moves)


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(labelled_pages(spark, 300))


def test_held_out_pages(spark, extractor):
    """At least 95% of the blocks of layouts combined anew are told apart."""
    pages = labelled_pages(spark, 500).collect()[300:]
    wrong = total = 0
    for page in pages:
        blocks, main = text_blocks(page.html), set(page.main.split("\n\n"))
        found = set(extractor.main_blocks(blocks))
        wrong += sum((text in main) != (text in found) for text, _ in blocks)
        total += len(blocks)
    assert wrong < 0.05 * total


def test_articles_of_odd_rows(spark, extractor):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (2, "", ""), (3, "u", "<p></p>"), (4, "u", "<article>" + "<p>Long text, and more.</p>" * 9000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = [(r.page_id, r.url, r.text) for r in extract_main_text(pages, extractor).collect()]
    article = "Rivers & lakes\n\nFirst paragraph, with a link.\n\nSecond one <here>. Same block."
    assert found[:5] == [(1, "u", article), (1, "u", article), (None, None, ""), (2, "", ""), (3, "u", "")]
    assert found[5][2] == "\n\n".join(["Long text, and more."] * 9000)
    assert extract_main_text(pages.limit(0), extractor).count() == 0


def test_a_fit_without_pages_marks_nothing(spark):
    model = fit_extractor(spark.createDataFrame([(None, "a"), ("<p>a", None)], "html string, main string"))
    assert model.main_blocks(text_blocks(PAGE)) == []
