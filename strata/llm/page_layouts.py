"""Labelled pages in the common layouts of web sites, to train a main-text extractor on.

The parts are how sites usually mark up articles and what surrounds them; the
words are random letters, so that a model learns from layout and not from
vocabulary.  Replace or extend them with labelled pages of your own.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Around the article: WORDS is a short text, LINKS a list of links, TEXT one or more sentences.
BEFORE = [
    "<nav><ul>LINKS</ul></nav>",
    "<div class='menu' role='navigation'><ul>LINKS</ul></div>",
    "<header><h1>WORDS</h1><p>TEXT</p></header>",
    "<div id='header'><div class='logo'>WORDS</div><p>TEXT</p></div>",
    "<div class='ad'>TEXT</div>",
    "<div class='banner advert'><p>TEXT</p><a href='#'>WORDS</a></div>",
    "<div class='cookie notice'><p>TEXT</p><button>WORDS</button></div>",
    "<ol class='breadcrumb'>LINKS</ol>",
    "<noscript><p>TEXT</p></noscript>",
    "<form id='search'><label>WORDS</label><input name='q'><button>WORDS</button></form>",
    "<aside class='sidebar'><h3>WORDS</h3><ul>LINKS</ul><p>TEXT</p></aside>",
    "<div class='sidebar widget'><h2>WORDS</h2><p>TEXT</p><p>TEXT</p></div>",
]
AFTER = [
    "<footer>&copy; WORDS &middot; TEXT</footer>",
    "<footer><p>TEXT</p><ul>LINKS</ul></footer>",
    "<div id='footer'><p>&copy; WORDS</p><p>TEXT</p></div>",
    "<aside><h3>WORDS</h3><p>TEXT</p></aside>",
    "<div class='related'><h3>WORDS</h3><ul>LINKS</ul></div>",
    "<section id='comments'><h3>WORDS</h3><article class='comment'><p>TEXT</p></article><article class='comment'><p>TEXT</p></article></section>",
    "<div class='comments'><h2>WORDS</h2><div class='comment'><b>WORDS</b><p>TEXT</p></div></div>",
    "<form class='newsletter'><p>TEXT</p><input type='email'><button>WORDS</button></form>",
    "<div class='ads promo'>TEXT</div>",
]
#: In the middle of an article.
AMIDST = [
    "<div class='ad'>TEXT</div>", "<aside><p>TEXT</p></aside>", "<div class='share social'><ul>LINKS</ul></div>",
    "<nav class='toc'><ol>LINKS</ol></nav>", "<div class='newsletter'><p>TEXT</p></div>",
]
#: Around the main text, which stands for MAIN.
HOLDERS = [
    "<article>MAIN</article>", "<article>MAIN</article>", "<main>MAIN</main>", "<main id='content'><article class='post'>MAIN</article></main>",
    "<div class='content'>MAIN</div>", "<div id='main'><div class='entry body'>MAIN</div></div>", "<div role='main'>MAIN</div>",
    "<section class='story text'>MAIN</section>", "<table><tr><td class='content'>MAIN</td></tr></table>", "<div>MAIN</div>", "MAIN",
]
#: Blocks of main text; TEXT and WORDS belong to it.
MAIN_BLOCKS = ["<p>TEXT</p>"] * 8 + [
    "<p>TEXT", "<p><b>TEXT<br></b>", "<h2>WORDS</h2>", "<h3>WORDS</h3>", "<blockquote><p>TEXT</p></blockquote>", "<ul><li>TEXT</li><li>WORDS</li></ul>",
    "<pre>TEXT</pre>", "<p>WORDS</p>", "<table><tr><td>WORDS</td><td>WORDS</td></tr></table>", "<div>TEXT</div>", "<figure><figcaption>TEXT</figcaption></figure>",
]
ALPHABETS = ["etaoinshrdlu", "enisratdhuläöü", "eaosrnidlcñóí", "оеаинтсрвл", "的一是不了人在有"]


class _Writer:
    """Random texts, and which of them are main text."""

    def __init__(self, seed: int):
        self.rnd = random.Random(seed)
        self.letters = self.rnd.choice(ALPHABETS)
        self.main: list[str] = []

    def words(self, least: int, most: int) -> str:
        word = lambda: "".join(self.rnd.choice(self.letters) for _ in range(self.rnd.randint(1, 9)))
        return " ".join(word() for _ in range(self.rnd.randint(least, most))).capitalize()

    def text(self) -> str:
        sentences = [self.words(1, 25).replace(" ", ", ", self.rnd.random() < 0.4) + self.rnd.choice("...!?") for _ in range(self.rnd.choice([1, 1, 2, 4, 9]))]
        return " ".join(sentences)

    def fill(self, part: str, main: bool = False) -> str:
        for slot in ("LINKS", "TEXT", "WORDS"):
            while slot in part:
                if slot == "LINKS":
                    text = "".join(f"<li><a href='/'>{self.words(1, 3)}</a></li>" for _ in range(self.rnd.randint(2, 7)))
                else:
                    text = self.text() if slot == "TEXT" else self.words(1, 8)
                part = part.replace(slot, text, 1)
                if main:
                    self.main.append(text)
        return part

    def some(self, parts: list[str], most: int) -> str:
        return "".join(self.fill(p) for p in self.rnd.sample(parts, self.rnd.randint(0, most)))

    def page(self) -> tuple[str, str]:
        """A page and its main text."""
        before = self.some(BEFORE, 5)
        blocks = [self.fill("<h1>WORDS</h1>", True)] if self.rnd.random() < 0.8 else []
        for _ in range(self.rnd.choice([1, 2, 4, 8, 14])):
            blocks.append(self.fill(self.rnd.choice(MAIN_BLOCKS), True))
            if self.rnd.random() < 0.05:
                blocks.append(self.fill(self.rnd.choice(AMIDST)))
        body = before + self.rnd.choice(HOLDERS).replace("MAIN", "".join(blocks)) + self.some(AFTER, 4)
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 8)}</title></head><body>{body}</body></html>", "\n\n".join(self.main)


def labelled_pages(spark: SparkSession, pages: int = 600) -> DataFrame:
    """``(html, main)`` of pages that combine the layouts above at random, the same on every call."""
    return spark.createDataFrame([_Writer(seed).page() for seed in range(pages)], "html string, main string")
