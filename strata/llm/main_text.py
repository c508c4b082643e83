"""Main text of web pages, by a linear-chain conditional random field over their text blocks.

A page is read as the text blocks between its block-level tags.  Each block is
described by the tags it lies in, by the names their authors gave them (``class``,
``id`` and ``role``) and by a few traits of its text.  The model weighs these traits
and how likely main text follows main text, is trained on labelled pages, and marks
the most likely row of blocks of a page (Viterbi).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import blocks

#: Labelled pages that a fit draws at most, and the longest one it takes.
TRAIN_PAGES = 1000
TRAIN_CHARS = 50_000
STEPS, RATE, DECAY = 300, 0.05, 1e-4

#: Comments, elements without readable text, tags, and other markup; whatever is not closed ends with the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|template|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/<>]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+)>
    | <(/?)([a-z][^\s/<>]*)([^<>]*)>
    | <[!?/][^>]*(?:>|\Z)""",
    re.I | re.S | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile("[a-z]+")

BLOCK_TAGS = set(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header html legend li main menu nav noscript ol optgroup option p pre
    section select summary table tbody td tfoot th thead tr ul""".split()
)
#: Open elements that the start of a tag ends, as their end tags may be left out; any block ends a paragraph.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"}, "option": {"option"},
}
SPACING = {"br", "hr", "img", "input"}


def _traits(text: str, linked: int) -> list[str]:
    """What the words of a block look like, whatever its language."""
    words = text.count(" ") + 1
    size, ends = min(words.bit_length(), 7), text[-1] in ".!?:…。！？"
    links = 3 if linked >= 0.9 * len(text) else 2 if 2 * linked > len(text) else 1 if linked else 0
    return [f"size {size}", f"links {links}", f"ends {ends}", f"size {size} ends {ends}", f"comma {',' in text}", f"sign {'©' in text}"]


def text_blocks(html: str) -> list[tuple[str, list[str]]]:
    """Text and traits of every non-empty text block of a page, in page order."""
    out: list[tuple[str, list[str]]] = []
    stack: list[tuple[str, list[str]]] = []
    open_traits: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link = 0, False

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            own = [f"at {stack[-1][0]}"] if stack else []
            out.append((text, [*open_traits, *own, *_traits(text, linked)]))
        pieces.clear()
        linked = 0

    def close() -> str:
        tag, traits = stack.pop()
        for trait in traits:
            open_traits[trait] -= 1
            if not open_traits[trait]:
                del open_traits[trait]
        return tag

    at = 0
    for match in MARKUP.finditer(html):
        if match.start() > at:
            pieces.append(html[at : match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        end, tag, attributes = match.group(2, 3, 4) if match.group(3) else match.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not end
        elif tag in SPACING:
            pieces.append(" ")
            if tag == "hr":
                finish()
        elif tag in BLOCK_TAGS:
            finish()
            in_link = False
            if end:
                if open_traits[f"in {tag}"]:
                    while close() != tag:
                        pass
                continue
            while stack and (stack[-1][0] == "p" or stack[-1][0] in ENDED_BY.get(tag, ())):
                close()
            names = NAME_WORD.findall(" ".join("".join(x) for x in NAMED.findall(attributes)).lower()) if attributes else []
            stack.append((tag, [f"in {tag}", *{f"named {n}" for n in names}]))
            open_traits.update(stack[-1][1])
    pieces.append(html[at:])
    linked += in_link * (len(html) - at)
    finish()
    return out


@dataclass
class Extractor:
    """Weights of block traits, and scores of (main text before, main text here)."""

    weights: dict[str, float]
    steps: np.ndarray

    def main_blocks(self, page: list[tuple[str, list[str]]]) -> list[str]:
        """Texts of the blocks on the most likely path through a page."""
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()
        out, inside, came = 0.0, 0.0, []
        for k, (_, traits) in enumerate(page):
            score = sum(self.weights.get(t, 0.0) for t in traits)
            if k:
                came.append((inside + leave > out + stay_out, inside + stay_in >= out + enter))
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
            inside += score
        main, kept = inside > out, []
        for k in range(len(page) - 1, -1, -1):
            if main:
                kept.append(page[k][0])
            if k:
                main = came[k - 1][main]
        return kept[::-1]


def _expected(scores: np.ndarray, real: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each block is main text, and expected number of each kind of step (forward-backward).

    ``scores`` and ``real`` have one row a page; ``real`` marks places that hold a block.
    """
    pages, length = scores.shape
    local = np.stack([np.zeros_like(scores), scores], 2)
    ahead, behind = np.zeros((length, pages, 2)), np.zeros((length, pages, 2))
    ahead[0] = local[:, 0]
    for k in range(1, length):
        new = np.logaddexp(ahead[k - 1][:, :1] + steps[0], ahead[k - 1][:, 1:] + steps[1]) + local[:, k]
        ahead[k] = np.where(real[:, k, None], new, ahead[k - 1])
    for k in range(length - 2, -1, -1):
        after = behind[k + 1] + local[:, k + 1]
        new = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
        behind[k] = np.where(real[:, k + 1, None], new, 0)
    total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
    main = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total).T * real
    pairs = ahead[:-1, :, :, None] + steps + (behind[1:] + local.transpose(1, 0, 2)[1:])[:, :, None, :] - total[:, None, None]
    return main, (np.exp(pairs) * real.T[1:, :, None, None]).sum((0, 1))


def fit_pages(pages: list[tuple[list[tuple[str, list[str]]], np.ndarray]]) -> Extractor:
    """Maximum-likelihood weights for pages of text blocks, each with its true marks."""
    names = sorted({t for page, _ in pages for _, traits in page for t in traits})
    place = {t: i for i, t in enumerate(names)}
    shape = len(pages), max((len(p) for p, _ in pages), default=0)
    if not names:
        return Extractor({}, np.zeros((2, 2)))
    real, truth = np.zeros(shape, bool), np.zeros(shape)
    x = np.zeros((*shape, len(names)), np.float32)
    for i, (page, marks) in enumerate(pages):
        real[i, : len(page)], truth[i, : len(page)] = True, marks
        for k, (_, traits) in enumerate(page):
            x[i, k, [place[t] for t in traits]] = 1
    x, flat = x[real], truth[real]
    both = real[:, 1:]
    seen = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    values, scores = np.zeros(len(names) + 4), np.zeros(shape)
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        scores[real] = x @ values[:-4]
        main, moves = _expected(scores, real, values[-4:].reshape(2, 2))
        slope = np.r_[(flat - main[real]) @ x, (seen - moves).ravel()] / len(flat) - DECAY * values
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values += RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return Extractor(dict(zip(names, values[:-4].tolist())), values[-4:].reshape(2, 2))


def fit_extractor(labelled: DataFrame) -> Extractor:
    """Learn from ``(html, main)``: pages and their main text, blocks joined by an empty line.

    At most ``TRAIN_PAGES`` pages of up to ``TRAIN_CHARS`` characters are drawn, by a
    hash of the page.  Rows with a null are left out; without rows everything counts as
    something else than main text.
    """
    usable = labelled.filter((F.length("html") <= TRAIN_CHARS) & F.col("main").isNotNull()).select("html", "main")
    rows = usable.orderBy(F.xxhash64("html"), "main").limit(TRAIN_PAGES).collect()
    pages = []
    for row in rows:
        page, main = text_blocks(row.html), set(row.main.split("\n\n"))
        pages.append((page, np.array([text in main for text, _ in page], float)))
    return fit_pages(pages)


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """``(page_id, url, text)``: the article of every page, its blocks joined by an empty line.

    Character references are decoded and white space inside a block becomes one space.
    Null, empty and text-free pages give an empty text; markup that is not closed ends with
    the page.  Each row is judged by itself, so repeated rows and null ids stay as they
    are; columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(extractor)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            texts = ["\n\n".join(shared.value.main_blocks(text_blocks(h or ""))) for h in block["html"].to_pylist()]
            yield pa.record_batch([block["page_id"], block["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
