"""Extract the main text of web pages by labelling every block of a page.

A page is read as the sequence of its text blocks. Each block is described by the
tags, classes and ids it lies in and by its hashed words; a bidirectional LSTM reads
the whole sequence and says of each block whether it belongs to the article. It is
trained on pages laid out from lists of common container names.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache, lru_cache, reduce
from html import unescape
from operator import or_
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.lstm import SequenceLabeller

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[/!?]?[a-z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|<[/!?]?[a-z][^>]*(?:>|\Z)", re.S | re.I)
TAG = re.compile(r"<(/?)([a-z][a-z0-9]*)", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")
WORDS = re.compile(r"\w+")

INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Open elements that end where another of these begins.
CELLS, ROWS, GROUPS = {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot", "caption", "colgroup"}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": CELLS, "th": CELLS, "tr": CELLS | ROWS,
        **dict.fromkeys(GROUPS, CELLS | ROWS | GROUPS)}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                     "ol p pre section table ul".split())

NAME_SIZE, WORD_SIZE = 256, 32
N_INPUTS = NAME_SIZE + WORD_SIZE + 3


@cache
def name_place(name: str) -> int:
    return crc32(name.encode()) % NAME_SIZE


@lru_cache(100_000)
def name_bits(markup: str) -> int:
    """The tag and the words of its class, id and role, each as a bit of one number."""
    named = " ".join("".join(found) for found in NAMES.findall(markup))
    names = {TAG.match(markup)[2].lower(), *(part.lower() for part in NAME_PARTS.findall(named))}
    return reduce(or_, (1 << name_place(name) for name in names))


class Block(NamedTuple):
    """A text block, the bits of the elements around it and how many of its characters are links."""

    names: int
    text: str
    linked: int


def page_blocks(html: str) -> list[Block]:
    """Every block with text, in page order.

    Unclosed elements end with the element around them; paragraphs, list items and
    table cells also end where the next one begins.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int]] = []  # open elements that make blocks, with the bits of all down to them
    n_open: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0
    link_depth = -1  # how many elements were open where the current link began

    def close_block() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append(Block(stack[-1][1] if stack else 0, text, linked))
        parts.clear()
        linked = 0

    def close_element() -> str:
        name = stack.pop()[0]
        n_open[name] -= 1
        return name

    for found in MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at:found.start()])
            if link_depth >= 0:
                linked += found.start() - at
        at = found.end()
        tag = TAG.match(found[0])
        if not tag or found[1]:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
        if name == "a":
            link_depth = -1 if tag[1] else len(stack)
        if name in INLINE:
            continue
        close_block()
        if tag[1]:
            while n_open[name] and close_element() != name:
                pass
        elif name not in VOID:
            if name in ENDS_PARAGRAPH or name in ENDS:
                while stack and (stack[-1][0] == "p" or stack[-1][0] in ENDS.get(name, ())):
                    close_element()
            stack.append((name, name_bits(found[0]) | (stack[-1][1] if stack else 0)))
            n_open[name] += 1
        if len(stack) < link_depth:
            link_depth = -1
    parts.append(html[at:])
    close_block()
    return blocks


def describe(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (blocks, pages, numbers) of the labeller, and where a page has a block."""
    inputs = np.zeros((max(map(len, pages), default=0), len(pages), N_INPUTS), np.float32)
    here = np.zeros(inputs.shape[:2], np.float32)
    for column, blocks in enumerate(pages):
        here[:len(blocks), column] = 1
        for row, (names, text, linked) in enumerate(blocks):
            block = inputs[row, column]
            block[:NAME_SIZE] = np.unpackbits(np.frombuffer(names.to_bytes(NAME_SIZE // 8, "little"), np.uint8),
                                              bitorder="little")
            words = WORDS.findall(text.lower())
            places = np.bincount([crc32(word.encode()) % WORD_SIZE for word in words], minlength=WORD_SIZE)
            block[NAME_SIZE:NAME_SIZE + WORD_SIZE] = 0.3 * places / max(1, len(words))
            block[-3:] = np.log1p(len(words)) / 5, min(1.0, linked / len(text)), text[-1] in ".!?"
    return inputs, here


# Elements around article text and around everything else, as pages name them.
ARTICLE = """article|main|div class="content"|div class="post"|div id="main-content"|div class="entry-content"|section class="story"
div class="article-body"|div role="main"|section class="text"|div class="post-body"|div id="article"|article class="post"
""".replace("\n", "|").strip("|").split("|")
AROUND = """nav|div class="menu"|ul class="nav"|div id="navigation"|div class="breadcrumb"|div role="navigation"|header
div class="header"|div id="masthead"|div class="site-header"|footer|div class="footer"|div id="footer"|div role="contentinfo"
div class="copyright"|aside|div class="sidebar"|aside class="sidebar"|div id="sidebar"|div class="widget"|div class="related"
div class="recommended"|div class="ad"|div class="ads"|div class="advert"|div class="advertisement"|div class="sponsored"
div class="promo"|div class="banner"|div class="ad-banner"|div class="notice"|div class="cookie-notice"|div id="cookie-banner"
div class="consent"|div class="popup"|div class="modal"|div class="alert"|form|form class="search"|div class="newsletter"
div class="subscribe"|div class="signup"|div class="login"|div class="comment"|div class="comments"|section class="comments"
div id="comments"|li class="comment"|ul class="comment-list"|div class="reply"|div class="replies"|section class="responses"
div id="respond"|div class="discussion"|section class="feedback"|div class="opinions"|div class="reviews"|div id="thread"
div class="share"|div class="social"|div class="tags"|div class="pagination"
""".replace("\n", "|").strip("|").split("|")
PLAIN = ["nav", "header", "footer", "aside", "form"]  # as common as all named ones together
INSIDE = [name for name in AROUND if name.startswith(("aside", "div class", "form", "nav"))]


def invented_words(rng: np.random.Generator, number: int = 2000) -> np.ndarray:
    return np.array(["".join(rng.choice(list("aeinorst"), rng.integers(2, 9))) for _ in range(number)])


def laid_out_page(rng: np.random.Generator, vocabulary: np.ndarray) -> tuple[str, list[bool]]:
    """A page of invented words, and for each of its blocks whether it is article text."""
    html, labels = ["<html><body>"], []
    pick = lambda names: names[rng.integers(len(names))]
    # Few different words in some blocks, on either side, so that single words don't decide.
    words = lambda most: " ".join(vocabulary[(rng.integers(len(vocabulary)) + rng.zipf(
        pick([1.2, 1.5, 2.5, 9]), rng.integers(1, most))) % len(vocabulary)])

    link = lambda text: f'<a href="/x">{text}</a>'
    ended = lambda text: text + pick(["", ".", "."])

    def around(names: list[str]) -> None:
        # Some containers have a name never seen before, or none.
        element = pick(names) if rng.random() < 0.85 else pick(["div", "section", f'div class="{pick(vocabulary)}"'])
        blocks = rng.integers(1, 6)
        inner = pick(["li", "p", "div", "span"]) if blocks > 1 else "span"
        texts = [link(words(4)) if rng.random() < 0.4 else words(pick([5, 15, 60])) + pick(["", "."])
                 for _ in range(blocks)]
        headed = rng.random() < 0.25
        labels.extend([False] * (headed + (1 if inner == "span" else blocks)))
        html.append(f"<{element}>" + f"<h3>{words(4)}</h3>" * headed + " ".join(f"<{inner}>{text}</{inner}>" for text in texts)
                    + f"</{element.split()[0]}>")

    def told() -> str:
        """A text of the article, with links in some."""
        parts = [words(pick([4, 30, 120])) for _ in range(rng.integers(1, 5))]
        if rng.random() < 0.6:
            return ended(parts[0])
        return ended(" ".join(link(part) if rng.random() < 0.5 else part for part in parts))

    for _ in range(rng.integers(0, 5)):
        around(AROUND if rng.random() < 0.5 else PLAIN)
    element = pick(ARTICLE)
    html.append(f"<{element}>")
    if rng.random() < 0.8:
        html.append(f"<{pick(['h1', 'h2'])}>{words(12)}</h1>")
        labels.append(True)
    for _ in range(rng.integers(1, 15)):
        if rng.random() < 0.08:
            around(INSIDE)
        if rng.random() < 0.12:
            outer, inner = pick([("ul", "li"), ("ol", "li"), ("table", "td"), ("table", "th"), ("dl", "dd"), ("dl", "dt")])
            linked = rng.random() < 0.3
            items = [link(words(5)) if linked else words(pick([3, 8, 20])) for _ in range(rng.integers(1, 7))]
            html.append(f"<{outer}>" + "".join(f"<{inner}>{item}</{inner}>" for item in items) + f"</{outer}>")
            labels.extend([True] * len(items))
        else:
            kind = pick(["p"] * 8 + ["h2", "blockquote", "div", "pre"])
            html.append(f"<{kind}>{told()}</{kind}>")
            labels.append(True)
    html.append(f"</{element.split()[0]}>")
    for _ in range(rng.integers(0, 5)):
        around(AROUND if rng.random() < 0.5 else PLAIN)
    return "".join(html), labels


def train_labeller(n_pages: int = 1280, batch: int = 32, rounds: int = 8, seed: int = 7) -> SequenceLabeller:
    """Fit the labeller to laid-out pages."""
    rng = np.random.default_rng(seed)
    vocabulary = invented_words(rng)
    batches = []
    for _ in range(n_pages // batch):
        pages = [laid_out_page(rng, vocabulary) for _ in range(batch)]
        inputs, here = describe([page_blocks(html) for html, _ in pages])
        target = np.zeros_like(here)
        for column, (_, labels) in enumerate(pages):
            target[:len(labels), column] = labels
        batches.append((inputs, here, target))
    labeller = SequenceLabeller.new(N_INPUTS, 12, rng)
    labeller.train(batches, rounds)
    return labeller


def main_texts(pages: list[str], labeller: SequenceLabeller, most_blocks: int = 20_000) -> list[str]:
    """The article text of each page, its blocks joined by line feeds. Pages of similar length are read together."""
    blocks = [page_blocks(html) for html in pages]
    order = sorted(range(len(pages)), key=lambda k: len(blocks[k]))
    texts = [""] * len(pages)
    while order:
        longest = max(1, len(blocks[order[-1]]))
        group = order[-max(1, most_blocks // longest):]
        del order[-len(group):]
        inputs, here = describe([blocks[k] for k in group])
        kept = labeller.predict(inputs, here) > 0.5
        for column, k in enumerate(group):
            texts[k] = "\n".join(text for (_, text, _), keep in zip(blocks[k], kept[:, column]) if keep)
    return texts


def extract_main_text(pages: DataFrame, html_column: str = "html", result: str = "text",
                      labeller: SequenceLabeller | None = None) -> DataFrame:
    """``pages`` with the main text of each page in column ``result``.

    Null and empty pages, and pages without article blocks, have an empty text. An
    existing column of that name is replaced.
    """
    trained = labeller or train_labeller()

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        found = html.fillna("").tolist()
        return pd.Series([text for at in range(0, len(found), 500) for text in main_texts(found[at:at + 500], trained)],
                         dtype=object)

    return pages.withColumn(result, extract(html_column))


def main_text_report(pages: DataFrame, **options) -> DataFrame:
    """Per page: url, main text and its length in characters."""
    return extract_main_text(pages, **options).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
