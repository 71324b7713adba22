"""Main text of web pages: the blocks of a page, generated pages, and pages written by hand."""

from __future__ import annotations

import time

import numpy as np
import pytest

from courtline.llm.html_text import (invented_words, laid_out_page, main_text_report, main_texts, name_place,
                                     page_blocks, train_labeller)

FIRST = "The council met on Tuesday to talk about the old bridge over the river."
SECOND = "Work on it begins in May."

# Pages made up for the test, and their articles.
PAGES = {
    "links in a paragraph": (
        "<nav><a href='/'>Home</a></nav><article><h1>Bridge</h1><p><a href='/c'>The council</a> met "
        "<a href='/t'>on Tuesday</a>.</p></article>",
        "Bridge\nThe council met on Tuesday."),
    "no other blocks, nothing closed": (
        "<article><h1>Bridge</h1><p><a>The council</a> met <a>on Tuesday</a>.</p>", "Bridge\nThe council met on Tuesday."),
    "short list, readers' answers": (
        "<main><h1>Soup</h1><p>You need:</p><ul><li>Salt</li><li>Two onions</li><li>Water</li></ul><p>Boil all of it for an "
        "hour.</p></main><section class='responses'><h3>Responses</h3><p>Great soup, thanks!</p><p>Mine burned.</p></section>",
        "Soup\nYou need:\nSalt\nTwo onions\nWater\nBoil all of it for an hour."),
    "list of links in the article": (
        f"<header><a href='/'>News</a></header><div class='content'><h1>Bridge</h1><p>{FIRST}</p><ul><li><a href='/1'>First "
        f"report</a></li><li><a href='/2'>Second report</a></li></ul><p>{SECOND}</p></div><div class='discussion'>"
        "<p>I was there.</p><p>So was I, and it was loud.</p></div><footer>News</footer>",
        f"Bridge\n{FIRST}\nFirst report\nSecond report\n{SECOND}"),
    "table with unclosed cells": (
        "<div id='header'><a href='/'>Site</a></div><div id='main'><h2>Results</h2><table><tr><th>Team<th>Points<tr><td>Reds"
        f"<td>4</table><p>{FIRST}</p></div><div id='disqus_thread'><p>First!</p></div><div id='footer'>Terms</div>",
        f"Results\nTeam\nPoints\nReds\n4\n{FIRST}"),
    "advert inside the article": (
        f"<div class='cookie-banner'>We use cookies. <button>OK</button></div><article><p>{FIRST}</p><aside class='ad'>Buy "
        f"shoes</aside><p>{SECOND}</p></article><ul class='comment-list'><li>Nice one.</li><li>Not so nice.</li></ul>",
        f"{FIRST}\n{SECOND}"),
    "readers' answers in nameless containers": (
        f"<main><p>{FIRST}</p></main><div><h3>3 comments</h3><div><b>Ann</b> <p>I like this.</p></div></div>", FIRST),
}


@pytest.fixture(scope="module")
def labeller():
    return train_labeller()


def bits(names):
    return sum(1 << place for place in {name_place(name) for name in names.split()})


def test_page_blocks():
    html = "<title>t</title><p>a &lt;b&gt; <b>c<br>d</b><div class='x y'>1 < 3</div><p>q<p>r<script>var p='<p>'</script>"
    assert [(names, text) for names, text, _ in page_blocks(html)] == [
        (bits("p"), "a <b> c d"), (bits("div x y"), "1 < 3"), (bits("p"), "q"), (bits("p"), "r")]
    html = "<ul><li><p>a<li>b</ul><table><tr><td>c<table><tr><td>d</table><td>e</table><div>f</span></p><a>gh<p>i</div>j"
    assert [(names, text, linked) for names, text, linked in page_blocks(html)] == [
        (bits("ul li p"), "a", 0), (bits("ul li"), "b", 0), (bits("table tr td"), "c", 0), (bits("table tr td"), "d", 0),
        (bits("table tr td"), "e", 0), (bits("div"), "f", 0), (bits("div"), "gh", 2),
        (bits("div p"), "i", 1), (0, "j", 0)]


@pytest.mark.parametrize("opened", ["<div>x", "<td>x", "<li><p>x", "<u><div>x", "<a>x", "<dd>x"])
def test_unclosed_elements_take_time_in_proportion(opened):
    started = time.monotonic()
    blocks = page_blocks(opened * 100_000 + "</u></p>" * 100_000)
    assert "".join(text for _, text, _ in blocks) == "x" * 100_000
    assert time.monotonic() - started < 30


@pytest.mark.parametrize("name", PAGES)
def test_written_pages(labeller, name):
    html, article = PAGES[name]
    assert main_texts([html], labeller) == [article]


def test_laid_out_pages(labeller):
    rng = np.random.default_rng(1234)
    vocabulary = invented_words(rng)
    right = 0
    for _ in range(100):
        html, labels = laid_out_page(rng, vocabulary)
        article = "\n".join(text for (_, text, _), label in zip(page_blocks(html), labels) if label)
        right += main_texts([html], labeller) == [article]
    assert right > 90


def test_main_text_table(spark, labeller):
    page = ("<html><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>First  &amp; best.</p></article>"
            "<div class='comment'>I agree.</div><footer>&copy; Site.</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page, 3), (2, None, None, 3), (3, "u", "", 3)],
                                  "page_id int, url string, html string, text int")
    found = {row["page_id"]: row["text"] for row in main_text_report(pages, labeller=labeller).collect()}
    assert found == {1: "Title\nFirst & best.", 2: "", 3: ""}
    assert main_text_report(pages.limit(0), labeller=labeller).count() == 0
