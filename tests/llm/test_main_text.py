"""Blocks of web pages, slopes of the network, and the main text it finds."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pytest

from loglens.llm import queries
from loglens.llm.block_labeller import BlockLabeller, Pages, describe, extract_main_text, fit_labeller, main_texts
from loglens.llm.page_blocks import Block, page_blocks
from loglens.llm.page_layouts import MAIN, invented_page
from loglens.sources.tables import read_table


def texts(html):
    return [block.text for block in page_blocks(html)]


def test_blocks_of_loose_markup():
    assert texts("<ul><li>one <a href=x>two</a><li>three</ul>tail &amp;&nbsp; 1 < 2<br>x") == ["one two", "three", "tail & 1 < 2 x"]
    assert texts('a<script>var t="<p>no</p>";</script>b<!-- <p>no -->c<style>p{}</style><title>no</title>') == ["a", "bc"]
    assert texts('<p title="a>b">q<p>r<table><tr><td>1<td>2</table>') == ["q", "r", "1", "2"]
    assert texts("") == texts("<p>  </p>") == texts("<script>no") == texts("<a href='no") == []
    linked = page_blocks("<nav class='mainMenu top-bar' id=n1><a>all</a></nav>")[0]
    assert linked == Block("all", ("<nav>", "main", "menu", "top", "bar", "n"), 3)


@pytest.mark.parametrize("piece", ["<", "<a ", "<!--", "<p>", "<div>", "</", "<script>", '<a b="', "&"])
def test_broken_pages_are_read_in_linear_time(piece):
    page_blocks(piece * 300_000)


def made(seeds):
    """Described invented pages, and which of their blocks are main text."""
    described, wanted = [], []
    for seed in seeds:
        blocks = page_blocks(invented_page(seed))
        wanted += [MAIN in block.text for block in blocks]
        described.append(describe([Block(block.text.replace(MAIN, ""), block.path, block.linked) for block in blocks]))
    return Pages.of(described), np.array(wanted)


def test_slopes_match_small_steps():
    rng = np.random.default_rng(2)
    pages, wanted = made(range(4))
    fitted = fit_labeller(pages=40, rounds=1)
    values = [fitted.table, fitted.onward, fitted.backward, fitted.join]

    def loss(values):
        score = BlockLabeller(*values).score(pages)
        return -np.log(np.where(wanted, score, 1 - score)).mean()

    for i, slope in enumerate(BlockLabeller(*values).slopes(pages, wanted)):
        steepest = np.argsort(-np.abs(slope.ravel()))[:50]
        for place in rng.choice(steepest, 4):
            moved = []
            for step in (1e-5, -1e-5):
                changed = [v.copy() for v in values]
                changed[i].ravel()[place] += step
                moved.append(loss(changed))
            assert slope.ravel()[place] == pytest.approx((moved[0] - moved[1]) / 2e-5, rel=1e-4, abs=1e-8)


def test_blocks_of_pages_it_was_not_fitted_on():
    pages, wanted = made(range(10**6, 10**6 + 200))
    assert ((fit_labeller().score(pages) >= 0.5) == wanted).mean() > 0.97


PAGE = """<html><head><title>T</title></head><body><div id="cookie-notice">We use cookies <button>OK</button></div>
<nav><a href=1>Home</a> <a href=2>News</a></nav><aside class="sidebar"><h3>Related</h3><ul><li><a href=3>Other story</a></li></ul></aside>
<main><article><h1>A headline &amp; more</h1><p>First   paragraph of the story,
with a <a href=4>link</a> in it.</p><div class="ad">Buy this great thing now.</div><p>Second paragraph. It ends here.</p>
<section class="comments"><h2>Comments</h2><div class="comment"><p>I liked this story a lot.</p></div></section></article></main>
<footer>&copy; 2024 Daily. All rights reserved.</footer></body></html>"""
STORY = "A headline & more\n\nFirst paragraph of the story, with a link in it.\n\nSecond paragraph. It ends here."


def test_main_text_of_odd_rows(spark):
    rows = [(1, "u", PAGE, "x", 1), (1, "u", PAGE, "x", 1), (None, None, PAGE, None, None), (2, "v", None, "y", 2), (3, "w", "", "z", 3)]
    rows += [(4, "t", f"<article>{'<p>One more paragraph of the same story, and so on.</p>' * 20_000}</article>", "x", 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int").repartition(3)
    found = {(r.page_id, r.url): r.text for r in extract_main_text(table).collect()}
    assert found.pop((4, "t")).count("\n\n") == 19_999
    assert found == {(1, "u"): STORY, (None, None): STORY, (2, "v"): "", (3, "w"): ""}
    assert extract_main_text(table).count() == 6
    assert extract_main_text(table.where("false")).count() == 0


def test_groups_of_pages_do_not_change_the_text():
    pages = [invented_page(seed) for seed in range(40)] + ["", PAGE]
    assert main_texts(pages, fit_labeller()) == [main_texts([page], fit_labeller())[0] for page in pages]


def test_articles_of_the_given_pages(spark, small_dir):
    """These pages mark their article, which the network reads as one hint among others."""
    pages = {r.page_id: r.html for r in read_table(spark, small_dir, "pages").collect()}
    for r in queries.page_texts(spark, small_dir).collect():
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in re.split("</?(?:p|h1)>|<br>", article)]
        assert r.text == "\n\n".join(filter(None, blocks))
        assert r.n_chars == len(r.text)
