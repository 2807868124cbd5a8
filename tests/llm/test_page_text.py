"""Main text of web pages: hand-made pages, unseen layouts and odd rows."""

import re

import pytest

from mrrlake.llm.main_text import chosen_blocks, fit, main_texts, page_texts
from mrrlake.llm.page_layouts import labelled_page
from mrrlake.llm.page_tree import PageTrees

# Pages made up for the tests.
SENTENCES = ["The council voted on Tuesday to repair the old bridge, which has been closed for years.",
             "Work begins in June, and it will take about a year.", "Costs are shared.", "Read more", "About us"]
BLOG = """<html><head><title>x</title><style>p{}</style></head><body><header class="site-header"><p>Blog of Anna</p>
<nav><ul><li><a href="/">Home</a></li><li><a href="/about">About</a></li></ul></nav></header>
<article><h1>Bread</h1><p>Flour,   water &amp; salt.<br><p>Mix<b>ed</b> well.<div class="ad">Buy an oven today!</div>
<p>Then wait, and bake it.</article>
<section class="comments"><div><p>I tried this last week, and my whole family loved it. Thank you!</p></div></section>
<script>var t = "</p><p>no";</script><footer>&copy; Anna</footer></body></html>"""


@pytest.fixture(scope="module")
def model(spark):
    pages = spark.createDataFrame([("".join(f"<p>{s} {i}</p>" for s in SENTENCES * 3),) for i in range(60)], "html string")
    return fit(pages, 60)


def test_hand_made_pages(model):
    plain = '<div class="story"><p>One short line.</p></div><div class="sidebar"><a href="/">More</a></div>'
    found = page_texts(model, [BLOG, plain, "no markup &lt;here&gt;", "", "<nav><a href='/'>Home</a></nav>"])
    assert found == ["Bread Flour, water & salt. Mixed well. Then wait, and bake it.", "One short line.",
                     "no markup <here>", "", ""]


def test_unseen_layouts(model):
    right = 0
    for seed in range(5000, 5200):
        page = labelled_page(seed, [s.split() for s in SENTENCES])
        trees = PageTrees()
        trees.add(page)
        wanted = " ".join(" ".join("".join(parts).split()) for node, parts in trees.pieces if trees.main[node]).split()
        found = page_texts(model, [re.sub(' data-main="."', "", page)])[0].split()
        right += found == wanted
    assert right >= 160


def test_choices_of_ancestors_and_descendants_agree():
    parent = [0, 0, 1, 1, 3, 0]
    assert chosen_blocks(parent, [0.0, 5, 5, -9, 2, -4], 0, 6) == [False, True, True, False, False, False]
    assert chosen_blocks(parent, [0.0, -9, 5, -9, 12, -4], 0, 6) == [False, False, True, False, True, False]


def test_odd_rows(spark):
    rows = [(1, "a", BLOG, "x"), (1, "a", BLOG, "x"), (2, None, None, "x"), (3, "c", "", None),
            (4, "d", "<div>" * 3000 + "deep", "x"), (None, "e", "<p>" + "It rained, and so we stayed. " * 50_000 + "</p>", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_texts(table).collect()
    assert len(found) == 6 and found[0] == found[1] and found[0]["text"].startswith("Bread Flour")
    assert [r["text"] for r in found[2:4]] == ["", ""]
    assert len(found[5]["text"].split()) == 300_000
    assert main_texts(table.limit(0)).collect() == []
