"""Main text of pages of several designs, none of them among the labelled examples. All pages here are made up for the tests."""

from __future__ import annotations

import html
import random
import re

import pytest

from popsift.llm.documents import read_documents
from popsift.llm.page_text import main_text, page_articles, page_blocks

LONG = "The river rose again during the night, and by morning the lower fields lay under water as far as the old mill. "
PAGES = {
    "news": ("""<!doctype html><html><head><title>Floods | Daily</title><script>if (a < b) document.write("<p>no</p>")</script></head>
        <body class="has-sidebar menu-open"><header class="site-header"><a href=/>Daily</a><nav><ul><li><a href=/a>World</a><li><a href=/b>Sport</a></ul></nav></header>
        <div id="cookie-banner">We use cookies to improve this site. <button>Accept</button></div>
        <main><article class="story"><header><h1>Floods &amp; fields</h1></header><p>{long}</p><p>Yes.</p>
        <div class="ad-slot">Buy boots now, two for one, only this week in all our shops!</div>
        <p>A <b>wet</b>land&nbsp; caf&#233;<br>reopened.</p><aside>Read more about floods in our long series.</aside>
        <form action=/s>Get our newsletter <input><select><option>Daily</select></form></article>
        <section id="comments"><h3>2 comments</h3><article><p>{long}</p></article><article><p>Me too.</p></article></section></main>
        <div class="sidebar"><p>{long}</p></div><footer><p>&copy; Daily. All rights reserved.</p></footer></body></html>""",
             "Floods & fields {long} Yes. A wetland café reopened."),
    "divs": ("""<html><body><div id="header"><h1>My site</h1></div><div class="topMenu"><a href=1>Home</a> <a href=2>About me</a></div>
        <div class="content"><h2>Bread</h2><p>{long}</p><ol><li>Mix.<li>Wait an <a href=3>hour</a>.</ol><p>Enjoy</p></div>
        <div class="relatedPosts"><h3>Related</h3><p>{long}</p></div><div class="footer">Contact us today</div></body></html>""",
             "Bread {long} Mix. Wait an hour. Enjoy"),
    "bare": ("""<table><tr><td><a href=1>Index</a></td><td><a href=2>Next</a></td></tr></table><h1>Tides</h1>
        <p>{long}{long}</p><p>Short one.</p><p>{long}</p><hr><div><a href=1>Index</a></div><div><a href=3>Top of page</a></div>""",
             "Tides {long} {long} Short one. {long}"),
    "wrapped": ("""<form id="aspnetForm"><div class="page-header-fixed"><article><p>{long}</p><p>End</p></article></div></form>""", "{long} End"),
    "cut short": ("<nav><a href=1>Home</a></nav><article><p>{long}</p><p>Then <i>it", "{long} Then it"),
    "cut in a tag": ("<article><p>{long}</p><p>5 < 6 &lt;b&gt; <a href='x", "{long} 5 < 6 <b>"),
    "stray quote": ("""<article><p class="a" don't>It's</p><p title='>'>fine "now"</p><!-- <p>no</p> --></article>""", """It's fine "now\""""),
    "only a menu": ("<nav><a href=1>Home</a></nav><footer>Bye</footer>", ""),
    "plain text": ("just words", "just words"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_found(pages_read, name):
    assert pages_read[name] == " ".join(PAGES[name][1].replace("{long}", LONG).split())


@pytest.fixture(scope="module")
def pages_read(spark):
    rows = [(name, page.replace("{long}", LONG), "other") for name, (page, _) in PAGES.items()]
    rows += [("null", None, None), rows[0]]
    got = main_text(spark.createDataFrame(rows, "name string, html string, text string"))
    assert got.columns == ["name", "text"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(rows)
    assert ("null", "") in found
    return dict(found)


def test_sample_pages_keep_exactly_their_article(spark, small_dir):
    pages = {r.page_id: r.html for r in read_documents(spark, small_dir, "pages").collect()}
    for row in page_articles(spark, small_dir).collect():
        inside = re.search("<article>(.*?)</article>", pages[row.page_id], re.DOTALL)[1]
        plain = html.unescape(re.sub("<[^>]*>", "", re.sub("</?(?:p|h1|br)>", " ", inside)))
        assert row.text == " ".join(plain.split())
        assert row.n_chars == len(row.text)


def test_broken_markup_takes_time_in_proportion_to_its_length():
    rng = random.Random(1)
    parts = ["<", "<a ", "<p x=\"", "<p x='", "<!--", "</", "<script>", "=", "\"", "'", "&amp", "&#x", "word "]
    for _ in range(20):
        page_blocks("".join(rng.choice(parts) for _ in range(20_000)))
    for part in parts:
        page_blocks(part * 50_000)
        page_blocks(part * 50_000 + ">")


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
