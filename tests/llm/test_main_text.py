"""Main-text extraction on made-up pages with known text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelens.llm.main_text import extract_main_text, main_text
from ridelens.llm.page_layouts import PAGES

STORY = "<h1>A title</h1><p>First words of a story &amp; more,\n with a <a href='/x'>link</a>.<p>Second part<br>goes on.</p>"
TEXT = "A title\nFirst words of a story & more, with a link.\nSecond part goes on."
NAV = "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>All the news of the day in one place</a></li></ul></nav>"
LINKS = "".join(f"<li><a href=/{i}>Page number {i}</a></li>" for i in range(40))
REMARK = "<p>These words are not part of the story at all, and there are many of them.</p>" * 3
CASES = {
    "article": (f"<html><head><title>T</title></head><body>{NAV}<article>{STORY}</article><footer>&copy; me</footer></body></html>", TEXT),
    "unclosed": (f"<body>{NAV}<article>{STORY}", TEXT),
    "div": (f"<div class='nav'>Menu</div><div id=content>{STORY}</div><div class=sidebar>{'Other stories you may like ' * 9}</div>", TEXT),
    "inner advert": (f"<main>{STORY}<div class='ad'>Buy it now, it is cheap</div><p>End.</p></main>", TEXT + "\nEnd."),
    "comments": (f"<article>{STORY}</article><section class=comments><p>{'I do not agree at all. ' * 40}</p></section>", TEXT),
    "raw text": (f"<script>var a = '<p>no</p>';</script><style>p{{}}</style><!-- <p>no</p> --><article>{STORY}</article>", TEXT),
    "form": (f"<article>{STORY}<form><label>Mail</label><input></form></article>", TEXT),
    "plain text": ("just text, 1 < 2 &lt;b&gt;", "just text, 1 < 2 <b>"),
    "tags only": ("<div><img src=x></div>", ""),
    "menu only": (NAV, ""),
    "null": (None, ""),
    "empty": ("", ""),
    "cut tag": ("<p>text</p><div cla", "text"),
    "quotes": ("<p title='a > b' data-x=\"</p>\">text</p>", "text"),
    "parts of names": (f"<div class='overflow-hidden nav-less' id=top><p class='margin-top ad-free'>One.</p><p class=hidden>Two.</p>{STORY}</div>", f"One.\nTwo.\n{TEXT}"),
    "comments by part": (f"<div>{STORY}</div><div class='comments-area'>{REMARK}</div><div class=user_comments>{REMARK}</div>", TEXT),
    "notices by part": (f"<div class='cookie-consent'>{REMARK}</div><div class=gdpr>{REMARK}</div><div id='left-sidebar'>{REMARK}</div><div>{STORY}</div>", TEXT),
    "site info": (f"<div>{STORY}</div><div class='siteInfo'>{REMARK}</div>", TEXT),
    "inner boxes by part": (f"<article>{STORY}<div class='ad-container'>{REMARK}</div><div class='share-buttons'>Share it</div><p>End.</p></article>", TEXT + "\nEnd."),
    "title in a sidebar layout": (f"<div class='sidebar-container'><div class=x>{STORY}</div></div>", TEXT),
    "hidden in values": (f"<article><div aria-hidden='false' data-class='ad'>{STORY}</div><p>See <a href='/hidden-valley'>the valley</a>.</p></article>", f"{TEXT}\nSee the valley."),
    "hidden": (f"<article>{STORY}<p hidden>Not shown.</p><div style='color: red; display: none'>Nor this.</div></article>", TEXT),
    "self-closed drawing": (f"<svg class='x' /><math/><article>{STORY}</article><svg><style/><title/><path d='M0'/></svg><p>End.</p>", TEXT + "\nEnd."),
    "unclosed button": (f"<div><button></div><article>{STORY}<button>Send</button></article><select><object>", TEXT),
    "nested objects": (f"<article>{STORY}<object>No <object>player</object> here</object><p>End.</p></article>", TEXT + "\nEnd."),
    "unclosed script": (f"<article>{STORY}</article><script>var a = '<p>no</p>';", TEXT),
    "unknown menus": (f"<div class=links><ul>{LINKS}</ul></div><div class=x>{STORY}</div><div class=y><a href=/a>One</a> | <a href=/b>Two more</a></div>", TEXT),
    "links only": (f"<div class=links><ul>{LINKS}</ul></div>", ""),
    "links in an article": (f"<article>{STORY}<ul><li><a href=/a>Source</a></li></ul></article>", TEXT + "\nSource"),
    "anchor": (f"<a name=start><div>{STORY}</div>", TEXT),
    "body class": (f"<body class='has-sidebar'>{STORY}</body>", TEXT),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    page, want = CASES[name]
    assert main_text(page) == want


def test_labelled_pages_give_their_own_text():
    import re

    for page in PAGES:
        got = set(re.findall(r"\w+", main_text(page)))
        marked = " ".join(re.findall(r"<!--text-->(.*?)<!--/text-->", page, re.DOTALL))
        assert got == set(re.findall(r"\w+", re.sub(r"<[^>]*>", " ", marked)))


def test_long_page():
    assert len(main_text("<p>" + "a " * 500_000 + '<x y="' * 20_000)) >= 999_999


def test_extract(spark):
    pages = [(i, page) for i, (page, _) in enumerate(CASES.values())]
    rows = spark.createDataFrame(pages + pages[:2], "page_id long, html string").withColumn("text", F.lit(3)).withColumn("url", F.lit(None).cast("string"))
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(rows).collect())
    want = [(i, text, len(text)) for i, (_, text) in enumerate(CASES.values())]
    assert got == sorted(want + want[:2])
    assert extract_main_text(rows.limit(0)).count() == 0
