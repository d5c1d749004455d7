"""Main text of small made-up pages."""

from __future__ import annotations

import pytest

from runlens.llm.page_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="site-header"><h2>Site</h2></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it work.</div><!-- ad --><div class="ad">Buy this now, it is good.</div>
<article><header><h1>Fish &amp; chips</h1></header><p><b>First   part,<br>same block.<p>One.</p><p>With a <a href="#">link</a> and 1 &lt; 2.</p>
<aside>Related things to read</aside><form><label>Your mail</label><input></form><ul><li>item one</li><li>item two</li></ul></article>
<section id="comments"><p>I do not agree with anything that this long article says, at all.</p></section>
<footer>&copy; nobody</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Fish & chips\n\nFirst part, same block.\n\nOne.\n\nWith a link and 1 < 2.\n\nitem one\n\nitem two"


ARTICLE = "Fish & chips\n\nFirst part, same block.\n\nOne.\n\nWith a link and 1 < 2.\n\nitem one\n\nitem two"


@pytest.mark.parametrize("old, new", [
    ("</head>", ""), ("</head><body>", ""), ("</title>", ""), ("<article>", '<svg class="i"/><article>'),
    ("<article>", '<svg viewBox="0 0 1 1"><path d="M0"><article>'), ("<article>", "<svg-icon></svg-icon><article>"),
    ("<article>", "<svg><svg></svg><text>drawn</text></svg><article>"), ("<article>", '<iframe src="a"><article>'),
    ("<body>", '<body><div class="site has-sidebar">'), ("<body>", '<body><form action="page.aspx">'),
    ("<body>", '<body><form id="all"><div class="page widget"><div>')])
def test_markup_that_leaves_the_article_as_it_is(old, new):
    assert old in PAGE and main_text(PAGE.replace(old, new, 1)) == ARTICLE


def test_elements_that_end_without_an_end_tag():
    assert main_text('<article><p>First.<p class="notice">Cookies.<p>One.<p>Two.</article>') == "First.\n\nOne.\n\nTwo."
    items = '<article><p>Before.<ul><li>One.<li class="ad">Buy.<ul><li>Now.</ul><li>Two.</ul><p>After.</article>'
    assert main_text(items) == "Before.\n\nOne.\n\nTwo.\n\nAfter."


def test_names_inside_an_article():
    for name, kept in (("search-engine", True), ("social science", False), ("social-science", True), ("search-box", False), ("related-posts", False),
                       ("ad", False), ("notice-period", True), ("comment-list", False), ("newsletter_signup 2", False)):
        assert main_text(f'<article><p>First.</p><div class="{name}">Words in between.</div><p>Last.</p></article>') == (
            "First.\n\nWords in between.\n\nLast." if kept else "First.\n\nLast."), name


def test_wrapped_page_without_an_article_element():
    words = " ".join(["word"] * 40)
    comments = f'<div class="comments"><p>{words} said</p><p>{words} said</p><p>{words} said</p></div>'
    page = f'<div id="menu"><a href="a">One</a></div><div><p>{words}</p><p>{words}.</p></div>{comments}'
    assert main_text(f'<body><form id="aspnetForm">{page}</form>') == main_text(f"<body>{page}") == f"{words}\n\n{words}."


def test_page_without_an_article_element():
    words = " ".join(["word"] * 40)
    page = f'<body><ul><li><a href="a">One</a><li><a href="b">Two</a></ul><div><p>{words}</p><p>{words}.</p></div><p><a href="x">More</a></p></body>'
    assert main_text(page) == f"{words}\n\n{words}."


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (1, "u", "", "x"), (None, None, "<p", "x"), (3, "u", "<article>cut &amp", "x"),
            (4, "u", "<article>a<p>b <a hre", "x"), (5, "u", "<script>never closed", "x")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in found] == [
        (1, "", 0), (1, "", 0), (None, "", 0), (3, "cut &", 5), (4, "a\n\nb", 4), (5, "", 0)]
