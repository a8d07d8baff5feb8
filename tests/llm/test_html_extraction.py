"""Test main text extraction for single pages and with host-level voting. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldcount.llm.html_extraction import extract_main_text, select_content_paths
from coldcount.llm.html_page import Page
from tests.llm.corpus import LONG_TEXT, prose, with_conflicting_columns
from tests.support.compare import assert_same_rows, rows_of

STORY = prose("story", 40)
OTHER = prose("other", 200)
HTML_FRAGMENTS = "< > </ /> <! <![ -- & &# ; = ' p li td div form a x \n".split(" ")
PAGE_WITH_BOILERPLATE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookieNotice">{OTHER}</div><main><article><header><h1>Title</h1></header>
<section><p>{STORY}<div class="ad-slot">Buy</div><script>var end = "</p>";</script></section>
<section><ul><li>one<li>two <a href="/x">link</a></ul><form>Mail <input></form></section>
<p hidden>unseen</p><!-- note --><footer>Tags</footer></article>
<section id="comments"><article><p>{OTHER}</p></article></section></main>
<aside>{OTHER}</aside><footer>&copy;</footer></body></html>"""


def own_text(html):
    page = Page(html)
    return page.text(page.best_path())


@pytest.mark.parametrize(
    "html, expected",
    [
        (PAGE_WITH_BOILERPLATE, f"Title\n{STORY}\none\ntwo link"),
        (
            "<p><b>a &amp;amp; &#233;&lt;i&gt;<br><p> b\n\t<i>c</i>d </p>",
            "a &amp; é<i>\nb cd",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        (
            f"<form><div class=post><h1>T</h1><div>{STORY}</div></div></form>",
            f"T\n{STORY}",
        ),
        (f"<div><a href=/>{OTHER}</a></div><div>{STORY}</div>", STORY),
        ("</div></p>plain <![odd[ ]> text", "plain text"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav>Menu</nav><footer>Only furniture</footer>", ""),
    ],
    ids=[
        "furniture",
        "entities",
        "cells",
        "wrapper",
        "links",
        "stray",
        "deep",
        "no article",
    ],
)
def test_extracts_main_text_from_single_page(html, expected):
    assert own_text(html) == expected


BODY = f"<h2>T</h2><p>{STORY}</p>"
LAYOUTS = {
    "form around the page": f"<form><div class=content>{BODY}</div></form>",
    "layout class": f"<div class=sidebar-left><div id=main>{BODY}</div><aside>Tags</aside></div>",
    "unclosed header": f"<header><a href=/>Site</a><article>{BODY}</article>",
    "state class": f"<article class='post comments-open'>{BODY}</article><div>Elsewhere</div>",
    "header in main": f"<main><header><h1>T</h1></header><p>{STORY}</main>",
    "header in a post": f"<div class=post><div class=post-header><h1>T</h1></div>{STORY}</div>",
    "unequal parts": f"<div class=story><div class=a>T</div><div class=b>{STORY}</div></div>",
    "long sidebar": f"<main>{BODY}</main><div id=sidebar><div class=content>{OTHER}</div></div>",
    "long discussion": f"<div>{BODY}</div><div id=discussion><article>{OTHER}</article></div>",
    "media fallbacks": f"<article>{BODY}<video>Can't play</video><canvas>None</canvas></article>",
    "joined class names": f"<div>{BODY}<ol class=commentlist><li>Hi</ol><p id=topbar>Log in</div>",
    "inserts": f"<article>{BODY}<ins class=adsbygoogle>Buy</ins><p role=alert>Sign in</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert own_text(LAYOUTS[layout]) == f"T\n{STORY}"


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = own_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_templated_page(page_number, article, teaser):
    return f'<div class="a{page_number} x"><p>{article}</p></div><div class="y"><p>{teaser}</p></div>'


def test_host_content_path_overrides_page_level_choice(spark, tiny_broadcasts):
    long_teaser_html = make_templated_page(9, "Brief.", OTHER)
    rows = [
        (n, f"https://a.example/{n}", make_templated_page(n, STORY, "More"))
        for n in range(4)
    ]
    rows += [
        (4, "HTTP://user@WWW.A.example:80?q", long_teaser_html),
        (5, "https://b.example/", long_teaser_html),
        (6, "https://a.example/new", f"<article>{STORY}</article>"),
    ]
    assert rows_of(select_content_paths(make_pages_df(spark, rows))) == [
        ("a.example", ["body>div.a.x"])
    ]
    texts = [
        text
        for _, text in rows_of(
            extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
        )
    ]
    assert texts == [*[STORY] * 4, "Brief.", OTHER, STORY]


def test_breaks_content_path_ties_alphabetically(spark):
    rows = [
        (n, "//a.example", f"<div class={'ba'[n % 2]}>text</div>") for n in range(4)
    ]
    assert select_content_paths(make_pages_df(spark, rows)).first().paths == [
        "body>div.a",
        "body>div.b",
    ]


def test_handles_edge_case_rows(spark):
    long_html = "<p>" + LONG_TEXT.replace("\n", "<p>")
    rows = [
        (1, None, "x"),
        (1, None, "x"),
        (None, "no url", None),
        (2, "", ""),
        (3, "//", long_html),
    ]
    expected = [
        (*row[:2], text) for row, text in zip(rows, ["x", "x", "", "", LONG_TEXT])
    ]
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows)).drop("path").collect(), expected
    )


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
