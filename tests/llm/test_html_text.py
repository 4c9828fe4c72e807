"""Test main text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelspark.llm.html_text import extract_main_text, html_to_main_text
from reelspark.llm.queries import page_texts
from reelspark.session import create_literal_df
from tests.llm.support import collect_by_id, generate_words, with_conflicting_columns
from tests.support import records, rows

ONE, TWO, THREE, NOISE = (
    ", ".join(generate_words(seed, 30)) + "." for seed in range(4)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><ul><li>x<li>y</ul><p>{THREE}</p>"
ARTICLE_TEXT = f"Title {ONE} Part {TWO} x y {THREE}"
LINKS_HTML = (
    "<ul>" + "<li><a href='/'>Some other page, elsewhere</a></li>" * 8 + "</ul>"
)
NOISE_HTML = f"<p>{NOISE}</p>" * 9
HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <tr> <div> </div> <a> </a> <svg> </svg> <b> </b> <nav> <hr> </> <! <![ "
    "<!-- &# & x , <p/> <script> <button> <div\thidden>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{NOISE_HTML}",
        f"<div class='cookie-notice'>{NOISE_HTML}</div><main>{ARTICLE_HTML}</main><aside>{NOISE_HTML}</aside>",
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>",
        f"<div id=content>{ARTICLE_HTML}</div><div id=comments><article>{NOISE_HTML}</article></div>",
        f"<article>{ARTICLE_HTML}<section class=readerComments>{NOISE_HTML}</section>{LINKS_HTML}</article>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>{NOISE}</div><form><p>{NOISE}</p></form></article>",
        f"<body class=sidebar><div class='page has-sidebar'>{ARTICLE_HTML}<div hidden>{NOISE_HTML}</div></div>",
        f"<form id=all><div role=navigation>{NOISE}</div><div>{ARTICLE_HTML}</div></form>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<head><title>{NOISE}</title><script>x = '</p>{NOISE_HTML}'</script><body>{ARTICLE_HTML}<!-- {NOISE_HTML}",
        f"<article><header><h1>Title</h1><p>By A. Name</p></header>{ARTICLE_HTML[14:]}</article>",
        f"<h1>Title</h1><div><p>{ONE}</p><h2>Part</h2><p>{TWO}</div><div><p>x y<p>{THREE}</div>",
        f"<div>{LINKS_HTML}</div><div>Title<br>{ONE}<br>Part<br><br>{TWO}<hr>x y {THREE}</div>",
        f"<div class=c4ad7>{ARTICLE_HTML}</div>",
        "<div>" * 20_000 + ARTICLE_HTML,
    ],
    ids=range(15),
)
def test_extracts_article_across_layouts(page):
    assert html_to_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;lt; &#233;&#x1F600;\n\t&lt;b&gt; </p>", "a &lt; é😀 <b>"),
        (
            "<p>un<b>bro</b>ken<br>line<p>and <a href=x>a link</a>.",
            "unbroken line and a link.",
        ),
        (
            "<div class=ad>Buy, buy, buy, buy now.</div><article><p>No.</p></article>",
            "No.",
        ),
        ("<p>cut off<a href='x", "cut off"),
        ("<![broken[ x ]]><p>fish &amp chips", "fish & chips"),
        ("plain text", "plain text"),
        (
            f"<nav>{LINKS_HTML}</nav>{LINKS_HTML}<form>{NOISE_HTML}</form><footer>{NOISE}</footer>",
            "",
        ),
    ],
    ids=range(7),
)
def test_extracts_text_from_small_pages(page, text):
    assert html_to_main_text(page) == text


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split(" "))))
def test_malformed_html_does_not_raise(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(page_texts(spark, sample_dir), "page_id")
    for page in records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert tuple(actual[page["page_id"]].values())[1:] == (
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_rows(spark):
    pages = [
        (None, None),
        (1, ""),
        (2, "<p>😀"),
        (2, "<p>😀"),
        (3, f"<p>{ONE}" * 10_000),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, pages, "page_id long, html string")
    )
    long_text = " ".join([ONE] * 10_000)
    expected = [
        (None, "", 0),
        (1, "", 0),
        (2, "😀", 1),
        (2, "😀", 1),
        (3, long_text, len(long_text)),
    ]
    assert (
        rows(extract_main_text(pages_df).select("page_id", "text", "n_chars"))
        == expected
    )
    assert rows(extract_main_text(pages_df.limit(0))) == []
