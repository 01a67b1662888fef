"""Tests for main-text extraction on synthetic pages. Some of the markup is deliberately malformed."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import queries
from erario.llm.main_text import extract_main_text, extract_page_text
from erario.runtime import create_small_df
from tests.llm.made_up import get_executed_plan, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows

RNG = random.Random(0)
FIRST, SECOND, OTHER = (random_text(RNG, 40) for _ in range(3))
EXPECTED_TEXT = f"Title {FIRST} Short. {SECOND} End."
BODY_TEMPLATE = (
    f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p>{{}}<p>{SECOND}</p><p>End.</p>"
)
PLAIN_BODY = BODY_TEMPLATE.format("")
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(6))
READER_COMMENTS = f"<div><b>reader</b><p>{OTHER}</p></div>" * 4
FRAGMENTS = [
    "<a href=x>",
    " ",
    *'<p> </p> <div> </div> </a> <nav> <h1> <li> <article> < " &#1 x'.split(),
]

PAGES = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{PLAIN_BODY}</article>"
    f"<aside>{OTHER}</aside><section>{READER_COMMENTS}</section></main><footer>{OTHER}</footer>",
    "telling names": f'<div class="cookie-notice">{OTHER}</div><div id=main>{PLAIN_BODY}<div id="readerComments">{READER_COMMENTS}'
    f'</div></div><div role="contentinfo">{OTHER}</div>',
    "no hints at all": f"<div><ul>{LINKS}</ul></div><div>{OTHER}</div><div>{PLAIN_BODY}</div><div><h3>More</h3>"
    f"<p>{OTHER}</p></div><div>{f'<div><p>{OTHER}</p></div>' * 5}</div><div>&copy; site</div>",
    "table layout": f"<table><tr><td>{LINKS}</td><td>{PLAIN_BODY}</td><td>{OTHER}<br>advert</td></tr></table>",
    "interrupted": "<article>"
    + BODY_TEMPLATE.format(
        f'<div class="ad">{OTHER}</div><form>Mail</form><ul>{LINKS}</ul>'
    ),
    "split in sections": f"<main><section><h1>Title</h1><p>{FIRST}<p>Short.</section><section><p>{SECOND}<p>End."
    f"</section></main><div>{OTHER}</div>",
    "wrapped in a form": f'<form><div class="has-sidebar"><div>{PLAIN_BODY}</div><div class="sidebar">x</div></div></form>',
    "own header": f'<article><header><h1><a href="/">Title</a></h1></header><div><p>{FIRST}<p><a href="/">Short.</a>'
    f"</div><blockquote>{SECOND}</blockquote>End.<footer>Tags</footer></article>",
    "code and hidden text": f'<title>x</title><script>a = "</p><p>{OTHER}"</script><style>p {{}}</style><div>'
    + BODY_TEMPLATE.format(
        f'<!-- <p>{OTHER} --><p hidden>x</p><p style="display: none">x</p><img alt="a > b">'
    ),
    "flat": f"<div>{OTHER}</div>{PLAIN_BODY}<div>{OTHER}</div><div>&copy; site</div>",
    "headline outside": f'<div><div><h1>Title</h1></div><div class="c3ad4f ad90e1">{PLAIN_BODY[14:]}</div></div>',
    "comments inside": f"<article>{PLAIN_BODY}<h3>4 Comments</h3>{READER_COMMENTS}</article>",
    "indented": f"<body>\n<ul>{LINKS}</ul>\n<DIV>{PLAIN_BODY}</DIV>".replace(
        "><", ">\n\n\n\n  <"
    ),
}


def extract_text(page: str) -> str:
    return extract_page_text(page, window=3, surge=80)


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_text(PAGES[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;lt; <b>b</b>c&#233;&#x1F600;&nbsp;\n\t1 < 2<br>d",
            "a &lt; bcé😀 1 < 2 d",
        ),
        (
            f"<div>{OTHER}</div><article><h1>Hi</h1><p>Hi there.</p></article>",
            "Hi Hi there.",
        ),
        (f"<nav>{LINKS}</nav><script>never closed", ""),
        ("no markup", "no markup"),
        ('<p>cut off <a href="', "cut off"),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert extract_text(page) == text


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)), st.integers(1, 4))
def test_handles_arbitrary_markup_and_normalises_whitespace(fragments, window):
    text = extract_page_text("".join(fragments), window, 5)
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b>x", '<a b="', "<", "</i>x", "<div>x<p>y", "<!", "<script ", "9"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_text("&#" + unit * 30_000)
    assert time.process_time() - start_time < 10


def test_page_articles_returns_article_text_for_each_page(spark, realistic):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted_rows(queries.table(spark, realistic, "pages"))
    articles_df = queries.page_articles(spark, realistic)
    assert collect_sorted_rows(articles_df) == [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert "Exchange" not in get_executed_plan(articles_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    columns = {"page_id": "bigint", "url": "string", "html": "string"}
    rows = [
        (None, None, "<p>😀"),
        (1, "u", None),
        *[(2, "u", "")] * 2,
        (3, "u", "<p>word</p>" * 50_000),
    ]
    articles_df = extract_main_text(
        with_conflicting_columns(create_small_df(spark, columns, rows), "text n_chars")
    )
    assert collect_sorted_rows(articles_df, "page_id", "n_chars") == [
        (None, 1),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 249_999),
    ]
    assert extract_main_text(create_small_df(spark, columns)).collect() == []
