"""Tests for main-text extraction on synthetic pages and the fixture dataset."""

from __future__ import annotations

import html
import math
import re
import time

import pytest

from tests.builders import evaluate_expression, create_df_from_tuples
from tests.comparison import assert_same_rows
from tests.llm.samples import prose, read_fixture_rows, add_conflicting_columns
from vacancymill.llm.dom import ParsedPage
from vacancymill.llm.queries import page_main_text
from vacancymill.llm.style_tree import (
    extract_main_text,
    extract_host,
    build_site_style_trees,
)

DDL = "page_id bigint, url string, html string"


def line(seed: int, num_words: int = 30) -> str:
    return " ".join(prose(seed, num_words).split())


def make_non_semantic_page(page_id: int, *paragraphs: str) -> str:
    """Build an HTML page with no semantic markup identifying the article."""
    return (
        f"<title>{page_id}</title><div><div>Welcome to our little site</div>"
        f"<div>{line(900 + page_id % 3, 8)}</div></div>"
        f"<div><div>{''.join(f'<p>{text}</p>' for text in paragraphs)}"
        f"<div>Seen {page_id} times. Tell your friends!</div></div>"
        f"<div><a href='/x'>{line(500 + page_id, 6)}</a></div></div>"
        f"<div><div>{line(999, 150)}</div><div>{line(700 + page_id, 2)}</div></div>"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain &amp; &lt;b&gt;&#233;&#x1F600;&nbsp;\n x", "plain & <b>é😀 x"),
        ("<p>a<b>b</b> <i>c</i><br>d<p>e<li>f<td>g", "ab c d e f g"),
        ("1 < 2 <3 <a title='>' href=x>y</a>", "1 < 2 <3 y"),
        (
            '<SCRIPT>s="</p>"</SCRIPT>a<!-- <p>b --><style>c</style><?d?><title>e</title>',
            "a",
        ),
        ("a<script>never closed", "a"),
        (
            "<header>a</header><nav>b</nav><p>c</p><aside>d</aside><footer>e</footer>",
            "c",
        ),
        (
            "<p>a</p><form>b<select><option>c</select></form><div class='cookie-notice'>d</div>",
            "a",
        ),
        ("<div id=userComments><article>a</article></div><p class=shadow>b", "b"),
        (
            "<p hidden>a</p><p style='display: none'>b</p><p role=navigation>c</p><svg/>d",
            "d",
        ),
        (
            "a<article><header><h1>b</h1></header>c<article>d</article></article>e",
            "b c",
        ),
        ("<div>a</div><main><h2 id=comments>b</h2><span class=ad>c</span></main>", "b"),
        (
            "<form><div class=has-sidebar><h1>a</h1>b</div><div class=sidebar>c</div></form>",
            "a b",
        ),
        (
            "<div class=sidebar-layout><article><h1>a</h1></article><p>a long notice</p></div>",
            "a",
        ),
        ("<article><p><b>a<br><p>b</b></div></span> c</article></body>d", "a b c"),
        (f"&#{'0' * 5_000}65; &#{'9' * 5_000};", "A \ufffd"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_content_blocks_from_markup(markup, text):
    assert " ".join(block.text for block in ParsedPage(markup).content_blocks()) == text


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>", "</i>", "<a b='", "<", "<!--", "<p><b>", "&"]
)
def test_parses_nested_and_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    ParsedPage(f"<i><p>{unit * 50_000}{'</i>' * 50_000}").content_blocks()
    assert time.process_time() - start_time < 5


def test_entropy_detects_boilerplate_without_semantic_markup(spark):
    articles = [
        (line(n), "A line that many articles share.", line(100 + n)) for n in range(30)
    ]
    rows = [
        (n, f"https://a.example/{n}", make_non_semantic_page(n, *a))
        for n, a in enumerate(articles)
    ]
    result_df = extract_main_text(
        add_conflicting_columns(create_df_from_tuples(spark, DDL, rows))
    )
    assert_same_rows(
        result_df.select("page_id", "text"), enumerate(map(" ".join, articles))
    )


def test_node_importance_equals_style_and_block_entropy(spark):
    bodies = ["<p>same</p>", "<p>same</p>", "<h2>same</h2>", "<h2>else</h2>"]
    rows = [
        (n, "http://a.example", f"<title>{n}</title>{body}")
        for n, body in enumerate(bodies)
    ]
    (node,) = build_site_style_trees(
        create_df_from_tuples(spark, DDL, rows * 2)
    ).collect()
    assert (node.pages, node.styles, node.presentation) == (4, 2, pytest.approx(0.5))
    assert node.content == pytest.approx(1 - 3 / 4 * math.log(3, 4))


def test_preserves_main_text_for_duplicates_single_pages_and_edge_cases(spark):
    long_text = line(2, 400_000)
    duplicate_html = f"<div><p>{line(1)}</p><ul><li>first<li>second</ul></div>"
    rows = [(n, "http://copies.example", duplicate_html) for n in (0, 1, 2, 2)]
    rows += [
        (3, None, "<p>no host"),
        (4, None, "<p>no host"),
        (5, "x", None),
        (None, "y", ""),
    ]
    rows.append((6, "http://long.example", f"<nav>menu</nav><p>{long_text}"))
    texts = [f"{line(1)} first second"] * 4 + ["no host", "no host", "", "", long_text]
    expected = [(*row[:2], text) for row, text in zip(rows, texts, strict=True)]
    assert_same_rows(
        extract_main_text(create_df_from_tuples(spark, DDL, rows)), expected
    )


def test_extracts_normalized_host(spark):
    urls = [
        "HTTPS://user@WWW.A.example:8080/b?c#d",
        "//a.example",
        "a.example/x@y",
        None,
        "",
    ]
    assert evaluate_expression(spark, extract_host("url"), "url string", zip(urls)) == [
        "a.example"
    ] * 3 + ["", ""]


def test_extracts_exact_article_text_from_fixture_pages(spark, supplied):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = map(build_expected_row, read_fixture_rows(supplied, "pages"))
    assert_same_rows(page_main_text(spark, supplied), expected)
