"""Tests that the min cut is optimal and separates articles from boilerplate on synthetic pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings, strategies

from mintmart.llm import queries
from mintmart.llm.html_blocks import extract_blocks
from mintmart.llm.html_extraction import extract_main_text
from mintmart.llm.min_cut import min_cut_source_mask
from mintmart.session import create_literal_df
from tests.llm.support import (
    row_multiset,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)

ONE, TWO, OTHER = (
    " ".join(generate_text(n_words, n_words).split()) for n_words in (70, 90, 25)
)
STORY = f"<h1>A title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
STORY_TEXT = f"A title\n{ONE}\nShort.\n{TWO}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)

LAYOUTS = [
    f"<header><h1>The site</h1>{LINKS}</header><article>{STORY}</article><footer>{OTHER}</footer>",
    f'<div id="cookieBanner"><p>{OTHER}</div><main>{STORY}</main><aside><article>{ONE}</aside>',
    f'<div class="post">{STORY}<div id="comments"><article class="content"><p>{ONE} {TWO}</div>',
    f'<body class="sidebar"><form><div class="has-sidebar"><div class="content">{STORY}</form>',
    f'<div id="x1">{LINKS}</div><div id="x2">{STORY}</div><div>© 2020 Example. {OTHER}</div>',
    f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>We use cookies. <button>Accept</button></table>",
    f'<article><header><h1>A title</h1><p>By someone</header><p>{ONE}<div class="ad">{OTHER}</div>'
    f"<p>Short.<form><label>{OTHER}</label></form><p>{TWO}</p><p hidden>{OTHER}{LINKS}</article>",
]


def pages(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def extract_texts(spark, markups, **options):
    pages_df = pages(
        spark, [(page_id, None, markup) for page_id, markup in enumerate(markups)]
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


@settings(deadline=None)
@given(
    terminals=strategies.lists(strategies.integers(-6, 6), min_size=7, max_size=7),
    edges=strategies.lists(
        strategies.tuples(*[strategies.integers(0, 6)] * 3), max_size=14
    ),
)
def test_min_cut_minimizes_cost_then_content_count(terminals, edges):
    def cost(labels):
        unary_cost = sum(
            abs(odds) for odds, label in zip(terminals, labels) if (odds > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_source_mask(terminals, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;e<p>f<br>g", ["a bc d e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &bogus; 1 < 2",
            ["<p> &amp; éé &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p {}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<P title='>' data-x=\"<p>\">a</SPAN></div>b", ["ab"]),
        ('<svg/>a<svg><text>b</text></svg><i style="display: none">c</i>', ["a"]),
        ("a<script>never closed", ["a"]),
        ("a<div class='cut", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(8),
)
def test_extract_blocks_returns_visible_text(markup, texts):
    assert [block.text for block in extract_blocks(markup)] == texts


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>", "<b></i>", '<a x="', "<", "<p a>"]
)
def test_malformed_html_parses_in_linear_time(piece):
    assert len(extract_blocks(piece * 50_000)) <= 1


def test_extracts_same_article_from_every_layout(spark):
    assert extract_texts(spark, LAYOUTS) == [STORY_TEXT] * len(LAYOUTS)


def test_pairwise_weights_override_weak_block_score(spark):
    link = '<p><a href="/more">The full report, as it was first printed</a></p>'
    markups = [f"<article><p>{ONE}</p>{link}<p>{TWO}</p></article>"]
    assert "The full report" in extract_texts(spark, markups)[0]
    assert extract_texts(spark, markups, adjacency=0, kinship=0) == [f"{ONE}\n{TWO}"]


def test_handles_edge_case_and_long_pages(spark):
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (None, "u", "Plain text", "Plain text"),
        *[(3, "u", f"<nav>{LINKS}</nav>", "")] * 2,
        (4, "u", f"<article>{STORY * 2000}", "\n".join([STORY_TEXT] * 2000)),
    ]
    extracted_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert row_multiset(extracted_df) == row_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_texts(spark, []) == []


def test_extracts_sample_articles_without_shuffle(spark, sample, sample_rows):
    def extract_article(markup):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    extracted_df = queries.extract_page_texts(spark, sample)
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert row_multiset(extracted_df) == row_multiset(
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in sample_rows("pages", "page_id", "url", "html")
    )
