"""Test main text extraction, with and without semantic markup, and its suffix array."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landledger.llm import html_blocks, main_text, suffix_array
from tests.llm.corpus import text, with_conflicting_columns
from tests.support.compare import assert_rows

SCHEMA = "page_id bigint, url string, html string"
TOKENS = st.lists(st.integers(0, 2), max_size=25)


def extract_main_text(spark, rows, **options):
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    return main_text.extract(pages_df, **options).select("page_id", "text")


def plain_page(host, *paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article text."""
    blocks = [text(f"top {host}", 12), paragraphs[0], "Advertisement", *paragraphs[1:]]
    blocks.append(f"{text(host, 15)} {len(paragraphs[0])}")
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(deadline=None, max_examples=200)
@given(st.lists(TOKENS, min_size=1, max_size=6), st.integers(1, 7))
def test_suffix_array_finds_ngrams_shared_across_pages(pages, length):
    tokens = sum(pages, [])
    suffixes, _ = suffix_array.sort_suffixes(np.array(tokens, int), length)
    assert list(suffixes) == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + length]
    )
    page_counts = Counter(
        ngram
        for page in pages
        for ngram in set(zip(*(page[i:] for i in range(length))))
    )
    page_ids = np.repeat(np.arange(len(pages)), list(map(len, pages)))
    for min_pages in (1, 2, 4):
        starts = suffix_array.find_shared_runs(
            np.array(tokens, int), page_ids, length, min_pages
        )
        actual = [tuple(tokens[i : i + length]) for i in starts]
        assert actual == sorted(
            ngram for ngram, n_pages in page_counts.items() if n_pages >= min_pages
        )


@pytest.mark.parametrize("part_pages", [1000, 12])
def test_removes_host_boilerplate_by_frequency_alone(spark, as_if_huge, part_pages):
    """Of the large host's 156 pages, 46 share a quotation and 47 (the threshold) share a notice."""
    articles = {
        n: [text(n, 40), text("quoted" if n >= 114 else -n, 20)] for n in range(1, 160)
    }
    notices = {n: f"<p>{text('notice', 9)}" if 4 <= n < 51 else "" for n in articles}
    hosts = {n: "small.example.org" if n < 4 else "large.example.org" for n in articles}
    pages = {n: plain_page(hosts[n], *articles[n]) + notices[n] for n in articles}
    rows = [(n, f"http://{hosts[n]}/{n}", page) for n, page in pages.items()]
    expected = [(n, "\n".join(paragraphs)) for n, paragraphs in articles.items()]
    assert_rows(extract_main_text(spark, rows, part_pages=part_pages), expected)


def test_removes_article_text_only_if_repeated_in_nearly_all_articles(spark):
    articles = {n: [text(n, 30), text(n % 2, 25)] for n in range(2, 22)}
    template = "<div class=ad>{}</div><article><p>{}<p>{}<p>Did you like this story? Tell us</article>"
    rows = [
        (n, "//example.org", template.format(text(-n, 9), *paragraphs))
        for n, paragraphs in articles.items()
    ]
    assert_rows(
        extract_main_text(spark, rows),
        [(n, "\n".join(paragraphs)) for n, paragraphs in articles.items()],
    )


def test_handles_edge_case_pages(spark):
    article, long_text = text(1, 30), text(2, 50_000)
    rows = [
        (1, None, None),
        (2, "https://a.example", ""),
        (None, "no url", f"<p>{article}"),
    ]
    rows += [
        (4, None, f"{article} too"),
        (5, "https://b.example", "<div>" * 5000 + long_text),
    ]
    rows += [
        (6, f"https://C.example:80/{n}", f"<nav>{n}</nav>{article}") for n in (1, 1, 2)
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, article),
        (4, f"{article} too"),
        (5, long_text),
    ] + [(6, article)] * 3
    assert_rows(extract_main_text(spark, rows), expected)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            '<title>t</title><script>s="</p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<p> a \n&amp;&#233;&nbsp;<b>b</b>c<br>&lt;p&gt; 1 < 2",
            ["a &é bc", "<p> 1 < 2"],
        ),
        ('<p title="x > y">a</p></div></p><p>b<a href="', ["a", "b"]),
        (
            '<p class="top ad">a<p>b<ul id=main-menu><li>c</ul><div class="head-line">d',
            ["b", "d"],
        ),
        (
            "<form><p>a</form><aside>b</aside><p hidden>c</p>d <button>e</button> f",
            ["d f"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/n>News</a></div>see <a>this</a> too",
            ["see this too"],
        ),
        (
            "<article><header><h1>a</h1><p>b</header>c<div id=comments><article>d",
            ["a", "c"],
        ),
        (
            '<article class="tag-social">a</article><article class="comment">b</article>',
            ["a"],
        ),
        ("<form><div class=has-sidebar><main>a</main></div></form><script>b", ["a"]),
        (
            "<form><p>a<div><article>b<form>c</form><p>d</article>e</div></form>",
            ["b", "d"],
        ),
        ("<aside><form><article>a</aside><form id=comments><article>b</form>c", ["c"]),
        (
            '<div class="has_sidebar layout-sidebar-right"><p>a<p class=ad-with-image>b',
            ["a"],
        ),
        (
            '<p title="a hidden class=ad">a<p HIDDEN>b<p style="Visibility: hidden">c',
            ["a"],
        ),
        (
            "<article>a<div class=adSlot>b</div><div ID=CommentList>c</div><p id=load>d",
            ["a", "d"],
        ),
    ],
)
def test_extracts_visible_content_blocks(page, expected):
    blocks = html_blocks.blocks(page)
    assert [
        block.text for block in blocks if block.region != html_blocks.FURNITURE
    ] == expected
