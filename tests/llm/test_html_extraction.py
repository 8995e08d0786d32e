"""Test the min-cut solver against brute force, and main text extraction on synthetic pages."""

import html
import itertools
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, sorted_rows, prose, with_conflicting_columns
from trajmill.llm import html_extraction, queries
from trajmill.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from trajmill.llm.min_cut import solve_min_cut

SCHEMA = "page_id long, url string, html string"
FIRST = prose(1)
SECOND = prose(2)
OTHER = prose(3, 400)
REMARK = prose(4, 30)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>So<p>{SECOND}</p>"


def test_min_cut_returns_optimal_labelling_with_fewest_selected_nodes():
    for rng in map(random.Random, range(200)):
        gains = [rng.randint(-6, 6) for _ in range(8)]
        edges = [(*rng.sample(range(8), 2), rng.randint(0, 5)) for _ in range(12)]

        def score_labelling(labels):
            cut_cost = sum(
                cost for src, dst, cost in edges if labels[src] != labels[dst]
            )
            return sum(itertools.compress(gains, labels)) - cut_cost, -sum(labels)

        assert tuple(solve_min_cut(gains, edges)) == max(
            itertools.product([False, True], repeat=8), key=score_labelling
        )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<main><article>{ARTICLE_HTML}</article><section id=comments><article><p>{OTHER}</article></section></main>",
        f"<article>{ARTICLE_HTML}<div class='reader-comments'><p>{OTHER}</div></article><aside><p>{OTHER}</aside>",
        f"<div class=cookieBanner>{FIRST}</div><div class='post has-sidebar'>{ARTICLE_HTML}</div><div>{SECOND}</div>",
        f"<article><header><h1>Title</h1>By us</header><p>{FIRST}<div class=ad>{OTHER}</div>So<p>{SECOND}</article>",
        f"<form><div>{MENU}</div><div>{ARTICLE_HTML}</div><div><p>© 2020. All rights reserved</div></form>",
        f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>{MENU}</table><form><p>{SECOND}<button>Send</button></form>",
        f"<title>No</title><script>a='</p><p>No'</script><!-- <p>No --><p hidden>No</p>{ARTICLE_HTML}<style>p{{}}</style>",
    ],
    ids=[
        "semantic",
        "comments",
        "inner-comments",
        "classes",
        "advert-inside",
        "wrapped",
        "table",
        "bare",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == f"Title {FIRST} So {SECOND}"


MALFORMED_PAGES = {
    "unclosed-menu": f"<body><nav>{MENU}<article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    "unclosed-header": f"<body><header>{MENU}<main>{ARTICLE_HTML}</main><footer>{OTHER}</footer>",
    "unclosed-advert": f"<body><div class=ad>{REMARK}<article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    "unclosed-button": f"<div><button>Menu<article>{ARTICLE_HTML}</article></div>",
    "unclosed-icon": f"<svg><path d='x'><article>{ARTICLE_HTML}</article>",
    "cut-off-comments": f"<article>{ARTICLE_HTML}</article><div id=comments><article><p>{OTHER * 3}",
    "bold-across-blocks": f"<b><article><h1>Title</h1><p>{FIRST}</b><p>So<p>{SECOND}</article><div>{REMARK}</div>",
    "font-across-a-menu": f"<font><nav>{MENU}</font><p>{OTHER}</nav><div>{ARTICLE_HTML}</div>",
    "empty-advert": f"<script src='a'/><article><h1>Title</h1><div class=ad /><p>{FIRST}<p>So<p>{SECOND}</article>",
    "slash-in-an-address": f"<article>{ARTICLE_HTML}<script src=//host.test/a/>var no</script></article>",
    "script-in-a-script": f"<article><script><!-- write('<script>a</script>'); no --></script>{ARTICLE_HTML}</article>",
}
MISLEADING_PAGES = {
    "state-of-comments": f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{OTHER}</div>",
    "state-of-adverts": f"<main><article class=ad-free>{ARTICLE_HTML}</article></main><aside>{OTHER}</aside>",
    "form-below-site-title": f"<header><h1>Site</h1></header><form><div>{ARTICLE_HTML}</div></form>",
    "titled-sidebar": f"<div class=sidebar-left><h1>About</h1><p>{OTHER}</div><div>{ARTICLE_HTML}</div>",
    "article-as-wrapper": f"<article><article>{ARTICLE_HTML}</article></article>",
    "named-header": f"<article><div class=entry-header><h1>Title</h1>By us</div><p>{FIRST}<p>So<p>{SECOND}</article>",
    "run-together-names": f"<div id=leftsidebar>{OTHER}</div><div>{ARTICLE_HTML}</div><ol class=commentlist><li>{OTHER}</ol>",
    "hidden-from-readers": f"<article>{ARTICLE_HTML}<div aria-hidden=true>{REMARK}</div></article>",
}
UNLABELLED_BOILERPLATE_PAGES = {
    "nested-comments": f"<article>{ARTICLE_HTML}<article><p>{REMARK}</article><article><p>{OTHER * 3}</article></article>",
    "headed-comments": f"<div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><div>{REMARK}</div><div>{OTHER}</div></div>",
    "boxed-heading": f"<article>{ARTICLE_HTML}<div><h2>Kommentare (1)</h2></div><h4>Kim</h4><p>{OTHER}</article>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><article><h2><a href=x>Next</a></h2><p>{REMARK}</article></main>",
    "columns": f"<div>{MENU}<p>{REMARK}</p>{MENU}</div><div>{ARTICLE_HTML}</div><div>Copyright 2020 by us. Imprint.</div>",
}
EDGE_CASE_PAGES = MALFORMED_PAGES | MISLEADING_PAGES | UNLABELLED_BOILERPLATE_PAGES


@pytest.mark.parametrize("name", EDGE_CASE_PAGES)
def test_extracts_article_from_edge_case_markup(name):
    assert extract_page_text(EDGE_CASE_PAGES[name]) == f"Title {FIRST} So {SECOND}"


def test_keeps_content_that_resembles_boilerplate():
    sections = f"<h2>Comments</h2><p>{FIRST}<h2>Loops</h2><p>A <span class=search-hit>fo</span>r loop"
    inline_ad = "<span class=inline-ad>Buy</span> ends<button><div>Copy</div></button>."
    assert (
        extract_page_text(f"<article>{sections}{inline_ad}</article>")
        == f"Comments {FIRST} Loops A for loop ends."
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<div class=site-banner>{REMARK}</div><article></article><form><p>{OTHER}</form>{MENU}"
        )
        == ""
    )


@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>", "".join(EDGE_CASE_PAGES.values()))
            + ["Comments", "word "] * 99
        )
    )
)
def test_random_markup_returns_whitespace_normalized_subset_of_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split()) and text.count("word") <= fragments.count(
        "word "
    )


def test_short_block_is_dropped_without_neighbour_cost(monkeypatch):
    monkeypatch.setattr(html_extraction, "NEIGHBOUR_COST", 0)
    assert extract_page_text(ARTICLE_HTML) == f"Title {FIRST} {SECOND}"


def test_handles_html_entities_whitespace_and_malformed_markup():
    inner_html = "<P title='a>b'>x &amp;lt;&#x41;&copy;\n\t y<br>un<b>cut</i> 1 < 2</div><p><a href=x>link</a><li>item"
    assert (
        extract_page_text(f"<article>{inner_html}&#{'9' * 5000};<p class=")
        == "x &lt;A© y uncut 1 < 2 link item�"
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>a", "<p><b>a", "<a href='", "<!--", "</x>", "<p>A b.<p><a href=x>c</a>", "<"]
    + ["<form><h1>a</h1>", "<article>a", "<div><h2>Comments</h2>", "<script><!--"],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start = time.process_time()
    extract_page_text(piece * 20_000)
    assert time.process_time() - start < 10


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", MENU),
        *[(4, "u", f"<p>{LONG_TEXT}")] * 2,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, SCHEMA)
    ).withColumnRenamed("ids", "text")
    assert sorted_rows(extract_main_text(pages_df)) == sorted_rows(
        (*page[:2], LONG_TEXT * (page[0] == 4)) for page in pages
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
    assert (
        fit_block_classifier(pages_df)
        == fit_block_classifier(pages_df.limit(0))
        == PRIOR_WEIGHTS
    )


def test_classifier_learns_from_semantic_markup(spark):
    pages = [
        (n, "u", f"<article><p>{prose(n)[:-1]}</article><footer>{prose(-n)}</footer>")
        for n in range(30)
    ]
    ends_sentence_idx = 3
    assert (
        fit_block_classifier(spark.createDataFrame(pages, SCHEMA))[ends_sentence_idx]
        < PRIOR_WEIGHTS[ends_sentence_idx] / 2
    )


def test_query_returns_article_text_for_each_page(spark, data_dir):
    expected = []
    for page in pq.read_table(data_dir / "pages.parquet").to_pylist():
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(queries.page_main_texts(spark, data_dir)) == sorted_rows(
        expected
    )
