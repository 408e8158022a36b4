"""Test main text extraction on hand-written, held-out labelled and sample pages. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termhouse.llm import queries, starter_labels
from termhouse.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    extract_page_text,
    parse_page,
    make_scorer,
    train_weights,
)
from tests import support
from tests.llm import corpus

LONG_SENTENCE = "This sentence is long enough to look like part of an article, and so it goes on for a while."
MENU = "<ul>" + '<li><a href="/">Some section</a></li>' * 6 + "</ul>"
PAGES = {
    f"<title>T</title><nav>{MENU}</nav><article><h1>Hi</h1><p>{LONG_SENTENCE}<p>End.</article><footer>{LONG_SENTENCE}": f"Hi {LONG_SENTENCE} End.",
    f'<article><p>One.</p><div class="inline-ad"><p>{LONG_SENTENCE}</p></div><p>Two.</p></article>': "One. Two.",
    f"<article>One.<aside>{LONG_SENTENCE}</aside>Two.<form><label>Name</label></form></article>": "One. Two.",
    f'<main><article><p>{LONG_SENTENCE}</p></article><div id="readerComments"><article>{LONG_SENTENCE * 9}</article></div></main>': LONG_SENTENCE,
    f"<div><p>{LONG_SENTENCE}</p></div><article><h1>Brief</h1><p>News.</p></article><div><p>{LONG_SENTENCE * 9}</p></div>": "Brief News.",
    f"<header><h1>Site</h1></header><article><header><h1>Head</h1>By me</header><p>{LONG_SENTENCE}</article>": f"Head {LONG_SENTENCE}",
    f"<div>{MENU}</div><div><h1>Title</h1><p>{LONG_SENTENCE}<p>{LONG_SENTENCE} <a>See</a></div>{MENU}": f"Title {LONG_SENTENCE} {LONG_SENTENCE} See",
    f"<article><h1>Mine</h1><p>{LONG_SENTENCE}<article><p>{LONG_SENTENCE * 3}</article></article><article>{LONG_SENTENCE * 3}": f"Mine {LONG_SENTENCE}",
    f'<div class="main-header"><h1>Site</h1></div><div id="content">{MENU}<div>{LONG_SENTENCE}</div>So.{MENU}': f"{LONG_SENTENCE} So.",
    f'<body class="sidebar"><form><div class="has-sidebar"><article>{LONG_SENTENCE}</article></div></form>': LONG_SENTENCE,
    "<p>un<b>bro</b>ken\n a < b<BR>next": "unbroken a < b next",
    "&amp; &lt;p&gt;&nbsp; caf&eacute;&#33;&#x1F600;": "& <p> café!😀",
    '<p title="a > b">One <script>if (a<b) w("</p>")</script><!-- <p>no</p> -->two<style>p{}</style> <a hr': "One two",
    "<p>Shown</p><p hidden>Not</p><script>never closed": "Shown",
    "&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;": "\ufffd A",
    f"<nav>{MENU}</nav><footer>{LONG_SENTENCE}</footer>": "",
    '<article><h2 id="related-work">Work</h2><table><tr class="header"><th>A<th>B<tr><td>1<td>2': "Work A B 1 2",
    f"<article><h1>Hi</h1>{MENU}<p>{LONG_SENTENCE}</p>{MENU}<p>{LONG_SENTENCE}</p>{MENU}</article>": f"Hi {LONG_SENTENCE} {LONG_SENTENCE}",
    "no markup at all": "no markup at all",
    "": "",
}
# Page templates modelled on common site builders. None of them is used to generate the labelled pages.
LAYOUTS = [
    '<article class="post comments-open">{title}{first}{second}</article>',
    '<div class="site-content right-sidebar"><article>{title}{first}{second}</article></div>',
    '<div class="site-content right-sidebar"><div>{title}{first}{second}</div><div class="sidebar">About</div></div>',
    '<div class="widget Blog"><h3 class="post-title">A title</h3><div>{first}{second}</div></div>',
    '<div class="widget Blog"><div class="post">{title}<div class="post-body">{first}{second}</div></div></div>',
    '<form id="aspnetForm"><div>{title}{first}{second}</div><input type="submit"></form>',
    '<div class="page sticky-header"><article>{title}{first}{second}</article></div>',
    '<article><div class="elementor-widget-container">{title}</div>'
    '<div class="elementor-widget-container">{first}</div>'
    '<div class="elementor-widget"><div class="elementor-widget-container">{second}</div></div></article>',
    '<article>{title}{first}<section id="social-history">{second}</section></article>',
    '<div class="layout nav-open modal-closed"><main>{title}{first}<div class="ad">Buy now</div>{second}</main></div>',
    '<table><tr><td class="menu"><a href="/">Home</a></td><td>{title}{first}{second}</td></tr></table>',
    '<div id="content">{title}<div class="output">{first}{second}</div></div><div id="comments"><p>Nice!</p></div>',
    '<article><header class="entry-header">{title}</header><div class="entry-content">{first}{second}</div>'
    '<footer class="entry-footer">Posted in News</footer></article><ol class="commentlist"><li><p>First!</p></ol>',
]


@pytest.fixture(scope="module")
def weights(spark) -> dict[str, float]:
    return train_weights(starter_labels.generate_labelled_pages(spark))


def test_max_subarray_returns_first_slice_with_greatest_sum():
    assert find_max_subarray([-1, 2, -1, 3, -9, 4, 0]) == slice(1, 4)
    assert find_max_subarray([-1, 0]) == find_max_subarray([]) == slice(0, 0)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=14))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_words_score_positive_and_tags_negative(weights):
    distinct_features = {features for page in PAGES for features in parse_page(page)[2]}
    assert weights and all(
        (make_scorer(weights)(features) < 0) == features.is_tag
        for features in distinct_features
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_boilerplate_hint_on_wrapper_does_not_drop_article(weights, layout):
    page = layout.format(
        title="<h1>A title</h1>",
        first=f"<p>{LONG_SENTENCE} {LONG_SENTENCE}</p>",
        second=f"<p>{LONG_SENTENCE}</p>",
    )
    for page_variant in (
        page,
        f"<body><nav>{MENU}</nav>{page}<footer>All rights reserved.</footer></body>",
    ):
        assert (
            extract_page_text(page_variant, make_scorer(weights))
            == f"A title {LONG_SENTENCE} {LONG_SENTENCE} {LONG_SENTENCE}"
        )


def test_distinguishes_identical_paragraphs_by_context(weights):
    article_html = f"<p>{LONG_SENTENCE} {LONG_SENTENCE}</p>" * 3
    assert extract_page_text(
        f"<div>{article_html}<p>So it ends.</p></div>", make_scorer(weights)
    ).endswith("So it ends.")
    assert extract_page_text(
        f"<div>{article_html}</div><div>{MENU * 3}<p>So it ends.</p></div>",
        make_scorer(weights),
    ).endswith(LONG_SENTENCE)


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_extracts_text_from_hand_written_pages(weights, page):
    assert extract_page_text(page, make_scorer(weights)) == PAGES[page]


def test_accuracy_on_held_out_pages(spark, weights):
    pages_df = starter_labels.generate_labelled_pages(spark, seed=1).withColumnRenamed(
        "text", "truth"
    )
    assert (
        extract_main_text(pages_df, weights)
        .selectExpr("avg(int(text = truth))")
        .first()[0]
        > 0.9
    )


def test_handles_null_malformed_and_large_pages(spark, weights):
    cases = [
        (None, ""),
        (None, ""),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, "deep"),
        ("<a b='" * 50_000, ""),
    ]
    cases += [
        (f"<article>{'<p>word</p>' * 50_000}", " ".join(["word"] * 50_000)),
        ("<" * 50_000, "<" * 50_000),
    ]
    pages_df = support.frame(
        spark, "html string, text int", [(page, 1) for page, _ in cases]
    )
    extracted_df = extract_main_text(corpus.with_conflicting_columns(pages_df), weights)
    support.assert_same_rows(
        support.collect_sorted_rows(extracted_df, "html", "text"), cases
    )


def test_unusable_labels_fall_back_to_default_weights(spark):
    weights = train_weights(
        support.frame(
            spark, "html string, text string", [(None, None), ("<p>a</p>", "other")]
        )
    )
    assert (
        weights == {}
        and extract_page_text(
            f"<div>{MENU}</div><p>{LONG_SENTENCE}</p>", make_scorer(weights)
        )
        == LONG_SENTENCE
    )


def test_extracts_articles_from_sample_pages(spark):
    def extract_article_text(page: str) -> str:
        markup = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*?)(</article>|$)", page)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = corpus.sample("pages", "page_id", "url", "html", scale="sf0.1")
    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    support.assert_same_rows(
        support.collect_sorted_rows(
            queries.page_main_texts(spark, support.get_data_folder("sf0.1"))
        ),
        expected,
    )
