"""Tests for HTML main-text extraction. All pages are synthetic, and none appears in the labelled training set."""

import random
import re
from html import unescape

import numpy as np
import pytest

from wardline.llm import decision_tree, html_text, queries

LONG_PARAGRAPH = "The bridge was closed for most of the day while engineers looked at a crack in the northern pier."


@pytest.fixture(scope="module")
def tree():
    return html_text.train(html_text.load_labelled_pages())


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article><p>a &amp;amp; b&#233;&nbsp;\n c<b>d</b><br>e<br> <br>f</article>",
            "a &amp; bé cd e\nf",
        ),
        (
            '<article><p title="a>b">1 < 2<script>x="</p>"</script><!-- <p>no --> yes<style>p{}</STYLE></article>',
            "1 < 2 yes",
        ),
        (
            "<article><h1>Title</h1><p><b>Bold<br><p>No.</div></span><p>End",
            "Title\nBold\nNo.\nEnd",
        ),
        (
            f"<header>{LONG_PARAGRAPH}</header><div class=ad>{LONG_PARAGRAPH}</div><main><p>Hi</main><footer>{LONG_PARAGRAPH}</footer>",
            "Hi",
        ),
        (
            f"<article><p>{LONG_PARAGRAPH}<form>{LONG_PARAGRAPH}</form><div id='user-comments'><article>{LONG_PARAGRAPH}</article></div></article>",
            LONG_PARAGRAPH,
        ),
        (
            f'<div class="page with-sidebar"><div class="entry">{LONG_PARAGRAPH}</div><div>{LONG_PARAGRAPH}!</div></div>',
            LONG_PARAGRAPH,
        ),
        (
            f"<div><a href=/>Home</a></div><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}<div><a href=/x>More</a></div><div>Imprint</div>",
            f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}",
        ),
        (
            "<article><p>Text<p><a href=/1>Share</a> <a href=/2>Print</a><p hidden>Secret</article><script>open",
            "Text",
        ),
    ],
)
def test_extracts_main_text(tree, page, expected):
    assert html_text.extract_main_texts([page], tree) == [expected]


@pytest.mark.parametrize(
    "page",
    [
        '<article class="top-story">{0}{1}</article>',
        '<article class="post category-social">{0}{1}</article>',
        '<div class="content-sidebar-wrap"><article>{0}{1}</article><aside>{2}</aside></div>',
        "<form><nav>{2}</nav><article>{0}{1}</article></form>",
        "<form>{0}{1}</form>",
        '<article>{0}<section id="side-effects">{1}</section></article>',
        '<article>{0}<section id="related-work">{1}</section></article>',
        '<div class="post-date">May 3</div>{0}{1}',
        '<div id="main"><header>{2}</header><article>{0}{1}</article></div>',
        '<article>{0}{1}</article><div id="comments"><article>{2}{2}{2}{2}</article></div>',
    ],
)
def test_extracts_full_article_despite_misleading_markup(tree, page):
    page_html = page.format(
        f"<h1>Bridge</h1><p>{LONG_PARAGRAPH}",
        f"<h2>Repairs</h2><p>{LONG_PARAGRAPH}",
        f"<p>Not this. {LONG_PARAGRAPH}",
    )
    assert html_text.extract_main_texts([page_html], tree) == [
        f"Bridge\n{LONG_PARAGRAPH}\nRepairs\n{LONG_PARAGRAPH}"
    ]


def test_classifies_short_block_by_its_neighbours_without_semantic_markup(tree):
    link_block = "<div><a href=/>Home</a></div>"
    short_block = "<div>Nobody was hurt</div>"
    long_block = f"<div>{LONG_PARAGRAPH}</div>"
    pages = [
        link_block + long_block + short_block + long_block + link_block,
        link_block + short_block + link_block + long_block + long_block,
    ]
    assert html_text.extract_main_texts(pages, tree) == [
        f"{LONG_PARAGRAPH}\nNobody was hurt\n{LONG_PARAGRAPH}",
        f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}",
    ]
    assert tree.feature < len(html_text.TEXT_FEATURES)


def test_removes_inline_ads_and_decodes_long_character_references(tree):
    ad_html = '<span class="ad">Buy <span>this</span> now</span><img class="ad">'
    page = f"<article><p>a {ad_html} b &#{'0' * 5000}65; &#{'9' * 5000}; &#x{'f' * 5000};</article>"
    assert html_text.extract_main_texts([page], tree) == ["a b A \ufffd \ufffd"]


def test_extracts_full_articles_from_random_boilerplate(tree):
    rng = random.Random(2)
    boilerplate_tags = [
        "nav",
        "aside",
        "footer",
        "form",
        "header",
        "div class=ad",
        "div id=comments",
        "div class=cookie-notice",
    ]

    def random_paragraph() -> str:
        return " ".join(
            rng.choices(LONG_PARAGRAPH.split(), k=int(1.5 ** rng.uniform(0, 13)))
        )

    def random_boilerplate() -> str:
        return "".join(
            f"<{tag}><p>{random_paragraph()}</{tag.split()[0]}>"
            for tag in rng.sample(boilerplate_tags, rng.randrange(4))
        )

    articles = [
        [random_paragraph() for _ in range(rng.randint(1, 9))] for _ in range(2000)
    ]
    pages = [
        f"{random_boilerplate()}<article><h1>{article[0]}</h1><p>{'<p>'.join(article[1:])}</article>{random_boilerplate()}"
        for article in articles
    ]
    assert html_text.extract_main_texts(pages, tree) == [
        "\n".join(article) for article in articles
    ]


def test_query_returns_article_text_for_every_page(spark, data_dirs):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        block_words = (
            unescape(re.sub("<[^>]*>", "", block.replace("<br>", " "))).split()
            for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    pages = queries.table(spark, data_dirs["medium"], "pages").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages
    ]
    assert queries.page_texts(spark, data_dirs["medium"]).collect() == expected


def test_tree_trains_on_custom_labels():
    tree = html_text.train(
        [
            (f"<p>{LONG_PARAGRAPH}<p><a href=/>Link {n}</a>", f"Link {n}")
            for n in range(3)
        ]
        + [(None, None)]
    )
    assert html_text.extract_main_texts(
        [f"<p>{LONG_PARAGRAPH}<p><a href=/>Other link</a>"], tree
    ) == ["Other link"]


def test_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).random((600, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    assert (
        decision_tree.fit_tree(features[:400], labels[:400], 4).predict(features[400:])
        == labels[400:]
    ).mean() > 0.97


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<div><p>é" * 50_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "v", "<a " * 50_000),
        (3, "w", long_page),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS text", "2 AS n_chars")
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (2, "u", "", 0),
        (None, "v", "", 0),
        (3, "w", "\n".join("é" * 50_000), 99_999),
    ]
    assert html_text.extract(pages).collect() == expected
    assert html_text.extract(pages.limit(0)).count() == 0
