"""Tests for HTML main-text extraction. All pages and user comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from forecourt.llm import queries
from forecourt.llm.html_containers import ScoredPage
from forecourt.llm.html_extraction import extract_main_text, select_host_paths
from tests.helpers import isolated_session, table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"

BOILERPLATE_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {}</style></head>
<body class="has-sidebar"><form id="page"><header><a href="/">Site</a> Our motto</header>
<div id="cookieNotice">We use cookies.</div><ul class="menu"><li>Home<li>About</ul>
<div class="layout sidebar-right"><article class="post post-17 comments-open">
<header><h1>A  title</h1></header>
<p>First <b>bold<br>broken &amp; <a href="?a>b">linked</a><script>"</p>"</script>
<p>Second&nbsp;one&#33; 1 < 2<!-- <p>unseen</p> -->
<div class="ad-slot">Buy now</div><ul><li>One<li>Two</ul>
<table><tr><td>Left<td>Right<tr><td>Below</table><p hidden>Hidden</p>
<form><label>Your mail</label><input></form><section class="comments"><p>Nice!</p></section>
</article><aside><p>More to read</p></aside></div><footer>&copy; Site</footer></form>"""


def own_text(source):
    return ScoredPage(source).extract(())[0]


def test_extracts_article_without_boilerplate():
    blocks = ["A title", "First bold broken & linked", "Second one! 1 < 2"]
    assert own_text(BOILERPLATE_PAGE).split("\n\n") == [
        *blocks,
        "One",
        "Two",
        "Left",
        "Right",
        "Below",
    ]


def test_site_name_in_h1_is_not_treated_as_headline():
    source = f'<div id="masthead"><h1>Site</h1></div>Hello<div><p>{generate_text(1, 30)}</div>'
    assert own_text(source) == generate_text(1, 30)


ARTICLE_TEXT = generate_text(2, 30)
LINKS = "<a href=a>One</a> &middot; <a href=b>Two</a> | <a href=c>Three</a>"


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="layout-sidebar"><div>{}</div><div class="sidebar">Side</div></div>',
        "<form><nav>Menu</nav><div>{}</div></form>",
        '<div class="page-sidebar-left"><div role="main">{}</div></div>',
        '<div class="content-sidebar-wrap"><article>{}</article><aside>Side</aside></div>',
        '<div class="post">{}<ol class="commentlist"><li>Hi</ol><p aria-hidden="true">*</div>',
        f"<div>{LINKS}</div>{{}}",
        '<div><a name="top">{}</div><div>Imprint</div>',
        "<table><tr><td>Our shop<td>{}<td>Buy now</table>",
        '<div id="left">Our shop</div><div id="middle">{}</div>',
    ],
)
def test_extracts_article_without_headline_by_score_and_by_path(layout):
    page = ScoredPage(layout.format(f"<h2>Title</h2><p>{ARTICLE_TEXT}</p>"))
    assert (
        page.extract(())[0]
        == page.extract([page.best_path()])[0]
        == f"Title\n\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    "part, text",
    [
        ("<section><header><h2>Part two</h2></header></section>", "Part two"),
        ('<h2 class="section-header">Part two</h2>', "Part two"),
        (
            '<h2 id="side-effects">Side effects</h2><h3 id="comments">None</h3>',
            "Side effects",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (f"<p>{LINKS}</p>", "One · Two | Three"),
    ],
)
def test_preserves_article_content_resembling_boilerplate(part, text):
    assert (
        own_text(f"<article><p>{ARTICLE_TEXT}</p>{part}</article>")
        == f"{ARTICLE_TEXT}\n\n{text}"
    )


@pytest.mark.parametrize(
    "inner",
    [
        '<div class="entry-content">{}</div>',
        "<div><table><tr><td>{}</table></div>",
        "<article>{}</article>",
    ],
)
def test_preserves_short_blocks_around_long_article_body(inner):
    body = generate_text(3, 300)
    page = ScoredPage(
        f"<div>Our shop</div><article><h2>Title</h2><p>Lead</p>{inner.format(body)}"
        '<div class="share">Share this</div><p>End</p></article><article>Teaser</article>'
    )
    text = f"Title\n\nLead\n\n{body}\n\nEnd"
    path = page.best_path()
    assert page.extract(()) == (text, None)
    assert page.extract([path]) == (text, path)


def test_extracts_article_split_across_similar_containers():
    blocks = ["Short start.", generate_text(3, 300), "Short end."]
    source = "".join(f'<div class="paragraph">{block}</div>' for block in blocks)
    assert own_text(source).split("\n\n") == blocks


@pytest.mark.parametrize(
    "furniture",
    [
        '<div class="sidebar"><p>{}</p><div class="widget">Tags</div></div>',
        '<div class="comments"><article>{}</article></div>',
        "<form><p>{}</p><button>Send</button></form>",
    ],
)
def test_boilerplate_only_page_yields_empty_text(furniture):
    assert own_text("<article></article>" + furniture.format(ARTICLE_TEXT)) == ""


@pytest.mark.parametrize(
    "source, text",
    [
        ("", ""),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav>", ""),
        ("</div></p><p>stray<p>unclosed<script>cut off", "stray\n\nunclosed"),
        ("<p>&lt;b&gt; &amp;amp; &#" + "9" * 5000 + ";", "<b> &amp; \ufffd"),
        ("<b><article><p>mis</b>nested<p>style</article>", "misnested\n\nstyle"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>kept" + "<a " * 50_000, "kept"),
    ],
    ids=len,
)
def test_handles_malformed_markup(source, text):
    assert own_text(source) == text


@given(
    st.lists(
        st.sampled_from([*"<>/\"'=&a ", "<p>", "</p>", "<li>", "<div", "</b>", "<!--"])
    )
)
def test_best_path_round_trips_through_extract(fragments):
    page = ScoredPage("".join(fragments))
    if path := page.best_path():
        assert page.extract([path])[1] == path


def render_page(page_id, article, comments):
    """Render a page where only the DOM path distinguishes the article from the comments."""
    return (
        f'<div class="p-{page_id} wrap"><div class="k1"><p>{article}</p></div>'
        f'<div class="k2"><p>{comments}</p></div></div>'
    )


def test_host_consensus_overrides_misleading_page(cramped):
    typical = [render_page(n, generate_text(n, 200), "Thanks") for n in range(30)]
    misleading = render_page(99, "A short note.", generate_text(99, 300))
    other_layout = "<main><p>Imprint</p></main>"
    sources = [*typical, misleading, misleading, other_layout, None]
    rows = [
        (n, f"https://u@Blog.example:8/{n}", source) for n, source in enumerate(sources)
    ]
    rows += [(40, None, misleading), (41, "http://lone.example/", "")]
    pages = with_conflicting_columns(cramped.createDataFrame(rows, SCHEMA), "text")

    assert select_host_paths(pages).collect() == [
        ("blog.example", ["body div.p-#.wrap div.k1"])
    ]
    actual = collect_sorted(extract_main_text(pages), "page_id")
    outlier_texts = [
        "A short note.",
        "A short note.",
        "Imprint",
        "",
        generate_text(99, 300),
        "",
    ]
    assert [row["text"] for row in actual] == [
        generate_text(n, 200) for n in range(30)
    ] + outlier_texts
    assert_conflicting_columns_preserved(actual)


def test_derives_paths_from_element_ids():
    typical, misleading = (
        ScoredPage(
            f'<div id="text-{n}"><p>{article}</p></div><div id="below">{comments}</div>'
        )
        for n, article, comments in [
            (1, ARTICLE_TEXT, "Thanks"),
            (2, "A short note.", ARTICLE_TEXT),
        ]
    )
    assert misleading.extract([typical.best_path()]) == (
        "A short note.",
        "body div.text-#",
    )


def test_selects_multiple_host_templates_with_deterministic_tie_break(spark):
    sources = ["<section>b</section>", "<main>a</main>"] * 3
    pages = spark.createDataFrame(
        [(None, "http://h/", source) for source in sources], SCHEMA
    )
    assert select_host_paths(pages).first().paths == ["body main", "body section"]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_large_host_is_not_shuffled_when_hosts_exceed_broadcast_threshold(spark):
    session = isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"})
    pages = session.range(600, numPartitions=3).selectExpr(
        "id AS page_id",
        "concat('http://', IF(id % 2 = 0, 'large', string(id div 6)), '.example/') AS url",
        "concat('<main>Page ', id, '</main>') AS html",
    )
    actual = collect_sorted(
        extract_main_text(pages).withColumn("task", spark_partition_id()), "page_id"
    )
    assert [row["text"] for row in actual] == [f"Page {n}" for n in range(600)]
    assert {row["consensus_path"] for row in actual} == {"body main"}
    assert [row["task"] for row in actual[::2]] == [n // 100 for n in range(300)]


def test_extracts_articles_from_sample_pages(sample):
    pages = table_rows(sample.dir, "pages")
    for row, page in zip(
        collect_sorted(queries.page_texts(*sample), "page_id"), pages, strict=True
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [re.sub("<.*?>", " ", block) for block in re.split("<p>", article)]
        blocks = filter(
            None, (" ".join(html.unescape(block).split()) for block in blocks)
        )
        assert row["text"] == "\n\n".join(blocks) and row["n_chars"] == len(row["text"])
