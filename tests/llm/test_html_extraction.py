"""Test main text extraction with and without markup hints. All sites are synthetic."""

import re
from html import unescape
from random import Random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    generate_sentence,
    load_sample_table,
    with_conflicting_columns,
)
from wattmill.llm.html_extraction import extract_main_text, select_content_nodes
from wattmill.llm.html_outline import parse_outline
from wattmill.llm.queries import html_extraction
from wattmill.sources.tables import create_local_dataframe


def create_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(3)


def test_extracts_only_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in load_sample_table(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(html_extraction(spark, sample_dir), expected)


def test_style_tree_removes_site_boilerplate_without_markup_hints(spark, as_if_huge):
    rng, rows, expected = Random(18), [], {}
    tagline = generate_sentence(rng, 30)
    footer = generate_sentence(rng, 200)
    for page_id in range(33):
        site = "big" if page_id < 30 else "small"
        body = [generate_sentence(rng, 25) for _ in range(3)]
        # A line inside the article is preserved even though it repeats across pages.
        body = body[: 2 + page_id % 2] + ["Thanks for reading."]
        html = (
            f"<div><div>{tagline}</div><ul><li><a href=/x>{generate_sentence(rng, 8)}</a></ul></div>"
            f"<div><div><p>{'<p>'.join(body)}<div>Share this page</div></div>"
            f"<div>{footer}</div></div>Visited {page_id} times"
        )
        rows.append((page_id, f"https://{site}.test/{page_id}", html))
        expected[page_id] = " ".join(body)
    # One site's boilerplate can be another's main content, even if all its pages are duplicates.
    rows += [
        (n, "https://other.test/", f"<div><div>{tagline}</div></div>")
        for n in (40, 41, 42)
    ]
    expected |= dict.fromkeys((40, 41, 42), tagline)
    actual = extract_main_text(create_pages_df(spark, rows), trust_markup=False)
    assert dict(actual.select("page_id", "text").collect()) == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; b&#33;&#x41; &lt;p&gt;\n\t c<br>d</p><p> e<b>f</b>g ",
            "a & b!A <p> c d efg",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->a < b",
            "a < b",
        ),
        (
            "<P title='a>b'>a</P><div hidden>x</div><i style='display: none'>y</i><svg/>b",
            "a b",
        ),
        (
            "<header>h</header><nav>n</nav><main>a</main><aside>s</aside><footer>f</footer>",
            "a",
        ),
        (
            "<article><header><h1>a</h1></header>b<div class='top-ad'>x</div><p>c</article>",
            "a b c",
        ),
        (
            "<main>a</main><div id=userComments><p>a long comment<p>and another</div>",
            "a",
        ),
        (
            "<div class='cookie notice'>x</div><p>a<form><label>y</form><button>z</button>",
            "a",
        ),
        (
            "<form class='has-sidebar'><h1>title</h1><div class=sidebar>s</div></form>",
            "title",
        ),
        (
            "<table><tr><td>a<td><ul><li>b<li class=ad>x<li>c</ul><tr><td>d</table>",
            "a b c d",
        ),
        ("<article><p>a b c<ul><li><a href=/d>d</a></ul></article>", "a b c d"),
        ("<p class=ad>x<p>a</div></span><p>b<script>never closed", "a b"),
        (
            "<article><h1>a</h1>b</article><div class=c7><p>a reader's long remark</div>",
            "a b",
        ),
        (
            "<article><h1 class=t>a</h1>b<article>a reader's remark</article></article>",
            "a b",
        ),
        ("<article><h1>a</h1>b</article>x<article><h1>c</h1>d</article>", "a b c d"),
        ("<h1>a</h1><article><h1>b</h1>c</article><p>d", "a b c d"),
        ("<nav>only a menu</nav>", ""),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};<a <a <a", "A\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup_hints(html, text):
    page = parse_outline("site.test", html)
    content_nodes = select_content_nodes(
        page, {}, min_importance=0.5, trust_markup=True
    )
    assert (
        " ".join(block.text for block in page.blocks if block.node in content_nodes)
        == text
    )


def test_preserves_article_repeated_on_every_page(spark):
    rows = [
        (n, "https://a.test/", f"<article>Same</article><p>{'abc'[n]}")
        for n in range(3)
    ]
    actual = extract_main_text(create_pages_df(spark, rows)).select("text")
    assert_same_rows(actual, [("Same a",), ("Same b",), ("Same c",)])


def test_site_name_is_not_treated_as_title(spark):
    template = "<div><h1>The Site</h1></div><article><h1>{0}</h1>{0}{0}</article><div>On {0}</div>"
    rows = [
        (n, "https://a.test/", template.format(letter))
        for n, letter in enumerate("abc")
    ]
    actual = extract_main_text(create_pages_df(spark, rows)).select("text")
    assert_same_rows(actual, [("a aa",), ("b bb",), ("c cc",)])


def test_edge_case_rows(spark):
    long_text = generate_sentence(Random(19), 200_000)
    cases = [
        (1, "https://a.test/", None, ""),
        (2, "https://a.test/", "", ""),
        (3, None, "<p>no address", "no address"),
        (4, "no host", "<p>no address", "no address"),
        *[(5, "https://b.test/", "<div>said</div><div>thrice</div>", "said thrice")]
        * 3,
        (5, "https://c.test/", "<div>" * 5_000 + "deep", "deep"),
        (None, "https://a.test/", f"<p>{long_text}", long_text),
        (None, None, None, ""),
    ]
    pages = with_conflicting_columns(
        create_pages_df(spark, [case[:3] for case in cases]), "text", "host"
    )
    assert_conflicting_columns_unchanged(actual := extract_main_text(pages).collect())
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert_same_rows([(row.page_id, row.url, row.text) for row in actual], expected)


def test_empty_table(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
