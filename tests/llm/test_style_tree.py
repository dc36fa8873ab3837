"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest

from tests.builders import collect_by_key, frame
from tests.llm.corpora import (
    LONG_TEXT,
    assert_passthrough_columns_preserved,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tillwatch.llm import queries
from tillwatch.llm.dom import Page
from tillwatch.llm.page_branches import PageBranches
from tillwatch.llm.style_tree import extract_main_text

PAGE_SCHEMA = "page_id long, url string, html string"
NOTICE = generate_prose(36, "notice")
SLOGAN = generate_prose(12, "slogan")

# Layouts whose markup distinguishes content from boilerplate, so extraction needs only a single page.
SEMANTIC_LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1>
        </header>{body}<aside>{advert}</aside><footer>{slogan}</footer></article><section id="comments">
        <article>{comment}</article></section></main><form><label>{notice}</label></form>""",
    "classes": """<form id="page"><div class="has-sidebar"><div class="topMenu">{links}</div><div class="post">
        <h1>{title}</h1>{first}<div class="ad-slot">{advert}</div>{rest}</div><div class="sidebar">{notice}</div>
        <ol class="comment-list"><li>{slogan}</ol></div></form>""",
    "announced": """<header><h1>The Site</h1></header><article><header><h2>{title}</h2></header>{first}<ins
        class="wide ad">{advert}</ins>{rest}<section><h3>Comments ({number})</h3><div>{comment}</div></section>
        <h3>Related posts</h3><ul><li>{slogan}</ul></article>""",
    "bylines": """<div><div><h1>{title}</h1>{body}</div><div><div><b>Ann, 3 May</b><p>{comment}</div>
        <div><b>Bo, 4 May</b><p>{comment}</div><div><b>Cy, 5 May</b><p>{comment}</div></div></div>""",
}

# Layouts whose template can only be detected by comparing multiple pages.
NON_SEMANTIC_LAYOUTS = {
    "boxes": """<div class="a1"><h1>The Site</h1></div><div class="b">{notice}</div><div class="c"><div class="d">
        <h1>{title}</h1><div class="e">{first}<div class="f">{slogan} {number}</div>{rest}</div><ul>{links}</ul></div>
        <div class="g"><div class="h">{comment}</div><div class="h">{advert}</div></div></div>""",
    "table": """<table><tr><td>{links}<td><h2>{title}</h2>{body}<td>{notice}<tr><td>{slogan}</table>""",
    "link-bar": """<article><h1>{title}</h1>{body}<p><a href="/a">Send on</a> | <a href="/b">Print</a></article>""",
    "flat": """<div>{notice}</div><h1>{title}</h1>{body}<p class="small">{slogan} {number}</p>""",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text. Every article ends with the same paragraph."""
    title = " ".join(words(4, seed))
    paragraphs = [*generate_prose(108, seed).split("\n"), "Tom & Jerry <3."]
    first, *rest = (
        f"<p>{html.escape(paragraph)}" + "</p>" * (seed % 2) for paragraph in paragraphs
    )
    source = layout.format(
        title=title,
        first=first,
        rest="".join(rest),
        body=first + "".join(rest),
        links="".join(
            f'<li><a href="/{word}">{word}</a>' for word in words(6, ("links", seed))
        ),
        advert=generate_prose(12, ("advert", seed)),
        comment=generate_prose(200, ("comment", seed)),
        notice=NOTICE,
        slogan=SLOGAN,
        number=seed,
    )
    return source, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;<br>e<P>f &amp;lt; &#x1F600;",
            ["a bc d", "e", "f &lt; 😀"],
        ),
        (
            "<title>t</title><script>s='</p>'</script><!-- <p>c --><style>p{}</style>kept",
            ["kept"],
        ),
        (
            "<div title='a>b' hidden>gone</div><p title='hidden x'>1 < 2<i style='display: none'>gone",
            ["1 < 2"],
        ),
        (
            "</div></b><ul><li>one<li>two</ul><svg/>three<p class='cut",
            ["one", "two", "three"],
        ),
        (
            "<p>a<b style='VISIBILITY: hidden'>x</b><a class=ad>x</a><a class='add road'>b</a>",
            ["ab"],
        ),
        ("<p>a<script>never closed", ["a"]),
        ("&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_arbitrary_html_into_text_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@pytest.mark.parametrize(
    ("layouts", "count"),
    [(SEMANTIC_LAYOUTS, 1), (SEMANTIC_LAYOUTS | NON_SEMANTIC_LAYOUTS, 12)],
)
def test_extracts_only_article_text(spark, no_broadcasts, layouts, count):
    pages_by_url = {
        f"http://{name}.example/{n}": page(layout, n)
        for name, layout in layouts.items()
        for n in range(count)
    }
    pages_df = frame(
        spark,
        [
            (page_id, url, pages_by_url[url][0])
            for page_id, url in enumerate(pages_by_url)
        ],
        PAGE_SCHEMA,
    )
    assert collect_by_key(extract_main_text(pages_df), "url", "text") == {
        url: text for url, (_, text) in pages_by_url.items()
    }


def test_learns_template_per_host(spark):
    hosts = ["busy"] * 9 + ["alone"]
    rows = [
        (n, f"http://{host}.example/", page(NON_SEMANTIC_LAYOUTS["flat"], n)[0])
        for n, host in enumerate(hosts)
    ]
    texts = collect_by_key(
        extract_main_text(frame(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert [page_id for page_id, text in texts.items() if NOTICE in text] == [9]


def test_keeps_article_section_titled_comments_and_standalone_link():
    blocks = [
        "Syntax",
        generate_prose(24, 1),
        "Comments",
        generate_prose(24, 2),
        "The full grammar",
    ]
    source = "<article><h1>{}</h1><p>{}<h2>{}</h2><p>{}<p><a href='/grammar'>{}</a></article>".format(
        *blocks
    )
    assert PageBranches(source, "host").main_text({}, threshold=0.5) == "\n".join(
        blocks
    )


def test_extracts_text_from_edge_case_pages(spark):
    source, article = page(SEMANTIC_LAYOUTS["semantic"], 0)
    cases = [
        ((1, "http://a.example/", None), ""),
        ((2, None, ""), ""),
        ((None, "no host", "𝒳 plain text"), "𝒳 plain text"),
        ((3, "http://b.example/", "<div>" * 5_000 + "deep"), "deep"),
        ((4, "http://c.example/", "<p>" + LONG_TEXT.replace("\n", "<p>")), LONG_TEXT),
        *[((5, "http://copies.example/", source), article)] * 20,
    ]
    pages_df = with_conflicting_columns(
        frame(spark, [row for row, _ in cases], PAGE_SCHEMA), "text", "n_chars", "page"
    )
    rows = extract_main_text(pages_df).collect()
    assert_passthrough_columns_preserved(rows)
    assert len(rows) == len(cases) and all(row.n_chars == len(row.text) for row in rows)
    assert {row.page_id: row.text for row in rows} == {
        row[0]: text for row, text in cases
    }


def test_empty_input_produces_no_rows(spark):
    assert extract_main_text(frame(spark, [], PAGE_SCHEMA)).collect() == []


def test_page_texts_query_returns_article_element_text(spark, medium_data):
    def extract_article_text(source: str) -> str:
        fragments = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(fragment.replace("<b>", "")).split())
            for fragment in fragments
        )
        return "\n".join(filter(None, blocks))

    html_by_id = collect_by_key(
        queries.read_table(spark, medium_data, "pages"), "page_id", "html"
    )
    actual = collect_by_key(queries.page_texts(spark, medium_data), "page_id", "text")
    assert actual == {
        page_id: extract_article_text(source) for page_id, source in html_by_id.items()
    }
