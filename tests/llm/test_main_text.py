"""Test main text extraction on synthetic HTML pages."""

from __future__ import annotations

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollwright.llm.main_text import extract_main_text, main_text
from tests.llm.support import create_test_df
from tests.support.tables import assert_same_rows

FIRST_PARAGRAPH = "Rivers, lakes and ponds, large or small, freeze from the top, which lets fish live through the winter."
SECOND_PARAGRAPH = "Salt water, on the other hand, has to get colder first, and waves, tides and currents keep it moving."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = (
    "<p>Well, I think, and always did, that this, too, is wrong, or at least, as they say, not right.</p>"
    * 9
)
POSTS_HTML = "".join(
    f'<div class="x7"><a href="/u">Reader {n}</a> on Monday{COMMENT_HTML}</div>'
    for n in range(3)
)
LINKS_HTML = "".join(
    f'<a href="/{n}">Another story, with a long title, number {n}</a> '
    for n in range(12)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article><p>{FIRST_PARAGRAPH}<aside>{COMMENT_HTML}</aside><p>{SECOND_PARAGRAPH}</article><footer>{COMMENT_HTML}",
        f"<div><div>{LINKS_HTML}</div><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div><p>{LINKS_HTML}</p></div></div><div>Imprint</div>",
        f'<div id="story"><p>{FIRST_PARAGRAPH}<div class="adSlot">Buy</div><p>{SECOND_PARAGRAPH}</div><div class="all_comments">{COMMENT_HTML}</div>',
        f'<div class="part"><p>{FIRST_PARAGRAPH}</div><div role="dialog">{COMMENT_HTML}</div><div class="part"><p>{SECOND_PARAGRAPH}</p></div>',
        f"<div><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div>{POSTS_HTML}</div></div>",
        f"<div><div>{LINKS_HTML}</div><div><div>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH[:-7]}</div><div>{SECOND_PARAGRAPH[-7:]}</div></div></div>",
        f'<div class="sidebar-left"><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article></div><p>Imprint',
        f'<article class="comments-open"><h1>{FIRST_PARAGRAPH}</h1><p>{SECOND_PARAGRAPH}</article><div id="comments"><article>{COMMENT_HTML}',
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f'<form><div class="layout sidebar"><nav>{COMMENT_HTML}</nav><main><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</main></div></form>',
        f"<article><section><p>{FIRST_PARAGRAPH}</section><ul><li>{LINKS_HTML}</ul><ul><li>{SECOND_PARAGRAPH}</ul><form>Sign up</form></article>",
        f'<title>T</title><script>a="<p>b</p>"</script><p>{FIRST_PARAGRAPH}<!-- <p>c --><p>{SECOND_PARAGRAPH}',
        f'<p>{FIRST_PARAGRAPH}<p hidden>a<p style="display: none">b<p>{SECOND_PARAGRAPH}',
        f'<div class="post has-comments"><div><p>{FIRST_PARAGRAPH}</p></div><p>{SECOND_PARAGRAPH}</p></div>',
        f'<div><article><h2><a href="/x">Other</a></h2><p>Short teaser.</article></div><div class="c1">{BODY_HTML}</div>',
        f'<article><p>{FIRST_PARAGRAPH}<div aria-hidden="true">Icon</div><div aria-label="Advertisement">Buy</div><p>{SECOND_PARAGRAPH}',
        f'<article><p>{FIRST_PARAGRAPH}<div>Advertisement</div><div data-ad-slot="1">Buy</div><p>{SECOND_PARAGRAPH}<label>Mail <input></label>',
        f'<article>{BODY_HTML}<div itemprop="comment">{COMMENT_HTML}</div></article>',
        f'<div><div itemprop="articleBody">{BODY_HTML}</div></div><div><div>{COMMENT_HTML[:200]}</div></div>',
        f"<main><div>{BODY_HTML}</div><section><h3>3 Comments</h3>{COMMENT_HTML}</section></main>",
        f"<article>{BODY_HTML}<section><article>{COMMENT_HTML}</article></section></article>",
        f"<article><article>{BODY_HTML}</article></article>",
        f"<article>{BODY_HTML}<div><h3>Related articles</h3><ul><li>{LINKS_HTML}</ul></div></article>",
        f'<div id="commentsection">{COMMENT_HTML}</div><div class="cookiebanner">{COMMENT_HTML}</div><div>{BODY_HTML}</div>',
        f'<p>{FIRST_PARAGRAPH[:8]}<a class="related" href="x">{FIRST_PARAGRAPH[8:13]}</a>{FIRST_PARAGRAPH[13:]}<a class="ad" href="y">Buy</a><p>{SECOND_PARAGRAPH}',
        f'<div class="content-sidebar-wrap"><div class="content">{BODY_HTML}</div><div class="sidebar">{LINKS_HTML}</div></div>',
        f'<form><div>{LINKS_HTML}</div><div id="content">{BODY_HTML}</div></form>',
    ],
)
def test_extracts_article_across_page_layouts(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_preserves_article_text_containing_boilerplate_keywords():
    page = f"<div><h1>Comments</h1><p>Advertisement</p><section><h2>Comments in code</h2>{BODY_HTML}</section></div>"
    assert (
        main_text(f"<article>{page}</article>")
        == f"Comments Advertisement Comments in code {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_joins_blocks_without_losing_article_text():
    page = """<article><header><h1>Caf&eacute; &amp;amp; <i>b</i>ar</h1><p>By Someone</p></header><p><b>Hi.<br>A
        <a href="x">link</a>&#x21;<p>1 &lt; 2<pre><span class="comment"># kept</span></pre></article>"""
    assert main_text(page) == "Café &amp; bar Hi. A link! 1 < 2 # kept"


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <div> </div> <a href> </a> <![ <!-- < & x, <h1> <header>".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>a, ", "<ul><li>a ", "<p><b>a ", "<blockquote>a ", "<li><ul><span>a "]
)
def test_deep_nesting_avoids_stack_overflow_and_quadratic_time(unit):
    start_time = time.process_time()
    assert main_text(f"<article>{unit * 20_000}").count("a") == 20_000
    assert time.process_time() - start_time < 10


def test_extract_main_text_handles_edge_case_rows(spark):
    long_html = f"<p>{FIRST_PARAGRAPH}</p>" * 10_000
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<nav>Home</nav>"),
        (3, "u", FIRST_PARAGRAPH),
        (3, "u", FIRST_PARAGRAPH),
        (4, "u", long_html),
    ]
    pages_df = create_test_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    expected_texts = [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        " ".join([FIRST_PARAGRAPH] * 10_000),
    ]
    actual_df = extract_main_text(pages_df.selectExpr("*", "'extra' AS text"))
    assert_same_rows(
        actual_df, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
