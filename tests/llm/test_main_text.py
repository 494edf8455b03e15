"""Test article extraction on synthetic pages with a variety of layouts."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scripflow.llm import queries
from scripflow.llm.main_text import extract_main_text, extract_main_blocks
from tests.support import make_df, to_records, read_input_rows

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST_PARAGRAPH = "The harbour froze in January, for the first time in years, and the ferries stayed at home."
SECOND_PARAGRAPH = "By March, however, the ice had gone, and the timetable was back to what it had been."
UNRELATED_TEXT = (
    "Unrelated words, with commas, many commas, and enough of them to look like prose. "
    * 4
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(30))
FOOTER = "<div>© 2024 Us</div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside><p>{UNRELATED_TEXT}</p></aside><footer>{UNRELATED_TEXT}</footer>",
    "classes": f'<div id="cookieNotice"><p>{UNRELATED_TEXT}</div><div class="post has-sidebar">{BODY}'
    f'<div class="ad-slot">{UNRELATED_TEXT}</div></div><div class="side-bar"><p>{UNRELATED_TEXT}</div>',
    "no hints": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>© 2024 Us</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br>Yes.<br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "long comments": f'<main><article>{BODY}<section id="comments"><article><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}',
    "split by an advert": f'<div class="part"><p>{FIRST_PARAGRAPH}<p>Yes.</div><div class="promo">{UNRELATED_TEXT}</div>'
    f'<div class="part"><p>{SECOND_PARAGRAPH}</div>',
    "unnamed comments": f"<div>{BODY}</div><div><h3>2 Comments</h3><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div>",
    "unnamed sidebar": f'<div class="c1">{BODY}</div><div class="c2"><p>About us<p>{FIRST_PARAGRAPH}</div>',
    "scoring sibling": f"<div><div><p>{FIRST_PARAGRAPH}<p>Yes.</div><p>{SECOND_PARAGRAPH}</div><div><ul>{LINKS}</ul></div>",
    "inside a form": f'<form><div class="menu">{LINKS}</div><div id="content">{BODY}</div></form>',
    "paragraphs as divs": f"<div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div><ul>{LINKS}",
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}<p>Yes.</section><section><p>{SECOND_PARAGRAPH}</section>"
    f"<ul>{LINKS}</ul><form><p>Subscribe, please.<input></form></article>",
    "hidden parts": f'<title>T</title><style>p{{}}</style><p>{FIRST_PARAGRAPH}<script>"</p>x"</script><!--c-->'
    f'<p hidden>{UNRELATED_TEXT}<p><b>Y</b>es.<span style="display: none">x</span><p>{SECOND_PARAGRAPH}<button>Like',
    "a state in the article's class": f'<article class="post comments-open">{BODY}</article>{FOOTER}',
    "a wrapper of post and comments": f'<div id="post-and-comments"><article>{BODY}</article>'
    f'<div class="fb-comments"><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div></div>{FOOTER}',
    "a layout with a sidebar": f'<div class="layout sidebar-right"><div>{BODY}</div>'
    f'<div class="sidebar"><div><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div></div></div>{FOOTER}',
    "a wrapper named as furniture": f'<div class="content-sidebar-wrap"><main>{BODY}</main></div>'
    + FOOTER,
    "nothing but a misnamed box": f'<nav>{LINKS}</nav><div class="widget">{BODY}</div>',
    "nested widgets": f'<div class="builder-widget"><div class="widget-container">{BODY}</div>'
    f"</div>{FOOTER}",
    "a bare form": f'<form><div class="menu">{LINKS}</div><div>{BODY}</div></form>{FOOTER}',
    "a sponsored article": f'<article class="post sponsored">{BODY}</article>{FOOTER}',
    "a state in the post's class": f'<div class="post comments-open">{BODY}'
    f'<div class="ad-300x250">Buy</div><div class="comment-feed"><p>{UNRELATED_TEXT}</div></div>'
    f'<div id="comments"><div><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div></div>',
    "topics in ids": f'<article><section id="side-effects"><p>{FIRST_PARAGRAPH}</section>'
    f'<h2 id="binary-search">Yes.</h2><section id="related-work"><p>{SECOND_PARAGRAPH}</section>'
    '<p class="related-reading">See also our story on <a href=x>the harbour</a></article>',
    "highlighted code": f'<article><p>{FIRST_PARAGRAPH}<span class="share">Share</span><pre>'
    f'<span class="hljs-comment">Ye</span><span class="token comment">s.</span></pre><p>{SECOND_PARAGRAPH}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_blocks(f"<html><body>{LAYOUTS[layout]}") == [
        FIRST_PARAGRAPH,
        "Yes.",
        SECOND_PARAGRAPH,
    ]


def test_ignores_boilerplate_when_article_is_short_or_empty():
    boilerplate = f'<div class="ad"><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div><div id="comments"><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}'
    assert extract_main_blocks(
        f'<div class="page sidebar-left"><article><p>Hi</article>{boilerplate}'
    ) == ["Hi"]
    assert extract_main_blocks(f"<article></article>{boilerplate}") == []
    assert (
        extract_main_blocks(f'<div class="cookie-notice">{FIRST_PARAGRAPH}</div>') == []
    )


def test_id_matching_its_heading_is_treated_as_anchor():
    page = f'<article><p>{FIRST_PARAGRAPH}<section id="cookies"><h2>2. Cookies</h2><p>{SECOND_PARAGRAPH}</section>'
    page += f'<section id="comments"><h2>Comments</h2><p>{UNRELATED_TEXT}</section>'
    assert extract_main_blocks(page) == [
        FIRST_PARAGRAPH,
        "2. Cookies",
        SECOND_PARAGRAPH,
    ]


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(0, 9)] * 3), min_size=2),
        min_size=2,
        max_size=2,
    )
)
@settings(max_examples=200, deadline=None)
def test_selects_highest_scoring_container_and_first_on_tie(containers):
    def make_text(words: int, commas: int, link_chars: int) -> str:
        return "x" * (1 + 12 * words) + "," * commas + "y" * min(link_chars, words)

    def reference_score(container: list[tuple]) -> float:
        texts = [make_text(*paragraph) for paragraph in container]
        text_scores = [
            min(len(text) / 25, 1) + len(text) / 100 + text.count(",") for text in texts
        ]
        non_link_ratios = [
            1 - text.count("y") / len(text) for text in (*texts, "".join(texts))
        ]
        return (
            sum(score * ratio for score, ratio in zip(text_scores, non_link_ratios))
            * non_link_ratios[-1]
        )

    def render_html(container: list[tuple], letter: str) -> str:
        inner_html = "".join(
            f"<p>{re.sub('(y+)', r'<a href=x>\1</a>', make_text(*paragraph))}"
            for paragraph in container
        )
        return f"<div><br>-<article>{inner_html.replace('>x', f'>{letter}')}</article></div>"

    scores = [reference_score(container) for container in containers]
    if abs(scores[0] - scores[1]) > 1e-9:
        expected = [
            make_text(*paragraph) for paragraph in containers[scores[1] > scores[0]]
        ]
        assert (
            extract_main_blocks(
                render_html(containers[0], "x") + render_html(containers[1], "x")
            )
            == expected
        )
    assert extract_main_blocks(
        render_html(containers[0], "A") + render_html(containers[0], "B")
    )[0].startswith("A")


def test_handles_html_entities_whitespace_lists_and_inline_links():
    page = (
        "<article><header><h1>Fish &amp; chips</h1></header>"
        "<p> caf&eacute;\n\t&#x1F642; <a href=x>with</a> salt"
        "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table><blockquote>&lt;p&gt;</blockquote>"
    )
    assert extract_main_blocks(page) == [
        "Fish & chips",
        "café 🙂 with salt",
        "one",
        "two",
        "a",
        "b",
        "<p>",
    ]


def test_parses_deeply_nested_malformed_html_in_linear_time():
    start_time = time.process_time()
    page = "<div><b>" * 30_000 + "</i></p>" * 30_000 + "<p>text" * 30_000
    assert extract_main_blocks(page) == ["text"] * 30_000
    assert time.process_time() - start_time < 10


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <nav> <li> <td> <tr> <a href=x> </a> <br/> </html> "
            "<h1> <form> <![x]> <![ <!-- <? < > &# &#x110000; text, <script> </ <main>".split()
        )
    )
)
@settings(max_examples=500, deadline=None)
def test_arbitrary_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block == block.strip() != ""
        for block in extract_main_blocks(" ".join(fragments))
    )


def test_query_returns_full_article_text(spark, corpus):
    rows_by_page_id = {
        row["page_id"]: row for row in to_records(queries.page_articles(spark, corpus))
    }
    for page in read_input_rows(corpus, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_page_id[page["page_id"]] == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }


def test_handles_edge_case_pages(spark):
    long_page = (5, "u", f"<p>{FIRST_PARAGRAPH}" * 20_000)
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "bare"),
        (4, "u", f"<nav>{LINKS}"),
    ]
    df = make_df(spark, [*pages, long_page, long_page], PAGE_SCHEMA).withColumn(
        "text", F.lit("mine")
    )
    long_article = (5, "u", "\n".join([FIRST_PARAGRAPH] * 20_000))
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (4, "u", ""),
        long_article,
        long_article,
        (None, "u", "bare"),
    ]
    assert (
        sorted(extract_main_text(df).collect(), key=lambda row: row[0] or 9) == expected
    )
    assert not extract_main_text(make_df(spark, [], PAGE_SCHEMA)).count()
