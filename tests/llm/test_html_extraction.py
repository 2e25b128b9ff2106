"""Test that the full article is extracted without boilerplate across synthetic page layouts."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import queries
from nightledger.llm.corpus import read_table
from nightledger.llm.html_extraction import extract_main_text, extract_article
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, make_df

LONG_PARAGRAPH = "The river rose, slowly at first, and by the evening it had reached the old mill's steps."
ARTICLE = [
    "Floods & more",
    LONG_PARAGRAPH,
    "Short.",
    "See the map for details",
    f"Later: {LONG_PARAGRAPH}",
]
MULTILINE_PARAGRAPH = LONG_PARAGRAPH.replace(" ", " \n ")
BODY = f"""<h1>Floods &amp; more</h1><p>{MULTILINE_PARAGRAPH}</p><p>Sh<b>or</b>t.
    <p>See <a href="/m">the map</a> for<br>details</p><p>Later:&#32;{LONG_PARAGRAPH}</p>"""
LINKS = (
    "<ul>"
    + '<li><a href="/x">A long title, of another story, somewhere else</a>' * 8
    + "</ul>"
)
BOILERPLATE_TEXT = "Chatter, noise, and more of it, which is long enough, and has commas, to look like prose."
BOILERPLATE_HTML = f"<p>{BOILERPLATE_TEXT}</p>" * 9

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <aside>{BOILERPLATE_HTML}</aside></main><footer>{BOILERPLATE_HTML}</footer>""",
    "classes": f"""<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="post-body">{BODY}</div>
        <div class="left_sidebar">{BOILERPLATE_HTML}</div><div id="comments">{BOILERPLATE_HTML}</div>""",
    "no hints": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>(c) Nobody</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>(c) Nobody</table>",
    "bare": f"<title>Site</title><script>var p = '<p>{BOILERPLATE_TEXT}</p>';</script>{BODY}<!-- {BOILERPLATE_TEXT} -->",
    "inner clutter": f"""<article>{BODY}<div class="ad">{BOILERPLATE_TEXT}</div><div>{LINKS}</div>
        <form><label>Mail</label><input></form><p hidden>{BOILERPLATE_TEXT}</p><style>p {{}}</style>
        <section class="comments"><article>{BOILERPLATE_HTML}</article></section></article>""",
    "wrapped": f'<form><div class="with-sidebar"><article>{BODY}</article></div></form>',
    "wrapped without article": f"""<div class="page has-sidebar"><div class="content">{BODY}</div>
        <div class="sidebar">{BOILERPLATE_HTML}</div></div>""",
    "own header": "<article><header>"
    + BODY.replace("</h1>", "</h1><p>By Nobody</p></header><div>")
    + "</div></article>",
    "siblings": f"<div>{LINKS}</div><div><div class='part'>"
    + BODY.replace("<p>Later", "</div><div class='part'><p>Later")
    + "</div></div>",
    "teasers": f"<article>{BODY}</article><article><h2><a href='/'>Next story</a></h2></article>",
    "unmarked comments": f"<div>{BODY}</div><div><h3>Replies</h3>"
    + f"<div><a href='/u'>Somebody</a><p>{BOILERPLATE_TEXT}</p></div>" * 6
    + "</div>",
    "unmarked frame": f"<div>{BOILERPLATE_TEXT}</div><div>{BODY}</div><div><p>{BOILERPLATE_TEXT}</p></div>",
    "cut off": f"</div></p><nav>{LINKS}</nav><article><b>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert (
        extract_article(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n")
        == ARTICLE
    )


def test_preserves_lists_quotes_and_tables_inside_article():
    inner_html = "<ul><li>a<li>b</ul><blockquote>c</blockquote>d<br><br>e<table><td>f<td>g</table>"
    assert extract_article(f"<div><p>{LONG_PARAGRAPH}</p>{inner_html}</div>").split(
        "\n"
    ) == [LONG_PARAGRAPH, *"abcdefg"]


def test_returns_empty_text_for_pages_without_prose():
    for html in ("", " ", LINKS, "<script>x", "<!-- x", "<nav>x</nav>"):
        assert extract_article(html) == ""


def test_handles_deeply_nested_and_very_long_pages():
    assert (
        extract_article("<div>" * 30_000 + LONG_PARAGRAPH + "</i>" * 30_000)
        == LONG_PARAGRAPH
    )
    assert (
        extract_article(f"<p><b>{LONG_PARAGRAPH}" * 20_000).split("\n")
        == [LONG_PARAGRAPH] * 20_000
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <! <? ]]> & &# &#x ; / = ' x p li td a h1 br main article header".split()
            + [
                " ",
                "\x00",
                "9" * 5000,
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<a href>",
                "<article>",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page_id, url, html in read_table(spark, sample_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    def run_extraction(rows):
        pages = make_df(spark, rows, "page_id bigint, url string, html string")
        return extract_main_text(
            with_conflicting_columns(pages).selectExpr("*", "1 AS text")
        )

    rows = [(None, None, None), *[(1, "u", "<p>😀 x")] * 2]
    assert_same_rows(run_extraction(rows), [(None, None, ""), *[(1, "u", "😀 x")] * 2])
    assert not run_extraction([]).collect()
