"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fabpulse.llm.main_text import extract_main_text, main_text
from tests.comparing import assert_rows_equal
from tests.llm.builders import documents, generate_text

RNG = Random(0)
TITLE = "A title"
FIRST = generate_text(RNG, 60)
SHORT = "Short."
LAST = generate_text(RNG, 45)
NOISE = generate_text(RNG, 20, "bb")
LONG_NOISE = generate_text(RNG, 200, "bb")
HEAD = f"<!DOCTYPE html><head><title>{NOISE}</title><style>p {{}}</style></head>"
H1 = f"<h1>{TITLE}</h1>"
BODY = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
LINKS = "<ul>" + '<li><a href="/x">Some other page</a></li>' * 6 + "</ul>"
COMMENT = f'<div><a href="/u">Reader</a><p>{LONG_NOISE}</p></div>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header>{H1}</header>{BODY}<footer>{NOISE}</footer></article>
        <section id="comments"><article>{COMMENT}</article></section></main>
        <aside><p>{LONG_NOISE}</p></aside><footer>{NOISE}</footer>""",
    "named by classes": f"""<div class="site-header">{NOISE}</div><div id="cookieBar">{NOISE}</div>
        <div class="page has-sidebar"><div class="post">{H1}{BODY}</div>
        <div class="sidebar"><p>{LONG_NOISE}</p></div></div>
        <div class="comments">{COMMENT}</div>""",
    "nameless": f"""<div>{LINKS}</div><div>{NOISE}</div><div><div>{H1}{BODY}</div>
        <div><h3>More</h3>{LINKS}</div></div><div><p>{NOISE}</p></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{H1}{BODY}<td>{NOISE}<tr><td>{NOISE}</table>",
    "title apart": f"{LINKS}<div><div>{H1}</div><div>{BODY}</div><div>{NOISE}</div></div>",
    "cut by an advert": f"""{LINKS}<div>{H1}<div class="x"><p>{FIRST}</p><p>{SHORT}</p></div>
        <div class="ad">{NOISE}</div><div class="x"><p>{LAST}</p></div></div><div>{NOISE}</div>""",
    "furniture inside": f"""<article>{H1}<p>{FIRST}<script>var s = "</p>";</script></p>
        <div class="share-bar">{NOISE}</div><p>{SHORT}<!-- {NOISE} --><p hidden>{NOISE}</p>
        <form><label>{NOISE}</label></form><p>{LAST}</p>{LINKS}</article>""",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{H1}{BODY}</div></form>",
    "comments by heading": f"<div>{H1}{BODY}</div><div><h3>3 Comments</h3>{COMMENT * 3}</div>",
    "teasers": f"<article>{H1}{BODY}</article>"
    + f"<article><h2>Next</h2>{NOISE}</article>" * 4,
    "own header": f'<header>{NOISE}</header><div class="post"><header>{H1}</header>{BODY}</div>',
    "misnamed": f'<article class="comments-open">{H1}{BODY}</article><aside>{COMMENT}</aside>',
    "bare body": f"{LINKS}{H1}{BODY}{LINKS}",
    "line breaks": f"<div>{LINKS}</div><div>{H1}{FIRST}<br><br>{SHORT}<br/>{LAST}</div>",
    "cut off": f"<nav>{LINKS}</nav><article>{H1}<P><b>{FIRST}<br><p>{SHORT}<p>{LAST}<a hr",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(f"{HEAD}<body>{LAYOUTS[layout]}") == "\n".join(
        [TITLE, FIRST, SHORT, LAST]
    )


def test_preserves_all_article_blocks_in_order():
    page = f"""<article><h1> Fish &amp;\n chips </h1><p>In<b>line</b> <a href="/">link</a>
        &nbsp;&#233; &lt;b&gt; {FIRST}</p><h2 id="related-work">Two</h2><ul><li>one<li>two</ul>
        <blockquote><p>{LAST}</p></blockquote><p><a href="/">Only a link</a></p>
        <pre><span class="comment"># code</span></pre>the end &copy"""
    assert extract_main_text(page).split("\n") == [
        "Fish & chips",
        f"Inline link é <b> {FIRST}",
        "Two",
        "one",
        "two",
        LAST,
        "Only a link",
        "# code",
        "the end ©",
    ]


def test_prefers_short_article_over_longer_boilerplate():
    page = f'<div class="ad">{LONG_NOISE}</div><article><p>Hi.</article><footer>{NOISE}</footer>'
    assert extract_main_text(page) == "Hi."


MARKUP = "<p> </p> <div> </div> <li> <td> <h1> </h1> <b> </b> <br> <nav> <article> <svg> <script>"
FRAGMENTS = ["<a href>", "</a>", "<![x", "<!--", "<", "&", "&#", "x", " "]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP.split() + FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(parts):
    text = extract_main_text("".join(parts))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_pages_in_spark(spark):
    expected_by_page = {
        None: "",
        "": "",
        LINKS: "",
        "plain text": "plain text",
        "<p>&#" + "9" * 5000 + ";": "�",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{FIRST}" * 5000: "\n".join([FIRST] * 5000),
    }
    result_df = documents(spark, [*enumerate(expected_by_page)] * 2).select(
        "doc_id", main_text("text")
    )
    assert_rows_equal(result_df, [*enumerate(expected_by_page.values())] * 2)
    assert documents(spark, []).select(main_text("text")).collect() == []
