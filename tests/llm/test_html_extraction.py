"""Tests for main-text extraction from HTML. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm.html_extraction import extract_main_text, extract_page_text
from rollcall.llm.queries import page_main_text
from rollcall.operators.frames import create_literal_df
from tests.llm.texts import assert_other_columns_preserved, prose, with_clashing_columns
from tests.support.compare import collect_sorted_rows

BLOCKS = ["The headline", prose(1, 60), "Short.", prose(2, 80), "End."]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "<ul>" + "<li><a href='/x'>Another page of this site</a>" * 30 + "</ul>"
NOISE, LONG_NOISE = prose(3, 20), prose(4, 400)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE}</article>"
    f"<aside><p>{LONG_NOISE}</p></aside><footer>{NOISE}</footer>",
    "named boxes": f"<div id='cookieNotice'>{NOISE}</div><div class='post has-comments'>{ARTICLE}</div>"
    f"<div class='side-bar'><p>{LONG_NOISE}</div><section id=comments><article><p>{LONG_NOISE}</article></section>",
    "nameless boxes": f"<div>{LINKS}</div><div>{NOISE}</div><div>{ARTICLE}</div>"
    f"<div><div><p>{NOISE}</p></div><div><p>{NOISE}</p></div></div><div><p>{NOISE}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td><p>{NOISE}</table>",
    "wrapped in a form": f"<form><div>{NOISE}</div><main>{ARTICLE}<form><p>{NOISE}</p></form></main></form>",
    "interrupted": "<div>"
    + ARTICLE.replace("<p>End", f"<div><div><p>{NOISE}</p></div></div><p>End")
    + "</div>",
    "furniture inside": "<article>"
    + ARTICLE.replace(
        "<p>Short", f"<div class=ad>{NOISE}</div><p hidden>{NOISE}{LINKS}<p>Short"
    )
    + f"<footer>{NOISE}</footer></article>",
    "header inside": "<article><header>"
    + ARTICLE.replace("</h1>", "</h1><p>By someone</p></header>"),
    "headline apart": f"<div>{NOISE}</div><div>"
    + ARTICLE.replace("</h1>", "</h1><div>")
    + "</div></div>",
    "title box": "<div><div class=entry-header>"
    + ARTICLE.replace("</h1>", "</h1>By someone</div><div>"),
    "boxes in a form": f"<form><div>{NOISE}</div><div>{ARTICLE}</div><div>{NOISE}</div></form>",
    "announced comments": f"<div>{ARTICLE}</div><div><h3>2 Comments</h3><div><p>{LONG_NOISE}</p></div></div>",
    "nested comments": f"<article>{ARTICLE}<section><article><p>{LONG_NOISE}</p></article></section></article>",
    "teasers": f"<article><p>{LONG_NOISE}</p></article><article>{ARTICLE}</article>",
    "lone teaser": f"<div>{ARTICLE}</div><article><p>{NOISE}</p></article>",
    "empty article": f"<article></article><div>{ARTICLE}</div><div>{NOISE}</div>",
    "text outside the article": f"<div><p>{LONG_NOISE}</div><article>{ARTICLE}</article><div><p>{LONG_NOISE}</div>",
    "headline outside the article": f"<div><h1>Site</h1><p>{LONG_NOISE}</div><article>{ARTICLE}</article>",
    "comments above": f"<div><p>{NOISE}</div><div><h3>Comments</h3></div><article>{ARTICLE}</article>",
    "boxes as paragraphs": f"<div>{NOISE}</div><div>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS),
    "breaks as paragraphs": "<div>" + "<br> <br/>".join(BLOCKS) + "</div>",
    "misnamed wrapper": f"<div class=content-sidebar-wrap><header><h1>Site</h1></header><article>{ARTICLE}</article>"
    f"<div class=sidebar>{LONG_NOISE}</div></div>",
    "misnamed boxes": f"<div class='layout sidebar-right'><div class=text-widget>{ARTICLE}</div>"
    f"<div class=sidebar>{LONG_NOISE}</div></div><div>{NOISE}</div>",
    "misnamed article": f"<article class='post comments-open'>{ARTICLE}</article><div class=ad>{NOISE}</div>",
    "unclosed menu": f"<nav>{LINKS}<article>{ARTICLE}</article>",
    "unclosed advert": f"<div class=ad>{NOISE}<article>{ARTICLE}</article>",
    "headline in a sidebar": f"<div class=sidebar><h1>About</h1><p>{NOISE}</div><div>{ARTICLE.replace('h1', 'h2')}",
    "text outside main": f"<div><p>{LONG_NOISE}</div><main>{ARTICLE}</main><div><p>{LONG_NOISE}</div>",
    "headline above main": ARTICLE.replace("</h1>", "</h1><div role=main>")
    + f"</div><div><p>{LONG_NOISE}</div>",
    "self-closing": f"<script src='a.js'/><iframe src=a.html /><article>{ARTICLE}</article>",
    "unclosed": "<head><title>Title</title><BODY><ARTICLE>"
    + ARTICLE.replace("</p>", "<br>").replace("<p>", "<P><b>"),
}


def extract(html):
    return extract_page_text(html, window=3, surge_share=0.6)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_surge_share_also_applies_to_pages_with_article_element():
    page = f"<article><p>A teaser.</p></article><div><p>{LONG_NOISE}</p></div>"
    assert extract(page) == LONG_NOISE
    assert (
        extract_page_text(page, window=3, surge_share=0.01)
        == f"A teaser.\n\n{LONG_NOISE}"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;&#32;b\n\t&lt;p&gt; caf&eacute; &#x1F600;</p>",
            "a & b <p> café 😀",
        ),
        (
            "<p>un<b>bro</b>ken<br>line <a href='a>b'>with a link</a> 1 < 2</p>",
            "unbroken line with a link 1 < 2",
        ),
        (
            "<script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no</p> -->yes<script>cut off",
            "yes",
        ),
        ("<nav>only a menu</nav><article></article><footer>and a footer</footer>", ""),
        (
            "<header><h1>Site</h1><p>and its motto</header><div class=menu><h1>Menu</h1><a href=/>Home</a></div>",
            "",
        ),
        (
            "<pre>x = 1 <span class=comment># one</span></pre><p>so <span class=ad>buy</span>",
            "x = 1 # one\n\nso",
        ),
        (
            "<ul><li><a name=first>an anchor</a><li><a href=/>a link</a></ul>",
            "an anchor",
        ),
        ("<p>Code has<h2>Comments</h2><p>in it", "Code has\n\nComments\n\nin it"),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="a huge code point"),
        ("</div></p>stray<p><svg/>tags", "stray\n\ntags"),
    ],
)
def test_strips_markup_and_decodes_entities(html, text):
    assert extract(html) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a> <article> <nav> <br> < > <!-- word &".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<a ",
        "</b>",
        "<p><b>x",
        "<a b='",
        "<!--",
        "<script ",
        "<script />",
        "<a b= ",
        "<nav><h1>x",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    extract(piece * 50_000)


def test_handles_edge_case_rows(spark):
    long_text = prose(5, 200_000)
    rows = [(None, None), (1, ""), (2, "<p>😀"), (2, "<p>😀"), (3, f"<p>{long_text}")]
    pages_df = with_clashing_columns(
        create_literal_df(spark, rows, "page_id long, html string"), "text", "n_chars"
    )
    result_df = extract_main_text(pages_df)
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == [
        (None, "", 0),
        (1, "", 0),
        (2, "😀", 1),
        (2, "😀", 1),
        (3, long_text, len(long_text)),
    ]
    assert_other_columns_preserved(result_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_article_blocks_from_generated_pages(corpus):
    def extract_article_text(html):
        body = re.search("<article>(.*)</article>", html, re.DOTALL)[1] if html else ""
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", body)
                ),
            )
        )

    expected = [
        (page_id, extract_article_text(html))
        for page_id, html in corpus.sql("SELECT page_id, html FROM pages ORDER BY 1")
    ]
    assert (
        collect_sorted_rows(corpus.run(page_main_text), "page_id", "text") == expected
    )
