"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import math
import re
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaywork.llm import queries
from quaywork.llm.main_text import composite_density, main_text
from tests.llm.corpora import generate_text, write_table

ONE, TWO, THREE, ASIDE = (generate_text(n, 50) for n in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE_TEXT = f"Title {ONE} Short. {TWO} {THREE}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
BOILERPLATE_HTML = f"<p>{ASIDE}</p>" * 12

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{ASIDE}</p></aside></main><footer>{ASIDE}</footer>",
    "unnamed boxes": f"<div class=a>{NAV_LINKS_HTML}</div><div class=b>We use cookies.</div>"
    f"<div class=c><div class=d>{ARTICLE_HTML}</div><div class=e><h3>More</h3>{NAV_LINKS_HTML}</div></div>"
    "<div class=f>All rights kept. <a href=/x>Imprint</a></div>",
    "table": f"<table><tr><td colspan=2>{NAV_LINKS_HTML}<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "long comments": f"<div id=story>{ARTICLE_HTML}</div><section id=readerComments>"
    + f"<article><p>{ASIDE} {ASIDE}</p></article>" * 9
    + "</section>",
    "unnamed comments": f"<div>{NAV_LINKS_HTML}</div><div><div class=a>{ARTICLE_HTML}</div><div class=b>"
    + f"<div><b>Reader</b><p>{ASIDE}</p></div>" * 4
    + "</div></div>",
    "inserts": f"<article><header><h1>Title</h1></header><p>{ONE}<div class='ad-slot'>{ASIDE}</div>"
    f"<p>Short.<form><p>Sign up</p></form><p>{TWO}<div>{NAV_LINKS_HTML}</div><p hidden>{ASIDE}<p>{THREE}"
    "<footer>Filed under tests</footer></article>",
    "form around all": f"<form><div>{NAV_LINKS_HTML}</div><div class='has-sidebar'>{ARTICLE_HTML}</div></form>",
    "sections": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div class=part><p>{ONE}</p><p>Short.</p>"
    f"<p>{TWO}</p></div><div>{NAV_LINKS_HTML}</div><div class=part><p>{THREE}</p></div></div>",
    "line breaks": f"<div>{NAV_LINKS_HTML}</div><div>Title<br>{ONE}<br/>Short.<BR>{TWO}<hr>{THREE}</div>",
    "comments under a heading": f"<div>{ARTICLE_HTML}</div><div><h3>12 Comments</h3>{BOILERPLATE_HTML}</div>",
    "comments in the article": f"<article>{ARTICLE_HTML}<section><h2>Kommentare (2)</h2>{BOILERPLATE_HTML}",
    "comments as inner articles": f"<article>{ARTICLE_HTML}<div><article>{BOILERPLATE_HTML}</article></div>",
    "comments in a list": f"<div>{ARTICLE_HTML}<ol class=commentlist><li>{BOILERPLATE_HTML}</ol></div>",
    "longer prose after the article": f"<article>{ARTICLE_HTML}</article><div>{BOILERPLATE_HTML}</div>",
    "longer prose after the main part": f"<main>{ARTICLE_HTML}</main><div>{BOILERPLATE_HTML}</div>",
    "parted class name": f"<div class=side-bar>{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}</div>",
    "advert within a line": f"<article>{ARTICLE_HTML}<span class=ad>Buy soap</span></article>",
    "labelled advert": f"<div>{ARTICLE_HTML}<div><small>Advertisement</small><p>Buy soap</div></div>",
    "field outside a form": f"<div>{ARTICLE_HTML}<label>Your address</label><input></div>",
    "marked wrapper": f"<div class=sidebar-left>{ARTICLE_HTML}</div><div id=comments>{BOILERPLATE_HTML}</div>",
    "marked article": f"<article class=comments-open>{ARTICLE_HTML}</article><div id=comments>{BOILERPLATE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><head><title>Site</title><style>p>a{}</style><script>s='</p>x'</script>"
    assert main_text(f"{head}<body>{LAYOUTS[layout]}") == ARTICLE_TEXT


@pytest.mark.parametrize("frame", ["<form>", "<div class=content-sidebar-wrap>"])
def test_page_wrapper_is_not_boilerplate_even_without_h1(frame):
    article = ARTICLE_HTML.replace("h1>", "h2>")
    assert (
        main_text(f"{frame}<div>{article}</div><div class=sidebar>{ASIDE}</div>")
        == ARTICLE_TEXT
    )


def test_keeps_article_text_that_continues_past_headline_container():
    actual = main_text(
        f"<div class=a>{ARTICLE_HTML}</div><div class=b>{BOILERPLATE_HTML}</div>"
    )
    assert actual == " ".join([ARTICLE_TEXT, *[ASIDE] * 12])


@pytest.mark.parametrize(
    "part, text",
    [
        ("<div><b>Comments</b> explain code</div>", "Comments explain code"),
        ("<div><p>First</p><h2>Comments</h2><p>Then</p></div>", "First Comments Then"),
        ("<pre><span class=comment># why</span></pre>", "# why"),
        (
            f"<div><h2>Advertisement</h2>{BOILERPLATE_HTML}</div>",
            " ".join(["Advertisement", *[ASIDE] * 12]),
        ),
    ],
    ids=["bold word", "later heading", "code", "long section"],
)
def test_keeps_article_content_that_resembles_boilerplate(part, text):
    assert (
        main_text(f"<article>{ARTICLE_HTML}{part}</article>")
        == f"{ARTICLE_TEXT} {text}"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<div class=sidebar><h2>More</h2>{BOILERPLATE_HTML}</div><form>Sign up</form>"
        )
        == ""
    )


@pytest.mark.parametrize("title", ["", "Title "])
def test_extracts_single_paragraph_from_surrounding_boilerplate(title):
    article = f"<h1>{title}</h1>" * bool(title) + f"<p>{ONE}</p>"
    notice = f"<div>{ASIDE[:100]}</div>"
    assert (
        main_text(f"<div>{NAV_LINKS_HTML}</div>{notice}<div>{article}</div>{notice}")
        == title + ONE
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("", ""),
        ("just  text\n", "just text"),
        (
            "<p>un<b>broken</b> <a href='x>y'>link</a>s</p><p>next",
            "unbroken links next",
        ),
        (
            "<p>a &amp;amp; b &lt;i&gt; &#233;&#x41;&copy &nope;",
            "a &amp; b <i> \xe9A\xa9 &nope;",
        ),
        (
            "<p>1 < 2 <!-- <p>no</p> --> <![odd[ x ]]> yes</i></div><!-- open",
            "1 < 2 yes",
        ),
        ("<p>a&#" + "9" * 5000 + ";b", "a\ufffdb"),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint</footer><script>never closed",
            "",
        ),
    ],
)
def test_strips_markup_and_decodes_entities(source, text):
    assert main_text(source) == text


def test_density_matches_formula_and_decreases_with_links():
    base = math.log(400 / 360 * 40 + 0.25 * 400 + math.e)
    expected = 400 / 8 * math.log(400 / 40 * 8 / 2) / math.log(base)
    assert composite_density(400, 8, 40, 2, 0.25) == pytest.approx(expected)
    assert composite_density(400, 8, 0, 0, 0.25) > expected
    assert composite_density(400, 8, 390, 7, 0.25) < expected


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<a ", "</b>", "<p a='", "<!--", "<li><ul>", "<h1>x</h1>", "<div><h1>x"],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 30_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& x", *re.findall("<.*?>", "".join(LAYOUTS.values()))]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(pieces):
    text = main_text("".join(pieces))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.01" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = queries.page_texts(spark, str(data_root / "sf0.01")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("rows", [0, 4])
def test_handles_nulls_duplicates_and_empty_table(spark, tmp_path, rows):
    pages = {
        "page_id": [None, 1, 1, 2],
        "url": ["u", None, None, "v"],
        "html": [None, "<p>\U0001f600", "<p>\U0001f600", ""],
        "text": ["extra"] * 4,
    }
    folder = write_table(tmp_path, "pages", pa.table(pages).slice(0, rows))
    actual_df = queries.page_texts(spark, folder)
    expected = [(None, "u", "", 0), *[(1, None, "\U0001f600", 1)] * 2, (2, "v", "", 0)][
        :rows
    ]
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(expected, key=str)
