"""Test main text extraction on synthetic pages with known article content."""

import html
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hemline.llm import queries
from hemline.llm.main_text import extract_main_text, main_text, measure
from tests.compare import assert_same_rows, read_table
from tests.llm.corpus import random_text

LINES = [random_text(seed, 60) for seed in range(4)]
ARTICLE_HTML = "".join(f"<p>{line}</p>" for line in LINES)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{number}">Section {number}</a>' for number in range(8)
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{random_text(seed, 90)}</p></div>" for seed in range(9, 19)
)
COMMENTS_WITH_BYLINES_HTML = COMMENTS_HTML.replace(
    "<b>reader</b>", '<a href="/u">reader</a> <time>2 May</time>'
)
LEAD = f"<p>{LINES[0]}</p>"
REST = "".join(f"<p>{line}</p>" for line in LINES[1:])

LAYOUTS = {
    "no hints": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>Buy now!</div><div>{ARTICLE_HTML}</div><div>© Us</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> © Us</table>",
    "landmarks": f"<header>Site</header><main>{ARTICLE_HTML}</main><aside>{COMMENTS_HTML}</aside><footer>x",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML}</div>',
    "unnamed comments": f"<ul>{NAV_LINKS_HTML}</ul><article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
    "signed posts": f"<div>{ARTICLE_HTML}</div><div><h3>10 replies</h3>{COMMENTS_WITH_BYLINES_HTML}</div>",
    "short lead": f'<div class="story"><div>{LEAD}</div><div>{REST}</div></div><div>© Us</div>',
    "unnamed advert": f'<article>{LEAD}<div><a href="/buy">Buy now</a></div>{REST}</article>',
    "wrapping form": f"<form><ul>{NAV_LINKS_HTML}</ul><main>{ARTICLE_HTML}</main></form>",
    "wrapping class": f'<div class="has-sidebar"><div>{ARTICLE_HTML}</div><ul>{NAV_LINKS_HTML}</ul></div>',
    "line breaks": f"<ul>{NAV_LINKS_HTML}</ul><div>{'<br><br>'.join(LINES)}</div><div>Imprint</div>",
    "sections": f"<nav>{NAV_LINKS_HTML}</nav><div><section><p>{LINES[0]}</section><section><p>"
    + "<p>".join(LINES[1:])
    + "</section></div>",
    "inner clutter": f"<article><p>{LINES[0]}</p><div class='ad-slot'>Buy</div><p>{LINES[1]}"
    f"<script>var p='</p>'</script><form>Name <input></form><p>{LINES[2]}<!-- note --></p>"
    f"<p hidden>x</p><p>{LINES[3]}</p><ul>{NAV_LINKS_HTML}</ul></article><div class=cookie-notice>OK?</div>",
}


@pytest.mark.parametrize("body", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_from_each_layout(body):
    page = f"<html><head><title>T</title><style>p {{}}</style></head><body>{body}</body></html>"
    assert main_text(page) == "\n".join(LINES)


def test_prefers_article_with_heading_over_unlabelled_comments_and_preserves_code():
    code = '<h2 id="related-work">Related</h2><pre>x <span class="comment"># why</span></pre>'
    page = f"<div><ul>{NAV_LINKS_HTML}</ul><div><h1>Title</h1>{ARTICLE_HTML}{code}</div><div>{COMMENTS_HTML}</div></div>"
    assert main_text(page) == "\n".join(["Title", *LINES, "Related", "x # why"])


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "parts", [LINES, [LEAD, REST]], ids=["bare text", "paragraphs"]
)
def test_merges_divs_under_heading_into_one_article(heading, parts):
    divs = "".join(f"<div>{part}</div>" for part in parts)
    page = f"<ul>{NAV_LINKS_HTML}</ul><div><{heading}>Title</{heading}>{divs}</div><div>{COMMENTS_WITH_BYLINES_HTML}</div>"
    assert main_text(page) == "\n".join(["Title", *LINES])


@pytest.mark.parametrize("box", ["<div>{}</div>", "<div><div>{}</div></div>"])
@pytest.mark.parametrize("cut", [1, 2, 10, 11])
def test_keeps_short_section_separated_by_advert(box, cut):
    lines = [random_text(seed, 60) for seed in range(12)]
    paragraphs = [f"<p>{line}</p>" for line in lines]
    first, second = (
        box.format("".join(part)) for part in (paragraphs[:cut], paragraphs[cut:])
    )
    advert = '<div><a href="/buy">Buy now</a></div>'
    page = f"<ul>{NAV_LINKS_HTML}</ul><div>{first}{advert}{second}</div><div>© Us</div>"
    assert main_text(page) == "\n".join(lines)


def test_keeps_posts_with_bylines_when_page_has_no_other_content():
    assert random_text(9, 90) in main_text(
        f"<nav>{NAV_LINKS_HTML}</nav><div>{COMMENTS_WITH_BYLINES_HTML}</div>"
    )


def test_two_columns_with_leading_links_are_not_treated_as_comment_thread():
    link = '<div><a href="/">Home</a></div>'
    columns = f"<div id=left>{link}<div>{ARTICLE_HTML}</div></div><div id=right>{link}<div>Hi</div></div>"
    assert main_text(f"<p>Welcome</p><div>{columns}</div>") == "\n".join(LINES)


def test_handles_block_elements_whitespace_and_html_entities():
    page = (
        "<article><header><h1>Fish &amp; chips</h1></header><p>One\n  <i>t</i>wo <a href=/>link</a>"
        "&#33;<ul><li>a<li>b<ol><li>c</ol></ul><blockquote>&lt;q&gt;&nbsp;é</blockquote>tail"
        "<table><tr><td>x<td>y</table><p>.</p></article>"
    )
    assert (
        main_text(page) == "Fish & chips\nOne two link!\na\nb\nc\n<q> é\ntail\nx\ny\n."
    )


def test_density_is_characters_per_tag_adjusted_for_links():
    _, node, *_ = measure(
        f"<div><p>{'x' * 90}</p><p><a>{'y' * 10}</a></p></div><a>{'z' * 25}</a>"
    )
    base = math.log(100 / 90 * 10 + 35 / 125 * 100 + math.e)
    assert node.density == pytest.approx(100 / 3 * math.log(100 / 10 * 3 / 1, base))
    assert node.density_sum == pytest.approx(
        sum(child.density for child in node.children)
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a> </a> <nav> <main> <h1> <![ <!-- <script> < &".split()


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<article>", "&#" + "9" * 5000, " ", "x"]),
        max_size=25,
    )
)
@settings(deadline=None, derandomize=True, max_examples=300)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


@pytest.mark.parametrize("unit", ["<a ", "<!--", "<a b='", "<script>", "</", "<b>x"])
def test_parses_unclosed_markup_in_linear_time(unit):
    start = time.process_time()
    assert main_text("<p>kept</p>" + unit * 30_000).startswith("kept")
    assert time.process_time() - start < 3


def test_extracts_article_element_from_generated_pages(spark, sample_dir):
    expected = []
    for page in read_table(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample_dir), expected)


def test_handles_edge_cases_duplicate_pages_and_empty_input(spark, odd_dir, empty_dir):
    pages = queries.read_table(spark, odd_dir, "pages").withColumn("text", lit(1))
    texts = [row.text for row in extract_main_text(pages.union(pages)).collect()]
    assert texts == ["", "", "plain words", "open tags", "deep", texts[5], ""] * 2
    assert queries.page_main_texts(spark, empty_dir).isEmpty()
