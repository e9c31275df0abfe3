"""Tests for main text extraction from HTML. The pages defined here are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm import queries
from fleetvitals.llm.main_text import extract_main_text, select_content_paths
from fleetvitals.llm.page_layout import PageLayout
from fleetvitals.session import create_small_dataframe
from tests.llm.builders import collect_by_id

PAGES_SCHEMA = "page_id long, url string, html string"

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style>
<script>document.write("</p><p>script")</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header><div id="cookie-notice"><p>We use cookies.</p></div>
<ul class="mainMenu"><li><a href="/">Home</a><li><a href="/b">Blog</a></ul>
<main><article class="post-17 tag-social">
<header><h1 id="social-life">Fish &amp; chips</h1></header>
<div class="body"><p title="a > b">First   <b>bold</b>ly,
 with a <a href=x>link</a>.<p>Caf&eacute;&nbsp;&#8364;5<br>&lt;p&gt; 1 < 2<!-- <p>no --></p>
<div class="ad-slot">Buy now</div><p hidden>Unseen</p><ul><li>One<li>Two</ul>
<pre><span class="comment"># code</span></pre><form><input><button>Send</button></form></div>
<section class="comments"><article><p>A reader's comment, longer than all the rest of this page put
together, as comments often are, and then some more words to be sure.</p></article></section>
</article></main><aside><p>Other stories</p></aside><footer>&copy; Someone</footer>"""

ARTICLE_TEXT = "Words that go on. " * 20 + "End."


def extract_page_text(markup):
    layout = PageLayout(markup)
    return layout.text_at(layout.best_path())


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            BOILERPLATE_HTML,
            "Fish & chips\nFirst boldly, with a link.\nCafé €5 <p> 1 < 2\nOne\nTwo\n# code",
        ),
        ("just text", "just text"),
        ("<nav>Menu</nav><footer>Only furniture</footer>", ""),
        ("<div><a href=a>Only</a> <a href=b>links</a></div>", ""),
        (
            "<FORM><div class=sidebar-layout><MAIN><P>Wrapped</MAIN></div></FORM>",
            "Wrapped",
        ),
        (
            "<table><tr><td><a>Home</a><td>Laid out<p>in a table</table>",
            "Laid out\nin a table",
        ),
        (
            "<div><section>One part</section><section>Another</section></div>",
            "One part\nAnother",
        ),
        ("<article><p class=ad>Advert<p>Story</b></div></article><p", "Story"),
        ("<p>Cut off<script>var a", "Cut off"),
        (
            f"<div>We use cookies</div><div><p>{ARTICLE_TEXT}</div><div>All rights reserved</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<table><tr><td>Our shop<td>{ARTICLE_TEXT}<tr><td>Imprint</table>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class=c1>Welcome</div><div class=c2>{ARTICLE_TEXT}</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class=part>{ARTICLE_TEXT}</div><div class=part>More</div>",
            f"{ARTICLE_TEXT}\nMore",
        ),
        (
            f"<section id=s1>{ARTICLE_TEXT}</section><section id=s2>More</section>",
            f"{ARTICLE_TEXT}\nMore",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert extract_page_text(markup) == expected


TAGS = """
    <p> </p> <div> </div> <a> </a> <li> <td> <tr> <article> <nav> <br> <b/> <!-- --> < > = " x
""".split()


@given(st.lists(st.sampled_from(TAGS), max_size=30).map("".join))
@settings(max_examples=500, deadline=None)
def test_malformed_html_yields_trimmed_non_empty_lines(markup):
    assert all(
        line and line == line.strip() for line in extract_page_text(markup).splitlines()
    )


def test_parses_deeply_nested_and_unclosed_markup_in_linear_time():
    start_time = time.process_time()
    assert (
        extract_page_text("<article>" + "<div><b>word</i>" * 30_000).count("\n")
        == 29_999
    )
    assert (
        extract_page_text(
            "<b>" * 30_000 + "<p>x</p>" * 30_000 + "<a b='" * 30_000
        ).count("x")
        == 30_000
    )
    assert extract_page_text(f"<p>a&#{'1' * 5000};b&#{'0' * 5000}65;") == "a\ufffdbA"
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("session", ["spark", "no_broadcast"])
def test_host_content_path_overrides_page_path_for_short_article(request, session):
    def make_page(number, article, teaser):
        return f'<div class="story n{number}"><p>{article}</p></div><div class="box">{teaser}</div>'

    long_text = "Words that go on. " * 20 + "End."
    spark = request.getfixturevalue(session)
    cases = [
        *(
            (f"https://a.example/{n}", make_page(n, long_text, "Teaser"), long_text)
            for n in range(5)
        ),
        (
            "HTTP://user@WWW.A.example:8080?q",
            make_page(77, "Brief.", long_text),
            "Brief.",
        ),
        (
            "https://a.example/other",
            "<article>Another template</article>",
            "Another template",
        ),
        ("https://b.example/", make_page(1, "Brief.", long_text), long_text),
        *((None, make_page(n, long_text, "Teaser"), long_text) for n in range(3)),
        ("no address", make_page(1, "Brief.", long_text), long_text),
        ("https://a.example/null", None, ""),
        ("https://c.example/", "", ""),
    ]
    pages_df = create_small_dataframe(
        spark,
        [(n, url, markup) for n, (url, markup, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    expected_paths = {
        "a.example": "body>div.n*.story",
        "b.example": "",
        "c.example": "",
        "": "",
    }
    assert dict(select_content_paths(pages_df).collect()) == expected_paths
    assert collect_by_id(extract_main_text(pages_df), "text", "page_id") == [
        text for _, _, text in cases
    ]


def test_host_content_path_distinguishes_numbered_column_classes(spark):
    column_texts = [*[(ARTICLE_TEXT, "Teaser")] * 9, ("Brief.", ARTICLE_TEXT)]
    markup = '<div class="col-4">{1}</div><div class="col-8"><p>{0}</p></div>'
    rows = [
        (n, "https://a.example", markup.format(*texts))
        for n, texts in enumerate(column_texts)
    ]
    pages_df = create_small_dataframe(spark, rows, PAGES_SCHEMA)
    assert (
        select_content_paths(pages_df).first().paths == "body>div.col-* body>div.col-8"
    )
    assert collect_by_id(extract_main_text(pages_df), "text", "page_id") == [
        article for article, _ in column_texts
    ]


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in lines if words)

    pages = pq.read_table(f"{sample}/pages.parquet").sort_by("page_id").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    assert sorted(queries.page_main_texts(spark, sample).collect()) == expected
