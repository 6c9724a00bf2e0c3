"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.llm.html_text import DEFAULT_RULES, extract_main_text
from chartmill.llm.queries import page_texts
from tests.llm.support import SCHEMAS, with_clashing_columns
from tests.support import as_multiset, make_df, read_table_records

main_text = DEFAULT_RULES.main_text

FIRST_PARAGRAPH = (
    "The river had been rising for a week, and the people of the valley were moving their cattle to the high fields "
    "when the old bridge at the mill gave way in the night."
)
SECOND = (
    "Nobody was hurt, but it will be a year before there is a new one, and until then all of the traffic has to go "
    "by the narrow road that runs along the top of the ridge."
)
BOILERPLATE_TEXT = (
    "We use cookies so that you can have the best of our site, and if you go on to read it we will take it that you "
    "are happy with all of them and with the terms of our service."
)
LINKS = "".join(f'<a href="/{n}">Section {n}</a> ' for n in range(5))


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{BOILERPLATE_TEXT}</p></{tag}>"
            for tag in ("nav", "header", "footer", "aside", "form", "noscript")
        ),
        *(
            f'<div class="{name}"><p>{BOILERPLATE_TEXT}</div>'
            for name in ("ad", "cookie-notice", "userComments", "left sidebar")
        ),
        f'<section id="comments"><article><p>{BOILERPLATE_TEXT}</p></article></section>',
        f'<div role="dialog">{BOILERPLATE_TEXT}</div><p hidden>{BOILERPLATE_TEXT}</p><p style="display: none">{BOILERPLATE_TEXT}</p>',
        f'<script>let a = "</p><p>{BOILERPLATE_TEXT}";</script><style>p {{}}</style><!-- <p>{BOILERPLATE_TEXT}</p> -->',
        f"<div>{LINKS}</div>",
    ],
)
@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_removes_boilerplate_at_any_position(furniture, container):
    article = f"<{container}><h1>Bridge falls</h1><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND}</p><p>Ends.</p></{container}>"
    page = f"<html><head><title>Site</title></head><body>{furniture}{article}{furniture}</body></html>"
    assert main_text(page) == f"Bridge falls\n{FIRST_PARAGRAPH}\n{SECOND}\nEnds."


def test_classifies_by_stop_words_links_and_length_without_semantic_markup():
    keywords = "cheap flights hotels insurance loans casino bonus crypto watches shoes laptops phones furniture"
    blocks = [
        "Welcome",
        LINKS,
        keywords,
        FIRST_PARAGRAPH,
        "It was not insured.",
        SECOND,
        LINKS,
        "Imprint",
        "© 2020 The Paper",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert main_text(page) == f"{FIRST_PARAGRAPH}\nIt was not insured.\n{SECOND}"


@pytest.mark.parametrize("headline", [["Bridge falls"], []])
@pytest.mark.parametrize("box", ["div", "td"])
def test_separates_article_from_surrounding_prose_without_semantic_markup(
    box, headline
):
    paragraphs = [
        FIRST_PARAGRAPH,
        " | ".join(f"cell{n}" for n in range(30)),
        SECOND,
        FIRST_PARAGRAPH,
        SECOND,
        "Ends.",
    ]
    article = "".join(
        [*map("<h1>{}</h1>".format, headline), *map("<p>{}</p>".format, paragraphs)]
    )
    sections = [
        LINKS,
        BOILERPLATE_TEXT,
        article,
        f"<h3>Readers say</h3><div><b>Ann</b><p>{BOILERPLATE_TEXT}</p></div>",
        "© The Paper",
    ]
    page = f"<body><div>{''.join(f'<{box}>{section}</{box}>' for section in sections)}</div>"
    assert main_text(page) == "\n".join(headline + paragraphs)


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_keeps_all_article_sections_without_semantic_markup(heading):
    sections = [["One", FIRST_PARAGRAPH], ["Two", SECOND, FIRST_PARAGRAPH, SECOND]]
    page = "".join(
        f"<div><{heading}>{title}</{heading}><p>{'<p>'.join(texts)}</div>"
        for title, *texts in sections
    )
    assert main_text(f"<div>{LINKS}</div><div>{page}</div>") == "\n".join(
        sections[0] + sections[1]
    )


def test_short_block_between_content_and_boilerplate_is_classified_like_its_sibling():
    page = f"<div><div>{FIRST_PARAGRAPH}</div><div>Mine</div></div><div><div>Theirs</div><div>{LINKS}</div></div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH}\nMine"


def test_article_keeps_blocks_without_stop_words_but_drops_link_lists():
    table = " | ".join(f"cell{n}" for n in range(30))
    page = f"<article><p>{table}</p><div><h3>See also</h3><p>{LINKS}</p></div><p>Short.</p></article><p>{BOILERPLATE_TEXT}</p>"
    assert main_text(page) == f"{table}\nShort."


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p> a\t\r\n <b>b</b>c&nbsp;&amp;amp; &#x1F642;&eacute;&lt;p&gt; </p>",
            "a bc &amp; 🙂é<p>",
        ),
        (
            "<p>one<br>line<br> <br>two<p><b>three<ul><li>four<li>five</ul>",
            "one line\ntwo\nthree\nfour\nfive",
        ),
        ("<p>1 < 2 <![odd]>and R&D", "1 < 2 and R&D"),
        ('<p>cut off</p><a href="/wh', "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>a&#{'9' * 5000};b", "a�b"),
    ],
    ids=range(6),
)
def test_handles_html_entities_whitespace_and_malformed_markup(inside, text):
    assert main_text(f"<article>{inside}") == text


def test_page_level_form_or_layout_wrapper_does_not_hide_content():
    page = f'<body class="sidebar"><form><div class="has-sidebar"><article><header><h1>T</h1>By me</header>{FIRST_PARAGRAPH}'
    assert main_text(page) == f"T\n{FIRST_PARAGRAPH}"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/&#;!-[]?"= x',
                "<p>",
                "</p>",
                "<a href>",
                "<article>",
                "<script>",
                "<br>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_lines(parts):
    assert all(
        line and line == " ".join(line.split())
        for line in main_text("".join(parts)).splitlines()
    )


def test_handles_edge_case_rows(narrow):
    long_html = f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<main>é🙂"),
        (None, "u", "<main>é🙂"),
        (3, "u", long_html),
    ]
    pages = with_clashing_columns(
        make_df(narrow, SCHEMAS["pages"], rows)
    ).withColumnRenamed("line", "text")
    long_text = "\n".join([FIRST_PARAGRAPH] * 20_000)
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "é🙂", 2),
        (None, "é🙂", 2),
        (3, long_text, len(long_text)),
    ]
    assert as_multiset(
        extract_main_text(pages).select("page_id", "text", "n_chars")
    ) == as_multiset(expected)


def test_sample_pages_yield_exact_article_text(larger_sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_table_records(larger_sample.data_dir, "pages")
    }
    assert (
        dict(larger_sample.run(page_texts).select("page_id", "text").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("layout", "article"),
    [("page sidebar-left", "post"), ("page", "post comments-open")],
)
def test_boilerplate_like_layout_class_does_not_hide_the_article(layout, article):
    article_html = f'<header><h1>Bridge falls</h1></header><p>{FIRST_PARAGRAPH}</p><div class="ad">{BOILERPLATE_TEXT}</div><p>{SECOND}</p>'
    boilerplate_html = f'<div class="sidebar"><p>{BOILERPLATE_TEXT}</p></div><article class="comment"><p>{BOILERPLATE_TEXT}</p></article>'
    page = f'<nav>{LINKS}</nav><div class="{layout}"><article class="{article}">{article_html}</article>{boilerplate_html}</div>'
    assert main_text(page) == f"Bridge falls\n{FIRST_PARAGRAPH}\n{SECOND}"


def test_teaser_with_its_own_headline_is_still_boilerplate():
    teaser = f"<article><h1>Read next</h1><p>{BOILERPLATE_TEXT}</p></article>"
    assert (
        main_text(
            f'<div class="related">{teaser}</div><article><p>{FIRST_PARAGRAPH}</p></article>'
        )
        == FIRST_PARAGRAPH
    )
    assert (
        main_text(
            f'<div class="related">{teaser}</div><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>'
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND}"
    )
    assert main_text(f"<aside>{teaser}</aside>") == ""
