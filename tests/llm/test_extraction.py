"""Tests for main-text extraction. The HTML pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberloom.llm.extraction import extract_main_text, main_text, score_paths
from emberloom.llm.markup import Page
from emberloom.llm.queries import page_main_texts
from tests.llm.corpus import read_table_rows, create_df, with_extra_columns
from tests.support import get_physical_plan, records, rows

FIRST_PARAGRAPH = "The river rose all night, and by dawn the town, its market and its mill stood in water."
SECOND_PARAGRAPH = "Boats came at noon. Nobody was hurt, though the harvest, stored in the cellars, is lost."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name} and more</a></li>' for name in ("News", "Sport")
)
COMMENT_HTML = "<p>I was there, and I must say, honestly, that it was far, far worse than this.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Daily</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Bye.",
        f"<div class=a><ul>{NAV_LINKS_HTML}</ul></div><div class=b>Buy now, pay later!</div>"
        f"<div class=c>{ARTICLE_HTML}</div><div class=d><p>All rights reserved.</p></div>",
        f"<div><a href=/>Home</a></div><div>Buy now, pay later!</div><div>{ARTICLE_HTML}</div>",
        f"<main><article>{ARTICLE_HTML}<section id=comments>{COMMENT_HTML * 30}</section></article></main>",
        f"<div class=x>{ARTICLE_HTML}</div><div class=y>{f'<div class=z>{COMMENT_HTML}</div>' * 8}</div>",
        f"<div class='page with-sidebar'><div class=x>{ARTICLE_HTML}</div><aside>{COMMENT_HTML}</aside></div>",
        f"<form><div class=x>{ARTICLE_HTML}</div><div class=cookieNotice>We use cookies.</div></form>",
        f"<div class=x><h1><a href=/>Flood</a></h1><div class=y><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div>",
        f"<div class=x><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><p>Imprint</p>",
        f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><div class=ad>Buy, buy.</div>"
        f"<p>{SECOND_PARAGRAPH}</p><ul>{NAV_LINKS_HTML}</ul><form><label>Mail, please.</label></form></article>",
        f"<table><tr><td class=l><ul>{NAV_LINKS_HTML}</ul><td class=m>{ARTICLE_HTML}<td class=r>Weather: rain.",
        f"<title>Daily</title><script>let p = '</p><p>No.'</script><!-- <p>No.</p> -->{ARTICLE_HTML}"
        "<p hidden>No.</p><div style='display: none'>No.</div><svg><text>No.</text></svg>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_scores_paths_by_ratios_without_semantic_markup():
    page = Page(
        f"<div class=a><p>Sale ends soon</p></div><div class=b><p>{FIRST_PARAGRAPH}</p></div>"
    )
    boilerplate_score, content_score = (
        score_paths(page)[block.path] for block in page.blocks
    )
    assert boilerplate_score < 0.5 < content_score == 1


def test_keeps_short_blocks_inside_article():
    items = [f"item {number}" for number in range(40)]
    items_html = "".join(f"<li>{item}" for item in items)
    page = f"<div class=x>{ARTICLE_HTML}<h2>Lost</h2><ul>{items_html}</ul><blockquote><p>Oh</blockquote></div>"
    assert main_text(page).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Lost",
        *items,
        "Oh",
    ]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<P title='a > b'> A&amp;B \n\t<b>caf&eacute;</b>s<br>1 < 2 &#x1F600;&nbsp;&amp;lt; </P>"
    assert main_text(page) == "A&B cafés 1 < 2 😀 &lt;"


def test_keeps_both_paths_when_scores_tie():
    page = f"<div class=a><p>{FIRST_PARAGRAPH}</p></div><div class=b><p>{FIRST_PARAGRAPH}</p></div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize(
    "tail", ["<div>", "<a ", "<!--", "<script ", "<b x='", "&#99999", "</i>"]
)
def test_tolerates_repeated_malformed_markup(tail):
    assert main_text(f"<article>{ARTICLE_HTML}</article>{tail * 20_000}").startswith(
        ARTICLE_TEXT
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! [ p div a li h1 svg nav = ' & # 9 x.".split() + [" "]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(parts):
    blocks = main_text("".join(parts)).split("\n\n")
    assert blocks == [" ".join(block.split()) for block in blocks]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>"
    boilerplate_page = (
        f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>Buy, buy.</div><article></article>"
    )
    input_rows = [
        (1, None),
        (2, ""),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (None, "plain"),
        (4, long_page),
        (5, boilerplate_page),
    ]
    pages_df = with_extra_columns(
        create_df(spark, "page_id bigint, html string", input_rows),
        "text",
        "col",
        "a.b",
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert rows(extracted_df.select("page_id", "text")) == [
        (None, "plain"),
        (1, ""),
        (2, ""),
        (3, ARTICLE_TEXT),
        (3, ARTICLE_TEXT),
        (4, "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
        (5, ""),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_pages_are_parsed_once_and_not_shuffled(spark, supplied):
    pages_df = extract_main_text(spark.read.parquet(f"{supplied}/pages.parquet"))
    plan = get_physical_plan(
        pages_df.filter("text != ''").selectExpr("text", "length(text)")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_extracts_article_text_from_supplied_pages(spark, supplied):
    results_by_id = {
        page["page_id"]: page for page in records(page_main_texts(spark, supplied))
    }
    for page in read_table_rows(supplied, "pages"):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        text = "\n\n".join(filter(None, blocks))
        assert list(results_by_id[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]
