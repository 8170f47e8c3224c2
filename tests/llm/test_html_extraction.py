"""Tests for HTML block segmentation and labelling. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest

from bankfolio.llm import jobs
from bankfolio.llm.html_blocks import parse_page
from bankfolio.llm.html_extraction import extract_main_text
from bankfolio.llm.starter.models import block_labeller
from bankfolio.llm.starter.pages import labelled_pages
from tests.llm.corpora import VERY_LONG_TEXT, sort_rows, with_conflicting_columns
from tests.tables import create_df, collect_sorted_rows

STORY = [
    "Harbour bridge reopens",
    "The bridge reopened on Monday after two years of repairs, and traffic returned within hours.",
    "Engineers replaced every cable. They expect the deck to last for another sixty years.",
    "What comes next",
    "Tolls stay as they are.",
]
TITLE = f"<h1>{STORY[0]}</h1>"
BODY = "<p>{}</p><p>{}</p><h2>{}</h2><p>{}</p>".format(*STORY[1:])
MENU = "<ul><li><a href=/>Front page</a><li><a href=/s>Sport</a><li><a href=/w>Weather</a></ul>"
COMMENT = "<p>I crossed it this morning and it felt no different at all. What a waste of money.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Tide</h1><nav>{MENU}</nav></header><main><article>
        <header>{TITLE}</header>{BODY}<aside><p>Read our guide to the town.</p></aside></article>
        <section id=comments><h2>2 comments</h2><article>{COMMENT}</article></section></main>
        <footer><p>Printed and published in the harbour district.</p></footer>""",
    "named boxes": f"""<div class="cookieBar">This site stores cookies on your device.</div>
        <div id=top-menu>{MENU}</div><div class="x1 post-body">{TITLE}
        <div class=ad-unit>Buy two boats and get a third one free.</div>{BODY}</div>
        <div class=sidebar><h3>About</h3><p>We have covered the coast for a century.</p></div>
        <div class=comment-area>{COMMENT * 4}</div><form><p>Get our daily mail.</p></form>""",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}</table><div><a href=/i>Imprint</a></div>",
}


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>un<b>bro</b>ken<br>line<p>next", ["unbroken line", "next"]),
        (" a &amp;amp;\n&#x62;&nbsp;c ", ["a &amp; b c"]),
        ('<script>"</p>"</SCRIPT >a<!-- <p>no --><style>p{}</style>b', ["ab"]),
        (
            '<div title="a > b" x=it\'s>1 < 2</div></span></div>after',
            ["1 < 2", "after"],
        ),
        ("<head><title>no</title><body>yes<script>never closed", ["yes"]),
        ("a" + '<p x="' * 50_000, ["a"]),
        ("<div>" * 50_000 + "deep" + "</ul>" * 50_000, ["deep"]),
        ("<svg><svg/><svg></svg><text>no</text></svg>yes", ["yes"]),
        ('<script>write("<script>")</script>yes', ["yes"]),
        (f"a&#{'9' * 5000};b&#{'0' * 5000}99;&#0;", ["a\ufffdbc\ufffd"]),
    ],
    ids=range(10),
)
def test_parses_visible_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(layout):
    assert block_labeller()([f"<html><body>{LAYOUTS[layout]}"]) == [" ".join(STORY)]


def test_most_held_out_pages_are_extracted_exactly():
    sources, main_blocks = zip(*labelled_pages(400, seed=1))
    texts = block_labeller()(sources)
    assert (
        np.mean([text == " ".join(blocks) for text, blocks in zip(texts, main_blocks)])
        > 0.9
    )


def test_extracts_article_text_from_sample_pages(spark, medium_bank):
    def extract_article_text(source: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", source)[1]
        return " ".join(html.unescape(re.sub("<[^>]+>", " ", inner_html)).split())

    pages = collect_sorted_rows(
        jobs.read_table(spark, medium_bank, "pages"), "page_id", "html"
    )
    extracted = collect_sorted_rows(
        jobs.page_texts(spark, medium_bank), "page_id", "text"
    )
    assert extracted == [
        (page_id, extract_article_text(source)) for page_id, source in pages
    ]


def test_handles_edge_case_and_very_long_pages(spark):
    paragraphs = [
        f"{line.strip()}." for line in re.findall(".{1,200} ", VERY_LONG_TEXT)
    ]
    text_by_html = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav>": "",
        "<article><p>" + "<p>".join(paragraphs): " ".join(paragraphs),
        "<article><p>Sch&ouml;n ist 𝒜.": "Schön ist 𝒜.",
    }
    rows = [
        (page_id, None, source)
        for page_id, source in zip([None, 1, 1, 2, 3], text_by_html)
    ]
    rows.append(rows[-1])
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df, block_labeller())
    ) == sort_rows(
        (page_id, url, text_by_html[source], len(text_by_html[source]))
        for page_id, url, source in rows
    )
