"""Tests for article extraction. The pages are synthetic, and many are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import jobs
from feedlens.llm.extraction.scoring import extract_article
from tests.comparing import collect_rows
from tests.llm.building import read_rows

FIRST_PARAGRAPH = "The river rose at night, slowly at first, and by dawn the lower town was under water."
SECOND_PARAGRAPH = "Boats, some of them borrowed, went from door to door until everyone was accounted for."
ASIDE = "Something else, entirely, with many, many commas, " * 8
LINKS = "".join(
    f"<li><a href='/{n}'>Another story, number {n}, to read next</a>" for n in range(9)
)
STORY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>"


@pytest.mark.parametrize(
    "page",
    [
        STORY,
        f"<header><h1>Site</h1></header><nav>{ASIDE}</nav><main>{STORY}</main><footer>{ASIDE}",
        f"<div><ul>{LINKS}</ul></div><div>Buy now</div><div>{STORY}</div><div>© Example</div>",
        f"<div><h1>Site</h1></div><div>{STORY}</div><h3>Say more</h3><div><p>Me first!</p></div>",
        f"<main><article>{STORY}</article><div><p>{ASIDE}</p></div></main>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td>Weather</table>",
        f"<div class='post has-comments'>{STORY}</div><div id='userComments'><p>{ASIDE}</div>",
        f"<article>{STORY}<section class='comments'><article><p>{ASIDE}</article></section>",
        f"<div class='page sidebar-left'><article>{STORY}</article><aside>{ASIDE}</aside></div>",
        f"<form id='page'><div role='dialog'>{ASIDE}</div><div>{STORY}</div></form>",
        f"<article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}</section><div>{SECOND_PARAGRAPH}</div>",
        f"<div><h1>Flood</h1><div class='text'><p>{FIRST_PARAGRAPH}</div><div class='ad'>{ASIDE}</div>"
        f"<div class='text'><p>{SECOND_PARAGRAPH}</div></div>",
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class='ad'>Buy</span><ul>{LINKS}</ul><p>{SECOND_PARAGRAPH}"
        "<form><label>Email<input></label></form><p hidden>Secret<script>a='</p>'</script>",
        f"<title>Tab</title><div>Flood<br><br>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<!-- <p>{ASIDE} --></div>",
    ],
)
def test_extracts_article_from_varied_layouts(page):
    assert extract_article(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_handles_block_elements_whitespace_and_html_entities():
    page = """<article><h2> A &amp;lt; B </h2>
        <p>un<b>bro</i>ken\n\t<a href=x>link</a>&nbsp;&#x1F642;<br>caf&eacute;
        <ul><li>one<li>two<ul><li>three</ul></ul>loose<table><tr><td>x<td>y</table>"""
    expected_lines = [
        "A &lt; B",
        "unbroken link 🙂 café",
        "one",
        "two",
        "three",
        "loose",
        "x",
        "y",
    ]
    assert extract_article(page).split("\n") == expected_lines


@pytest.mark.parametrize(
    "part, lines",
    [
        ("<h2 id='related-work'>Related work</h2>", ["Related work"]),
        ("<h2><span id='Social_impact'>Social impact</span></h2>", ["Social impact"]),
        (
            "<section id='side-effects'><h2>Side effects</h2>Few</section>",
            ["Side effects", "Few"],
        ),
        (
            "<pre><code>x = 1 <span class='comment'># one</span></code></pre>",
            ["x = 1 # one"],
        ),
        (
            "<table><thead><tr class='header'><th>Year</thead><tr><td>1910</table>",
            ["Year", "1910"],
        ),
        (
            f"<section id='reader-comments'><h2>Reader comments</h2><p>{ASIDE}</section>",
            [],
        ),
        (f"<section id='related'><h2>Related</h2><p>{ASIDE}</section>", []),
        (f"<div id='side-box'><h2>Weather</h2><p>{ASIDE}</div>", []),
    ],
)
def test_distinguishes_boilerplate_from_similarly_named_content(part, lines):
    page = f"<div><p>{FIRST_PARAGRAPH}</p>{part}<p>{SECOND_PARAGRAPH}</p></div>"
    assert extract_article(page).split("\n") == [
        FIRST_PARAGRAPH,
        *lines,
        SECOND_PARAGRAPH,
    ]


def test_link_density_outweighs_length():
    teasers = "".join(f"<p><a href='/{n}'>{ASIDE}</a></p>" for n in range(5))
    assert (
        extract_article(f"<div>{teasers}</div><div><p>{FIRST_PARAGRAPH}</p></div>")
        == FIRST_PARAGRAPH
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_article("<div><b>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert extract_article(f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}") == "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )


MARKUP_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <br> <svg> <script> <![ <!-- --> &# < x".split()


@given(
    st.lists(
        st.sampled_from([*MARKUP_FRAGMENTS, " ", "\n", "<article>", "<h1>", "<div/>"])
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_page_texts_match_article_elements_in_sample(spark, sample):
    def extract_expected_text(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    data_dir = sample("sf0.01")
    expected = sorted(
        (p["page_id"], p["url"], extract_expected_text(p["html"]))
        for p in read_rows(data_dir, "pages")
    )
    assert collect_rows(jobs.page_texts(spark, data_dir)) == [
        (*row, len(row[2])) for row in expected
    ]


def test_page_texts_handles_edge_cases(spark, odd_corpus):
    assert collect_rows(jobs.page_texts(spark, odd_corpus)) == [
        *[
            (1, None, "", 0),
            (2, "", "", 0),
            (3, "u", "Same 🙂", 6),
            (3, "u", "Same 🙂", 6),
        ],
        (None, "u", "", 0),
    ]
