"""Test main-text extraction on synthetic HTML pages with a variety of layouts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatetally.llm.html_text import extract_main_text, main_text, measure_densities
from gatetally.llm.page_tree import parse_page
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import assert_rows_equal

PARAGRAPH_TEXTS = [
    f"Paragraph {i} tells its part of the story at some length. " * 5 + "It ends."
    for i in range(4)
]
PARAGRAPHS_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPH_TEXTS)
ARTICLE_HTML = f"<h1>Headline</h1>{PARAGRAPHS_HTML}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Another page {i}</a>' for i in range(8))
    + "</ul>"
)
COMMENT_BODY_HTML = "<p>" + "I have very much to say about this. " * 90 + "</p>"
OPENING = f"<p>{PARAGRAPH_TEXTS[0]}</p>"
REST = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPH_TEXTS[1:])
COMMENT_HTML = f'<div><div><a href="/readers/1">A reader</a> yesterday</div>{COMMENT_BODY_HTML}</div>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{COMMENT_BODY_HTML}</aside><footer>All rights reserved</footer>",
    "nothing marked": f"<div>{LINKS_HTML}</div><div>We use cookies here.</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>More</h3>{LINKS_HTML}</div></div><div>Copyright, <a href=/>imprint</a></div>",
    "tables": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now<tr><td>Copyright</table>",
    "longer comments": f'<div class="post">{ARTICLE_HTML}</div><div id="readerComments"><article>{COMMENT_BODY_HTML}</article></div>',
    "furniture inside": f"<article><header><h1>Headline</h1></header><div>{PARAGRAPHS_HTML}<div class=ad-slot>Buy</div>"
    f"<form>Join<button>Go</button></form><div>{LINKS_HTML}</div><p hidden>Secret</div><footer>Tags</footer></article>",
    "headline apart": f"<div>{LINKS_HTML}</div><div><h1>Headline</h1><div>{PARAGRAPHS_HTML}</div></div><div>Copyright</div>",
    "sections": f"<div><section><h1>Headline</h1><p>{PARAGRAPH_TEXTS[0]}<p>{PARAGRAPH_TEXTS[1]}<p>{PARAGRAPH_TEXTS[2]}</section>"
    f"<section><p>{PARAGRAPH_TEXTS[3]}</section></div><div>{LINKS_HTML}</div>",
    "two columns": f"<div><h1>Headline</h1><p>{PARAGRAPH_TEXTS[0]}<p>{PARAGRAPH_TEXTS[1]}</div><div>{LINKS_HTML}</div>"
    f"<div><div><p>{PARAGRAPH_TEXTS[2]}<p>{PARAGRAPH_TEXTS[3]}</div></div><div>Copyright</div>",
    "parts of one class": f'<div class="part"><h1>Headline</h1><p>{PARAGRAPH_TEXTS[0]}<p>{PARAGRAPH_TEXTS[1]}<p>{PARAGRAPH_TEXTS[2]}</div>'
    f'<div class="x7">Buy now</div><div class="part"><p>{PARAGRAPH_TEXTS[3]}</div>',
    "nested comments": f"<article>{ARTICLE_HTML}<section><article>{COMMENT_BODY_HTML}</article></section></article>",
    "wrapped": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">About us</div></div></form>',
    "line breaks": f"<div>{LINKS_HTML}</div><div>Headline<br>{'<br><br>'.join(PARAGRAPH_TEXTS)}</div><div>Copyright</div>",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
    "long quotation": f"<div>{LINKS_HTML}</div><div><h2>Headline</h2>{OPENING}<blockquote>{REST}</blockquote></div>"
    "<div>Copyright</div>",
    "lead apart": f"<div>{LINKS_HTML}</div><div><h1>Headline</h1>{OPENING}<div>{REST}</div></div><div>Copyright</div>",
    "headline far apart": f"<div><div><h1>Headline</h1></div><div><div>{PARAGRAPHS_HTML}</div>"
    f"<div><h3>More</h3>{LINKS_HTML}</div></div><div>Copyright</div></div>",
    "headline before article": f"<div><h1>Headline</h1><article>{PARAGRAPHS_HTML}</article><div>Copyright</div></div>",
    "cut by an advert": f"<main><h1>Headline</h1><div>{OPENING}<p>{PARAGRAPH_TEXTS[1]}<p>{PARAGRAPH_TEXTS[2]}</div>"
    f"<div class=ad>Buy</div><div><p>{PARAGRAPH_TEXTS[3]}</div></main><div>Copyright</div>",
    "site title": f"<div><div><h1>Site</h1></div><div>{LINKS_HTML}</div><div><div><h2>Headline</h2>{PARAGRAPHS_HTML}</div></div>"
    "<div>Copyright</div></div>",
    "unmarked comments": f"<div><div>{ARTICLE_HTML}</div><div><h3>Three opinions</h3>{COMMENT_HTML * 3}</div></div>",
    "unmarked notice": f"<div><p>{'We use cookies here. ' * 50}</p></div><div>{ARTICLE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>x="</p><p>code"</script></head>'
    assert main_text(f"{head}<body>{LAYOUTS[layout]}<!-- note -->").split("\n") == [
        "Headline",
        *PARAGRAPH_TEXTS,
    ]


def test_sections_with_source_links_under_site_title_are_not_treated_as_comments():
    sections = "".join(
        f'<section><p>{paragraph}<p><a href="/source">Source</a></section>'
        for paragraph in PARAGRAPH_TEXTS
    )
    text = main_text(
        f"<div><h1>Site</h1><p>A motto</p></div><div>{LINKS_HTML}</div><div>{sections}</div>"
    )
    assert all(paragraph in text for paragraph in PARAGRAPH_TEXTS)


def test_decodes_entities_collapses_whitespace_and_keeps_all_blocks():
    html = (
        "<article><p>  caf&eacute;\n &amp;lt; <b>t</b>ea&#33;<p><b>Open bold<br><p>A.<p>A.<ul><li>one<li>two</ul>"
        '<p><a href="/x">One link</a><p>x <span class="ad">buy <span>it</span> now</span>y<svg><text>z</text></svg>'
    )
    assert (
        main_text(html) == "café &lt; tea!\nOpen bold\nA.\nA.\none\ntwo\nOne link\nx y"
    )


def test_links_reduce_text_density():
    text = PARAGRAPH_TEXTS[0]
    nodes = parse_page(
        f'<p>{text}</p><p><a href="/">{text[:99]}</a>{text[99:]}</p><p><a href="/">{text}'
    )
    density, density_sum = measure_densities(nodes)
    plain, mixed, linked = (density[node] for node in nodes if node.tag == "p")
    assert plain > mixed > linked == 0 and density_sum[nodes[0]] == pytest.approx(
        plain + mixed
    )


TAGS = [
    *"p li tr td h1 a div article nav svg script".split(),
    "a href=x",
    "span hidden",
    "p hidden",
]
HTML_FUZZ_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<br/>",
    "<![x",
    "<!--",
    "<",
    "&#x0;",
    " word ",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*HTML_FUZZ_FRAGMENTS, "&#" + "9" * 5000]), max_size=30
    ).map("".join)
)
def test_malformed_html_yields_normalized_lines(html):
    text = main_text(html)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_returns_non_null_text_for_every_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (3, "<nav>Menu</nav>"),
        (4, "<p>word" * 20_000),
        (None, "plain"),
    ]
    pages = with_clashing_columns(
        table(spark, rows, page_id=pa.int64(), html=pa.string())
    ).selectExpr("*", "1 AS text")
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n".join(["word"] * 20_000)),
        (None, "plain"),
        (None, "plain"),
    ]
    assert_rows_equal(extract_main_text(pages).select("page_id", "text"), expected)
    assert extract_main_text(pages.limit(0)).isEmpty()
