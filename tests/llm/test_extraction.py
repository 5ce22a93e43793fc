"""Tests for main text extraction across HTML layouts. The pages are synthetic."""

import html
import re

import pytest

from ledgerlace.llm import jobs
from ledgerlace.llm.extraction import extract_main_text
from tests.llm.support import generate_text, read_stored_rows
from tests.support import create_df, get_physical_plan, rows

A, B, C = (generate_text(seed, 60) for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(30))
LONG_TEXT = generate_text(3, 300)
PARTS = {"One": A, "Two": LONG_TEXT, "Three": B, "Four": "The end."}
SECTIONS = "".join(
    f"<section><h2>{heading}</h2><p>{text}</p></section>"
    for heading, text in PARTS.items()
)
DIV_SECTIONS = SECTIONS.replace("section>", "div>")
FULL_TEXT = "\n".join(f"{heading}\n{text}" for heading, text in PARTS.items())
FOOTER_HTML = f"<div><p>{generate_text(5, 14)}</p><p>Contact us</p></div>"

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only furniture": (f"<nav>{A}</nav><footer>{B}</footer>", ""),
    "no markup": (" plain\n text ", "plain text"),
    "one short word": (
        "<nav>Home</nav><article>Hi</article><footer>A much longer footer</footer>",
        "Hi",
    ),
    "references": (
        "<p>a &amp;lt; &lt;b&gt; &#233;&#x1F600;&nbsp; &bogus; 1 < 2",
        "a &lt; <b> é😀 &bogus; 1 < 2",
    ),
    "inline and block markup": (
        "<P>un<B>bro</B>ken<BR>next<p>a <a href=x>link</a> in text",
        "unbroken\nnext\na link in text",
    ),
    "scripts, styles and comments": (
        f'<title>T</title><style>p{{}}</style><script>"</p><p>{B}"</script><!-- <p>{C} --><p>{A}',
        A,
    ),
    "quoted brackets": (f'<p title=\'a > b\' data-x="<p>">{A}</p><img alt=">">', A),
    "furniture inside the article": (
        f"""<header><h1>Site</h1></header><article><header><h1>Headline</h1></header><p>{A}</p>
        <div class="ad-slot">{B}</div><p hidden>x</p><p style="display: none">y</p><p>End.</p>
        <form><label>Name</label><input></form><section id="comments"><article>{C}</article></section>
        <footer>Tags</footer></article><aside>{B}</aside>""",
        f"Headline\n{A}\nEnd.",
    ),
    "named boxes": (
        f"""<body class="nav-open"><div class="cookie-notice">{B}</div><div class="page has-sidebar">
        <div class="post"><h2>Title</h2><p>{A}</p></div><div role="complementary">{C}</div></div>""",
        f"Title\n{A}",
    ),
    "nameless boxes": (
        f"""<div><div>Daily News</div><ul>{LINKS}</ul></div>
        <div><h1>Title</h1><p>By me</p><p>Today</p><p>{A}</p><p>Yes.</p><p>No.</p><p>So.</p><p>{B}</p></div>
        <div><p>{generate_text(5, 14)}</p><p>Contact us</p></div>""",
        f"Title\nBy me\nToday\n{A}\nYes.\nNo.\nSo.\n{B}",
    ),
    "boxes as paragraphs": (
        f"<div><div>{A}</div><div>Short.</div><div>{B}</div></div>",
        f"{A}\nShort.\n{B}",
    ),
    "a tie and a teaser": (
        "".join(f"<article>{x}</article>" for x in (A, "Read on", A)),
        f"{A}\n{A}",
    ),
    "unclosed furniture": (
        f'<p class="ad">Buy<p>{A}<ul><li class="promo">Now<li>{B}</ul>',
        f"{A}\n{B}",
    ),
    "table layout in a form": (
        f"""<form><table><tr><td>{LINKS}<td><h1>Title</h1>{A}<br>{B}<button>Send</button>
        <td>{generate_text(6, 20)}<br>Contact us</table></form>""",
        f"Title\n{A}\n{B}",
    ),
    "nameless remarks in main": (
        f"<main><div><p>{A}<p>{B}</div><div><div>{generate_text(6, 20)}</div><div>{generate_text(7, 20)}</div></div></main>",
        f"{A}\n{B}",
    ),
    "unequal sections in main": (
        f"<main><h1>Title</h1>{SECTIONS}</main>{FOOTER_HTML}",
        f"Title\n{FULL_TEXT}",
    ),
    "unequal sections in a box": (
        f"<div><h1>Title</h1>{SECTIONS}</div>{FOOTER_HTML}",
        f"Title\n{FULL_TEXT}",
    ),
    "unequal sections in the body": (
        f"<div><h1>Title</h1></div>{SECTIONS}{FOOTER_HTML}",
        f"Title\n{FULL_TEXT}",
    ),
    "unequal boxes without a headline": (
        f"{FOOTER_HTML}<div>{DIV_SECTIONS}</div>{FOOTER_HTML}",
        FULL_TEXT,
    ),
    "unequal boxes under a wrapped headline": (
        f"{FOOTER_HTML}<div><div><h1><b>Title</b></h1><p>By me</p></div><div>{DIV_SECTIONS}</div></div>{FOOTER_HTML}",
        f"Title\nBy me\n{FULL_TEXT}",
    ),
    "short sections after a long lead": (
        f"<div><div><h1>Title</h1><p>{LONG_TEXT}<p>{LONG_TEXT}<p>{C}</div>{DIV_SECTIONS}</div>{FOOTER_HTML}",
        f"Title\n{LONG_TEXT}\n{LONG_TEXT}\n{C}\n{FULL_TEXT}",
    ),
    "loose paragraphs around sections": (
        f"<p>{C}</p>{SECTIONS}<p>{C}</p>{FOOTER_HTML}",
        f"{C}\n{FULL_TEXT}\n{C}",
    ),
    "unequal sections without headings": (
        f"<section><p>{LONG_TEXT}<p>{A}</section><section><p>{B}<p>End.</section>{FOOTER_HTML}",
        f"{LONG_TEXT}\n{A}\n{B}\nEnd.",
    ),
    "unequal boxes without headings": (
        f"<main><div><p>{LONG_TEXT}<p>{A}</div><div><p>{B}<p>End.</div></main>",
        f"{LONG_TEXT}\n{A}\n{B}\nEnd.",
    ),
    "unequal cells": (
        f"<main><h1>Title</h1><table><tr><td>{LONG_TEXT}<br>{A}<td>Yes.<br>No.</table></main>",
        f"Title\n{LONG_TEXT}\n{A}\nYes.\nNo.",
    ),
    "unequal articles in main": (
        f"""<main><article>{LONG_TEXT}</article><article>Read on</article><article>{A}</article></main>
        <div><article>{B}</article></div>""",
        f"{LONG_TEXT}\n{A}",
    ),
    "links and furniture among sections in an unclosed main": (
        f'<main><h1>Title</h1><ul>{LINKS}</ul>{DIV_SECTIONS}<div class="comments"><p>{C}<p>{C}</div>',
        f"Title\n{FULL_TEXT}",
    ),
    "endless reference": (
        "a &#" + "9" * 5_000 + "; b",
        "a \N{REPLACEMENT CHARACTER} b",
    ),
    "unclosed script": (f"<p>{A}<script>var a = '<p>{B}", A),
    "very long": ("<main>" + f"<p>{A}" * 5_000, "\n".join([A] * 5_000)),
    "very deep and broken": (
        "<div>" * 30_000 + A + "</span>" * 30_000 + "<a b='" * 30_000,
        A,
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = create_df(
        spark,
        [(name, page) for name, (page, _) in CASES.items()],
        "name string, html string",
    )
    return {
        row.name: (row.text, row.n_chars) for row in extract_main_text(pages).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    expected = CASES[name][1]
    assert extracted[name] == (expected, len(expected))


def test_preserves_rows_and_columns_without_shuffle(spark):
    data = [(None, None, "<p>a", "old", 1), (None, None, "<p>a", "old", 1)]
    pages = create_df(
        spark, data, "page_id long, url string, html string, TEXT string, _text long"
    )
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "url", "html", "_text", "text", "n_chars"]
    assert rows(result) == [(None, None, "<p>a", 1, "a", 1)] * 2
    assert "Exchange" not in get_physical_plan(result)
    assert rows(extract_main_text(pages.limit(0))) == []


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in read_stored_rows(sample, "pages", "page_id", "html")
    ]
    assert rows(
        jobs.extract_articles(spark, sample).select("page_id", "text")
    ) == sorted(expected)
