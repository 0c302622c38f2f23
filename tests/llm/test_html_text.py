"""Main text of small pages that are made up for the test."""

from __future__ import annotations

import pytest

from cohortlab.llm.html_text import extract_text, main_text

LONG = "The river was high that year and the people of the town went to the hills with all that they had."
MENU = "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News of the day</a></ul></nav>"


RUSSIAN = "Река в том году стояла высоко, и жители города ушли на холмы со всем, что у них было."


@pytest.mark.parametrize("html, text", [
    (f"{MENU}<div class='page has-sidebar'><article><p>{LONG}</p></article></div>", LONG),
    (f"{MENU}<div class='with-comments'><p>{LONG}</p></div><div class='commentlist'><p>{LONG}</p><p>{LONG}</p></div>", LONG),
    (f"<div class='legal-news'><article>{LONG}</article></div>", LONG),
    (f"<form id='aspnetForm'>{MENU}<div><p>{LONG}</p></div></form>", LONG),
    (f"<article><div class='post-header'><h1>Title</h1></div><p>{LONG}</p></article>", f"Title\n\n{LONG}"),
    (f"<article><p>{LONG}</p><p>See <a href='/x'>the whole report of the town</a></p></article>",
     f"{LONG}\n\nSee the whole report of the town"),
    (f"{MENU}<div><h1>Река</h1><p>{RUSSIAN}</p><p>Конец.</p></div><footer>{RUSSIAN}</footer>", f"Река\n\n{RUSSIAN}\n\nКонец."),
    (f"<article><p>{LONG}</p><div class='adBox'>{LONG}</div><section class='commentlist'><p>{LONG}</p></section></article>", LONG),
    (f"<p class='cookie-notice'>{LONG}</p><p>{LONG}</p><p>{LONG}</p>", f"{LONG}\n\n{LONG}"),
    (f"<div class='post'><p>{LONG}</p></div><div id='comments'><article><p>{LONG}</p><p>{LONG}</p></article></div>", LONG),
    (None, ""), ("", ""), ("<p></p>", ""), ("plain &lt;b&gt; &amp text", "plain <b> & text"),
    (f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<article><h1>A &amp; B</h1><p><b>One<br>\n two"
     f"<p>{LONG}</p><script>var t='</p>';</script></article><footer>&copy; x</footer>", f"A & B\n\nOne two\n\n{LONG}"),
    (f"{MENU}<div class='post'><h2>Short</h2><p>{LONG}</p><p>End.</p><p>{LONG}</p></div><div class='comments'><p>{LONG}</p></div>",
     f"Short\n\n{LONG}\n\nEnd.\n\n{LONG}"),
    (f"<article><header><h1>Title</h1></header><p>{LONG}</p><aside>{LONG}</aside><form><p>{LONG}</p></form><p>x</p></article>",
     f"Title\n\n{LONG}\n\nx"),
    (f"<div id=cookie-notice>{LONG}</div><p>{LONG}</p><!-- <p>no</p> --><p title='a > b'>Yes<p><a href=x>{LONG}</a>",
     f"{LONG}\n\nYes"),
    ("<article><p>&#233;&nbsp;&nbsp;x &am y</p><p>a<i>b</i>c</p></article>", "é x &am y\n\nabc"),
    ("<p>unclosed <b", "unclosed <b"), ("<script>only", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_long_page_takes_linear_time():
    page = "<article>" + f"<p>{LONG}</p>" * 20000 + "<" * 50000 + "</article>"
    assert main_text(page).count(LONG) == 20000
    assert main_text("<div class=x>" * 100000 + LONG + "</div>" * 100000) == LONG


def test_rows_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, "<article><p>a</article>", None)], "page_id int, html string, text string")
    assert sorted(tuple(r) for r in extract_text(pages).select("page_id", "text").collect()) == [(1, ""), (1, "a")]
    assert extract_text(pages.limit(0)).collect() == []
