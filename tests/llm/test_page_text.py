"""Main texts of made-up pages, laid out in several ways."""

from __future__ import annotations

import pytest
from eventide.llm.page_text import extract_text, main_text

LONG = "The river rose overnight, and by morning, the lower streets were under water; nobody was hurt."
TEXTS = ["A flood", LONG, "Short one.", LONG + " It has since fallen &amp; dried."]
EXPECTED = "\n\n".join(TEXTS).replace("&amp;", "&")
BODY = f"<h1>{TEXTS[0]}</h1><p>{TEXTS[1]}<p><b>Short\n  <i>one</i>.<br></b></p><p>{TEXTS[3]}</p>"
MENU = "<ul>" + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("home", "world", "sport", "money")) + "</ul>"
COMMENT = f"<p>I was there, and it was worse; much worse, in fact. {LONG}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{MENU}</nav><article>{BODY}</article><footer>&copy; 2024, all rights reserved, by us.</footer>",
        f"<header><h1>The Paper</h1>{MENU}</header><main class='with-sidebar'>{BODY}<div class='adBox'>{LONG}</div></main><aside>{COMMENT}</aside>",
        f"<article><header>{BODY}</header></article><section id='comments'><article class='comment'>{COMMENT}</article></section>",
        f"<div id='cookie-notice'>We use cookies, as all do.</div><div>{MENU}</div><div id='text'>{BODY}</div><div class='comments'>{COMMENT * 9}</div>",
        f"<table><tr><td>{MENU}<td>{BODY}<td class='ad'>{LONG}</table>",
        f"<form id='page'><div>{MENU}</div><div>{BODY}</div></form>",
        f"<div class='ad'>Buy now.<article>{BODY}</article><script>var t = '<p>no</p>';</script><!-- <p>no</p> --><foo",
        f"<title>x</title><style>p {{}}</style><noscript>Enable it.</noscript><article>{BODY}<aside>{COMMENT}</aside><form>Mail:<button>Go</button></form></article>",
    ],
)
def test_only_the_article_is_left(page):
    assert main_text(page) == EXPECTED


def test_menus_and_odd_pages_have_no_text():
    assert [main_text(x) for x in ("", " \n", f"<nav>{MENU}</nav>", "<!-- x", "<p", "<script>x")] == [""] * 6
    assert main_text("plain text &lt;here&gt;") == "plain text <here>"


def test_very_long_and_deep_pages():
    article = "".join(f"<p>Paragraph {i}, with words.</p>" for i in range(30_000))
    assert main_text(f"<article>{article}</article>").count("\n\n") == 29_999
    assert main_text("<div>" * 50_000 + LONG) == LONG


def test_every_row_keeps_its_columns(spark):
    rows = [(1, f"<article>{BODY}</article>", "old", 1), (1, f"<article>{BODY}</article>", "old", 1), (None, None, None, None)]
    schema = "page_id bigint, html string, text string, path int"
    got = extract_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id or 0, r.text, r.path) for r in got) == [(0, "", None), (1, EXPECTED, 1), (1, EXPECTED, 1)]
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
