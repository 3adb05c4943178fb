"""Main texts of made-up web pages with the usual markup around and inside articles."""

from __future__ import annotations

import time

import pytest

from cellarlens.llm import wrappers
from tests.llm.test_texts import texts_of_host

ARTICLE = "<h1>Title #</h1><p>First #</p>{}<p>Second #</p>"
TEXT = "Title #\n\nFirst #\n\nSecond #"


def read(pages: list[str]) -> list[str]:
    """The texts of the pages of one host, without Spark."""
    template = wrappers.template_text([wrappers.without_comments(wrappers.parse_page(p)) for p in pages])
    return [wrappers.main_text(p, template, []) for p in pages]


def host(page: str, n: int = 6) -> list[str]:
    return [page.replace("#", f"n{i} " * 9) for i in range(n)]


def main(page: str) -> set[str]:
    return {t.replace(" ".join([f"n{i}"] * 9), "#") for i, t in enumerate(read(host(page)))}


@pytest.mark.parametrize("name", ["comments", "comment-list", "comments-area", "user-comments", "comment-thread", "post_comments"])
@pytest.mark.parametrize("times", [1, 40])
def test_comments_by_name(name, times):
    comment = "<div class='by'>someone #</div><p>I say # # #</p>" * times
    assert main(f"<body><div class='post'>{ARTICLE.format('')}</div><div class='{name}'>{comment}</div>") == {TEXT}
    assert main(f"<body><article>{ARTICLE.format('')}<div class='{name}'>{comment}</div></article>") == {TEXT}


def test_comments_by_their_records():
    record = "<li class='xk2'><span>someone #</span><p>I say # # #</p><a href='#'>Answer</a></li>"
    assert main(f"<body><div>{ARTICLE.format('')}<ol class='q7'>{record * 5}</ol></div>") == {TEXT}
    sections = "<section><h2>Day #</h2><p>Went on #</p></section>"
    assert main(f"<body><article><h1>Title #</h1>{sections * 2}</article>") == {"Title #" + "\n\nDay #\n\nWent on #" * 2}


@pytest.mark.parametrize("name", ["ad-slot", "related-posts", "share-buttons", "newsletter-signup", "main-nav", "zz9"])
def test_template_parts_inside_articles(name):
    part = f"<div class='{name}'><p>Same on every page</p></div>"
    assert main(f"<body><article>{ARTICLE.format(part)}</article>") == {TEXT}
    if name != "zz9":  # text of its own on every page: known by the name
        assert main(f"<body><article>{ARTICLE.format(part.replace('Same', '#'))}</article>") == {TEXT}


def test_two_templates_of_one_host():
    shop = f"<body><div class='top'><p>All goods</p></div><div class='item'>{ARTICLE.format('')}</div><div class='end'>Terms</div>"
    blog = (f"<body><section class='brand'><p>Our blog</p></section><section class='entry'>{ARTICLE.format('')}</section>"
            "<section class='low'>About us</section>")
    pages = host(shop, 3) + host(blog, 3)
    assert [t.replace(" ".join([f"n{i % 3}"] * 9), "#") for i, t in enumerate(read(pages))] == [TEXT] * 6


def test_large_tables_and_unclosed_elements_take_little_time():
    table = "<table>" + "<tr><td>#<td>cell" * 800 + "</table>"
    start = time.process_time()
    pages = [wrappers.parse_page(p) for p in host(f"<body><article>{ARTICLE.format(table)}", 2)]
    wrappers.template_text(pages)
    assert time.process_time() - start < 2
    start = time.process_time()
    text = wrappers.main_text("<div><b>" * 20_000 + "deep" + "</i>" * 20_000 + "<p>end", None, None)
    assert text == "deep\n\nend" and time.process_time() - start < 5


def test_rows_follow_open_cells():
    rows = wrappers.parse_page("<table><tbody><tr><td>a<td>b<tr><td>c</table>").elements()[0].elements()[0].elements()
    assert [[c.own_text() for c in r.elements()] for r in rows] == [["a", "b"], ["c"]]


def test_a_page_of_comments_only_keeps_them():
    assert wrappers.main_text("<body><div class='comments'><p>only this</p></div>", None, None) == "only this"


def test_through_spark(spark):
    page = f"<body><nav>menu</nav><article>{ARTICLE.format('<ul class=zz><li>Share this</ul>')}</article><div class='comment-list'><p>I say # #</div>"
    assert set(texts_of_host(spark, page)[:8]) == {TEXT}
