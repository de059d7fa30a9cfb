"""Page text on made-up pages: added material is left out, wrappers and the article's own text are not."""

from __future__ import annotations

import pytest

from jobpulse.llm import queries
from jobpulse.llm.html_text import main_text

START, END = "Title here Body text of the article goes on.", "End."


def _article(inner: str) -> str:
    return f"<article><h1>Title here</h1><p>Body text of the article goes on.</p>{inner}<p>End.</p></article>"


@pytest.mark.parametrize("added", [
    '<p class="ad">Buy now', '<figure class="advert"><img src="x">Buy</figure>', '<a class="share">Share</a>', "<!-- x <p>",
    '<div id="disqus_thread"><p>A long answer of a reader</p></div>', '<div class="related-posts">Another story</div>'])
def test_added_material_in_an_article_is_left_out(added):
    assert main_text(_article(added)) == f"{START} {END}"


@pytest.mark.parametrize("inner, text", [
    ('<section class="related-work"><h2>Related work</h2></section>', "Related work"),
    ('<pre><span class="comment"># a note</span> x = 1</pre>', "# a note x = 1"),
    ('<ul><li class="ad">Buy<li>An item</ul>', "An item"),
    ("&lt;!-- shown --&gt;", "<!-- shown -->"),
    ('<h2 class="header">A heading</h2>', "A heading"),
])
def test_text_with_names_like_furniture_stays(inner, text):
    assert main_text(_article(inner)) == f"{START} {text} {END}"


@pytest.mark.parametrize("name", ["header-fixed", "nav-fixed"])
def test_a_placed_part_is_furniture_unless_it_wraps_the_page(name):
    text = "<p>A whole page of text, with words.</p>"
    assert main_text(f'<div class="{name}"><div class="menu"><a>Home</a></div>{text}</div>') == "A whole page of text, with words."
    assert main_text(f'<div class="{name}"><a>Home</a></div>{text}') == "A whole page of text, with words."


def test_the_ratio_chooses_between_an_article_and_the_text_around_it():
    body = "A paragraph that says something at length. " * 5
    page = f'<article><a>1</a><a>2</a></article><div class="ad">Buy</div><p>{body}</p>'
    assert main_text(page) == body.strip()
    assert main_text(f"<div><a>1</a><a>2</a></div><article><p>{body}</p></article>") == body.strip()


@pytest.mark.parametrize("opened, closed", [("<div>", ""), ("<div>", "</span></div>"), ("<main><article>", ""), ("<span>", "<p>x</b></i>")])
def test_deep_nesting_is_read(opened, closed):
    assert main_text(opened * 20_000 + "text" + closed * 20_000).startswith("text")


def test_report_takes_nulls_repeats_empty_tables_and_extra_columns(spark, tmp_path):
    schema = "text string, url string, page_id long, html string, n_chars string"
    rows = [("x", "u", 1, _article(""), "y"), ("x", "u", 1, _article(""), "y"), (None, None, 2, None, None), ("x", "v", 3, "<p>né 😀</p>", "y")]
    for name, given in (("some", rows), ("none", [])):
        spark.createDataFrame(given, schema).write.parquet(f"{tmp_path}/{name}/pages.parquet")
    whole = f"{START} {END}"
    assert sorted(map(tuple, queries.page_main_text(spark, f"{tmp_path}/some").collect()), key=repr) == sorted(
        [(1, "u", whole, len(whole)), (1, "u", whole, len(whole)), (2, None, "", 0), (3, "v", "né 😀", 4)], key=repr)
    assert queries.page_main_text(spark, f"{tmp_path}/none").count() == 0
