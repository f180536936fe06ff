"""Main texts of small sites; all pages are made up for the test."""

from __future__ import annotations

from tessera.llm.pages import main_texts, text_lines


def texts(spark, pages):
    rows = [(k, f"http://site.example/{k:03}", html) for k, html in enumerate(pages)]
    return [r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), runs=3).orderBy("page_id").collect()]


def test_lines_of_the_site_go_and_text_outside_an_article_stays(spark):
    page = lambda k: f"<p>Site name</p><article><p>Teaser {k}</p><p>Notice</p></article><p>Long story {k}</p>"
    assert texts(spark, [page(k) for k in range(5)]) == [f"Teaser {k} Long story {k}" for k in range(5)]


def test_copied_pages_lose_what_the_site_repeats(spark):
    page = lambda k: f"<p>Site name</p><p>Story {k}</p><p>Imprint</p>"
    assert texts(spark, [page(1)] * 12 + [page(2), None]) == ["Story 1"] * 12 + ["Story 2", ""]


def test_a_version_of_an_article_does_not_delete_it(spark):
    page = lambda k: f"<p>Site name</p><article><p>A long paragraph that both have</p><p>Edit {k}</p></article>"
    assert texts(spark, [page(1), page(2)]) == [f"A long paragraph that both have Edit {k}" for k in (1, 2)]


def test_versions_of_a_story_without_an_article_keep_what_they_share(spark):
    page = lambda k: f"<p>Site name</p><p>Story {k // 2}, a long paragraph</p><p>Edit {k}</p>"
    assert texts(spark, [page(k) for k in range(8)]) == [f"Story {k // 2}, a long paragraph Edit {k}" for k in range(8)]


def test_clashing_columns_repeated_rows_and_an_empty_table(spark):
    rows = [(1, None, "<p>a</p>", "x")] * 2 + [(None, "http://other", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(str, (tuple(r) for r in main_texts(pages).collect()))) == ["(1, None, 'a')", "(1, None, 'a')", "(None, 'http://other', '')"]
    assert main_texts(pages.limit(0)).collect() == []


def test_only_whole_names_mark_an_aside():
    lines = lambda html: [line for line, _ in text_lines(html)]
    assert lines("<div class='content has-sidebar'><h1 class='entry-header'>Title</h1><p class='share-price'>Up</p></div>") == ["Title", "Up"]
    assert lines("<div class='box ad'>Buy</div><p>Text <span class='share'>Send</span> on</p>") == ["Text on"]


def test_what_holds_the_article_is_no_aside():
    assert text_lines("<form id='banner'><p>Lead</p><div class='widget'>Other</div><main><p>Text</p></main></form>") == [("Lead", False), ("Text", True)]
    assert text_lines("<article><p>Text</p><div class='comments'><article>Reply</article></div></article>") == [("Text", True)]
