"""Tests for extracting text, links and images from raw HTML. Markup is synthetic and often deliberately malformed."""

from pictolex.functions import html
from pictolex.operators.text.pages import (
    latest_pages,
    page_images,
    page_links,
    page_texts,
)
from tests.support import day, evaluate_column, make_df, collect_sorted_tuples


def revisions(spark, *pages):
    rows = [
        (n, n, f"https://site.example/page/{n}", "en", day(0), day(0), page)
        for n, page in enumerate(pages)
    ]
    return make_df(spark, "articles", rows)


def test_extracts_title_and_text_from_malformed_html(spark):
    expected = {
        "<TITLE> A <b>b</b></TITLE>x<p>y": ("A b", "x y"),
        "<title>open <p>text": (None, "open text"),
        "<!-- <title>no</title> --><title>1</title><title>2</title>": ("1", "2"),
        "a<script>'<!--'</SCRIPT >b<!-- <style> -->c<nav>cut": (None, "a b c"),
        "<navy>kept</navy><titles>too</titles> <a href='x": (None, "kept too"),
        "<title></title>&lt;p&gt;&nbsp;$1\\": ("", "<p> $1\\"),
        "": (None, ""),
    }
    texts_df = page_texts(latest_pages(revisions(spark, *expected)))
    assert [
        row[1:]
        for row in collect_sorted_tuples(texts_df, "article_id", "title", "text")
    ] == list(expected.values())


def test_entities_are_decoded_once_and_only_if_valid(spark):
    expected = {
        "&amp;lt; &quot;&#65;&#x42;&#X1F5FA;&#0066;": '&lt; "AB🗺B',
        "&#38;amp;&&gt;": "&amp;&>",
        "&copy; &AMP; &amp &#; &#xD800; &#1114112; &#99999999999;": None,
    }
    decoded = evaluate_column(spark, html.decode_entities("value"), list(expected))
    assert decoded == [result or value for value, result in expected.items()]


def test_selects_latest_revision_with_non_null_html(spark):
    rows = [
        (5, day(1), "old"),
        (3, day(2), "tied"),
        (4, day(2), "new"),
        (4, day(2), "new"),
        (9, day(3), None),
    ]
    revisions_df = make_df(
        spark,
        "articles",
        [(n, 1, "u", None, timestamp, day(9), page) for n, timestamp, page in rows],
    )
    assert collect_sorted_tuples(
        page_texts(latest_pages(revisions_df)), "revision_id", "text"
    ) == [(4, "new")]


def test_links_are_numbered_and_resolved(spark, either_strategy):
    page = """<A HREF='/page/1#x'><a name="href='no'"><a href=/bare><abbr href="/page/1"><a href="//page/1">
        <a data-href="/page/1" href = "https://site.example/page/0"><a href="?a&amp;b"><a href="/page/1" cut"""
    revisions_df = revisions(spark, page, "no links")
    assert collect_sorted_tuples(
        page_links(latest_pages(revisions_df), revisions_df),
        "link_no",
        "href",
        "target_article_id",
    ) == [
        (0, "/page/1#x", 1),
        (1, "//page/1", None),
        (2, "https://site.example/page/0", 0),
        (3, "?a&b", None),
    ]


def test_image_extraction_requires_quoted_src(spark):
    page = """<img data-src="/a.jpg"><IMG ALT=' two&nbsp; words ' SRC='//b.jpg'><img src=c.jpg>
        <img src="d&amp;.jpg" alt=""><nav><img src="/e.jpg"></nav><img src="/f.jpg"/>"""
    images = collect_sorted_tuples(
        page_images(latest_pages(revisions(spark, page))), "image_no", "path", "alt"
    )
    assert images == [(0, "/b.jpg", "two words"), (1, "d&.jpg", ""), (2, "f.jpg", None)]


def test_long_pathological_pages_are_fully_parsed(spark):
    pages = [
        "<title>" * 100_000 + "end",
        "&#" * 100_000 + " end",
        "<a " * 100_000 + ">end",
    ]
    texts = collect_sorted_tuples(
        page_texts(latest_pages(revisions(spark, *pages))), "text"
    )
    assert [text[-3:] for (text,) in texts] == ["end"] * 3
