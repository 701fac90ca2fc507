"""Extract article text, links and images from fetched page revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)

from pictolex.functions import html
from pictolex.functions.binding import select_once
from pictolex.functions.text import collapse_whitespace
from pictolex.operators.joins import lookup_join
from pictolex.operators.keys import get_latest_unseen
from pictolex.runtime import spread

# Ordering columns that determine an article's latest revision.
REVISION_ORDER = ("revised_at", "revision_id")


def latest_pages(revisions: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Return each article's latest revision with non-null HTML, unless ``seen`` has the same or a newer revision.

    Replaces ``html`` with ``markup``, which has comments, scripts, styles and navigation removed.
    """
    pages = get_latest_unseen(
        revisions.filter(col("html").isNotNull()), "article_id", REVISION_ORDER, seen
    )
    other_cols = [name for name in pages.columns if name != "html"]
    return select_once(
        spread(pages), *other_cols, markup=html.strip_hidden_markup("html")
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """Replace ``markup`` in ``latest_pages`` output with plain-text ``title`` and ``text`` columns."""
    other_cols = [name for name in pages.columns if name != "markup"]
    return select_once(
        pages,
        *other_cols,
        title=html.title("markup"),
        text=html.extract_body_text("markup"),
    )


def page_titles(pages: DataFrame) -> DataFrame:
    """Return ``(article_id, title)`` from ``latest_pages`` output without the cost of extracting the body text."""
    return select_once(pages, "article_id", title=html.title("markup"))


def page_links(pages: DataFrame, revisions: DataFrame) -> DataFrame:
    """Extract each page's links in order, resolving each to its target article in ``revisions`` where possible."""
    hrefs = array_compact(
        transform(
            html.extract_opening_tags("markup", "a"),
            lambda tag: html.extract_attribute(tag, "href"),
        )
    )
    with_site = pages.withColumn(
        "site", regexp_extract("url", r"\A[^:/?#]+://[^/?#]*", 0)
    )
    links = with_site.select(
        "article_id", "site", posexplode(hrefs).alias("link_no", "href")
    )
    target = substring_index("href", "#", 1)
    is_site_relative = target.startswith("/") & ~target.startswith("//")
    resolved = links.withColumn(
        "url", when(is_site_relative, concat("site", target)).otherwise(target)
    )
    url_lookup = revisions.groupBy("url").agg(
        F.min("article_id").alias("target_article_id")
    )
    with_target = lookup_join(resolved.drop("site"), url_lookup, ["url"])
    return with_target.select("article_id", "link_no", "href", "target_article_id")


def page_images(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``(article_id, image_no, path, alt)`` and ``passthrough_cols`` for each image on a page."""
    tags = transform(
        html.extract_opening_tags("markup", "img"),
        lambda tag: struct(
            html.extract_attribute(tag, "src").alias("src"), tag.alias("tag")
        ),
    )
    tags_with_src = F.filter(tags, lambda image: image["src"].isNotNull())
    images = pages.select(
        "article_id",
        *passthrough_cols,
        posexplode(tags_with_src).alias("image_no", "image"),
    )
    return images.select(
        "article_id",
        "image_no",
        regexp_replace("image.src", r"\A/", "").alias("path"),
        collapse_whitespace(html.extract_attribute("image.tag", "alt")).alias("alt"),
        *passthrough_cols,
    )
