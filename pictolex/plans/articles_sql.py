"""DuckDB reference queries for pages and documents."""

from pictolex.plans.common_sql import (
    TOKEN_PATTERN,
    collapse_whitespace_sql,
    md5_bigint_sql,
    tokens,
    words,
)

_HIDDEN_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)" + "".join(
    rf"|<{name}(?:[\s/>].*?(?:</{name}\s*>|\z)|\z)"
    for name in ("script", "style", "nav")
)
_TITLE_PATTERN = r"(?is)<title(?:[\s/][^>]*)?>(.*?)</title\s*>"


def _decode_entities(text: str) -> str:
    code_point = """coalesce(
        try_cast(nullif(regexp_extract(piece, '^&#([0-9]+);$', 1), '') AS INT),
        try_cast('0x' || nullif(regexp_extract(piece, '^&#[xX]([0-9a-fA-F]+);$', 1), '') AS INT),
        MAP {'&amp;': 38, '&lt;': 60, '&gt;': 62, '&quot;': 34, '&nbsp;': 160}[piece])"""
    return f"""array_to_string(list_transform(regexp_extract_all({text}, '&#?[0-9a-zA-Z]+;|[^&]+|&'), lambda piece:
        CASE WHEN {code_point} BETWEEN 1 AND 1114111 AND {code_point} NOT BETWEEN 55296 AND 57343
        THEN chr({code_point}) ELSE piece END), '')"""


def _strip_markup(markup: str) -> str:
    return collapse_whitespace_sql(
        _decode_entities(f"regexp_replace({markup}, '<[^>]*>?', ' ', 'g')")
    )


def _extract_attribute(name: str) -> str:
    return _decode_entities(
        rf"""nullif(regexp_extract(tag, '(?i)\s{name}\s*=\s*("[^"]*"|''[^'']*'')', 1), '')[2:-2]"""
    )


def _select_latest_pages(revisions: str) -> str:
    return f"""
        SELECT *, regexp_replace(html, '{_HIDDEN_MARKUP_PATTERN}', ' ', 'g') AS markup FROM (
            SELECT * FROM {revisions} WHERE html IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY revised_at DESC, revision_id DESC) = 1)"""


def _extract_tags(name: str) -> str:
    matches = rf"regexp_extract_all(markup, '(?i)<{name}[\s/][^>]*>')"
    return f"""
        SELECT article_id, url, unnest({matches}) AS tag, generate_subscripts({matches}, 1) AS place
        FROM ({_select_latest_pages("articles")})"""


def _extract_texts(revisions: str) -> str:
    return f"""
        SELECT article_id, revision_id, lang,
            CASE WHEN regexp_matches(markup, '{_TITLE_PATTERN}')
                THEN {_strip_markup(f"regexp_extract(markup, '{_TITLE_PATTERN}', 1)")} END AS title,
            {_strip_markup(f"regexp_replace(markup, '{_TITLE_PATTERN}', ' ')")} AS text
        FROM ({_select_latest_pages(revisions)})"""


def _windows(source: str, columns: str, text: str) -> str:
    return f"""
        SELECT {columns}, (start // 40)::INT AS chunk_no, array_to_string(part, ' ') AS text, len(part)::INT AS n_words
        FROM (
            SELECT {columns}, unnest(range(0, len(all_words), 40)) AS start,
                unnest(list_transform(range(0, len(all_words), 40), lambda s: all_words[s + 1:s + 50])) AS part
            FROM (SELECT {columns}, {words(text)} AS all_words FROM {source}))
        WHERE start = 0 OR len(part) > 10"""


def _stored_chunks_sql(revisions: str) -> str:
    return f"""
        SELECT * FROM ({_windows(f"({_extract_texts(revisions)})", "article_id, revision_id, title", "nfc_normalize(text)")})
        WHERE length(text) <= 512 AND regexp_matches(text, '{TOKEN_PATTERN}')"""


def hashed_weights_sql(source: str, key: str) -> str:
    """Build a query for the non-zero values of the hashing encoder's vectors, as ``(key, slot, weight)``."""
    return f"""
        SELECT {key}, slot, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY {key})) AS weight
        FROM (SELECT {key}, ({md5_bigint_sql("token")} % 512)::INT AS slot
            FROM (SELECT {key}, unnest({tokens("text")}) AS token FROM {source}))
        GROUP BY {key}, slot"""


PAGE_TEXTS = _extract_texts("articles")

PAGE_LINKS = f"""
    WITH links AS (
        SELECT article_id, url, href, split_part(href, '#', 1) AS target,
            (row_number() OVER (PARTITION BY article_id ORDER BY place) - 1)::INT AS link_no
        FROM (SELECT *, {_extract_attribute("href")} AS href FROM ({_extract_tags("a")})) WHERE href IS NOT NULL),
    owners AS (SELECT url AS address, min(article_id) AS target_article_id FROM articles GROUP BY url)
    SELECT article_id, link_no, href, target_article_id
    FROM links LEFT JOIN owners ON address = CASE WHEN regexp_matches(target, '^/([^/]|$)')
        THEN regexp_extract(url, '^[a-zA-Z]+://[^/]*') || target ELSE target END"""

PAGE_IMAGES = f"""
    SELECT *, path IN (SELECT path FROM image_files) AS stored FROM (
        SELECT article_id, (row_number() OVER (PARTITION BY article_id ORDER BY place) - 1)::INT AS image_no,
            regexp_replace(src, '^/', '') AS path, {collapse_whitespace_sql(_extract_attribute("alt"))} AS alt
        FROM (SELECT *, {_extract_attribute("src")} AS src FROM ({_extract_tags("img")})) WHERE src IS NOT NULL)"""

STORED_CHUNKS = _stored_chunks_sql("articles")

CHUNK_CHANGES = f"""
    SELECT article_id, chunk_no,
        CASE WHEN old.text IS NULL THEN 'added' WHEN new.text IS NULL THEN 'removed'
            WHEN old.text <> new.text THEN 'changed' ELSE 'kept' END AS action,
        new.revision_id, new.text
    FROM ({_stored_chunks_sql("(SELECT * FROM articles WHERE fetched_at < TIMESTAMPTZ '2026-03-29 00:00:00+00')")}) old
    FULL JOIN ({STORED_CHUNKS}) new USING (article_id, chunk_no)"""

CLEAN_DOCUMENTS = rf"""
    SELECT doc_id, lang, text, len(string_split(text, ' '))::INT AS n_words FROM (
        SELECT doc_id, lang, {collapse_whitespace_sql("nfc_normalize(visible)")} AS text FROM (
            SELECT *, regexp_replace(text, '[\x00-\x08\x0e-\x1f\x7f-\x84\x86-\x9f]', '', 'g') AS visible
            FROM documents WHERE lang IN ('en', 'de', 'fr')))
    WHERE n_words >= 5"""

DOCUMENT_CHUNKS = _windows("documents", "doc_id", "text")

DOCUMENT_WEIGHTS = hashed_weights_sql("documents", "doc_id")
