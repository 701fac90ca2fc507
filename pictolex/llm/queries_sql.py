"""DuckDB reference SQL for the queries: exact deduplication in full, and the columns that need no model."""

ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
LOWERCASE_TEXT = ASCII_LOWER.format("coalesce(text, '')")

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM (SELECT doc_id, sha256({LOWERCASE_TEXT}) AS text_sha256 FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""

# The caller must supply the held_out_ids table because DuckDB has no CRC-32 function.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
           unnest(list_append(regexp_extract_all({LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

MATCHING_RULES = f"""
WITH parts AS (
    SELECT page_id, {ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(site, folder) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(site || folder, length(site || folder)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
GROUP BY page_id, host, path
"""
