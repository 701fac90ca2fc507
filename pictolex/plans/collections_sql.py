"""DuckDB SQL for text collection queries and the expected state after each write operation."""

from pictolex.plans.articles_sql import hashed_weights_sql
from pictolex.plans.common_sql import (
    json_object_sql,
    json_string_sql,
    norm,
    is_usable_sql,
    is_well_formed_sql,
)
from pictolex.plans.fulltext_sql import RRF_HITS_WITH_LEXICAL_SCORE

_NORM = f"{norm('vector')} AS norm"
_QUALITY = json_string_sql(json_object_sql("meta"), "$.quality")
_IS_VALID_ROW = f"{is_well_formed_sql('vector')} AND length(text) <= 512"


def _merged(change_filter: str) -> str:
    return f"""
        WITH winners AS (
            SELECT * FROM passage_changes WHERE id IS NOT NULL AND ({change_filter})
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
        SELECT id, vector, text, article_id, lang, meta, processed_at, NULL::BIGINT AS change_id
        FROM passages ANTI JOIN winners USING (id)
        UNION ALL
        SELECT id, vector, text, article_id, lang, meta, changed_at, change_id FROM winners WHERE op <> 'delete'"""


MERGED_PASSAGES = _merged(
    f"op = 'delete' OR op IN ('insert', 'upsert') AND {_IS_VALID_ROW}"
)

INSERT_STATUSES = f"""
    SELECT change_id, id, coalesce(defect, CASE WHEN id IN (SELECT id FROM passages)
        OR row_number() OVER (PARTITION BY defect, id ORDER BY changed_at, change_id) > 1
        THEN 'duplicate_key' ELSE 'inserted' END) AS status
    FROM (
        SELECT DISTINCT change_id, id, changed_at,
            CASE WHEN id IS NULL THEN 'no_id' WHEN NOT {is_well_formed_sql("vector")} THEN 'bad_vector'
                WHEN text IS NULL OR length(text) > 512 THEN 'bad_text' END AS defect
        FROM passage_changes WHERE op = 'insert')"""

AFTER_UPSERTS = f"""
    SELECT id, text, article_id, lang, meta, processed_at, {_NORM} FROM ({_merged(f"op = 'upsert' AND {_IS_VALID_ROW}")})"""

AFTER_KEY_DELETES = f"""
    SELECT id, article_id, text, {_NORM}
    FROM passages ANTI JOIN (SELECT id FROM passage_changes WHERE op = 'delete') USING (id)"""

WITHOUT_OLD_STUBS = f"""
    SELECT id, meta, processed_at, {_NORM} FROM passages
    WHERE (processed_at < TIMESTAMPTZ '2026-02-01 00:00:00+00' AND {_QUALITY} = 'stub') IS NOT TRUE"""

AFTER_ALL_CHANGES = f"""
    SELECT id, text, article_id, lang, meta, processed_at, {_NORM}, change_id FROM ({MERGED_PASSAGES})"""

PASSAGES_WITH_URLS = f"""
    SELECT id, article_id, text, url, {_NORM} FROM passages LEFT JOIN (
        SELECT article_id, last(url ORDER BY revised_at, revision_id) AS url FROM articles GROUP BY article_id
    ) USING (article_id)"""

PARTITIONS_AFTER_MAINTENANCE = f"""
    SELECT partition_name, count(id) AS n_rows, min(id) AS min_id, max(id) AS max_id FROM (
        SELECT coalesce(lang, '_default') AS partition_name,
            CASE WHEN lang IS DISTINCT FROM 'en' OR {is_usable_sql("vector")} THEN id END AS id
        FROM passages
        UNION ALL VALUES ('_default', NULL), ('es', NULL))
    WHERE partition_name <> 'ru' GROUP BY partition_name"""

ALIAS_PHASES = f"""
    SELECT unnest(['before', 'retired']) AS phase, id, len(vector)::INT AS dim,
        len(list_filter(vector, lambda x: x <> 0))::INT AS n_slots
    FROM passages
    UNION ALL SELECT 'after', id, 512, count(*)::INT FROM ({hashed_weights_sql("passages", "id")}) GROUP BY id"""

AFTER_EXPIRY = f"""
    SELECT id, processed_at, {_NORM} FROM passages
    WHERE processed_at IS NULL OR processed_at >= TIMESTAMPTZ '2026-03-03 00:00:00+00'"""

# Expected hybrid search results after a merge, a delete and an expiry, assuming all IVF cells are probed.
HYBRID_HITS_AFTER_ALL_WRITES = f"""
    WITH changed AS MATERIALIZED ({MERGED_PASSAGES})
    SELECT * FROM (
        WITH passages AS MATERIALIZED (
            SELECT * FROM changed WHERE ({_QUALITY} = 'stub') IS NOT TRUE
                AND (processed_at IS NULL OR processed_at >= TIMESTAMPTZ '2026-03-03 00:00:00+00'))
        {RRF_HITS_WITH_LEXICAL_SCORE})"""

COLLECTION_STATS = f"""
    SELECT collection, partition_name, count(*) AS n_rows, count(*) - count(vector) AS n_null_vectors,
        min(len(vector))::INT AS min_dim, max(len(vector))::INT AS max_dim,
        count(*) FILTER ({is_usable_sql("vector")}) AS n_usable, avg({norm("vector")}) FILTER ({is_usable_sql("vector")}) AS mean_norm
    FROM (
        SELECT 'passages' AS collection, coalesce(lang, '_default') AS partition_name, vector FROM passages
        UNION ALL SELECT 'image_vectors', '_default', vector FROM image_vectors)
    GROUP BY collection, partition_name"""

GROUPS_BY_LANGUAGE_AND_QUALITY = f"""
    SELECT lang, {_QUALITY} AS quality, count(*) AS n_rows, count(DISTINCT article_id) AS n_articles,
        avg(length(text)) AS mean_chars, max(processed_at) AS last_processed_at
    FROM passages GROUP BY lang, quality"""

LONG_FEBRUARY_PASSAGES = """
    SELECT id, article_id, lang, text FROM passages
    WHERE lang IN ('en', 'de') AND length(text) >= 200
        AND processed_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
        AND processed_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'"""

POPULAR_GOOD_PASSAGES = f"""
    SELECT id, quality, views, first_tag, dump FROM (
        SELECT id, doc, {json_string_sql("doc", "$.quality")} AS quality,
            CASE WHEN json_type(doc, '$.views') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'views')::DOUBLE END AS views,
            {json_string_sql("doc", "$.tags[0]")} AS first_tag, {json_string_sql("doc", "$.origin.dump")} AS dump
        FROM (SELECT id, {json_object_sql("meta")} AS doc FROM passages))
    WHERE quality IN ('good', 'featured') AND views >= 500
        AND json_extract(doc, '$.origin.bot')::VARCHAR IS DISTINCT FROM 'true'"""

RECENT_VIETNAMESE_PASSAGES = f"""
    SELECT id, article_id, text, processed_at, {_NORM} FROM passages
    WHERE lang = 'vi' AND processed_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'"""
