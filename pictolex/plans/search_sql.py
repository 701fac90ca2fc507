"""DuckDB SQL for exact vector search. Scores all pairs by brute force, so it is only suitable for small datasets."""

from pictolex.plans.articles_sql import PAGE_IMAGES, STORED_CHUNKS, hashed_weights_sql
from pictolex.plans.common_sql import (
    cosine,
    json_object_sql,
    json_string_sql,
    norm,
    top_k_sql,
    is_usable_sql,
    is_well_formed_sql,
)

_TEXT_QUERIES = f"(SELECT question_id, lang, text_vector AS vector FROM questions WHERE {is_usable_sql('text_vector')})"
_IMAGE_QUERIES = f"(SELECT question_id, image_vector AS vector FROM questions WHERE {is_usable_sql('image_vector')})"
_PASSAGES = f"(SELECT * FROM passages WHERE {is_usable_sql('vector')})"
_IMAGES = f"(SELECT * FROM image_vectors WHERE {is_usable_sql('vector')})"
_SCORE = f"{cosine('q.vector', 'c.vector')} AS score"
_ROUNDED_WEIGHT = "weight::FLOAT::DOUBLE AS weight"


def _normalize_vector_sql(vector: str) -> str:
    return f"""CASE WHEN {is_usable_sql(vector)} THEN list_transform({vector}, lambda v: v::DOUBLE / {vector}_norm)
        ELSE list_resize([]::DOUBLE[], 512, 0) END"""


_COMBINED_QUERIES = f"""(
    SELECT * FROM (
        SELECT question_id,
            list_transform(list_zip({_normalize_vector_sql("text_vector")}, {_normalize_vector_sql("image_vector")}),
                lambda pair: pair[1] + pair[2]) AS vector,
            CASE WHEN NOT {is_usable_sql("image_vector")} THEN 'text' WHEN NOT {is_usable_sql("text_vector")} THEN 'image'
                ELSE 'both' END AS mode
        FROM (SELECT *, {norm("text_vector")} AS text_vector_norm, {norm("image_vector")} AS image_vector_norm
            FROM questions))
    WHERE {is_usable_sql("vector")})"""

PASSAGE_SCORES = f"SELECT question_id, id, article_id, {_SCORE} FROM {_TEXT_QUERIES} q, {_PASSAGES} c"
_IMAGE_SCORES = (
    f"SELECT question_id, id, path, {_SCORE} FROM {_IMAGE_QUERIES} q, {_IMAGES} c"
)

NEAREST_PASSAGES = (
    f"SELECT question_id, rank, id, score FROM ({top_k_sql(PASSAGE_SCORES, 10)})"
)

NEAREST_IMAGES_BY_COSINE = (
    f"SELECT question_id, rank, id, path, score FROM ({top_k_sql(_IMAGE_SCORES, 10)})"
)

_IMAGE_DISTANCES = f"""
    SELECT question_id, id, path, list_distance(image_vector::DOUBLE[], vector::DOUBLE[]) AS distance
    FROM (SELECT * FROM questions WHERE {is_well_formed_sql("image_vector")}),
        (SELECT * FROM image_vectors WHERE {is_well_formed_sql("vector")})"""

NEAREST_IMAGES_BY_DISTANCE = f"""
    SELECT question_id, rank, id, path, distance
    FROM ({top_k_sql(_IMAGE_DISTANCES, 10, order="round(distance, 9), id")})"""

_COMBINED_SCORES = f"""
    SELECT question_id, collection, id, mode, {_SCORE} FROM {_COMBINED_QUERIES} q, (
        SELECT 'passages' AS collection, id, vector FROM {_PASSAGES}
        UNION ALL SELECT 'images', id, vector FROM {_IMAGES}) c"""

NEAREST_IN_BOTH_COLLECTIONS = f"""
    SELECT question_id, collection, rank, id, score, mode
    FROM ({top_k_sql(_COMBINED_SCORES, 10, "question_id, collection")})"""

_ARTICLE_SCORES = f"""
    SELECT *, coalesce(1 / (60 + text_rank), 0) + coalesce(1 / (60 + image_rank), 0) AS score
    FROM (SELECT question_id, article_id, min(rank) AS text_rank FROM ({top_k_sql(PASSAGE_SCORES, 50)})
        WHERE article_id IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT question_id, article_id, min(rank) AS image_rank
        FROM ({top_k_sql(_IMAGE_SCORES, 50)}) JOIN ({PAGE_IMAGES}) USING (path) GROUP BY ALL)
    USING (question_id, article_id)"""

TOP_ARTICLES = f"""
    SELECT question_id, rank, article_id, score, text_rank, image_rank
    FROM ({top_k_sql(_ARTICLE_SCORES, 10, order="round(score, 9) DESC, article_id")})"""

_GOOD_PASSAGE_SCORES = f"""
    SELECT question_id, id, {_SCORE} FROM {_TEXT_QUERIES} q, {_PASSAGES} c
    WHERE (q.lang IS NULL OR q.lang = c.lang)
        AND {json_string_sql(json_object_sql("meta"), "$.quality")} IN ('good', 'featured')"""

NEAREST_GOOD_PASSAGES = (
    f"SELECT question_id, rank, id, score FROM ({top_k_sql(_GOOD_PASSAGE_SCORES, 10)})"
)

NEAREST_PASSAGES_BY_ARTICLE = f"""
    SELECT question_id, (dense_rank() OVER (PARTITION BY question_id ORDER BY first_rank))::INT AS group_rank,
        rank_in_group, article_id, id, score
    FROM (
        SELECT *, min(rank) OVER article AS first_rank, (row_number() OVER article)::INT AS rank_in_group
        FROM ({top_k_sql(PASSAGE_SCORES, "rank")}) WHERE article_id IS NOT NULL
        WINDOW article AS (PARTITION BY question_id, article_id ORDER BY rank))
    QUALIFY group_rank <= 5 AND rank_in_group <= 2"""

_LOGGED_QUERY_SCORES = f"""
    SELECT query_id, coalesce(top_k, 10) AS k, id, {_SCORE}
    FROM (SELECT DISTINCT query_id, top_k, lang, vector FROM search_queries WHERE {is_usable_sql("vector")}) q, {_PASSAGES} c
    WHERE q.lang IS NULL OR q.lang = c.lang"""

LOGGED_QUERY_HITS = f"SELECT query_id, rank, id, score FROM ({top_k_sql(_LOGGED_QUERY_SCORES, 'k', 'query_id')})"

REQUEST_STATUSES = """
    SELECT *, CASE WHEN n_entries IS NULL THEN 'bad_parameter' WHEN n_entries > 200 THEN 'too_many_entries'
        ELSE 'accepted' END AS status
    FROM (
        SELECT request_id, count(*) AS n_queries,
            CASE WHEN min(k) >= 1 AND min(size) >= 1 THEN sum(k::BIGINT * size)::BIGINT END AS n_entries
        FROM (SELECT DISTINCT request_id, query_id, coalesce(top_k, 10) AS k, coalesce(group_size, 1) AS size
            FROM search_queries)
        GROUP BY request_id)"""

SERVED_REQUESTS = f"""
    WITH queries AS (
        SELECT DISTINCT query_id, request_id, coalesce(top_k, 10) AS k, group_size, lang, vector,
            CASE WHEN status <> 'accepted' THEN status WHEN NOT {is_usable_sql("vector")} THEN 'bad_vector' END AS refusal
        FROM search_queries JOIN ({REQUEST_STATUSES}) USING (request_id)),
    scored AS (
        SELECT query_id, k, coalesce(group_size, 1) AS size, id, {_SCORE},
            CASE WHEN group_size IS NULL THEN id ELSE article_id END AS member_of
        FROM (SELECT * FROM queries WHERE refusal IS NULL) q JOIN {_PASSAGES} c ON q.lang IS NULL OR q.lang = c.lang
        WHERE member_of IS NOT NULL),
    members AS (SELECT * RENAME (rank AS rank_in_group) FROM ({top_k_sql("FROM scored", "size", "query_id, member_of")})),
    leaders AS ({top_k_sql("FROM members WHERE rank_in_group = 1", "k", "query_id")}),
    hits AS (SELECT members.*, rank FROM members JOIN leaders USING (query_id, member_of))
    SELECT query_id, request_id, coalesce(refusal, CASE WHEN id IS NULL THEN 'no_match' ELSE 'answered' END) AS status,
        coalesce(rank, 0) AS rank, coalesce(rank_in_group, 0) AS rank_in_group, id, score
    FROM queries LEFT JOIN hits USING (query_id)"""

_CHUNK_SCORES = f"""
    WITH chunks AS MATERIALIZED ({STORED_CHUNKS}),
    offered AS (
        SELECT article_id, chunk_no, slot,
            weight / sqrt(sum(weight * weight) OVER (PARTITION BY article_id, chunk_no)) AS unit
        FROM (SELECT * REPLACE ({_ROUNDED_WEIGHT}) FROM ({hashed_weights_sql("chunks", "article_id, chunk_no")}))),
    asked AS (
        SELECT question_id, slot, weight / sqrt(sum(weight * weight) OVER (PARTITION BY question_id)) AS unit
        FROM (SELECT * REPLACE ({_ROUNDED_WEIGHT}) FROM ({hashed_weights_sql("questions", "question_id")})))
    SELECT question_id, article_id, chunk_no, title, sum(asked.unit * offered.unit) AS score
    FROM asked JOIN offered USING (slot) JOIN chunks USING (article_id, chunk_no) GROUP BY ALL"""

NEAREST_CHUNKS = f"""
    SELECT question_id, rank, article_id, chunk_no, title, score
    FROM ({top_k_sql(_CHUNK_SCORES, 10, order="round(score, 9) DESC, article_id, chunk_no")})"""
