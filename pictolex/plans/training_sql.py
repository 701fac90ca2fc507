"""DuckDB SQL for retrieval metrics and fine-tuning data. Trained models are omitted: they have no unique result."""

from pictolex.plans.articles_sql import PAGE_IMAGES, PAGE_TEXTS
from pictolex.plans.common_sql import (
    TOKEN_PATTERN,
    collapse_whitespace_sql,
    md5_bigint_sql,
    top_k_sql,
    is_usable_sql,
)
from pictolex.plans.fulltext_sql import BM25_HITS, RRF_HITS, WEIGHTED_FUSION_HITS
from pictolex.plans.search_sql import NEAREST_PASSAGES, PASSAGE_SCORES

_GRADES = """(
    SELECT question_id, passage_id AS id, greatest(max(grade), 0) AS grade FROM judgments
    WHERE grade IS NOT NULL AND passage_id IN (SELECT id FROM passages)
        AND question_id IN (SELECT question_id FROM questions)
    GROUP BY question_id, passage_id)"""


def _retrieval_metrics_sql(hits: str) -> str:
    return f"""
        SELECT question_id, n_relevant, count(hits.id) AS n_hits, count(*) FILTER (grade >= 2) / n_relevant AS recall,
            coalesce(1 / min(rank) FILTER (grade >= 2), 0) AS reciprocal_rank,
            coalesce(sum(grade / log2(rank + 1)), 0) / ideal AS ndcg
        FROM (
            SELECT question_id, count(*) FILTER (grade >= 2) AS n_relevant,
                sum(grade / log2(rank + 1)) FILTER (rank <= 10) AS ideal
            FROM ({top_k_sql(_GRADES, "rank", order="grade DESC")}) GROUP BY question_id HAVING n_relevant > 0)
        LEFT JOIN ({hits}) hits USING (question_id) LEFT JOIN {_GRADES} USING (question_id, id)
        GROUP BY question_id, n_relevant, ideal"""


def _mean_metrics_sql(method: str, hits: str) -> str:
    return f"""
        SELECT '{method}' AS method, count(*) AS n_questions, count(*) FILTER (n_hits > 0) AS n_answered,
            avg(recall) AS mean_recall, avg(reciprocal_rank) AS mrr, avg(ndcg) AS mean_ndcg
        FROM ({_retrieval_metrics_sql(hits)})"""


METRICS_PER_QUESTION = (
    f"SELECT * EXCLUDE n_hits FROM ({_retrieval_metrics_sql(NEAREST_PASSAGES)})"
)

METRICS_PER_METHOD = f"""
    {_mean_metrics_sql("dense", NEAREST_PASSAGES)} UNION ALL {_mean_metrics_sql("bm25", BM25_HITS)}
    UNION ALL {_mean_metrics_sql("rrf", RRF_HITS)} UNION ALL {_mean_metrics_sql("weighted", WEIGHTED_FUSION_HITS)}"""

HARD_NEGATIVES = f"""
    SELECT question_id, rank, id AS negative_id, score, grade IS NOT NULL AS judged
    FROM ({top_k_sql(PASSAGE_SCORES, 30)}) LEFT JOIN {_GRADES} USING (question_id, id)
    WHERE rank >= 3 AND coalesce(grade, 0) < 2
        AND question_id IN (SELECT question_id FROM {_GRADES} WHERE grade >= 2)"""

TEMPLATE_QUESTIONS = f"""
    SELECT id AS positive_id, article_id, 'What does ' || title || ' say about ' || opening || '?' AS query
    FROM (SELECT id, article_id, regexp_replace({collapse_whitespace_sql("text")}, '[.?!]( .*)?$', '') AS opening FROM passages)
    JOIN ({PAGE_TEXTS}) USING (article_id)
    WHERE title <> '' AND regexp_matches(opening, '{TOKEN_PATTERN}')"""

CAPTION_PAIRS = f"""
    SELECT path, coalesce(nullif(alt, ''), title) AS query, min(id) AS positive_id,
        count(DISTINCT article_id) AS n_articles, min(article_id) AS article_id
    FROM ({PAGE_IMAGES}) JOIN ({PAGE_TEXTS}) USING (article_id) JOIN image_vectors USING (path)
    WHERE query <> '' AND {is_usable_sql("vector")} GROUP BY path, query"""

PASSAGE_SPLITS = f"""
    SELECT id, article_id,
        CASE WHEN bucket < 80 THEN 'train' WHEN bucket < 90 THEN 'validation' ELSE 'test' END AS split
    FROM (SELECT *, {md5_bigint_sql("article_id::VARCHAR")} % 100 AS bucket FROM passages WHERE article_id IS NOT NULL)"""
