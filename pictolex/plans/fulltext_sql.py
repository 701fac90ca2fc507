"""DuckDB SQL for full-text and hybrid search."""

from pictolex.plans.common_sql import cosine, top_k_sql, tokens, is_usable_sql
from pictolex.plans.search_sql import PASSAGE_SCORES


def _term_frequencies_sql(table: str, key: str) -> str:
    return f"""
        SELECT {key}, term, count(*)::INT AS tf, (min(place) - 1)::INT AS first_position
        FROM (SELECT {key}, lang, unnest({tokens("text")}) AS term, generate_subscripts({tokens("text")}, 1) AS place
            FROM {table}) found
        ANTI JOIN stop_words ON stop_words.lang = found.lang AND lower(word) = term
        GROUP BY {key}, term"""


def term_statistics_sql(passages_table: str) -> str:
    """Build SQL that computes ``(term, df, total_tf, idf)`` for a table of passages."""
    return f"""
        WITH postings AS ({_term_frequencies_sql(passages_table, "id")})
        SELECT term, count(*) AS df, sum(tf)::BIGINT AS total_tf,
            ln(1 + ((SELECT count(DISTINCT id) FROM postings) - count(*) + 0.5::DOUBLE) / (count(*) + 0.5)) AS idf
        FROM postings GROUP BY term"""


PASSAGE_TERMS = _term_frequencies_sql("passages", "id")
QUESTION_TERMS = _term_frequencies_sql("questions", "question_id")
TERM_STATISTICS = term_statistics_sql("passages")

_BM25_SCORES = f"""
    WITH found AS ({PASSAGE_TERMS}),
    lengths AS (SELECT id, sum(tf)::DOUBLE / avg(sum(tf)) OVER () AS relative FROM found GROUP BY id),
    asked AS (SELECT question_id, term, count(*) OVER (PARTITION BY question_id) AS n_terms FROM ({QUESTION_TERMS}))
    SELECT question_id, id, sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative))) AS score,
        count(*) / max(n_terms) AS term_share
    FROM asked JOIN found USING (term) JOIN lengths USING (id) JOIN ({TERM_STATISTICS}) USING (term)
    GROUP BY question_id, id"""

BM25_HITS = f"SELECT question_id, rank, id, score FROM ({top_k_sql(_BM25_SCORES, 10)})"


def _candidates_sql(scores_query: str, retriever: str) -> str:
    return f"""(
        SELECT question_id, id, rank AS {retriever}_rank, score AS {retriever}_score,
            CASE WHEN round(max(score) OVER list, 9) = round(min(score) OVER list, 9) THEN 1
                ELSE (score - min(score) OVER list) / (max(score) OVER list - min(score) OVER list) END AS {retriever}
        FROM ({top_k_sql(scores_query, 50)}) WINDOW list AS (PARTITION BY question_id))"""


def _fusion_sql(score_expr: str) -> str:
    join_clause = f"{_candidates_sql(PASSAGE_SCORES, 'dense')} FULL JOIN {_candidates_sql(_BM25_SCORES, 'lexical')}"
    return top_k_sql(
        f"SELECT *, {score_expr} AS score FROM {join_clause} USING (question_id, id)",
        10,
    )


_RRF_RANKING = _fusion_sql(
    "coalesce(1 / (60 + dense_rank), 0) + coalesce(1 / (60 + lexical_rank), 0)"
)
RRF_HITS = f"SELECT question_id, rank, id, score, dense_rank, lexical_rank FROM ({_RRF_RANKING})"
RRF_HITS_WITH_LEXICAL_SCORE = f"""
    SELECT question_id, rank, id, score, dense_rank, lexical_rank, lexical_score FROM ({_RRF_RANKING})"""

WEIGHTED_FUSION_HITS = f"""
    SELECT question_id, rank, id, score FROM ({_fusion_sql("0.7 * coalesce(dense, 0) + 0.3 * coalesce(lexical, 0)")})"""

_RERANKER_SCORES = f"""
    SELECT question_id, id, rank AS first_rank, term_share + CASE WHEN {is_usable_sql("text_vector")} AND {is_usable_sql("vector")}
        THEN {cosine("text_vector", "vector")} ELSE 0 END AS score
    FROM ({top_k_sql(_BM25_SCORES, 50)}) JOIN questions USING (question_id) JOIN passages USING (id)"""

RERANKED_HITS = f"SELECT question_id, rank, id, score, first_rank FROM ({top_k_sql(_RERANKER_SCORES, 5)})"
