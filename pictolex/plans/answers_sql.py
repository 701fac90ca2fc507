"""DuckDB reference queries for contexts, prompts, extractive answers and extractive summaries."""

from pictolex.plans.articles_sql import PAGE_TEXTS
from pictolex.plans.common_sql import (
    collapse_whitespace_sql,
    top_k_sql,
    split_sentences_sql,
    tokens,
    words,
)
from pictolex.plans.fulltext_sql import QUESTION_TERMS, TERM_STATISTICS
from pictolex.plans.search_sql import NEAREST_IN_BOTH_COLLECTIONS

_CONTEXT_PASSAGES = f"""
    SELECT * FROM (
        SELECT question_id, rank, id, {collapse_whitespace_sql("text")} AS plain, len({words("text")}) AS n_words
        FROM ({NEAREST_IN_BOTH_COLLECTIONS}) JOIN passages USING (id) WHERE collection = 'passages')
    WHERE n_words > 0 QUALIFY sum(n_words) OVER (PARTITION BY question_id ORDER BY rank) <= 200"""

_BEST_PICTURES = f"""
    SELECT question_id, path AS image_path FROM ({NEAREST_IN_BOTH_COLLECTIONS}) JOIN image_vectors USING (id)
    WHERE collection = 'images' AND rank = 1"""

CONTEXTS = f"""
    SELECT question_id, count(*)::INT AS n_passages, sum(n_words)::INT AS n_words,
        list(id ORDER BY rank) AS passage_ids, string_agg(plain, chr(10) ORDER BY rank) AS context
    FROM ({_CONTEXT_PASSAGES}) GROUP BY question_id"""

PROMPTS = f"""
    SELECT question_id, concat_ws(chr(10), 'Context:', coalesce(context, '(none)'),
        'Image: ' || coalesce(image_path, '(none)'),
        'Question: ' || coalesce(nullif({collapse_whitespace_sql("text")}, ''), '(none)'), 'Answer:') AS prompt
    FROM questions LEFT JOIN ({CONTEXTS}) USING (question_id) LEFT JOIN ({_BEST_PICTURES}) USING (question_id)"""

_ANSWER_SENTENCES = f"""
    WITH cut AS (
        SELECT * FROM (
            SELECT question_id, rank AS passage_rank, id, unnest({split_sentences_sql("plain")}) AS sentence,
                generate_subscripts({split_sentences_sql("plain")}, 1) AS place
            FROM ({_CONTEXT_PASSAGES}))
        QUALIFY row_number() OVER (PARTITION BY question_id, sentence ORDER BY passage_rank, place) = 1),
    weights AS (SELECT question_id, term, idf FROM ({QUESTION_TERMS}) JOIN ({TERM_STATISTICS}) USING (term))
    SELECT cut.*, coalesce(sum(idf), 0) AS score
    FROM cut LEFT JOIN weights ON cut.question_id = weights.question_id AND list_contains({tokens("sentence")}, term)
    GROUP BY ALL"""

EXTRACTED_ANSWERS = f"""
    SELECT question_id, answer, source_id, coalesce(n_passages, 0) AS n_passages, image_path
    FROM questions LEFT JOIN ({CONTEXTS}) USING (question_id) LEFT JOIN ({_BEST_PICTURES}) USING (question_id)
    LEFT JOIN (
        SELECT question_id, string_agg(sentence, ' ' ORDER BY rank) AS answer, first(id ORDER BY rank) AS source_id
        FROM ({top_k_sql(_ANSWER_SENTENCES, 2, order="round(score, 9) DESC, passage_rank, place")})
        GROUP BY question_id) USING (question_id)"""

_SUMMARY_SENTENCES = f"""
    WITH texts AS MATERIALIZED ({PAGE_TEXTS}),
    counts AS (
        SELECT article_id, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
        FROM (SELECT article_id, unnest({tokens("text")}) AS token FROM texts) GROUP BY article_id, token),
    cut AS (
        SELECT article_id, sentence, min(place) AS place FROM (
            SELECT article_id, unnest({split_sentences_sql("text")}) AS sentence,
                generate_subscripts({split_sentences_sql("text")}, 1) AS place FROM texts)
        GROUP BY article_id, sentence)
    SELECT article_id, sentence, place, (count(*) OVER (PARTITION BY article_id))::INT AS n_sentences,
        avg(tf * ln(1 + ((SELECT count(DISTINCT article_id) FROM counts) - df + 0.5::DOUBLE) / (df + 0.5))) AS score
    FROM (SELECT *, unnest(list_distinct({tokens("sentence")})) AS token FROM cut)
    JOIN counts USING (article_id, token) GROUP BY article_id, sentence, place"""

EXTRACTED_SUMMARIES = f"""
    SELECT article_id, n_sentences, string_agg(sentence, ' ' ORDER BY place) AS summary
    FROM ({top_k_sql(_SUMMARY_SENTENCES, 3, "article_id", "round(score, 9) DESC, place")}) GROUP BY ALL"""
