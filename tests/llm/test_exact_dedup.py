"""Test exact deduplication against Python and SQL reference implementations."""

from collections import defaultdict

from pyspark.sql.functions import col, lit, raise_error, when

from pictolex.llm import queries, queries_sql
from pictolex.llm.dedup import exact
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    ascii_lowercase,
    make_text,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


def test_query_matches_sql(spark, data_dir, either_strategy):
    assert_same_rows(
        queries.exact_copies(spark, data_dir).toArrow(),
        run_sql(queries_sql.EXACT_DUPLICATES, data_dir),
    )


def test_compares_full_text_ignoring_only_ascii_case(spark):
    long_text = make_text(1, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "ONE",
        long_text + "a",
        long_text + "b",
        long_text + "A",
        *["hot"] * 500,
    ]
    groups = defaultdict(list)
    for n, text in enumerate(texts):
        groups[ascii_lowercase(text)].append(n)
    expected = sorted(
        (n, group[-1], len(group), n == group[-1])
        for group in groups.values()
        for n in group
    )
    assert (
        collect_sorted_tuples(exact.find_exact_duplicates(documents(spark, texts)))
        == expected
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (1, "a"), (None, "alone"), (2, "bb"), (2, "bb"), (2, "other")]
    assert collect_sorted_tuples(
        exact.find_exact_duplicates(make_df(spark, DOCS_SCHEMA, rows))
    ) == [
        (None, None, 1, True),
        (None, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (2, 2, 2, True),
        (2, 2, 2, True),
    ]


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    guarded_digest = when(
        col("text").contains("lone"), raise_error(lit("hashed"))
    ).otherwise(exact.text_digest())
    monkeypatch.setattr(exact, "text_digest", lambda: guarded_digest)
    texts = ["copy 1", "copy 1", "copy 2", "lone 3", "copy, but a lone length"]
    result = exact.find_exact_duplicates(documents(spark, texts), prefix_characters=4)
    assert collect_sorted_tuples(result, "doc_id", "keep_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_plan_has_no_python_udfs_or_windows(spark, small_data_dir):
    plan = get_physical_plan(queries.exact_copies(spark, small_data_dir))
    assert not any(node in plan for node in ("Python", "Pandas", "InArrow", "Window"))
