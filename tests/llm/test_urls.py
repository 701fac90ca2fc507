"""Tests for URL rules, Markov models and score calibration. All URLs are synthetic."""

import random

import duckdb
import numpy as np
import pytest

from pictolex.llm import queries, queries_sql
from pictolex.llm.filters.url_rules import ALLOW, BLOCK, Rule, apply_rules
from pictolex.llm.filters.urls import UrlFilter, _calibrate
from pictolex.llm.scoring.additive import score_texts
from pictolex.llm.scoring.markov import train_markov_ratio
from pictolex.sources.tables import get_table_path
from tests.llm.corpus import index_by_key, documents, make_text
from tests.llm.test_scoring import ReferencePpm, context_symbol_pairs
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string"
CASES = {
    "https://WWW.Example.NET/en/A?x=/de/": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://notexample.net/en/1": ("notexample.net", "/en/1", "net/", BLOCK),
    "http://net/#/en/": ("net", "/", "net/", BLOCK),
    "http://example.net?q=/en/": ("example.net", "", None, None),
    "http://example.planet/": ("example.planet", "/", None, None),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
    "x://É.org/fr/a\nb://example.net/": (
        "É.org",
        "/fr/a\nb://example.net/",
        "org/fr/",
        ALLOW,
    ),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def address(seed):
    words = make_text(seed, 3).split()
    if seed % 2:
        return f"{words[0]}.example.org", f"/articles/{words[1]}-{words[2]}"
    return (
        f"win{random.Random(seed).randrange(9999)}.example.com",
        f"/click/{random.Random(seed).getrandbits(32):x}",
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    actual = collect_sorted_tuples(
        apply_rules(
            make_df(spark, PAGES_SCHEMA, list(enumerate(CASES))), queries.URL_RULES
        )
    )
    assert [row[1:] for row in actual] == list(CASES.values())


def test_block_takes_precedence_for_equal_length_rules(spark):
    rules = [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "org", "/xy")]
    assert collect_sorted_tuples(
        apply_rules(make_df(spark, PAGES_SCHEMA, [(1, "http://a.org/xy")]), rules),
        "verdict",
    ) == [(BLOCK,)]


def fit_witten_bell(texts, order):
    nodes = ReferencePpm(texts, order).nodes

    def probability(context, symbol):
        backoff_prob = probability(context[1:], symbol) if context else 1 / 256
        counts = nodes[context]
        return (
            (counts[symbol] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    assert sum(probability(b"le.", symbol) for symbol in range(256)) == pytest.approx(1)
    return lambda text: sum(
        np.log10(probability(*pair)) for pair in context_symbol_pairs(text, order)
    )


@pytest.mark.parametrize("broadcast_tokens", [1 << 20, 30])
def test_log_likelihood_ratio_matches_witten_bell_reference(spark, broadcast_tokens):
    texts = ["".join(address(n)) for n in range(80)]
    examples = make_df(
        spark,
        "text string, label int",
        [(text, n % 2) for n, text in enumerate(texts[:60])],
    )
    scores = index_by_key(
        score_texts(
            documents(spark, [*texts, ""]),
            broadcast_tokens,
            ratio=train_markov_ratio(examples, 3),
        )
    )
    positive_model = fit_witten_bell(texts[1:60:2], 3)
    negative_model = fit_witten_bell(texts[:60:2], 3)
    for n, text in enumerate([*texts, ""]):
        assert scores[n]["ratio"]["log10p"] == pytest.approx(
            positive_model(text) - negative_model(text)
        )


def test_predicts_verdicts_for_unlabeled_urls(spark):
    rows = [
        (n, *address(n), [BLOCK, ALLOW][n % 2] if n < 300 else None) for n in range(500)
    ]
    predictions = index_by_key(
        UrlFilter().complete(
            make_df(spark, "id int, host string, path string, verdict string", rows)
        ),
        "id",
    )
    assert all(predictions[n]["verdict"] == [BLOCK, ALLOW][n % 2] for n in range(500))


def test_calibration_recovers_log_odds_with_imbalanced_classes(spark):
    rng = np.random.default_rng(0)
    rows = [
        (label, score)
        for label, n in ((0, 2000), (1, 8000))
        for score in rng.normal(2 * label, 1, n).tolist()
    ]
    assert _calibrate(
        make_df(spark, "label int, log_ratio double", rows)
    ) == pytest.approx((2, -2), abs=0.2)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, "x", 1),
        (1, None, "x", 1),
        (None, "http://a.org/" + "b" * 3_000_000, None, 2),
    ]
    pages = make_df(
        spark,
        f"{PAGES_SCHEMA}, host string, verdict int",
        [*rows, (3, "http://a.net/", "y", 3)],
    )
    actual = collect_sorted_tuples(
        UrlFilter().judge(pages, queries.URL_RULES), "page_id", "host", "verdict"
    )
    assert actual == [
        (None, "a.org", ALLOW),
        (1, "", ALLOW),
        (1, "", ALLOW),
        (3, "a.net", BLOCK),
    ]
    assert (
        collect_sorted_tuples(UrlFilter().judge(make_df(spark, PAGES_SCHEMA, []), []))
        == []
    )


def test_url_verdicts_match_reference_sql(spark, data_dir):
    actual = queries.url_verdicts(spark, data_dir).toArrow()
    with duckdb.connect() as conn:
        conn.read_parquet(get_table_path(data_dir, "pages")).create_view("pages")
        expected = conn.sql(queries_sql.MATCHING_RULES).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)
    verdicts_by_rule = {rule.name: {rule.verdict} for rule in queries.URL_RULES}
    assert all(
        row["verdict"] in verdicts_by_rule.get(row["rule"], {ALLOW, BLOCK})
        for row in actual.to_pylist()
    )
