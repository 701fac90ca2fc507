"""Test that importance resampling keeps high-quality text, drops low-quality text and samples by weight."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pictolex.llm import queries
from pictolex.llm.filters.quality import ImportanceResampler, _is_target
from tests.llm.corpus import DOCS_SCHEMA, index_by_key, documents, make_text
from tests.support import make_df, get_physical_plan, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed):
    words = make_text(seed, 80).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * 2 + words[2:3] * 70),
    ][seed % 3]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        make_low_quality_text(n) if n % 5 == 0 else make_text(n, 30 + 7 * (n % 40))
        for n in range(500)
    ]
    return (
        texts,
        documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, [(n, int(n % 5 > 0)) for n in range(250)]),
    )


def test_filters_unlabeled_documents_by_quality(corpus):
    _, docs, labels = corpus
    result = ImportanceResampler().resample(docs, labels)
    selected_ids = {
        doc_id for doc_id, row in index_by_key(result.scores).items() if row["kept"]
    }
    assert (
        not any(n % 5 == 0 for n in selected_ids)
        and len(selected_ids & set(range(250, 500))) >= 198
    )
    filtered_docs = docs.filter(result.keeps)
    assert {
        doc_id for doc_id, in collect_sorted_tuples(filtered_docs, "doc_id")
    } == selected_ids and "Join" not in get_physical_plan(filtered_docs)


def test_weights_match_target_to_raw_likelihood_ratio(corpus):
    texts, docs, labels = corpus
    resampler = ImportanceResampler(buckets=512)
    feature_counts = [
        Counter(
            key for batch in resampler.features(pa.array([text])) for key in batch.keys
        )
        for text in texts
    ]
    target_ids = collect_sorted_tuples(
        labels.withColumnRenamed("quality", "label").filter(_is_target()), "doc_id"
    )
    raw_counts = sum(feature_counts, Counter())
    target_counts = sum((feature_counts[n] for n, in target_ids), Counter())
    p_raw = [
        (raw_counts[bucket] + 1) / (raw_counts.total() + 512) for bucket in range(512)
    ]
    p_target = [
        p * (target_counts[bucket] + 8) / (p * target_counts.total() + 8)
        for bucket, p in enumerate(p_raw)
    ]
    log_ratios = [
        math.log(target_prob / sum(p_target) / raw_prob)
        for target_prob, raw_prob in zip(p_target, p_raw)
    ]
    scores = index_by_key(resampler.resample(docs, labels).scores)
    for n, doc_counts in enumerate(feature_counts):
        expected = sum(
            count * log_ratios[bucket] for bucket, count in doc_counts.items()
        ) * min(1, 256 / doc_counts.total())
        assert scores[n]["log_weight"] == pytest.approx(expected)


def test_selects_top_k_sampling_keys_regardless_of_partitioning(corpus):
    _, docs, labels = corpus
    first, second = (
        index_by_key(
            ImportanceResampler().resample(docs.repartition(n), labels, k=123).scores
        )
        for n in (1, 7)
    )
    top_k_ids = sorted(first, key=lambda n: -first[n]["sampling_key"])[:123]
    assert first == second and {n for n in first if first[n]["kept"]} == set(top_k_ids)


def test_noise_is_gumbel_distributed_and_depends_on_seed(spark):
    docs = documents(spark, ["same text"] * 4000)
    labels = make_df(spark, LABELS_SCHEMA, [])
    first, second = (
        ImportanceResampler(seed=seed).resample(docs, labels, k=400).scores.toArrow()
        for seed in (0, 1)
    )
    noise = first["sampling_key"].to_numpy() - first["log_weight"].to_numpy()
    assert noise.mean() == pytest.approx(
        np.euler_gamma, abs=0.07
    ) and noise.var() == pytest.approx(1.645, abs=0.2)
    selected_ids = [
        set(table.filter(table["kept"])["doc_id"].to_pylist())
        for table in (first, second)
    ]
    assert len(selected_ids[0]) == 400 and len(selected_ids[0] & selected_ids[1]) < 80


def test_keeps_all_rows_without_negative_labels_and_keeps_tied_duplicates(spark):
    docs = make_df(
        spark, DOCS_SCHEMA, [(1, "ka lo"), (1, "ka lo"), (None, None), (2, "")]
    )
    scores = (
        ImportanceResampler()
        .resample(docs, make_df(spark, LABELS_SCHEMA, [(1, 1), (2, None), (None, 0)]))
        .scores
    )
    assert all(is_kept for is_kept, in collect_sorted_tuples(scores, "kept"))
    assert collect_sorted_tuples(
        scores.filter("doc_id IS DISTINCT FROM 1"), "log_weight"
    ) == [(0.0,), (0.0,)]
    duplicate_scores = (
        ImportanceResampler()
        .resample(docs.filter("doc_id = 1"), make_df(spark, LABELS_SCHEMA, []), k=1)
        .scores
    )
    assert collect_sorted_tuples(duplicate_scores, "kept") == [(True,), (True,)]


def test_predicts_held_out_labels(spark, data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    scores = (
        ImportanceResampler().resample(docs, labels.filter("doc_id % 3 > 0")).scores
    )
    confusion = Counter(
        collect_sorted_tuples(
            scores.join(labels.filter("doc_id % 3 = 0"), "doc_id"), "quality", "kept"
        )
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
