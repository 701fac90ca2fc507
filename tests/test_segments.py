"""Tests that writes and compaction modify only the affected files and indexes stay in sync with their collection."""

import math
from dataclasses import replace

import pytest
from pictolex.collection.text_index import index_collection_texts
from pictolex.plans import collections, collections_sql
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    load_table,
    run_sql,
    collect_sorted_tuples,
    vector,
)


def passages(spark, ids):
    rows = [
        {
            "id": n,
            "vector": vector(1, n),
            "text": f"owl w{n}",
            "lang": ["en", "de"][n % 2],
            "processed_at": day(n),
        }
        for n in ids
    ]
    return make_df(spark, "passages", rows).coalesce(1)


def test_auto_compaction_rewrites_only_small_or_delete_heavy_segments(spark, data_dir):
    source_rows = load_table(data_dir, "passages")
    source_rows["day"] = source_rows["processed_at"].dt.date.astype(str)
    statements = (collections_sql.AFTER_KEY_DELETES, collections_sql.WITHOUT_OLD_STUBS)
    live_ids = set.intersection(
        *(set(run_sql(sql, data_dir)["id"].to_pylist()) for sql in statements)
    )
    segment_sizes = source_rows["day"].value_counts()
    live_rows = source_rows[source_rows["id"].isin(live_ids)]
    compacted = (
        collections.collection_auto_compact(spark, data_dir).toArrow().to_pandas()
    )
    joined = live_rows.merge(compacted, "outer", ["id", "text"])
    assert len(joined) == len(live_rows)
    for date, segment_rows in joined.groupby("day"):
        is_delete_heavy = (
            5 * (segment_sizes[date] - len(segment_rows)) >= segment_sizes[date]
        )
        is_small = 2 * len(segment_rows) < segment_sizes.max()
        assert set(segment_rows["reason"]) == {
            "deletes" if is_delete_heavy else "small" if is_small else "none"
        }
        assert segment_rows["segment_before"].nunique() == 1
    assert (
        (joined["segment_before"] == joined["segment_after"])
        == (joined["reason"] == "none")
    ).all()
    merged_sizes = joined.loc[
        joined["reason"] != "none", "segment_after"
    ].value_counts()
    assert (
        merged_sizes.max() <= segment_sizes.max()
        and (merged_sizes < segment_sizes.max()).sum() <= 1
    )


def test_hybrid_search_on_synced_indexes_is_exact_when_probing_all_cells(
    spark, small_data_dir
):
    hits_df = collections.collection_index_sync(spark, small_data_dir, probes=128)
    assert_same_rows(
        hits_df.toArrow(),
        run_sql(collections_sql.HYBRID_HITS_AFTER_ALL_WRITES, small_data_dir),
    )


def test_hybrid_search_has_high_recall_when_probing_subset_of_cells(spark, data_dir):
    exact_hits = run_sql(
        collections_sql.HYBRID_HITS_AFTER_ALL_WRITES, data_dir
    ).to_pandas()
    approx_hits = (
        collections.collection_index_sync(spark, data_dir).toArrow().to_pandas()
    )
    assert len(approx_hits) == len(exact_hits) and len(
        approx_hits.merge(exact_hits, on=["question_id", "id"])
    ) >= 0.95 * len(exact_hits)
