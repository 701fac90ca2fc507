"""Tests that joins, ranking, aggregation and ID generation stay correct and balanced under data skew."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from pictolex.functions.matrices import to_matrix
from pictolex.operators import joins
from pictolex.operators.keys import with_generated_ids
from pictolex.operators.ranking import top_k_per_group, top_k
from pictolex.operators.vector import sums
from tests.support import make_df, get_physical_plan, settings, collect_sorted_tuples

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 6000 rows in which half have key 0, one has a null key and the rest have unique keys."""
    key = when(col("id") % 2 == 0, 0).when(col("id") > 1, col("id"))
    return spark.range(6000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("row_key", [(), ("id",)])
def test_lookup_join_salts_hot_key_without_changing_result(
    spark, skewed, how, row_key, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 50)
    lookup_df = spark.range(0, 5000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(spark, NO_BROADCAST):
        joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how, row_key)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed.join(lookup_df, "key", how)
        )
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1500
        )


def test_lookup_is_broadcast_only_if_measured_size_is_below_threshold(spark, skewed):
    def make_lookup_df(value_length):
        overestimated_df = spark.range(100_000).filter("id < 10")
        return overestimated_df.select(
            col("id").alias("key"), repeat(lit("x"), value_length).alias("value")
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.lookup_join(skewed, make_lookup_df(10), ["key"])
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            joins.lookup_join(skewed, make_lookup_df(10_000), ["key"])
        )


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group_handles_skewed_group(skewed, k):
    top_k_df = top_k_per_group(skewed, k, ["key"], [desc("id")]).filter("key = 0")
    assert collect_sorted_tuples(top_k_df, "rank", "id") == [
        (rank, 6000 - 2 * rank) for rank in range(1, k + 1)
    ]


def test_top_k_treats_scores_equal_to_nine_decimals_as_ties(spark):
    df = make_df(
        spark,
        "q int, id int, score double",
        [(0, 1, 0.5), (0, 2, 0.5 + 1e-12), (0, 3, 0.6), (0, 0, None)],
    )
    assert collect_sorted_tuples(top_k(df, 4, ["q"]), "rank", "id") == [
        (1, 3),
        (2, 1),
        (3, 2),
        (4, 0),
    ]


def test_vectors_are_summed_by_key_across_batches_and_partitions(spark):
    df = spark.range(300, numPartitions=9).select(
        (col("id") % 4).alias("key"), array("id", lit(1)).alias("v")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        vector_sums = collect_sorted_tuples(
            sums.sum_vectors(df, "key", lambda batch: to_matrix(batch["v"]))
        )
    assert vector_sums == [(key, [sum(range(key, 300, 4)), 75]) for key in range(4)]


def test_tree_aggregate_merges_partial_results(spark, monkeypatch):
    monkeypatch.setattr(sums, "MAX_COLLECTED_BYTES", 16)

    def sum_and_count(batch):
        return np.array([batch["id"].to_numpy().sum(), batch.num_rows])

    assert sums.tree_aggregate(
        spark.range(100, numPartitions=40), sum_and_count, (2,)
    ).tolist() == [4950, 100]
    assert sums.tree_aggregate(spark.range(0), sum_and_count, (2,)).tolist() == [0, 0]


def test_generated_ids_are_unique_and_deterministic_under_hash_collisions(spark):
    df = make_df(spark, "path string", [(f"{n}.jpg",) for n in range(60)])
    existing_ids_df = spark.range(32)
    rows_with_ids = collect_sorted_tuples(
        with_generated_ids(df, ["path"], existing_ids_df, bits=10)
    )
    assert len({key for _, key in rows_with_ids} - set(range(32))) == 60
    assert (
        collect_sorted_tuples(
            with_generated_ids(df.repartition(3), ["path"], existing_ids_df, bits=10)
        )
        == rows_with_ids
    )
