"""Tests that intermediate results are written to the cluster's shared checkpoint directory, never to local disk."""

from unittest.mock import MagicMock

import pytest

from pictolex.runtime import materialize_with_metrics, new_scratch_path
from tests.support import get_physical_plan


def make_fake_cluster_session(spark, checkpoint_dir):
    """Mock the session of a new cluster application, using the real session for filesystem access."""
    session = MagicMock(_jvm=spark._jvm, _jsc=spark._jsc)
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path):
    assert new_scratch_path(
        make_fake_cluster_session(spark, str(tmp_path)), "work"
    ).startswith(f"file:{tmp_path}/")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session(spark, None), "work")


def test_materialize_counts_rows_and_truncates_lineage(spark):
    df, metrics = materialize_with_metrics(spark.range(5))
    assert metrics == {"n": 5} and "Range" not in get_physical_plan(df)
    assert materialize_with_metrics(spark.range(5).filter("id < 0"))[1] == {"n": 0}
