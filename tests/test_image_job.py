"""Tests for the image ingestion job: full, daily and incremental runs, failure handling and filesystem reads."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pictolex.jobs import images as image_job
from pictolex.jobs.retry import with_retries
from pictolex.operators.image_audit import summarize_runs
from pictolex.plans import images
from pictolex.plans.common import RUN_TIME
from pictolex.sources.folders import read_image_folder
from pictolex.sources.storage import Location
from tests.pictures import load_files, picture, write_files
from tests.support import day, make_df, load_table, collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "dim"), [(images.image_ingest, 512), (images.image_ingest_wide, 2048)]
)
def test_full_run_stores_all_valid_images(spark, data_dir, query, dim):
    valid_files = load_files(data_dir).query("outcome == 'written'")
    stored = query(spark, data_dir).toArrow().to_pandas().set_index("path")
    assert sorted(stored.index) == sorted(valid_files.index)
    assert (
        stored["id"].is_unique
        and (stored["dim"] == dim).all()
        and (stored["processed_at"] == RUN_TIME).all()
    )
    matrix = np.stack(stored["vector"])
    assert np.isfinite(matrix).all() and matrix.any(axis=1).all()
    vector_bytes = stored["vector"].map(np.ndarray.tobytes)
    assert (vector_bytes.groupby(valid_files["content"]).nunique() == 1).all()
    assert vector_bytes.nunique() >= 0.98 * valid_files["content"].nunique()


def test_report_totals_files_and_bytes_by_outcome(spark, data_dir):
    totals = load_files(data_dir).groupby("outcome")["n_bytes"].agg(["size", "sum"])
    expected = totals.reindex(image_job.OUTCOMES, fill_value=0)
    assert collect_sorted_tuples(images.image_ingest_report(spark, data_dir)) == sorted(
        expected.itertuples()
    )


def test_daily_runs_append_to_log_and_overwrite_collection(spark, data_dir):
    valid_files = load_files(data_dir).query("outcome == 'written'").reset_index()
    run_times = (RUN_TIME - timedelta(days=1), RUN_TIME)
    runs = [
        valid_files.loc[valid_files["modification_time"] <= time, ["path"]].assign(
            processed_at=time
        )
        for time in run_times
    ]
    log = pd.concat([load_table(data_dir, "image_metadata"), *runs])
    path_stats = log.groupby("path")["processed_at"].agg(["size", "max"])
    expected = path_stats.assign(
        n_vectors=path_stats.index.isin(runs[-1]["path"]).astype(int)
    )
    assert set(
        collect_sorted_tuples(images.image_ingest_daily(spark, data_dir))
    ) == set(expected.itertuples())


def test_incremental_run_upserts_and_deletes_changed_paths(spark, data_dir):
    files = load_files(data_dir)
    log = load_table(data_dir, "image_metadata")
    vector_counts = load_table(data_dir, "image_vectors")["path"].value_counts()
    log_counts = log["path"].value_counts()
    is_current = (
        log.groupby("path")["processed_at"].max().reindex(files.index)
        >= files["modification_time"]
    )
    is_eligible = (files["outcome"] != "skipped") & (
        files["modification_time"] <= RUN_TIME
    )
    pending = files.loc[
        is_eligible & ~(is_current & files.index.isin(vector_counts.index)), "outcome"
    ]

    def get_expected_row(path):
        if pending.get(path) == "written":
            return (
                path,
                "replaced" if path in vector_counts else "added",
                1,
                log_counts.get(path, 0) + 1,
            )
        if path in pending or path not in files.index:
            return path, "removed", 0, log_counts.get(path, 0)
        return path, "kept", vector_counts[path], log_counts.get(path, 0)

    paths = {*vector_counts.index, *pending[pending == "written"].index}
    assert set(
        collect_sorted_tuples(images.image_ingest_incremental(spark, data_dir))
    ) == set(map(get_expected_row, paths))


def test_raises_last_error_when_retries_are_exhausted():
    divisors = iter([0, 0, 1])
    with pytest.raises(ZeroDivisionError):
        with_retries(lambda: 1 / next(divisors), retries=1, delay=timedelta(0))


def test_read_image_folder_returns_relative_paths(spark, tmp_path):
    contents = {"top.jpg": picture(0), "0a/Café (1) 100%+.jpg": picture(1)}
    write_files(
        tmp_path / "my pictures",
        contents | {"0a/b.JPG": picture(2), "c.jpg.tmp": picture(3)},
        day(5),
    )
    files = read_image_folder(spark, str(tmp_path / "my pictures"))
    assert collect_sorted_tuples(files) == sorted(
        (path, day(5), len(content), content) for path, content in contents.items()
    )


def test_warns_when_locale_does_not_support_non_ascii_filenames(
    spark, tmp_path, monkeypatch, caplog
):
    read_image_folder(spark, str(tmp_path))
    assert "LANG=C.UTF-8" not in caplog.text
    monkeypatch.setattr(Location, "hides_accented_names", lambda _: True)
    read_image_folder(spark, str(tmp_path))
    assert "LANG=C.UTF-8" in caplog.text


def test_summary_compares_each_run_with_previous_run(spark):
    runs = {day(1): "aab", day(1.5): "bc", day(4): "ac", day(5): "d"}
    log = make_df(
        spark,
        "image_metadata",
        [(path, time) for time, paths in runs.items() for path in paths],
    )
    expected_counts = [(3, 2, 2, 0), (2, 2, 1, 1), (2, 2, 1, 1), (1, 1, 1, 2)]
    assert collect_sorted_tuples(summarize_runs(log)) == [
        (time, *row) for time, row in zip(runs, expected_counts)
    ]
