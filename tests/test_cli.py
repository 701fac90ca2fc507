"""Tests for the CLI, invoked the way a scheduler would invoke it."""

import json
import re
import shutil
from pathlib import Path

import pytest
from pictolex.sources.tables import get_table_path
from tests.pictures import picture, write_files
from tests.support import collect_sorted_tuples, vector


@pytest.fixture
def landed(small_data_dir, tmp_path_factory):
    """Return a function that copies a dataset table to a landing directory and returns the streaming CLI options."""

    def stage_table(table_name):
        landing_dir = tmp_path_factory.mktemp("landing")
        shutil.copyfile(
            get_table_path(small_data_dir, table_name), landing_dir / "rows.parquet"
        )
        return (
            f"--folder {landing_dir} --checkpoint {tmp_path_factory.mktemp('progress')}"
        )

    return stage_table


def test_readme_example_runs(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    write_files(tmp_path / "site", {"a.jpg": picture(0)})
    queries = spark.createDataFrame(
        [(1, vector(1.0))], "query_id bigint, vector array<float>"
    )
    queries.write.parquet(str(tmp_path / "queries.parquet"))
    namespace = {"spark": spark}
    exec(example.replace("/data/", f"{tmp_path}/"), namespace)
    assert collect_sorted_tuples(namespace["hits"], "query_id", "rank", "path") == [
        (1, 1, "a.jpg")
    ]
