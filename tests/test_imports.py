"""Tests for importing keyed rows, Parquet columns and JSON Lines. Malformed inputs are synthetic."""

import json

import pytest

from pictolex.jobs.imports import (
    VECTORS_2D_SPEC,
    import_columns,
    import_json_lines,
    load_rows,
)
from pictolex.sources.folders import read_numbered_lines
from tests.support import settings, collect_sorted_tuples


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "long file+1.jsonl": [f"line {n}" if n % 7 else "" for n in range(1, 300)],
        "sub/b.jsonl": ["only"],
    }
    (tmp_path / "sub").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_lines = collect_sorted_tuples(
            read_numbered_lines(spark, str(tmp_path))
        )
    assert numbered_lines == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
