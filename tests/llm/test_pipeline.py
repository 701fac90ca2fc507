"""Test pipeline stages individually and end to end, and run each operator on edge-case tables."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pictolex.llm import queries
from pictolex.llm.__main__ import main
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_text
from tests.llm.test_packing import assert_gapless
from tests.llm.test_quality import make_low_quality_text
from tests.support import make_df, collect_sorted_tuples

BENCHMARK_ITEM = make_text(999, 30)
CONFLICTING_COLUMNS = "identity row kept label length digest word signature rank fingerprint root start words offset _salt".split()
QUERIES = [query for query in queries.QUERIES if query is not queries.url_verdicts]


def write_dataset(output_dir, docs, labels=(), items=(), extra_columns=()):
    tables = {
        "documents": (docs, {"doc_id": pa.int64(), "text": pa.string()}),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, columns) in tables.items():
        records = [
            dict(zip(columns, row)) | dict.fromkeys(extra_columns, "extra")
            for row in rows
        ]
        schema = pa.schema(columns | dict.fromkeys(extra_columns, pa.string()))
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    contaminated_text = f"{make_text(5, 100_000)} {BENCHMARK_ITEM} All rights reserved"
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_text(1, 50)),
        *[(50, make_text(2, 50))] * 3,
        (50, make_text(3, 50)),
        (51, contaminated_text),
    ]
    labels = [(0, 1, 0), (4, 1, 1), (4, 1, 0), (5, None, None), (None, 0, 1)]
    return write_dataset(
        tmp_path_factory.mktemp("awkward"),
        docs,
        labels,
        [(1, BENCHMARK_ITEM), (None, None)],
        CONFLICTING_COLUMNS,
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).toArrow().num_rows == 0


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_preserves_rows_with_conflicting_columns_nulls_and_duplicates(
    spark, awkward_dir, query
):
    result = query(spark, awkward_dir)
    if query is queries.packing_layout:
        result = result.filter("start = 0")
    returns_matches_only = query in (queries.benchmark_leaks, queries.license_notices)
    expected = (
        [51]
        if returns_matches_only
        else pq.read_table(f"{awkward_dir}/documents.parquet")["doc_id"].to_pylist()
    )
    assert sorted(result.toArrow()["doc_id"].to_pylist(), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_good_quality, []),
        (corpus_pipeline.drop_exact_copies, [0, 50, 50]),
        (corpus_pipeline.drop_near_copies, [1, 2, 3, 50, 50]),
        (corpus_pipeline.drop_benchmark_leaks, [51]),
    ],
)
def test_filter_stage_leaves_retained_rows_unchanged(
    spark, awkward_dir, either_strategy, stage, dropped
):
    docs = queries.read_corpus_table(spark, awkward_dir, "documents").withColumn(
        "odd.name", lit(1)
    )
    unmatched_rows = docs.toArrow().to_pylist()
    for row in stage(spark, docs, awkward_dir).toArrow().to_pylist():
        unmatched_rows.remove(row)
    assert sorted(row["doc_id"] for row in unmatched_rows) == dropped


def test_packing_stage_handles_edge_case_rows(spark, awkward_dir):
    docs = queries.read_corpus_table(spark, awkward_dir, "documents")
    layout = (
        corpus_pipeline.pack_sequences(spark, docs, awkward_dir).toArrow().to_pandas()
    )
    assert (layout["start"] == 0).sum() == docs.count() and (
        layout["ids"].map(len) == 4 * layout["length"]
    ).all()
    assert_gapless(layout, 1024)


def test_deduplicates_case_variants_with_same_id(spark, empty_dir):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "Same"), (1, "sAME"), (None, "same")])
    assert collect_sorted_tuples(
        corpus_pipeline.drop_exact_copies(spark, docs, empty_dir), "doc_id"
    ) == [(1,)]


def test_end_to_end_run_applies_every_stage(spark, tmp_path):
    texts = {
        n: make_low_quality_text(n) if n % 5 == 0 else make_text(n, 150)
        for n in range(200)
    }
    long_text = make_text(300, 8000)
    texts |= {
        201: texts[1],
        202: long_text,
        203: f"{long_text} more",
        204: f"{make_text(301, 100)} {BENCHMARK_ITEM}",
    }
    data_dir = write_dataset(
        tmp_path,
        texts.items(),
        [(n, int(n % 5 > 0), 0) for n in range(120)],
        [(1, BENCHMARK_ITEM)],
    )
    packed_doc_ids = {
        doc_id
        for doc_id, in collect_sorted_tuples(
            corpus_pipeline.run(spark, data_dir), "doc_id"
        )
    }
    assert packed_doc_ids == {n for n in texts if n % 5} - {1, 203, 204}


def test_cli_writes_query_result(spark, small_data_dir, tmp_path):
    main(["token_counts", small_data_dir, str(tmp_path / "counts")], spark)
    assert len(pq.read_table(tmp_path / "counts")) == len(
        pq.read_table(f"{small_data_dir}/documents.parquet")
    )


def test_readme_example_runs(spark, small_data_dir):
    readme = (Path(queries.__file__).parent / "README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark}
    exec(example.replace("/data/corpus", small_data_dir), namespace)
    assert (
        0 < namespace["unique"].count() < namespace["docs"].count()
        and not namespace["sequences"].isEmpty()
    )
