"""Loads and bulk imports of precomputed vectors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    json_object_keys,
    lit,
    sort_array,
)

from pictolex.collection.spec import DYNAMIC_FIELDS, PASSAGES_SPEC
from pictolex.functions.vectors import norm
from pictolex.jobs.imports import (
    LINE_ORDER,
    VECTORS_2D_SPEC,
    import_columns,
    import_json_lines,
    load_rows,
)
from pictolex.operators.joins import filter_by_keys
from pictolex.plans.common import create_passage_warehouse, log_counts
from pictolex.sources.tables import read_table
from pictolex.sources.warehouse import PARTITION, Warehouse


def vector_rows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2D points with caller-supplied ids into a new collection and return the stored rows."""
    warehouse = Warehouse.scratch(spark)
    log_counts(
        "load",
        load_rows(
            warehouse,
            "points",
            VECTORS_2D_SPEC,
            read_table(spark, data_dir, "vector_rows"),
        ),
    )
    return warehouse.read("points").select(
        "id", col("vector")[0].alias("x"), col("vector")[1].alias("y"), "text"
    )


def bulk_import_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import JSON Lines into the text collection and return each line's status, plus its stored values if imported."""
    warehouse = create_passage_warehouse(spark, data_dir)
    lines, counts = import_json_lines(
        warehouse, "passages", read_table(spark, data_dir, "import_lines")
    )
    log_counts("import", counts)
    lines = lines.select(
        *LINE_ORDER, coalesce("reason", lit("imported")).alias("status"), "id"
    )
    imported = lines.filter(col("status") == "imported")
    extra_keys = array_join(sort_array(json_object_keys(DYNAMIC_FIELDS)), ",")
    stored = filter_by_keys(warehouse.read("passages"), imported, ["id"]).select(
        "id", "text", norm("vector").alias("norm"), extra_keys.alias("extra_keys")
    )
    return lines.filter(col("status") != "imported").unionByName(
        imported.join(stored, "id"), True
    )


def bulk_import_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import passage files into a collection partitioned by language and return each row's status and partition."""
    warehouse = Warehouse.scratch(spark)
    spec = replace(PASSAGES_SPEC, partition_key="lang")
    log_counts(
        "import",
        import_columns(
            warehouse, "passages", spec, read_table(spark, data_dir, "passages")
        ),
    )
    imported = warehouse.read("passages").select(
        "id", lit("imported").alias("status"), PARTITION
    )
    rejected = warehouse.read("passages.rejected_rows").select(
        "id", col("reason").alias("status")
    )
    return imported.unionByName(rejected, allowMissingColumns=True)
