"""Import precomputed vectors from keyed rows, JSON Lines and Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    LongType,
)

from pictolex.collection.spec import (
    DYNAMIC_FIELDS,
    MAX_TEXT_LENGTH,
    CollectionSpec,
    Field,
    Index,
)
from pictolex.collection.store import (
    add_rows,
    create_collection,
    quarantine,
    get_collection_spec,
    add_missing_fields,
)
from pictolex.collection.writes import (
    InsertResult,
    insert_validated,
    quarantine_invalid_rows,
)
from pictolex.functions import dynamic
from pictolex.functions.binding import select_once
from pictolex.functions.text import is_blank
from pictolex.functions.vectors import Metric
from pictolex.operators.joins import lookup_join, filter_by_keys
from pictolex.runtime import materialize, materialize_with_metrics, spread
from pictolex.sources.warehouse import Counts, Warehouse

# Minimal collection for smoke-testing a deployment: caller-supplied keys, 2D vectors, exact Euclidean search.
VECTORS_2D_SPEC = CollectionSpec(
    (Field.vector(2), Field.string("text", MAX_TEXT_LENGTH)), Index(Metric.L2)
)

LINE_ORDER = ("file_name", "line_no")

_JSON_READERS = {
    "bigint": dynamic.as_integer,
    "int": dynamic.as_integer,
    "double": dynamic.as_number,
    "boolean": dynamic.as_boolean,
    "string": dynamic.as_string,
}


def load_rows(
    warehouse: Warehouse, name: str, spec: CollectionSpec, df: DataFrame
) -> Counts:
    """Recreate a collection from rows with caller-supplied keys, dropping exact duplicates."""
    return import_columns(warehouse, name, spec, materialize(df.distinct()))


def import_columns(
    warehouse: Warehouse, name: str, spec: CollectionSpec, df: DataFrame
) -> Counts:
    """Recreate a collection from columnar data without truncating, padding or repairing values.

    A schema mismatch fails the job. Invalid rows are quarantined in ``<name>.rejected_rows``, as are all
    valid rows that share an id, since there is no way to tell which one is correct.
    """
    _validate_columns(df, spec)
    validated = add_missing_fields(df, spec).withColumn("reason", spec.defect())
    is_valid = col("reason").isNull()

    # Duplicate ids are rare, so check for them first with a scan of only the id column.
    duplicate_ids, metrics = materialize_with_metrics(_find_duplicate_ids(df))
    if metrics["n"]:
        conflicts = materialize(
            _find_duplicate_ids(
                filter_by_keys(validated.filter(is_valid), duplicate_ids, ["id"])
            )
        )
        validated = lookup_join(
            validated, conflicts.withColumn("conflict", lit("key_conflict")), ["id"]
        )
        validated = validated.withColumn("reason", coalesce("reason", "conflict")).drop(
            "conflict"
        )

    with warehouse.transaction() as transaction:
        create_collection(transaction, name, spec)
        rejected = quarantine_invalid_rows(transaction, name, validated)
        inserted = add_rows(transaction, name, validated.filter(is_valid))
        return {"inserted": inserted.result(), "rejected": rejected.result()}


def import_json_lines(
    warehouse: Warehouse, name: str, lines: DataFrame
) -> InsertResult:
    """Parse ``(file_name, line_no, line)`` rows and atomically append the valid records to a collection.

    Each line must be a JSON object with a correctly typed value for every required field; extra keys are stored as
    dynamic fields. Invalid lines are quarantined in ``<name>.rejected_lines``. Re-importing the same files inserts
    nothing, because their ids already exist.
    """
    with warehouse.transaction() as transaction:
        result = insert_validated(
            transaction,
            name,
            _parse_lines(lines, get_collection_spec(transaction, name)),
            LINE_ORDER,
        )
        rejected = result.rows.filter(col("reason").isNotNull()).select(
            *LINE_ORDER, "reason", "id"
        )
        quarantine(
            transaction, f"{name}.rejected_lines", rejected, [*LINE_ORDER, "reason"]
        )
        return result


def _parse_lines(lines: DataFrame, spec: CollectionSpec) -> DataFrame:
    required_fields = [field for field in spec.all_fields if not field.nullable]
    parsed = select_once(
        spread(lines), *LINE_ORDER, "line", entries=dynamic.json_entries("line")
    )
    typed = select_once(
        parsed,
        *LINE_ORDER,
        reason=when(is_blank("line"), "blank").when(
            col("entries").isNull(), "malformed"
        ),
        **{field.name: _parse_json_field(field) for field in required_fields},
        **{
            DYNAMIC_FIELDS: dynamic.to_json_excluding(
                "entries", [field.name for field in required_fields]
            )
        },
    )
    reason = coalesce("reason", when(col("id").isNull(), "bad_id"), spec.refusal())
    return add_missing_fields(typed, spec).withColumn("reason", reason)


def _parse_json_field(field: Field) -> Column:
    if field.dim:
        return dynamic.numbers_field("line", field.name).cast(field.type)
    if field.type not in _JSON_READERS:
        raise ValueError(
            f"the required field {field.name!r} has a type that JSON lacks: {field.type}"
        )
    return _JSON_READERS[field.type](dynamic.entry("entries", field.name)).try_cast(
        field.type
    )


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("id").agg(count("id").alias("n")).filter(col("n") > 1).select("id")
    )


def _validate_columns(df: DataFrame, spec: CollectionSpec) -> None:
    expected_schema = spec.stored_schema()
    fields = {field.name: field for field in spec.all_fields}
    errors = [
        f"{name} is missing"
        for name in fields
        if not fields[name].nullable and name not in df.columns
    ]
    for column in df.schema:
        if column.name not in fields:
            errors.append(f"{column.name} is not a field")
        elif not _is_compatible_type(
            column.dataType, expected_schema[column.name].dataType
        ):
            errors.append(
                f"{column.name} is {column.dataType.simpleString()}, not {fields[column.name].type}"
            )
    if errors:
        raise ValueError(f"the columns do not fit the collection: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(expected, FractionalType):
        return isinstance(actual, FractionalType)
    return (
        isinstance(actual, IntegralType)
        if isinstance(expected, LongType)
        else actual == expected
    )
