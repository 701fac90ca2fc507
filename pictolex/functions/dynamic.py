"""Dynamic fields: JSON objects whose keys may be missing and whose values may be of any type.

Spark's JSON functions are permissive: they ignore trailing content and coerce ``"7"`` to a number.
These expressions accept exactly one well-formed object and preserve JSON types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_size,
    concat,
    element_at,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_extract_all,
    schema_of_variant,
    sequence,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StructField,
    StructType,
    VariantType,
)

from pictolex.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_document_5c1e9a"
# Matches a string, a flat array of non-string scalars, a bracket, brace or comma, or any text between those.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|\[[^"\[\]{}]*+\]|[\[\]{},]|[^"\[\]{},]++'


def json_fields(text: Column | str, *keys: str) -> Column:
    """Parse ``keys`` into a struct of variants; null unless the text is exactly one JSON object."""
    return _parse_single_object(
        text,
        StructType([StructField(key, VariantType()) for key in (*keys, _END_SENTINEL)]),
    )


def json_entries(text: Column | str) -> Column:
    """Return each member's ``key`` and raw ``source`` text; null unless the text is exactly one JSON object.

    Values are not parsed, which preserves those Spark cannot represent, such as 1e999 or objects with duplicate keys.
    """
    members = let(regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0), _split_members)
    entries = transform(
        members,
        lambda source: _make_entry(
            get(json_object_keys(_wrap_in_braces(source)), 0), source
        ),
    )
    return when(is_json_object(text), entries)


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON object; never null."""
    return json_fields(text).isNotNull()


def string_field(text: Column | str, key: str) -> Column:
    """Extract a top-level string field from a JSON object; null if it is missing or not a string."""
    return as_string(json_fields(text, key)[key])


def numbers_field(text: Column | str, key: str) -> Column:
    """Extract a top-level array field if it has only numbers and nulls, else null. Much faster than using a variant."""
    return from_json(
        text,
        StructType([StructField(key, ArrayType(DoubleType()))]),
        _STRICT_JSON_OPTIONS,
    )[key]


def entry(entries: Column | str, key: str) -> Column:
    """Return the variant for ``key`` in a ``json_entries`` array, using the last occurrence of a duplicate key."""
    return json_fields(_wrap_in_braces(_get_last_member_source(entries, key)), key)[key]


def to_json_excluding(entries: Column | str, keys: Sequence[str]) -> Column:
    """Serialise a ``json_entries`` array back to a JSON object, excluding ``keys``."""
    remaining_keys = array_except(
        transform(entries, lambda member: member["key"]), lit(list(keys))
    )
    return _wrap_in_braces(
        array_join(
            transform(
                remaining_keys, lambda key: _get_last_member_source(entries, key)
            ),
            ",",
        )
    )


def get_variant_at_path(value: Column, path: str) -> Column:
    """Return the nested variant at a path such as ``$.dump`` or ``$[0]``; null if the path does not exist."""
    return try_variant_get(value, path, "variant")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return _cast_if_type_matches(value, "STRING", "string")


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, else null."""
    return _cast_if_type_matches(value, "BOOLEAN", "boolean")


def as_integer(value: Column) -> Column:
    """Return the value if it is an integer literal that fits in 64 bits, else null."""
    return _cast_if_type_matches(value, "BIGINT", "bigint")


def as_number(value: Column) -> Column:
    """Return the value if it is a JSON number, else null. Numeric strings are not coerced."""
    return _cast_if_type_matches(value, "BIGINT|DECIMAL|DOUBLE", "double")


def _make_entry(key: Column, source: Column) -> Column:
    return struct(key.alias("key"), source.alias("source"))


def _wrap_in_braces(members: Column) -> Column:
    return concat(lit("{"), members, lit("}"))


def _get_last_member_source(entries: Column | str, key: Column | str) -> Column:
    return try_element_at(
        F.filter(entries, lambda member: member["key"] == key), lit(-1)
    )["source"]


def _split_members(pieces: Column) -> Column:
    """Split a tokenised JSON object into members at its outer braces and top-level commas."""

    def scan_token(acc: Column, position: Column) -> Column:
        token = element_at(pieces, position)
        depth = acc["depth"] + when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        is_boundary = (acc["depth"] + depth == 1) | ((depth == 1) & (token == ","))
        boundaries = when(is_boundary, array_append(acc["cuts"], position)).otherwise(
            acc["cuts"]
        )
        return struct(depth.alias("depth"), boundaries.alias("cuts"))

    def extract_members(boundaries: Column) -> Column:
        def extract_member(boundary: Column, index: Column) -> Column:
            return trim(
                array_join(
                    F.slice(
                        pieces, boundary + 1, get(boundaries, index + 1) - boundary - 1
                    ),
                    "",
                )
            )

        return F.filter(
            transform(boundaries, extract_member), lambda source: source.contains(":")
        )

    initial_state = struct(
        lit(0).alias("depth"), array().cast("array<int>").alias("cuts")
    )
    return aggregate(
        sequence(lit(1), size(pieces)),
        initial_state,
        scan_token,
        lambda acc: extract_members(acc["cuts"]),
    )


def _cast_if_type_matches(value: Column, type_pattern: str, sql_type: str) -> Column:
    return let(
        value,
        lambda bound: when(
            schema_of_variant(bound).rlike(f"^({type_pattern})"),
            bound.try_cast(sql_type),
        ),
    )


def _parse_single_object(text: Column | str, schema: DataType) -> Column:
    # Parse the object as the first of two array elements so that trailing content is also rejected.
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":1}}]'))
    return let(
        from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS),
        lambda parsed: when(
            (array_size(parsed) == 2) & get(parsed, 1)[_END_SENTINEL].isNotNull(),
            parsed[0],
        ),
    )
