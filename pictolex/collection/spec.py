"""Collection specification: fields, index, encoder and row validation rules."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, col, length, lit, when
from pyspark.sql.types import StructType

from pictolex.functions.dynamic import is_json_object
from pictolex.functions.vectors import DIMENSION, Metric, is_finite
from pictolex.models.base import Encoder

# Collection limits.
MAX_NAME_LENGTH = 255
MAX_FIELDS = 64
MAX_VECTOR_FIELDS = 10
MAX_DIMENSION = 32768
MAX_PARTITIONS = 1024

MAX_TEXT_LENGTH = 512
DEFAULT_PARTITION = "_default"
# The column that holds a row's dynamic fields as a JSON object.
DYNAMIC_FIELDS = "meta"

_VECTOR_TYPE = "array<float>"
_RESERVED_NAMES = (
    "id",
    DYNAMIC_FIELDS,
    "cell",
    "partition_name",
    "partition_code",
    "segment_name",
    "write",
    "reason",
)


def validate_name(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not a valid collection, alias or field name."""
    if len(name) > MAX_NAME_LENGTH or not re.fullmatch(
        r"[A-Za-z_][A-Za-z0-9_$]*", name
    ):
        raise ValueError(
            f"{name!r} is not a name of up to {MAX_NAME_LENGTH} letters, digits, '_' and '$'"
        )


@dataclass(frozen=True)
class Field:
    """A column with an SQL ``type``. Vectors have a ``dim``; strings may have a ``max_length`` in code points."""

    name: str
    type: str
    nullable: bool = True
    dim: int | None = None
    max_length: int | None = None

    def __post_init__(self) -> None:
        validate_name(self.name)
        if self.dim is not None and not 1 <= self.dim <= MAX_DIMENSION:
            raise ValueError(
                f"field {self.name!r} has {self.dim} dimensions; 1 to {MAX_DIMENSION} are allowed"
            )

    @classmethod
    def vector(cls, dim: int, name: str = "vector") -> Field:
        """Create a non-nullable vector field of ``dim`` 32-bit floats."""
        return cls(name, _VECTOR_TYPE, nullable=False, dim=dim)

    @classmethod
    def string(cls, name: str, max_length: int) -> Field:
        """Create a non-nullable string field with a maximum length."""
        return cls(name, "string", nullable=False, max_length=max_length)

    def defect(self) -> Column:
        """Return a column with this field's first validation error, or null if the value is valid."""
        value = col(self.name)
        reason = when(
            value.isNull(),
            lit(None if self.nullable else f"null_{self.name}").cast("string"),
        )
        if self.dim is not None:
            reason = reason.when(array_size(value) == 0, "empty_vector")
            reason = reason.when(array_size(value) != self.dim, "wrong_dimension")
            reason = reason.when(~is_finite(value.cast(_VECTOR_TYPE)), "not_finite")
        if self.max_length is not None:
            reason = reason.when(
                length(value) > self.max_length, f"{self.name}_too_long"
            )
        return reason


@dataclass(frozen=True)
class Index:
    """Index settings for the ``vector`` field: flat (exact), or inverted file (IVF) with up to ``n_cells`` cells."""

    metric: Metric = Metric.COSINE
    n_cells: int | None = None

    @property
    def kind(self) -> str:
        return "inverted_file" if self.n_cells else "flat"


@dataclass(frozen=True)
class CompactionPolicy:
    """Settings for auto-compaction after writes, the target segment size and the small-segment threshold.

    Updating a row rewrites its file, so segment size is kept moderate: the default is 128 MB of 512-dimensional vectors.
    """

    automatic: bool = True
    segment_rows: int = 65_536
    min_small_segments: int = 16

    def __post_init__(self) -> None:
        if self.segment_rows < 1 or self.min_small_segments < 2:
            raise ValueError(
                "a segment holds at least one row, and it takes at least two to merge"
            )


@dataclass(frozen=True)
class CollectionSpec:
    """A collection definition: the 64-bit primary key ``id`` plus ``fields``, one of which must be named ``vector``.

    Attributes:
        natural_key: If given, ids are generated from these fields instead of supplied by the caller.
        dynamic: Whether rows may have undeclared fields, stored as a JSON object in the ``meta`` column.
        partition_key: The field whose value determines a row's partition.
        encoder: The name of the encoder that produced the vectors, if known. Writes and searches must use the same one.
    """

    fields: tuple[Field, ...]
    index: Index = Index()
    natural_key: tuple[str, ...] = ()
    dynamic: bool = True
    partition_key: str | None = None
    encoder: str | None = None
    compaction: CompactionPolicy = CompactionPolicy()

    def __post_init__(self) -> None:
        names = [field.name for field in self.fields]
        used_names = set(_RESERVED_NAMES)
        for name in names:
            if name.lower() in used_names:
                raise ValueError(f"the field name {name!r} is already in use")
            used_names.add(name.lower())
        if len(self.all_fields) > MAX_FIELDS:
            raise ValueError(
                f"{len(self.all_fields)} fields are more than the {MAX_FIELDS} allowed"
            )
        vector_fields = [field.name for field in self.fields if field.dim]
        if "vector" not in vector_fields or len(vector_fields) > MAX_VECTOR_FIELDS:
            raise ValueError(
                f"a collection has 1 to {MAX_VECTOR_FIELDS} vector fields, one of them named 'vector'"
            )
        if unknown_keys := {*self.natural_key, self.partition_key} - {*names, None}:
            raise ValueError(
                f"keys must be fields of the collection, unlike {sorted(unknown_keys)}"
            )

    @property
    def all_fields(self) -> tuple[Field, ...]:
        """The primary key, the declared fields and, if enabled, the dynamic fields column."""
        dynamic = (Field(DYNAMIC_FIELDS, "string"),) if self.dynamic else ()
        return (Field("id", "bigint", nullable=False), *self.fields, *dynamic)

    @property
    def dim(self) -> int:
        return next(field.dim for field in self.fields if field.name == "vector")

    def stored_schema(self) -> StructType:
        """Return the data file schema: all fields, plus ``cell`` for an IVF index."""
        columns = [f"`{field.name}` {field.type}" for field in self.all_fields]
        return StructType.fromDDL(
            ", ".join([*columns, "cell int"] if self.index.n_cells else columns)
        )

    def with_field(self, field: Field) -> CollectionSpec:
        return replace(self, fields=(*self.fields, field))

    def partition_name(self) -> Column:
        """Return each row's partition name, using the default partition when the partition key is null."""
        return coalesce(col(self.partition_key).cast("string"), lit(DEFAULT_PARTITION))

    def refusal(self) -> Column:
        """Return each row's write rejection reason ('no_id' or 'bad_<field>'), or null if the row is valid."""
        reason = when(col("id").isNull(), "no_id")
        for field in self._constrained_fields:
            reason = reason.when(field.defect().isNotNull(), f"bad_{field.name}")
        return reason

    def defect(self) -> Column:
        """Return each row's first import validation error, or null if the row is valid.

        Stricter and more detailed than ``refusal``: dynamic fields are also validated.
        """
        errors = [
            when(col("id").isNull(), "no_id"),
            *[field.defect() for field in self._constrained_fields],
        ]
        if self.dynamic:
            errors.append(
                when(
                    col(DYNAMIC_FIELDS).isNotNull() & ~is_json_object(DYNAMIC_FIELDS),
                    "bad_meta",
                )
            )
        return coalesce(*errors)

    def require_encoder(self, encoder: Encoder) -> None:
        """Raise ``ValueError`` if the encoder is incompatible with the stored vectors."""
        if self.encoder not in (None, encoder.name) or self.dim != encoder.dim:
            raise ValueError(
                f"the collection has {self.dim} values per vector from encoder {self.encoder!r}, "
                f"not {encoder.dim} from {encoder.name!r}"
            )

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> CollectionSpec:
        nested = {
            "fields": tuple(Field(**field) for field in data["fields"]),
            "index": Index(Metric(data["index"]["metric"]), data["index"]["n_cells"]),
            "natural_key": tuple(data["natural_key"]),
            "compaction": CompactionPolicy(**data["compaction"]),
        }
        return cls(**(data | nested))

    @property
    def _constrained_fields(self) -> list[Field]:
        return [
            field for field in self.fields if field != Field(field.name, field.type)
        ]


# Spec for the text collection. ``change_id`` identifies the write that last modified a row; null if never modified.
PASSAGES_SPEC = CollectionSpec(
    (
        Field.vector(DIMENSION),
        Field.string("text", MAX_TEXT_LENGTH),
        Field("article_id", "bigint"),
        Field("lang", "string"),
        Field("processed_at", "timestamp"),
        Field("change_id", "bigint"),
    )
)
