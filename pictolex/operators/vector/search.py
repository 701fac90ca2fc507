"""Vector search parameters, independent of the execution strategy."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, lit
from pyspark.sql.types import DoubleType, StructType

from pictolex.functions.vectors import DIMENSION, Metric
from pictolex.operators.ranking import top_k_per_group, quantize_score

UNLIMITED_DEPTH = 2**31 - 1


@dataclass(frozen=True)
class Search:
    """Parameters for a top-k search of a query table against a corpus, both with a ``vector`` column.

    Rows whose vector is invalid for the metric are ignored. The result has the ``query_key``, ``rank``,
    ``key``, ``carry`` and ``score`` columns; the score is a cosine similarity or a Euclidean distance.

    Attributes:
        k: Hits per query, or None to read it from each query's ``k`` column.
        query_key: The columns that identify a query.
        key: The columns that identify a corpus row. Ties are broken by the lowest key.
        carry: Additional corpus columns to return with each hit.
        same: A column of both tables on which a hit must match its query. A null in the query matches any value.
        different: Columns of both tables in which a hit must differ from its query.
        deepest: Upper bound on the per-query ``k``. The searches compute it, as Spark can limit only by a constant.
    """

    k: int | None = 10
    metric: Metric = Metric.COSINE
    dim: int = DIMENSION
    query_key: tuple[str, ...] = ("query_id",)
    key: tuple[str, ...] = ("id",)
    carry: tuple[str, ...] = ()
    same: str | None = None
    different: tuple[str, ...] = ()
    deepest: int = UNLIMITED_DEPTH

    def reaching(self, max_k: int | None) -> Search:
        """Return a copy with the per-query ``k`` bounded by ``max_k``, which is None if there are no queries."""
        return replace(self, deepest=max_k or 1)

    def valid_queries(self, queries: DataFrame) -> DataFrame:
        """Return the queries with a valid vector and a positive ``k``, keeping only the columns the search needs."""
        queries_with_k = queries.withColumn(
            "k", (col("k") if self.k is None else lit(self.k)).cast("int")
        )
        valid_df = queries_with_k.filter(
            self.metric.admits("vector", self.dim) & (col("k") >= 1)
        )
        return valid_df.select(*self.query_columns())

    def query_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.query_key, *self._compared, "k", "vector"]))

    def fitting_corpus(self, corpus: DataFrame, *extra_cols: str) -> DataFrame:
        """Filter by vector dimension and select the required columns. Vector values are validated during scoring."""
        valid_df = corpus.filter(array_size("vector") == self.dim)
        return valid_df.select(*self.corpus_columns(*extra_cols))

    def corpus_columns(self, *extra_cols: str) -> list[str]:
        return list(
            dict.fromkeys(
                [*self.key, *self.carry, *self._compared, *extra_cols, "vector"]
            )
        )

    def candidate_schema(
        self, query_schema: StructType, corpus_schema: StructType
    ) -> StructType:
        """Return the schema of the scored candidates that tasks emit for ``rank``."""
        query_fields = [query_schema[name] for name in (*self.query_key, "k")]
        hit_fields = [corpus_schema[name] for name in (*self.key, *self.carry)]
        return (
            StructType([*query_fields, *hit_fields])
            .add("score", DoubleType())
            .toNullable()
        )

    def best_first(self) -> list[Column]:
        """Return the sort order for a query's hits: best score first, then ascending key."""
        score = quantize_score("score")
        return [
            score.desc() if self.metric is Metric.COSINE else score.asc(),
            *map(col, self.key),
        ]

    def rank(self, candidates: DataFrame) -> DataFrame:
        """Merge the candidates from all blocks into each query's top-k hits, pruning them before the shuffle."""
        hits = top_k_per_group(
            candidates, self.k or self.deepest, self.query_key, self.best_first()
        )
        hits = hits if self.k else hits.filter(col("rank") <= col("k"))
        return hits.select(*self.query_key, "rank", *self.key, *self.carry, "score")

    @property
    def _compared(self) -> tuple[str, ...]:
        return (self.same, *self.different) if self.same else self.different
