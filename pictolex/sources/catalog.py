"""Spark SQL catalog tables that expose job logs and outputs to analysts and other engines."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pictolex.runtime import new_scratch_path


@dataclass(frozen=True)
class CatalogTable:
    """A table's fully qualified name and format. The catalog itself (e.g. Iceberg) is defined in the Spark config."""

    name: str
    database: str = "db"
    catalog: str = "spark_catalog"
    provider: str = "parquet"
    database_location: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> CatalogTable:
        """Return a table in a new scratch database whose files are deleted when the application exits."""
        return cls(
            name,
            f"scratch_{uuid.uuid4().hex}",
            database_location=new_scratch_path(spark, "database"),
        )

    @property
    def identifier(self) -> str:
        return _quote_identifier(self.catalog, self.database, self.name)

    def create_if_absent(
        self, spark: SparkSession, schema: StructType, location: str | None = None
    ) -> bool:
        """Create the database and table if they do not exist, and return whether the table was created.

        If ``location`` is given, create an external table over the files at that path.
        """
        if spark.catalog.tableExists(self.identifier):
            return False
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.catalog, self.database)}{_location_clause(self.database_location)}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({schema.toNullable().toDDL()}) "
            f"USING {self.provider}{_location_clause(location)}"
        )
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, so rows appended by other sessions are included."""
        spark.catalog.refreshTable(self.identifier)
        return spark.table(self.identifier)

    def append(self, df: DataFrame) -> None:
        """Append by column name. ``insertInto`` works with any catalog; ``writeTo`` rejects plain Parquet tables."""
        columns = df.sparkSession.table(self.identifier).columns
        df.select(*columns).hint("rebalance").write.insertInto(self.identifier)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if needed. Atomic for snapshot-based table formats."""
        self.create_if_absent(df.sparkSession, df.schema)
        df.select(*df.sparkSession.table(self.identifier).columns).write.insertInto(
            self.identifier, overwrite=True
        )

    def append_missing(self, df: DataFrame, condition: Column) -> None:
        """Idempotently append the rows of ``df`` that match ``condition`` and are not already in the table."""
        existing_df = self.read(df.sparkSession).select(*df.columns)
        self.append(df.filter(condition).exceptAll(existing_df.filter(condition)))


def _quote_identifier(*parts: str) -> str:
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)


def _location_clause(location: str | None) -> str:
    return (
        " LOCATION '{}'".format(location.replace("\\", "\\\\").replace("'", "\\'"))
        if location
        else ""
    )
