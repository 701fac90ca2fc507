"""Image ingestion job: embed the images in a directory, log them, and store them in a searchable collection.

Each image is decoded and embedded once. Both sinks are written from that result and committed atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pictolex.collection.spec import CollectionSpec, Field, Index
from pictolex.collection.store import (
    add_rows,
    register_parquet_collection,
    create_collection,
    quarantine,
    remove_matching,
    get_collection_spec,
)
from pictolex.collection.upkeep import run_maintenance
from pictolex.functions.images import IMAGE_SUFFIX, is_image_path
from pictolex.functions.vectors import Metric
from pictolex.models.base import Encoder
from pictolex.models.encoders import ThumbnailEncoder
from pictolex.operators.image_audit import get_path_states
from pictolex.operators.joins import filter_by_keys
from pictolex.operators.keys import with_generated_ids
from pictolex.operators.pictures import MAX_PATH_LENGTH, embed_files
from pictolex.operators.vector.ivf import DEFAULT_CELLS
from pictolex.runtime import materialize_with_metrics
from pictolex.sources.catalog import CatalogTable
from pictolex.sources.tables import SCHEMAS
from pictolex.sources.warehouse import Counts, Transaction, Warehouse

# Per-file outcomes included in every run report. 'no_vector' is added only if the encoder failed on a file.
OUTCOMES = ("skipped", "no_content", "undecodable", "path_too_long", "written")


class NoImagesError(RuntimeError):
    """Raised when the input has no image files, which more likely indicates a wrong path than an empty dataset."""


class _OutcomeStats(NamedTuple):
    n_files: int
    n_bytes: int


@dataclass(frozen=True)
class ImageIngest:
    """Image ingestion job, configured with its sinks, an encoder and an index.

    Attributes:
        collection: Holds one vector per image. Rejected files are quarantined in ``<collection>.rejected_files``.
        metadata: Log table of ``(path, processed_at)``. Run reports are appended to ``<metadata>.reports``.
        catalog_table: Table for SQL clients that receives each run's log rows after the run commits.
    """

    warehouse: Warehouse
    encoder: Encoder = ThumbnailEncoder()
    index: Index = Index(Metric.COSINE, DEFAULT_CELLS)
    collection: str = "image_vectors"
    metadata: str = "image_metadata"
    catalog_table: CatalogTable | None = None

    @property
    def spec(self) -> CollectionSpec:
        fields = (Field.vector(self.encoder.dim), Field.string("path", MAX_PATH_LENGTH))
        return CollectionSpec(
            fields, self.index, natural_key=("path",), encoder=self.encoder.name
        )

    @property
    def _rejects(self) -> str:
        return f"{self.collection}.rejected_files"

    def adopt(
        self,
        metadata_path: str,
        vectors_path: str,
        encoder_name: str,
        index_now: bool = True,
    ) -> None:
        """Register the Parquet output of earlier runs as this job's sinks, without modifying the files.

        ``encoder_name`` identifies the encoder that produced the vectors; inserts and searches must use the same one.
        The index is built immediately if ``index_now`` is set, otherwise by the first run that changes the collection.
        """
        existing_spec = replace(self.spec, encoder=encoder_name)
        with self.warehouse.transaction() as transaction:
            register_parquet_collection(
                transaction, self.collection, existing_spec, vectors_path
            )
            if index_now:
                run_maintenance(transaction, self.collection)
            transaction.create(
                self.metadata, StructType.fromDDL(SCHEMAS["image_metadata"])
            )
            transaction.adopt(self.metadata, metadata_path)

    def rebuild(
        self, files: DataFrame, run_time: datetime, require_pictures: bool = False
    ) -> Counts:
        """Run a full load: log every valid image again and overwrite the collection with their vectors.

        ``run_time`` is the idempotency key, so repeating a completed run is a no-op.
        """
        if require_pictures:
            _require_images(files)

        def run_full_load(transaction: Transaction) -> Counts:
            transaction.drop(self.collection)
            return self.add(transaction, files, run_time)

        return self._publish("rebuild", run_full_load, run_time)

    def refresh(
        self, files: DataFrame, run_time: datetime, require_pictures: bool = False
    ) -> Counts:
        """Run an incremental load: embed only new and modified images, and remove the vectors of deleted ones."""
        if require_pictures:
            _require_images(files)

        def run_incremental_load(transaction: Transaction) -> Counts:
            if self.collection in transaction:
                return self._catch_up(transaction, files, run_time)
            return self.add(
                transaction,
                files.filter(col("modification_time") <= run_time),
                run_time,
            )

        return self._publish("refresh", run_incremental_load, run_time)

    def add(
        self, transaction: Transaction, files: DataFrame, run_time: datetime
    ) -> Counts:
        """Write images to both sinks, creating the sinks if needed. Existing vectors for the same path are replaced."""
        if self.collection not in transaction:
            create_collection(transaction, self.collection, self.spec)
            return self._store(transaction, files, run_time, taken=None)
        vectors = transaction.read(self.collection)
        remove_matching(transaction, self.collection, files, "path")
        return self._store(transaction, files, run_time, taken=vectors)

    def add_unseen(self, files: DataFrame, run_time: datetime) -> None:
        """Ingest the files whose paths are neither logged nor quarantined; skip the commit if there are none."""
        snapshot = self.warehouse.snapshot()
        new_paths = files.select("path")
        for sink in (self.metadata, self._rejects):
            if sink in snapshot:
                new_paths = new_paths.join(
                    filter_by_keys(snapshot.read(sink), files, ["path"]),
                    "path",
                    "left_anti",
                )
        new_paths, metrics = materialize_with_metrics(new_paths)
        if metrics["n"]:
            with self.warehouse.transaction() as transaction:
                self.add(
                    transaction, filter_by_keys(files, new_paths, ["path"]), run_time
                )

    def update_catalog(self, run_time: datetime) -> None:
        """Sync the catalog table, if configured, with the committed log, backfilling rows that a failed run missed."""
        if self.catalog_table is None:
            return
        spark = self.warehouse.spark
        log = self.warehouse.read(self.metadata)
        is_new = self.catalog_table.create_if_absent(spark, log.schema)
        watermark = (
            None
            if is_new
            else self.catalog_table.read(spark)
            .agg(F.max(unix_micros("processed_at")))
            .first()[0]
        )
        if watermark is None:
            self.catalog_table.append(log)
        else:
            self.catalog_table.append_missing(
                log,
                col("processed_at")
                >= least(_micros_to_timestamp(watermark), lit(run_time)),
            )

    def _publish(
        self,
        run_type: str,
        load_fn: Callable[[Transaction], Counts],
        run_time: datetime,
    ) -> Counts:
        counts = self.warehouse.run_once(
            f"{self.collection} {run_type} {run_time.isoformat()}", load_fn
        )
        self.update_catalog(run_time)
        return counts

    def _catch_up(
        self, transaction: Transaction, files: DataFrame, run_time: datetime
    ) -> Counts:
        vectors = transaction.read(self.collection)
        modified_at = col("modification_time")
        is_stored = col("n_vectors") > 0
        is_current = is_stored & (col("last_processed_at") >= modified_at).eqNullSafe(
            True
        )
        is_pending = is_image_path() & (modified_at <= run_time) & ~is_current
        states = get_path_states(files, transaction.read(self.metadata), vectors)
        changes, metrics = materialize_with_metrics(
            self._without_known_rejects(
                transaction,
                states.filter(is_pending | (is_stored & modified_at.isNull())),
            ),
            oldest=F.min(unix_micros(modified_at)),
        )
        n_removed = remove_matching(transaction, self.collection, changes, "path")
        # The modification time predicate is pushed down to the scan, so older files are never opened.
        pending = filter_by_keys(
            files.filter(modified_at >= _micros_to_timestamp(metrics["oldest"])),
            changes,
            ["path"],
        )
        return self._store(transaction, pending, run_time, taken=vectors) | {
            "removed": n_removed
        }

    def _without_known_rejects(
        self, transaction: Transaction, states: DataFrame
    ) -> DataFrame:
        """Exclude unchanged files already rejected as invalid, which would otherwise be reprocessed on every run."""
        if self._rejects not in transaction:
            return states
        non_retryable = transaction.read(self._rejects).filter(
            col("reason") != "no_vector"
        )
        excluded_keys = non_retryable.select(
            "path", "modification_time", lit(0).alias("n_vectors")
        )
        return states.join(excluded_keys, excluded_keys.columns, "left_anti")

    def _store(
        self,
        transaction: Transaction,
        files: DataFrame,
        run_time: datetime,
        taken: DataFrame | None,
    ) -> Counts:
        spec = get_collection_spec(transaction, self.collection)
        spec.require_encoder(self.encoder)
        processed, outcome_stats = _materialize_with_stats(
            embed_files(files, self.encoder).withColumn("processed_at", lit(run_time))
        )
        accepted = processed.filter(col("reason").isNull())
        n_accepted = outcome_stats["written"].n_files
        rejected = processed.filter(col("reason") != "skipped").drop("vector")

        transaction.log(self.metadata, accepted.select("path", "processed_at"))
        transaction.append(
            f"{self.metadata}.reports",
            _build_run_report(transaction.spark, outcome_stats, run_time),
        )
        quarantine(
            transaction,
            self._rejects,
            rejected,
            ["path", "modification_time", "reason"],
        )
        images_with_ids = with_generated_ids(accepted, spec.natural_key, taken)
        n_inserted = add_rows(
            transaction, self.collection, images_with_ids, n_accepted
        ).result()
        if n_inserted != n_accepted:
            raise RuntimeError(
                f"{n_inserted} vectors were stored for {n_accepted} pictures"
            )
        if taken is not None:
            run_maintenance(transaction, self.collection)
        n_found = sum(
            stats.n_files
            for outcome, stats in outcome_stats.items()
            if outcome != "skipped"
        )
        return {
            "found": n_found,
            "inserted": n_inserted,
            "rejected": n_found - n_inserted,
        }


def _materialize_with_stats(
    embedded: DataFrame,
) -> tuple[DataFrame, dict[str, _OutcomeStats]]:
    """Materialize the embeddings and collect file and byte counts per outcome in the same pass."""

    def aggregate_outcome(outcome: str) -> Column:
        has_outcome = coalesce("reason", lit("written")) == outcome
        return array(
            count_if(has_outcome), zeroifnull(F.sum(when(has_outcome, col("n_bytes"))))
        )

    aggregates = {
        outcome: aggregate_outcome(outcome) for outcome in (*OUTCOMES, "no_vector")
    }
    materialized, metrics = materialize_with_metrics(embedded, **aggregates)
    return materialized, {
        outcome: _OutcomeStats(*metrics[outcome]) for outcome in aggregates
    }


def _build_run_report(
    spark: SparkSession, outcome_stats: dict[str, _OutcomeStats], run_time: datetime
) -> DataFrame:
    included = {
        outcome: stats
        for outcome, stats in outcome_stats.items()
        if outcome in OUTCOMES or stats.n_files
    }
    report = pa.Table.from_pylist(
        [{"outcome": outcome, **stats._asdict()} for outcome, stats in included.items()]
    )
    return (
        spark.createDataFrame(report).withColumn("run_time", lit(run_time)).coalesce(1)
    )


def _require_images(files: DataFrame) -> None:
    if files.filter(is_image_path()).isEmpty():
        raise NoImagesError(f"found no *{IMAGE_SUFFIX} file to ingest")


def _micros_to_timestamp(microseconds: int | None) -> Column:
    return timestamp_micros(lit(microseconds).cast("bigint"))
