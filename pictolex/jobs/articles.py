"""Text ingestion job: clean fetched pages, split them into overlapping chunks, and embed them into a collection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    when,
)

from pictolex.collection.spec import MAX_TEXT_LENGTH, CollectionSpec, Field, Index
from pictolex.collection.store import (
    add_rows,
    create_collection,
    quarantine,
    remove_matching,
    get_collection_spec,
)
from pictolex.collection.upkeep import run_maintenance
from pictolex.functions.text import has_token, to_nfc
from pictolex.models.base import Encoder
from pictolex.models.encoders import HashingEncoder
from pictolex.operators.inference import embed_texts
from pictolex.operators.joins import filter_by_keys
from pictolex.operators.keys import with_generated_ids
from pictolex.operators.text.chunks import chunk_texts
from pictolex.operators.text.pages import REVISION_ORDER, latest_pages, page_texts
from pictolex.runtime import materialize_with_metrics
from pictolex.sources.warehouse import Counts, Transaction, Warehouse

CHUNK_KEY = ("article_id", "chunk_no")
# Sentinel chunk number used when an entire page is rejected.
WHOLE_PAGE_CHUNK_NO = -1


@dataclass(frozen=True)
class ArticleIngest:
    """Text ingestion job, configured with a target collection, an encoder and an index.

    Also maintains ``<collection>.revisions``, the log of applied revisions, and
    ``<collection>.rejected_chunks``, the quarantine table for invalid chunks and pages without HTML.
    """

    warehouse: Warehouse
    encoder: Encoder = HashingEncoder()
    index: Index = Index()
    collection: str = "chunks"

    @property
    def spec(self) -> CollectionSpec:
        fields = (
            Field.vector(self.encoder.dim),
            Field.string("text", MAX_TEXT_LENGTH),
            Field("article_id", "bigint", nullable=False),
            Field("chunk_no", "int", nullable=False),
            Field("revision_id", "bigint", nullable=False),
            Field("title", "string"),
            Field("lang", "string"),
            Field("processed_at", "timestamp"),
        )
        return CollectionSpec(
            fields, self.index, natural_key=CHUNK_KEY, encoder=self.encoder.name
        )

    def rebuild(self, revisions: DataFrame, run_time: datetime) -> Counts:
        """Overwrite the collection with the chunks of each article's latest revision."""
        with self.warehouse.transaction() as transaction:
            transaction.drop(self.collection)
            return self.merge(transaction, revisions, run_time)

    def refresh(self, revisions: DataFrame, run_time: datetime) -> Counts:
        """Merge newly fetched revisions into the collection in a single commit."""
        with self.warehouse.transaction() as transaction:
            return self.merge(transaction, revisions, run_time)

    def merge(
        self, transaction: Transaction, revisions: DataFrame, run_time: datetime
    ) -> Counts:
        """Replace all chunks of each article that has a revision newer than any already applied.

        Stale and duplicate revisions are ignored. A chunk whose key already exists keeps its id, and also
        reuses its vector if the text is unchanged, so only new text is embedded.
        """
        name = self.collection
        log_table = f"{self.collection}.revisions"
        existing, applied = (
            (transaction.read(name), transaction.read(log_table))
            if name in transaction
            else (None, None)
        )
        if existing is None:
            create_collection(transaction, name, self.spec)
        get_collection_spec(transaction, name).require_encoder(self.encoder)

        pages = latest_pages(
            revisions.select("article_id", *REVISION_ORDER, "lang", "html"), applied
        )
        pages, page_metrics = materialize_with_metrics(
            page_texts(pages).withColumn("text", to_nfc("text"))
        )
        transaction.log(log_table, pages.select("article_id", *REVISION_ORDER))
        chunks = chunk_texts(pages, ["article_id", "revision_id", "title", "lang"])
        if existing is None:
            chunks = chunks.withColumn(
                "old",
                lit(None).cast("struct<id bigint, text string, vector array<float>>"),
            )
        else:
            stale_chunks = filter_by_keys(existing, pages, ["article_id"])
            remove_matching(transaction, name, pages, "article_id")
            old_chunk = struct("id", "text", "vector").alias("old")
            chunks = chunks.join(
                stale_chunks.select(*CHUNK_KEY, old_chunk), list(CHUNK_KEY), "left"
            )

        chunks, chunk_metrics = materialize_with_metrics(
            self._embed(chunks),
            rejected=count("reason"),
            embedded=count_if("is_embedded"),
        )
        self._quarantine(transaction, revisions, chunks)
        accepted = chunks.filter(col("reason").isNull()).withColumn(
            "processed_at", lit(run_time)
        )
        chunks_with_ids = with_generated_ids(accepted, CHUNK_KEY, existing)
        written = add_rows(
            transaction,
            name,
            chunks_with_ids,
            n_rows=chunk_metrics["n"] - chunk_metrics["rejected"],
        )
        if existing is not None:
            run_maintenance(transaction, name)
        return {
            "pages": page_metrics["n"],
            "chunks": chunk_metrics.pop("n"),
            **chunk_metrics,
            "written": written.result(),
        }

    def _embed(self, chunks: DataFrame) -> DataFrame:
        """Return each chunk with its existing ``id``, if any, and a ``vector`` or a rejection ``reason``."""
        is_too_long = length("text") > MAX_TEXT_LENGTH
        validated = chunks.select(
            *[column for column in chunks.columns if column != "old"],
            when(is_too_long, "text_too_long")
            .when(~has_token("text"), "no_token")
            .alias("reason"),
            when(col("old.text") == col("text"), col("old.vector")).alias(
                "kept_vector"
            ),
            "old.id",
        )
        needs_vector = col("reason").isNull() & col("kept_vector").isNull()
        embedded = embed_texts(
            validated, validated.columns, self.encoder, when(needs_vector, col("text"))
        )
        vector = coalesce("kept_vector", "vector")
        reason = coalesce("reason", when(vector.isNull(), "no_vector"))
        result = embedded.withColumns(
            {"is_embedded": needs_vector, "vector": vector, "reason": reason}
        )
        return result.drop("kept_vector")

    def _quarantine(
        self, transaction: Transaction, revisions: DataFrame, chunks: DataFrame
    ) -> None:
        missing_html = (
            revisions.filter(col("html").isNull())
            .select("article_id", "revision_id")
            .distinct()
        )
        missing_html = missing_html.withColumns(
            {"chunk_no": lit(WHOLE_PAGE_CHUNK_NO), "reason": lit("no_html")}
        )
        invalid = chunks.filter(col("reason").isNotNull()).select(
            *CHUNK_KEY, "revision_id", "reason", "text", "error"
        )
        rejected = invalid.unionByName(missing_html, allowMissingColumns=True)
        quarantine(
            transaction,
            f"{self.collection}.rejected_chunks",
            rejected,
            ["revision_id", "chunk_no"],
        )
