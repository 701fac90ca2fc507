"""Writes, maintenance operations, and scalar and dynamic field queries on the text collection."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    floor,
    length,
    lit,
    unix_seconds,
)

from pictolex.collection import clustering, upkeep, writes
from pictolex.collection.reader import MAX_GROUPS, Collection, list_collections
from pictolex.collection.segments import REASONS_PROPERTY, with_file_metadata
from pictolex.collection.spec import PASSAGES_SPEC, CompactionPolicy, Field
from pictolex.collection.store import add_rows, create_collection
from pictolex.collection.text_index import index_collection_texts, load_text_index
from pictolex.functions import dynamic
from pictolex.functions.binding import select_once
from pictolex.functions.vectors import count_nonzero, is_usable, norm
from pictolex.models.encoders import HashingEncoder
from pictolex.operators.joins import lookup_join
from pictolex.operators.rag.fusion import fuse_by_rank
from pictolex.operators.rag.retrieval import QUESTION_KEY, TOP_K, hybrid_lists
from pictolex.operators.ranking import get_latest_per_key
from pictolex.operators.text.pages import REVISION_ORDER
from pictolex.operators.unions import union_with_label, union_all
from pictolex.plans.common import (
    COSINE_IVF_INDEX,
    RUN_TIME,
    TEXT_INDEX,
    create_job_with_existing_sinks,
    logger,
    create_partitioned_passage_warehouse,
    create_passage_warehouse,
    read_tables,
    log_counts,
    read_stored_passages,
)
from pictolex.sources.tables import read_table
from pictolex.sources.warehouse import PARTITION, SEGMENT, Warehouse

FEBRUARY = datetime(2026, 2, 1, tzinfo=UTC)
MARCH = datetime(2026, 3, 1, tzinfo=UTC)
COLLECTION_TTL = timedelta(days=30)
# Candidate retrieval returns five times as many rows as a regular search, so it probes twice as many cells.
CANDIDATE_PROBES = 32

CONTENT_COLUMNS = ("id", "text", "article_id", "lang", "meta", "processed_at")


def collection_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's inserts and return each status: inserted, or rejected as invalid or a duplicate key."""
    batch = _read_changes(spark, data_dir, "insert").dropDuplicates(["change_id"])
    with create_passage_warehouse(spark, data_dir).transaction() as transaction:
        results, counts = writes.insert(
            transaction,
            "passages",
            writes.with_processed_time(batch),
            writes.CHANGE_ORDER,
        )
    log_counts("insert", counts)
    return results.select(
        "change_id", "id", coalesce("reason", lit("inserted")).alias("status")
    )


def collection_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's upserts by key and return the updated collection."""
    warehouse = create_passage_warehouse(spark, data_dir)
    batch = writes.with_processed_time(_read_changes(spark, data_dir, "upsert"))
    with warehouse.transaction() as transaction:
        log_counts(
            "upsert", writes.upsert(transaction, "passages", batch, writes.CHANGE_ORDER)
        )
    return read_stored_passages(warehouse, *CONTENT_COLUMNS, "norm")


def collection_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's deletes by key and return the remaining rows."""
    warehouse = create_passage_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        log_counts(
            "delete",
            writes.delete_keys(
                transaction, "passages", _read_changes(spark, data_dir, "delete")
            ),
        )
    return read_stored_passages(warehouse, "id", "article_id", "text", "norm")


def collection_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the stubs processed before February and return the remaining rows."""
    warehouse = create_passage_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        log_counts(
            "delete", writes.delete_where(transaction, "passages", _is_old_stub())
        )
    return read_stored_passages(warehouse, "id", "meta", "processed_at", "norm")


def collection_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log with last-write-wins semantics per id and return the updated collection."""
    warehouse = create_passage_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        log_counts(
            "merge",
            writes.apply_changes(
                transaction, "passages", read_table(spark, data_dir, "passage_changes")
            ),
        )
    return read_stored_passages(warehouse, *CONTENT_COLUMNS, "norm", "change_id")


def collection_add_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``url`` field for citations, backfill it from each passage's article and return the collection."""
    warehouse = create_passage_warehouse(spark, data_dir)
    latest_revisions = get_latest_per_key(
        read_table(spark, data_dir, "articles"), "article_id", REVISION_ORDER
    )
    with warehouse.transaction() as transaction:
        upkeep.add_field(transaction, "passages", Field("url", "string"))
    with warehouse.transaction() as transaction:
        log_counts(
            "fill",
            upkeep.backfill(
                transaction,
                "passages",
                latest_revisions.select("article_id", "url"),
                "article_id",
            ),
        )
    return read_stored_passages(warehouse, "id", "article_id", "text", "url", "norm")


def collection_partition_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partition sizes after creating 'es', dropping 'ru' and removing rows without a usable vector from 'en'."""
    warehouse = create_partitioned_passage_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        upkeep.create_partition(transaction, "passages", "es")
        upkeep.drop_partition(transaction, "passages", "ru")
        if "en" in transaction.table("passages").partitions:
            usable = transaction.read("passages").filter(
                (col(PARTITION) == "en") & is_usable("vector")
            )
            log_counts(
                "overwrite",
                upkeep.overwrite_partition(transaction, "passages", "en", usable),
            )
    return Collection(warehouse.snapshot(), "passages").partition_sizes()


def collection_alias_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alias's rows before and after switching it to a re-embedded collection, plus the retired rows."""
    warehouse = create_passage_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        upkeep.switch_alias(transaction, "live", "passages")
    with warehouse.transaction() as transaction:
        log_counts(
            "re-embed",
            upkeep.reembed(transaction, "live", "passages_hashed", HashingEncoder()),
        )
    before = warehouse.read("live")
    with warehouse.transaction() as transaction:
        upkeep.switch_alias(
            transaction, "live", "passages_hashed", retire_as="passages_retired"
        )
    phases = {
        "before": before,
        "after": warehouse.read("live"),
        "retired": warehouse.read("passages_retired"),
    }
    vector_stats = array_size("vector").alias("dim"), count_nonzero("vector").alias(
        "n_slots"
    )
    return union_with_label(phases, "phase").select("phase", "id", *vector_stats)


def collection_expire(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Expire rows older than the collection's TTL and return the remaining rows."""
    warehouse = create_passage_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        log_counts(
            "expiry", upkeep.expire_rows(transaction, "passages", now, COLLECTION_TTL)
        )
    return read_stored_passages(warehouse, "id", "processed_at", "norm")


def collection_index_sync(
    spark: SparkSession, data_dir: str, probes: int = CANDIDATE_PROBES
) -> DataFrame:
    """Run a hybrid search on the stored indexes after a merge, a delete and a TTL expiry have updated them."""
    changes, questions, stop_words = read_tables(
        spark, data_dir, "passage_changes", "questions", "stop_words"
    )
    warehouse = create_passage_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        log_counts(
            "text index",
            index_collection_texts(transaction, "passages", TEXT_INDEX, stop_words),
        )
        log_counts(
            "index", upkeep.rebuild_index(transaction, "passages", COSINE_IVF_INDEX)
        )
    with warehouse.transaction() as transaction:
        log_counts("merge", writes.apply_changes(transaction, "passages", changes))
    with warehouse.transaction() as transaction:
        log_counts("delete", writes.delete_where(transaction, "passages", _is_stub()))
    with warehouse.transaction() as transaction:
        log_counts(
            "expiry",
            upkeep.expire_rows(transaction, "passages", RUN_TIME, COLLECTION_TTL),
        )

    index = load_text_index(warehouse.snapshot(), TEXT_INDEX)
    candidate_lists = hybrid_lists(
        questions, _get_passage_collection(warehouse).probing(probes), stop_words, index
    )
    return fuse_by_rank(candidate_lists, QUESTION_KEY, TOP_K, scores_of=["lexical"])


def collection_auto_compact(
    spark: SparkSession, data_dir: str, segment_rows: int | None = None
) -> DataFrame:
    """Return each passage's segment before and after a large delete triggers compaction, with the compaction reason.

    The collection starts with one segment per day. ``segment_rows`` defaults to the largest segment's row count.
    """
    day = floor(unix_seconds("processed_at") / 86400).cast("string")
    passages = read_table(spark, data_dir, "passages").withColumn(
        SEGMENT, concat_ws("", lit("day"), day)
    )
    segment_rows = (
        segment_rows
        or passages.groupBy(SEGMENT).count().agg(F.max("count")).first()[0]
        or 1
    )
    warehouse = Warehouse.scratch(spark)
    policy = CompactionPolicy(segment_rows=segment_rows, min_small_segments=2)
    with warehouse.transaction() as transaction:
        create_collection(
            transaction, "passages", replace(PASSAGES_SPEC, compaction=policy)
        )
        add_rows(transaction, "passages", passages.hint("rebalance", SEGMENT))

    before = with_file_metadata(warehouse.read("passages"))
    ids_to_delete = (
        _read_changes(spark, data_dir, "delete")
        .select("id")
        .union(before.filter(_is_old_stub()).select("id"))
    )
    with warehouse.transaction() as transaction:
        log_counts("delete", writes.delete_keys(transaction, "passages", ids_to_delete))

    old_segments = before.select("id", col(SEGMENT).alias("segment_before"))
    reasons = warehouse.snapshot().table("passages").properties[REASONS_PROPERTY]
    reasons_df = spark.createDataFrame(
        list(reasons.items()), "segment_before string, reason string"
    )
    after = with_file_metadata(warehouse.read("passages")).select(
        "id", "text", norm("vector").alias("norm"), SEGMENT
    )
    joined = after.join(
        lookup_join(
            old_segments, reasons_df, ["segment_before"], row_key=["id"]
        ).fillna("none"),
        "id",
    )
    return joined.select(
        "id",
        "text",
        "norm",
        "reason",
        "segment_before",
        col(SEGMENT).alias("segment_after"),
    )


def collection_cluster_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the collection by vector similarity and return the cluster each passage is stored in."""
    warehouse = create_passage_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        log_counts("clustering", clustering.cluster(transaction, "passages"))
    return warehouse.read("passages").select("id", "cluster")


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, dimensions and vector quality metrics per partition of the text and image collections."""
    warehouse = create_partitioned_passage_warehouse(spark, data_dir)
    create_job_with_existing_sinks(spark, data_dir, warehouse)
    collections = list_collections(warehouse.snapshot())
    for collection in collections:
        logger.info("collection: %s", collection.describe())
    return union_all(collection.vector_health() for collection in collections)


def collection_group_by(
    spark: SparkSession, data_dir: str, max_groups: int = MAX_GROUPS
) -> DataFrame:
    """Aggregate passages by language and the dynamic field 'quality'."""
    aggregates = [
        count("*").alias("n_rows"),
        count_distinct("article_id").alias("n_articles"),
        avg(length("text")).alias("mean_chars"),
        F.max("processed_at").alias("last_processed_at"),
    ]
    keys = ["lang", dynamic.string_field("meta", "quality").alias("quality")]
    return _get_passage_collection(create_passage_warehouse(spark, data_dir)).group_by(
        keys, aggregates, max_groups
    )


def scalar_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English and German passages of at least 200 characters that were processed in February."""
    in_february = (col("processed_at") >= FEBRUARY) & (col("processed_at") < MARCH)
    condition = col("lang").isin("en", "de") & in_february & (length("text") >= 200)
    return _get_passage_collection(create_passage_warehouse(spark, data_dir)).query(
        condition, ["id", "article_id", "lang", "text"]
    )


def dynamic_field_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter on dynamic fields for good or featured passages with at least 500 views that were not written by a bot."""
    parsed = dynamic.json_fields("meta", "quality", "views", "tags", "origin")
    rows = select_once(read_table(spark, data_dir, "passages"), "id", fields=parsed)
    fields = col("fields")
    quality = dynamic.as_string(fields["quality"])
    views = dynamic.as_number(fields["views"])
    is_bot = dynamic.as_boolean(
        dynamic.get_variant_at_path(fields["origin"], "$.bot")
    ).eqNullSafe(True)
    return rows.filter(
        quality.isin("good", "featured") & (views >= 500) & ~is_bot
    ).select(
        "id",
        quality.alias("quality"),
        views.alias("views"),
        dynamic.as_string(dynamic.get_variant_at_path(fields["tags"], "$[0]")).alias(
            "first_tag"
        ),
        dynamic.as_string(
            dynamic.get_variant_at_path(fields["origin"], "$.dump")
        ).alias("dump"),
    )


def partition_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Vietnamese passages processed since February, scanning only the 'vi' partition."""
    collection = _get_passage_collection(
        create_partitioned_passage_warehouse(spark, data_dir)
    )
    fields = ["id", "article_id", "text", "processed_at", norm("vector").alias("norm")]
    return collection.query(col("processed_at") >= FEBRUARY, fields, partitions=["vi"])


def _is_stub() -> Column:
    return dynamic.string_field("meta", "quality") == "stub"


def _is_old_stub() -> Column:
    return (col("processed_at") < FEBRUARY) & _is_stub()


def _get_passage_collection(warehouse: Warehouse) -> Collection:
    return Collection(warehouse.snapshot(), "passages")


def _read_changes(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    return read_table(spark, data_dir, "passage_changes").filter(col("op") == op)
