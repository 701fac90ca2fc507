"""Spark runtime utilities: session setup, shared scratch storage and package distribution to executors."""

from __future__ import annotations

import functools
import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrow_udf, count
from pyspark.sql.types import DataType, StructField, StructType

from pictolex.sources.storage import Location

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many small plans and streams repeat them, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Rows with vectors are kilobytes wide and take twice as long to read at Spark's default batch size.
BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster size, catalogs and storage credentials come from the Spark configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return apply_batch_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_batch_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``BATCH_SETTINGS`` not already set and return the session. These do not affect query results."""
    for key, value in BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def once_per_application(
    setup: Callable[[SparkSession], Any],
) -> Callable[[SparkSession], Any]:
    """Decorate ``setup`` to run on first use in each Spark application and cache its result."""
    results: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
    lock = threading.Lock()

    @functools.wraps(setup)
    def wrapper(spark: SparkSession) -> Any:
        with lock:
            if spark.sparkContext not in results:
                results[spark.sparkContext] = setup(spark)
            return results[spark.sparkContext]

    return wrapper


@once_per_application
def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"file:{Path(tempfile.gettempdir()).resolve()}"
    root = Location(spark, shared_dir).new_temporary_folder("pictolex").address
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused address below ``spark.checkpoint.dir`` that lasts as long as the application."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def distribute_archive(
    spark: SparkSession, suffix: str, members: Mapping[str, bytes]
) -> str:
    """Write a zip archive to storage shared by all executors and return its URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, content in members.items():
            archive.writestr(member, content)
    target = Location(spark, f"{new_scratch_path(spark, 'pictolex')}.{suffix}")
    target.create(buffer.getvalue())
    return target.address


@once_per_application
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already loaded from an archive."""
    package = Path(__file__).parent
    if package.is_dir():
        members = {
            str(file.relative_to(package.parent)): file.read_bytes()
            for file in package.rglob("*.py")
        }
        spark.sparkContext.addPyFile(distribute_archive(spark, "zip", members))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def batch_udf(
    func: Callable[..., pa.Array], return_type: DataType
) -> Callable[..., Column]:
    """Ship this package to the executors and wrap ``func`` as an Arrow UDF.

    The UDF is marked non-deterministic only to stop Catalyst from re-evaluating it for each filter on its result.
    """
    ship_package(SparkSession.active())
    return arrow_udf(func, return_type).asNondeterministic()


def build_output_schema(
    rows: DataFrame, columns: Iterable[str], **added: DataType
) -> StructType:
    """Build a schema from the given ``columns`` of ``rows`` followed by the ``added`` columns, all nullable."""
    types = {name: rows.schema[name].dataType for name in columns} | added
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect the row count ``n`` and the named aggregates in the same pass."""
    observation = Observation()
    metrics = [
        column.alias(name) for name, column in {"n": count("*"), **aggregates}.items()
    ]
    return materialize(rows.observe(observation, *metrics)), observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in threads so their Spark jobs execute concurrently, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for ``rows``, which is derived from file sizes without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_broadcast_hint(rows: DataFrame) -> bool:
    """Return whether ``rows`` has a top-level broadcast hint, as added by ``F.broadcast``."""
    plan = rows._jdf.queryExecution().analyzed()
    return plan.nodeName() == "ResolvedHint" and "broadcast" in plan.hints().toString()


def scans_files(rows: DataFrame) -> bool:
    return len(rows._jdf.inputFiles()) > 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The most bytes that may be sent to every executor: ``spark.sql.autoBroadcastJoinThreshold``."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use every core. Larger inputs are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if _underutilizes_cores(rows, cores) else rows


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before expensive work, preventing Spark from coalescing a small input into one task."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if _underutilizes_cores(rows, cores)
        else rows.repartition(key)
    )


def _underutilizes_cores(rows: DataFrame, cores: int) -> bool:
    max_partition_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return estimate_size_bytes(rows) < cores * max_partition_bytes // 4
