"""Spark runtime utilities: session setup, shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import SharedPath

T = TypeVar("T")

SESSION_DEFAULTS = {
    # Adaptive query execution sizes shuffle partitions and handles any skew that the jobs do not salt.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A load runs many short queries: cache their generated code and disable features that only notebooks need.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Hashed IDs and amounts compress poorly with Snappy, which has no entropy coding.
PARQUET_COMPRESSION = "zstd"

# Scratch paths allocated inside the innermost ``scratch_scope``.
_SCRATCH_SCOPE: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def start_session(
    name: str = "tillhouse", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. All jobs also accept a user-provided session."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(config or {})})
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        base_dir = _local_scratch_dir()
    path = f"{base_dir.rstrip('/')}/tillhouse-{sc.applicationId}/{label}-{uuid.uuid4().hex}"
    if (scoped_paths := _SCRATCH_SCOPE.get()) is not None:
        scoped_paths.append(path)
    return path


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch directories on exit, so they do not accumulate in long-running jobs."""
    scoped_paths: list[str] = []
    token = _SCRATCH_SCOPE.set(scoped_paths)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for path in scoped_paths:
            SharedPath(spark, path).remove()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    The result has no lineage and survives executor loss. Spark also knows its size on disk, so a join
    broadcasts it only if it is below ``spark.sql.autoBroadcastJoinThreshold``. Above that, Spark can split
    the other side's skewed partitions, which it cannot do when joining directly to an aggregation.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, label)
    frame.write.parquet(path, compression=PARQUET_COMPRESSION)
    return spark.read.schema(frame.schema).parquet(path)


def size_in_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions. For a plain scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key if it has so few input splits that most cores would be idle.

    This happens with a small batch or a few unsplittable files. Larger inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() * 3 <= cores else df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs use the cores that large jobs leave idle.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
