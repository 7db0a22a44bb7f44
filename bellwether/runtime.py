"""Helpers for Spark session setup, shared scratch storage, checkpointing, caching and partition sizing."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# These settings only affect performance and cleanup, never results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_PARSE_TASK_BYTES = 128 * 2**10
ROW_GROUP_BYTES = 128 * 2**20
# A bar takes about 12 bytes in Parquet, up to four times that in a shuffle, and hundreds in aggregations and sorts.
HISTORY_TASK_BYTES = 16 * 2**20
SHUFFLE_GROWTH = 4
SORT_TASK_ROWS = 400_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName("bellwether")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="bellwether-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/bellwether-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregate(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and compute a SQL aggregate in the same pass. Retried tasks may be counted twice."""
    observation = Observation()
    return checkpoint_rows(
        rows.observe(observation, F.expr(agg_expr).alias("value"))
    ), observation.get.get("value")


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` like :func:`checkpoint_rows`, but as Parquet, so joins are planned with the actual size."""
    scratch_dir = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate Catalyst uses for broadcast decisions. It greatly overestimates after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_for_parsing(
    rows: DataFrame, min_task_bytes: int = MIN_PARSE_TASK_BYTES
) -> DataFrame:
    """Repartition a medium-sized scan across cores before expensive parsing. Tiny and large scans are unchanged.

    Text compresses so well that a few Parquet row groups can take minutes to parse.
    """
    if rows.isStreaming:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(parallelism, size_bytes // min_task_bytes)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * ROW_GROUP_BYTES
        else rows
    )


def limit_scan_partition_size(rows: DataFrame) -> DataFrame:
    """Limit the session's partitions to about ``HISTORY_TASK_BYTES`` for a history scan, and return ``rows`` as is.

    A longer history then produces more tasks instead of larger ones, in the scan and after every shuffle. Spark reads
    the settings at execution time, so they are not restored. Stricter settings are kept, and a small scan is a no-op.
    """
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    if size_bytes <= HISTORY_TASK_BYTES:
        return rows
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for conf_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        if to_bytes(spark.conf.get(conf_key)) > HISTORY_TASK_BYTES:
            spark.conf.set(conf_key, HISTORY_TASK_BYTES)
    num_partitions = SHUFFLE_GROWTH * size_bytes // HISTORY_TASK_BYTES
    if (
        num_partitions
        > spark._jsparkSession.sessionState().conf().numShufflePartitions()
    ):
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
        )
    return rows


def partitioned_for_sorts(rows: DataFrame, key: str, sized_by: DataFrame) -> DataFrame:
    """Repartition by ``key``, with one partition per ``SORT_TASK_ROWS`` rows of ``sized_by`` (counted eagerly).

    Sorts hold rows uncompressed. Adaptive execution sizes partitions by compressed bytes, so it would give a task
    several times as many rows when values repeat, as the prices of a thinly traded stock do.
    """
    num_partitions = math.ceil(sized_by.count() / SORT_TASK_ROWS)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_partitions, parallelism), key)
        if num_partitions > 1
        else rows.repartition(key)
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
