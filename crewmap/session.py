"""Spark session setup and helpers that depend on the cluster configuration."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has the statistics needed for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams run for months, so Spark must clean up the checkpoints of completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default keeps all streaming state on the heap, which a backlog of reports would exhaust.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a call site for every column expression adds seconds to a one-minute cycle.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A cycle generates several hundred classes; with the default cache size of 100, all are recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Concurrent steps can race to initialize the checkpoint directory and must all get the same path.
_SHARED_FOLDER_LOCK = threading.Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the jobs' tuned defaults and any overrides."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("crewmap").config(map=config).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = context.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or f"/{urlparse(configured_dir).path.strip('./')}/" not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="crewmap-"))
        return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_observed(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute named SQL aggregates in the same pass."""
    observation = Observation()
    checkpointed = materialize(df.observe(observation, *map(expr, aggregates)))
    return checkpointed, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    checkpointed, metrics = materialize_observed(df, "count(*) AS rows")
    return checkpointed, metrics["rows"]


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back.

    A checkpoint inherits its plan's size estimate, which grows without bound across iterative
    joins. A Parquet table reports its actual size, so loops use this instead.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's input size from plan statistics. Inputs of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def ensure_parallelism(df: DataFrame, partition_key: str = "payload_id") -> DataFrame:
    """Repartition a DataFrame that has too few partitions, so that expensive processing uses all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > cores
        else df.repartition(cores, partition_key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
