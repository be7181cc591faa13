"""SparkSession setup for the CLI, partition sizing, and concurrent execution of actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    # A job compiles more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs about 20 JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates based on compressed files are far too low for these tables, so defer all but
    # the smallest broadcast joins to AQE, which uses runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; resource sizing is left to the cluster."""
    settings = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = (
        SparkSession.builder.appName("stressledger").config(map=settings).getOrCreate()
    )
    set_defaults(spark, DEFAULT_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting that the cluster or the caller has not already set."""
    for key in settings.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, settings[key])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without executing it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Choose a partition count for a stage that is expensive relative to its input size."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, estimate_size_bytes(df) // bytes_per_task
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets a small report use the cores that a large write leaves idle. If an action fails, the
    others run to completion before its exception is raised.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]
