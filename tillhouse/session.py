"""Utilities for creating Spark sessions and running independent actions concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Target compressed input size per aggregation task. Rows take roughly 20x more space in memory.
TASK_BYTES = 8 * 2**20

# These settings only improve performance and reduce console output; job results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default configuration, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def build_shuffle_capped_session(
    spark: SparkSession, at_most: int | None
) -> SparkSession:
    """Return a session based on ``spark`` with shuffle partitions capped at ``at_most``. ``spark`` is not modified."""
    if at_most is None or get_shuffle_partitions(spark) <= at_most:
        return spark
    return _clone_session(spark, {SHUFFLE_PARTITIONS_KEY: at_most})


def build_session_for_input_size(
    spark: SparkSession, stored_bytes: int
) -> SparkSession:
    """Return a session that scales task count, rather than task size, with the input. ``spark`` is not modified.

    Intended for high-cardinality aggregations, where each task holds nearly one group per row in memory.
    """
    if stored_bytes <= TASK_BYTES:
        return spark
    sql_conf = spark._jsparkSession.sessionState().conf()
    advisory_bytes = sql_conf.getConf(
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    overrides = {
        SHUFFLE_PARTITIONS_KEY: max(
            get_shuffle_partitions(spark), stored_bytes // TASK_BYTES + 1
        ),
        "spark.sql.files.maxPartitionBytes": min(
            sql_conf.filesMaxPartitionBytes(), TASK_BYTES
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            advisory_bytes, TASK_BYTES
        ),
    }
    return _clone_session(spark, overrides)


def _clone_session(spark: SparkSession, changed: Mapping[str, Any]) -> SparkSession:
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **changed}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``step`` to each item concurrently; see :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(step, item) for item in items))
