"""Scratch space in the cluster's shared folder, ``spark.checkpoint.dir``.

What is written there outlives any executor, unlike cached blocks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import ManagedFolder

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_intermediates: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "intermediates", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output path: ``target`` if set, otherwise a new scratch folder for a dry run."""
    return (
        target
        or ManagedFolder(spark, get_shared_folder(spark), "tillhouse-output").path
    )


def materialize(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates lineage, gives downstream readers a stable snapshot and gives Spark accurate size statistics.
    ``like`` is a stored table of similar size whose partition count caps the number of output files.
    """
    if like is not None:
        rows = rows.coalesce(max(like.rdd.getNumPartitions(), 1))
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark), "tillhouse-step")
    if (scratch_folders := _intermediates.get()) is not None:
        scratch_folders.append(folder)
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the folders that :func:`materialize` writes within this context and delete them on exit."""
    scratch_folders: list[ManagedFolder] = []
    token = _intermediates.set(scratch_folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in scratch_folders:
            folder.remove()
