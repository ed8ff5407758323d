"""Intermediate tables in the cluster's shared checkpoint folder.

DataFrames that are reused or have a long lineage are materialized as Parquet under
``spark.checkpoint.dir``. Unlike cached blocks, these tables survive executor loss, and they give
Spark accurate size statistics for planning downstream joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sessionflow.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="sessionflow-")
    file_system, hadoop_path = files.locate(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch folder, deleted when the enclosing ``scope`` or Spark exits."""
    folder = f"{_get_shared_root(spark).rstrip('/')}/sessionflow-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.locate(spark, folder)
    file_system.mkdirs(hadoop_path)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        tracked_folders.append(folder)
    return folder


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, by default in the same Spark session.

    Pass a different ``reader`` for the output of a stateful stream, whose session has AQE disabled.
    """
    spark = reader or rows.sparkSession
    path = f"{create_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch folders created inside the block and delete them on exit."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            file_system, hadoop_path = files.locate(spark, folder)
            file_system.delete(hadoop_path, True)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scope`` for a multi-step job and yield a ``materialize`` whose output outlives it.

    Shuffle files are cleaned up after each step, so the job only needs enough disk space for its
    largest step rather than for all steps combined.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with scope(spark):
            yield materialize_in_outer_scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
