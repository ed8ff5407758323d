"""Helpers for reading file streams and running streaming queries on a schedule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sessionflow.sources import files
from sessionflow.sources.schemas import INPUT_SCHEMAS

_CHECKPOINT_DIR = "checkpoint"


@dataclass(frozen=True)
class Schedule:
    """Trigger and timeout settings. By default a query processes the available files and stops.

    Attributes:
        poll_seconds: If set, keep running and poll for new files at this interval.
        run_seconds: Stop after this long. If unset, a polling query runs until interrupted.
    """

    poll_seconds: float | None = None
    run_seconds: float | None = None


def read_input_stream(
    spark: SparkSession, table: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table's Parquet files as a stream, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def has_checkpoint(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a streaming checkpoint."""
    return files.exists(spark, f"{folder}/{_CHECKPOINT_DIR}")


def read_stream_id(spark: SparkSession, folder: str) -> str:
    """Read the query ID from the checkpoint in ``folder``. The ID is stable across restarts."""
    return files.read_json(spark, f"{folder}/{_CHECKPOINT_DIR}/metadata")["id"]


def run(writer: DataStreamWriter, folder: str, schedule: Schedule = Schedule()) -> None:
    """Run a streaming query, checkpointing under ``folder`` so that the next run can resume."""
    if schedule.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.poll_seconds} seconds")
    query = writer.option("checkpointLocation", f"{folder}/{_CHECKPOINT_DIR}").start()
    try:
        query.awaitTermination(schedule.run_seconds)
    finally:
        query.stop()
