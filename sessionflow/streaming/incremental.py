"""Base class for incremental jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from sessionflow import scratch
from sessionflow.sources import files
from sessionflow.streaming import runner
from sessionflow.streaming.runner import Schedule
from sessionflow.streaming.tables import BatchTable


class IncrementalJob(ABC):
    """A stateful streaming query that incrementally updates the tables in ``folder``.

    The job can recover from an interruption at any point. Spark replays the micro-batch from the
    previous state, producing the same changes, and tables that already committed it are skipped.
    The ``output`` table is written last, so a batch is complete exactly when it is committed there.

    Each folder must use a single input mode: streaming (``follow``) or manual batches (``apply``).
    """

    output: BatchTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def follow(self, stream: DataFrame, schedule: Schedule = Schedule()) -> None:
        """Process a stream of input rows."""
        if self.output.has(0) and not runner.has_checkpoint(self.spark, self.folder):
            # A new stream restarts batch IDs at 0, so its batches would be skipped as committed.
            raise ValueError(
                f"{self.folder} holds batches, but no stream checkpoint to go on from"
            )
        self._run(stream, self.folder, schedule)

    def apply(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Process a batch of input rows. Batch IDs start at 0 and default to the next one.

        The batch is staged in the job's inbox table, which is then consumed as a stream. A batch ID
        that is already staged is not written again, so reapplying it is idempotent.
        """
        if runner.has_checkpoint(self.spark, self.folder):
            raise ValueError(f"{self.folder} is fed by a stream")
        inbox = self._table("inbox", batch_df.schema.toDDL())
        inbox.append(
            inbox.finished_batches() if batch_id is None else batch_id, batch_df
        )
        if files.exists(self.spark, f"{inbox.path}/batch={inbox.finished_batches()}"):
            # A later batch was interrupted during staging. Its retry will process the inbox.
            return
        staged_glob = f"{files.escape_glob(inbox.path)}/batch=*"
        stream = self.spark.readStream.schema(batch_df.schema).parquet(staged_glob)
        self._run(stream, f"{inbox.path}/_progress", Schedule())

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last committed batch."""

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Build the query that transforms the input stream into a stream of changes."""

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes, reading all of them exactly once."""
        self.output.append(batch_id, changes)

    def _run(self, stream: DataFrame, progress_dir: str, schedule: Schedule) -> None:
        def write_batch(changes: DataFrame, batch_id: int) -> None:
            if self.output.has(batch_id):
                # The batch is already committed, but must be evaluated for the state to advance.
                changes.write.format("noop").mode("append").save()
                return
            with scratch.scope(self.spark):
                self._store(changes, batch_id)

        writer = (
            self._changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
        )
        runner.run(writer, progress_dir, schedule)

    def _fix_settings(self, **settings: object) -> None:
        """Persist settings on first use, and raise if they later differ from the stored ones."""
        stored = self._as_first_used("settings", settings)
        if stored != settings:
            raise ValueError(
                f"{self.folder} was made with {stored}, not with {settings}"
            )

    def _as_first_used(self, name: str, values: dict) -> dict:
        path = f"{self.folder}/{name}.json"
        if not files.exists(self.spark, path):
            files.write_json(self.spark, path, values)
        return files.read_json(self.spark, path)

    def _table(self, name: str, schema: str, *partitioning: object) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, *partitioning)
