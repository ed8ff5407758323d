"""Exactly-once streaming sink that appends to a plain Parquet directory.

Spark's file sink keeps a metadata log in the output directory, and readers ignore files that are
not in the log, which would hide any existing data. In this sink each task publishes its own file on
commit, with the stream ID and micro-batch ID in the file name. There is no staging step, and the
driver moves no files.

An interruption can leave a batch partially published. When Spark replays the batch, only the rows
missing from its published files are appended. Published files are never replaced, so downstream
streams see no duplicates either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sessionflow.sources import files
from sessionflow.streaming import runner
from sessionflow.streaming.runner import Schedule

_PUBLISH_ON_TASK_COMMIT = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def append_stream(
    stream: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> None:
    """Append a stream's rows to ``folder``. Only one stream may write to it at a time."""
    spark, progress_dir = stream.sparkSession, f"{folder}/_collector"
    stream_id = None

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal stream_id
        # Only the first batch of a run can be a replay of a partially written batch.
        is_first_batch = stream_id is None
        stream_id = stream_id or runner.read_stream_id(spark, progress_dir)
        basename = f"part-{stream_id}-{batch_id}"
        published_glob = f"{files.escape_glob(folder)}/{basename}-*"
        if is_first_batch and files.has_glob_match(spark, published_glob):
            batch_df = batch_df.exceptAll(
                batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                    published_glob
                )
            )
        options = {**_PUBLISH_ON_TASK_COMMIT, "mapreduce.output.basename": basename}
        batch_df.write.options(**options).parquet(folder, mode="append")

    runner.run(stream.writeStream.foreachBatch(write_batch), progress_dir, schedule)
