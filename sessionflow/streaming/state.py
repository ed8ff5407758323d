"""Helpers for Spark's stateful streaming operators.

Streaming aggregations combine rows before the shuffle, but ``dropDuplicates`` and
``applyInPandasWithState`` do not, and they cannot follow an aggregation. To limit skew from
high-volume users, their input is reduced map-side, one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Exceeds the difference in seconds between any two timestamps, even with a session gap added.
_TIME_UPPER_BOUND = 2**40
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # An executor has one store per partition, so limit their memory and disk overhead.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    # Tracking the row count would cost an extra lookup per write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a provider is already configured."""
    provider = spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None)
    added_keys = (
        []
        if provider
        else [key for key in _ROCKSDB_CONFIG if spark.conf.get(key, None) is None]
    )
    for key in added_keys:
        spark.conf.set(key, _ROCKSDB_CONFIG[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def deduplicate_arrow_batches(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch by ``keys``, keeping the greatest row by ``order_by``.

    Without ``order_by``, an arbitrary row is kept.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if order_by:
                batch = batch.sort_by([(name, "ascending") for name in order_by])
            indexed = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(len(batch))]
            )
            last_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "max")]
            )
            yield batch.take(last_indices["_place_max"].to_numpy())

    return df.mapInArrow(deduplicate, df.schema.toNullable())


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late the duplicates arrive."""
    return deduplicate_arrow_batches(stream, keys).dropDuplicates(list(keys))


def reduce_arrow_batches(
    df: DataFrame, reducer: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``reducer`` to each Arrow batch as a matrix. Columns must be non-null ``bigint``."""
    columns = df.columns

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                list(reducer(np.column_stack(batch.columns)).T), columns
            )

    return df.mapInArrow(reduce_batches, df.schema.toNullable())


def merge_spans(spans: np.ndarray, gap_seconds: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans into sessions, returning the sorted sessions and each span's session index.

    Spans and sessions are rows of (user ID, start, end), with times in seconds.
    """
    order = np.lexsort([spans[:, 1], spans[:, 0]])
    users, starts, ends = spans[order].T
    user_offsets = (
        np.cumsum(np.append(True, users[1:] != users[:-1])) * _TIME_UPPER_BOUND
    )
    running_end = np.maximum.accumulate(ends + user_offsets)
    is_start = np.append(
        True, (starts + user_offsets)[1:] - running_end[:-1] > gap_seconds
    )
    session_idx = np.empty(len(spans), np.int64)
    session_idx[order] = np.cumsum(is_start) - 1
    session_ends = (running_end - user_offsets)[np.roll(is_start, -1)]
    return (
        np.column_stack([users[is_start], starts[is_start], session_ends]),
        session_idx,
    )
