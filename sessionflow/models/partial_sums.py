"""Distributed summation of per-partition vectors, shared by the model fitting code."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SCHEMA = "offset long, data binary"
# If the partial results exceed this total size, reduce them on the executors before collecting.
_MAX_COLLECTED_BYTES = 4 * 1024**2
_MIN_SLICE_LENGTH = 512
_MAX_SLICES = 256


def sum_over_partitions(
    df: DataFrame,
    num_partitions: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum ``partition_fn(batches)``, a vector of length ``size``, over all partitions.

    Large vectors are split into slices and reduced in parallel, so the driver collects a single
    vector regardless of the partition count. Values are serialized as ``dtype``.
    """
    step = max(_MIN_SLICE_LENGTH, math.ceil(size / _MAX_SLICES))

    def encode(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        data = pa.array(
            [values.astype(dtype).tobytes() for values in slices.values()], pa.binary()
        )
        return pa.record_batch(
            [pa.array(list(slices), pa.int64()), data], ["offset", "data"]
        )

    def sum_slices(slices: Iterable[tuple[int, bytes]]) -> dict[int, np.ndarray]:
        totals = {}
        for offset, data in slices:
            totals[offset] = totals.get(offset, 0) + np.frombuffer(data, dtype).astype(
                np.float64
            )
        return totals

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        yield encode(
            {offset: vector[offset : offset + step] for offset in range(0, size, step)}
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield encode(
            sum_slices(
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
        )

    partials_df = df.mapInArrow(compute_partials, _SCHEMA)
    if num_partitions * size * np.dtype(dtype).itemsize > _MAX_COLLECTED_BYTES:
        partials_df = partials_df.repartition("offset").mapInArrow(
            merge_partials, _SCHEMA
        )
    total = np.zeros(size)
    for offset, values in sum_slices(partials_df.collect()).items():
        total[offset : offset + len(values)] = values
    return total
