"""NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle

Batches = Iterable[pa.RecordBatch]

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several stretches laid end to end begins, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each item of several stretches laid end to end, the number of its stretch."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each offset and the next; the last offset is their end."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), np.result_type(values, np.int64))
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Which positions begin ``width`` items that cross none of the offsets."""
    lengths = np.diff(offsets)
    fitting = np.maximum(lengths - width + 1, 0)
    counts = np.column_stack([fitting, lengths - fitting]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), counts)


def sort_pairs(keys: np.ndarray, payload: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort two arrays of non-negative 64-bit integers by the first and then by the second."""
    shift = int(payload.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + shift > 63:
        order = np.lexsort([payload, keys])
        return keys[order], payload[order]
    packed = keys << shift | payload
    packed.sort()
    return packed >> shift, packed & ((1 << shift) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_int64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """The eight bytes from every position, and from the end, as integers; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries laid end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the items between each offset and the next."""
    ends = pa.array(offsets * items.itemsize).cast(pa.int32())
    buffers = [None, ends.buffers()[1], pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The items of lists laid end to end, and their offsets."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_numpy(values: pa.Array) -> np.ndarray:
    """An Arrow array without nulls as a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The stretches between ASCII white space of all texts, and each text's offset among them."""
    parts, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    filled = pc.binary_length(parts).to_numpy() > 0
    if filled.all():
        return parts, offsets
    return parts.filter(filled), offsets - np.searchsorted(
        np.flatnonzero(~filled), offsets
    )


def map_and_concat_parts(
    parts: pa.Array, offsets: np.ndarray, function: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Join the binary results of the parts between the offsets; equal parts are computed once."""
    coded = parts.dictionary_encode()
    data, ends = flatten_bytes(function(coded.dictionary).take(coded.indices))
    return to_binary_array(data, ends[offsets])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What ``split_words`` finds, as unsigned 64-bit hashes, without making a string of each."""
    data, offsets = flatten_bytes(texts)
    # A space before and after every text keeps its words apart from those of its neighbours.
    data = np.insert(data, offsets, ord(" "))
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[0::2]
    lengths = edges[1::2] - edges[0::2]
    chunks = sliding_int64_view(data, "<u8")
    hashes = mix64(lengths.view(np.uint64))
    longer = slice(None)
    for done in range(0, 32, 8):
        chunk = (
            chunks[starts[longer] + done]
            & _LOW_BYTE_MASKS[np.minimum(lengths[longer] - done, 8)]
        )
        hashes[longer] = mix64(mix64(hashes[longer] ^ chunk))
        longer = np.flatnonzero(lengths > done + 8)
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(data[starts[word] :][: lengths[word]])
    return hashes, starts.searchsorted(offsets + np.arange(len(offsets)))


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut strings or binaries into stretches of at most ``max_bytes``, or of one longer value."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def limit_batch_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``max_bytes`` in ``column``, or one row.

    Workers outlive their tasks, so what the allocators have kept is given back after each batch.
    """
    for batch in batches:
        for rows in slice_by_bytes(batch[column], max_bytes):
            yield batch[rows]
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def stream_groups(batches: Batches, column: str) -> Iterator[tuple[int, Batches]]:
    """Each value of an integer column that the rows are sorted by, with a stream of its rows."""
    pieces = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch[column].to_numpy()))
    )
    return groupby(pieces, lambda piece: piece[column][0].as_py())


def rebatch_by_group(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``column``, in batches that cut no group. Groups must be of bounded size."""
    held = None
    for batch in filter(len, batches):
        rows = batch if held is None else pa.concat_batches([held, batch])
        last = run_offsets(rows[column].to_numpy())[-2]
        if last:
            yield rows[:last]
        held = rows[last:]
    if held is not None:
        yield held


def bundle_rows(rows: pa.RecordBatch, bucket: np.ndarray) -> pa.RecordBatch:
    """One row for each ``bucket``, whose columns list the values of the rows that go there.

    A shuffle costs far more for a row than for a list item, so many small rows travel this way.
    """
    bucket, order = sort_pairs(bucket.astype(np.int64), np.arange(len(rows)))
    offsets = run_offsets(bucket)
    lists = [
        pa.ListArray.from_arrays(offsets, column.take(order)) for column in rows.columns
    ]
    numbers = pa.array(bucket[offsets[:-1]], pa.int32())
    return pa.record_batch([numbers, *lists], ["bucket", *rows.column_names])


def bundle_schema(schema: pa.Schema) -> pa.Schema:
    """The schema of the bundles of rows of ``schema``."""
    return pa.schema(
        {"bucket": pa.int32()} | {f.name: pa.list_(f.type) for f in schema}
    )


def unbundle_rows(bundles: pa.RecordBatch) -> pa.RecordBatch:
    """The rows that some bundles hold."""
    names = [field.name for field in bundles.schema if pa.types.is_list(field.type)]
    return pa.record_batch([bundles[name].flatten() for name in names], names)


class BroadcastByValue:
    """Broadcasts an object together with its class, so executors need no copy of the package."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
