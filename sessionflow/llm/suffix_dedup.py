"""Exact substring deduplication using suffix arrays.

A *window* is the substring of ``min_bytes`` bytes at a given position in a document.

1. Read the corpus in shards. Each shard's suffix array and longest common prefix (LCP) array
   identify its duplicate windows. Only the first occurrence goes to the next stage, so a shard
   emits one candidate per distinct window.
2. Assign each remaining window an *anchor* (minimizer), the minimum hash of its short substrings.
   Equal windows have equal anchors, so a window whose anchor is unique in the corpus needs no
   further comparison. Adjacent windows usually share an anchor and are grouped into one *segment*.
3. Shuffle the bytes of the remaining segments into buckets by anchor. Within each bucket,
   suffix-sort the shards in corpus order and merge each into the earlier ones by binary search.

Hashes only select candidates for byte comparison, and shards are never compared all-to-all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sessionflow.llm import arrays
from sessionflow.llm.arrays import Batches
from sessionflow.llm.corpus import DOCUMENT_KEY_COLUMNS, prepare_corpus, remove_spans
from sessionflow.llm.matching import find_duplicate_entries
from sessionflow.scratch import materialize, workspace

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 2**_POSITION_BITS - 1
_INITIAL_DEPTH = 5
_LANE_LENGTH = 32
_SHARDS_PER_BUCKET = 1.5
_SEGMENTS_PER_WINDOW_WIDTH = 3

_POSITION_FIELDS = dict.fromkeys([*DOCUMENT_KEY_COLUMNS, "start"], pa.int64())
_SPAN_SCHEMA = pa.schema(_POSITION_FIELDS | {"stop": pa.int64()})
_SEGMENT_SCHEMA = pa.schema(
    _POSITION_FIELDS | {"windows": pa.int32(), "fingerprint": pa.int64()}
)
_EXCERPT_SCHEMA = pa.schema(
    _POSITION_FIELDS | {"anchor": pa.int64(), "data": pa.binary()}
)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return all suffix positions in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes that share a prefix of ``depth`` bytes form a group. Each pass sorts the groups that
    are still tied by the rank of the suffix ``depth`` bytes ahead, which doubles the depth.
    """
    size, depth = len(data), _INITIAL_DEPTH
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = np.arange(size)
    # Include the unpadded length so a short suffix sorts before a longer one that continues with zeros.
    low_bits = np.minimum(size - slots, depth) << _POSITION_BITS | slots
    keys = arrays.sliding_int64_view(data, ">u8")[:size] & np.uint64(
        2**64 - 2**24
    ) | low_bits.view(np.uint64)
    while len(keys):
        keys.sort()
        suffixes = keys.view(np.int64) & MAX_SHARD_BYTES
        is_run_start = arrays.run_start_mask(keys >> _POSITION_BITS)
        groups = np.maximum.accumulate(slots * is_run_start) + 1
        suffix_array[slots], rank[suffixes] = suffixes, groups.astype(np.int32)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            groups[tied] << _POSITION_BITS | rank[suffixes + depth]
        ) << _POSITION_BITS | suffixes
        depth *= 2
    return suffix_array


def _count_matching_bytes(xor_diff: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~xor_diff & (xor_diff - np.uint64(1))) >> 3


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit`` bytes.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one per suffix, so comparison
    resumes from there. The text is split into lanes that are processed in vectorized steps.
    """
    size = len(data)
    words = arrays.sliding_int64_view(data, "<u8").copy()
    predecessors = np.full(size + -size % _LANE_LENGTH, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1].astype(np.int32)
    predecessors = predecessors.reshape(-1, _LANE_LENGTH).T.astype(np.int64, order="C")
    lcp = np.empty(predecessors.shape, np.int32)
    current = np.arange(0, size, _LANE_LENGTH)
    match_len = np.zeros_like(current)
    for step, previous in enumerate(predecessors):
        max_len = np.minimum(size - np.maximum(current, previous), limit)
        match_len = np.minimum(np.maximum(match_len - 1, 0), max_len)
        increment = _count_matching_bytes(
            words[current + match_len] ^ words[previous + match_len]
        )
        match_len += increment
        lanes = np.flatnonzero((increment == 8) & (match_len < max_len))
        while len(lanes):
            offsets = match_len[lanes]
            increment = _count_matching_bytes(
                words[current[lanes] + offsets] ^ words[previous[lanes] + offsets]
            )
            match_len[lanes] = offsets = offsets + increment
            lanes = lanes[(increment == 8) & (offsets < max_len[lanes])]
        lcp[step] = match_len = np.minimum(match_len, max_len)
        current = np.minimum(current + 1, size)
    return lcp.T.ravel()[suffix_array]


def find_distinct_windows(
    data: np.ndarray, eligible: np.ndarray, width: int
) -> np.ndarray:
    """Return the first eligible position of each distinct ``width``-byte window, in suffix order."""
    suffix_array = build_suffix_array(data)
    window_ids = np.cumsum(
        build_lcp_array(data, suffix_array, width) < width, dtype=np.int32
    )
    eligible_indices = np.flatnonzero(eligible[suffix_array])
    positions = suffix_array[eligible_indices]
    is_run_start = arrays.run_start_mask(window_ids[eligible_indices])
    first_positions = positions[is_run_start]
    dup_indices = np.flatnonzero(~is_run_start)
    np.minimum.at(
        first_positions,
        dup_indices - np.arange(1, len(dup_indices) + 1),
        positions[dup_indices],
    )
    return first_positions


class MergedWindows:
    """Sparse suffix array of the distinct ``width``-byte windows across multiple shards."""

    def __init__(self, width: int) -> None:
        self._width = width
        self._data = np.empty(0, np.uint8)
        self._starts = np.empty(0, np.int64)
        self._heads = np.empty(0, np.uint64)

    def _windows(self, data: np.ndarray) -> np.ndarray:
        return np.ndarray(
            len(data) - self._width + 1, f"S{self._width}", data, strides=1
        )

    def merge(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merge a shard's distinct windows and return the start positions of the new ones.

        ``starts`` must be in suffix order. Each insertion point is found by binary search, first on
        the eight-byte prefix and then on the full window.
        """
        prefixes = arrays.sliding_int64_view(data, ">u8")[starts].astype(np.uint64)
        low = self._heads.searchsorted(prefixes)
        high = self._heads.searchsorted(prefixes, "right")
        is_new = np.ones(len(starts), bool)
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            existing = self._windows(self._data)[self._starts[middle]]
            incoming = self._windows(data)[starts[pending]]
            differs = (
                (existing.view(np.uint8) != incoming.view(np.uint8))
                .reshape(len(existing), -1)
                .any(1)
            )
            is_new[pending] = differs
            pending = pending[differs]
            middle = middle[differs]
            is_greater = existing[differs] < incoming[differs]
            low[pending[is_greater]], high[pending[~is_greater]] = (
                middle[is_greater] + 1,
                middle[~is_greater],
            )
            pending = pending[low[pending] < high[pending]]
        if is_new.any():
            self._starts = np.insert(
                self._starts, low[is_new], self._keep(data, starts[is_new])
            )
            self._heads = np.insert(self._heads, low[is_new], prefixes[is_new])
        return starts[is_new]

    def _keep(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Buffer the shard, or only its new windows if smaller, and return their buffer offsets."""
        if len(starts) * self._width < len(data):
            data = self._windows(data)[starts].view(np.uint8)
            starts = np.arange(len(starts)) * self._width
        starts = starts + len(self._data)
        self._data = np.concatenate([self._data, data])
        return starts


class _Shard:
    """Document chunks, each with a ``start`` offset and ``data``, concatenated in corpus order."""

    def __init__(self, chunks: pa.RecordBatch, width: int) -> None:
        self.pieces = chunks
        self.data, self.offsets = arrays.flatten_bytes(chunks["data"])
        self.eligible = arrays.window_start_mask(self.offsets, width)
        self.firsts = find_distinct_windows(self.data, self.eligible, width)

    def all_but(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of window start positions, excluding ``starts``."""
        mask = self.eligible.copy()
        mask[starts] = False
        return mask

    def locate(self, positions: np.ndarray) -> tuple[list[pa.Array], np.ndarray]:
        """Map shard positions to document keys and byte offsets within those documents."""
        chunk_indices = self.offsets.searchsorted(positions, "right") - 1
        shift = self.pieces["start"].to_numpy() - self.offsets[:-1]
        return (
            self.pieces.select(DOCUMENT_KEY_COLUMNS).take(chunk_indices).columns,
            positions + shift[chunk_indices],
        )


def _find_label_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal nonzero labels."""
    offsets = arrays.run_offsets(labels)
    nonzero_runs = np.flatnonzero(labels[offsets[:-1]])
    return offsets[nonzero_runs], np.diff(offsets)[nonzero_runs]


def _compute_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position and the position of each window's minimizer."""
    hashes = arrays.mix64(arrays.sliding_int64_view(data, "<u8")[: len(data) - 7])
    length = 8
    while 5 * length <= width:
        hashes = arrays.mix64(hashes[:-length]) + hashes[length:]
        length = 2 * length
    hashes = arrays.mix64(hashes).view(np.int64)
    min_keys = hashes & ~MAX_SHARD_BYTES | np.arange(len(hashes))
    covered, n_candidates = 1, width - length + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return hashes, min_keys & MAX_SHARD_BYTES


def _iter_document_shards(
    batches: Batches, width: int, shard_bytes: int
) -> Iterator[_Shard]:
    for batch in arrays.limit_batch_bytes(batches, "data", shard_bytes):
        if len(batch) > 1:
            batch = batch.sort_by(
                [(name, "ascending") for name in DOCUMENT_KEY_COLUMNS]
            )
            batch = batch.filter(arrays.run_start_mask(batch["key"].to_numpy()))
            yield _Shard(batch.append_column("start", pa.repeat(0, len(batch))), width)
            continue
        doc_keys = batch.select(DOCUMENT_KEY_COLUMNS).to_pydict()
        data = batch["data"][0].as_py()
        for start in range(0, len(data) - width + 1, shard_bytes - width + 1):
            chunk = {"start": [start], "data": [data[start : start + shard_bytes]]}
            yield _Shard(pa.record_batch(doc_keys | chunk), width)


def _find_anchor_segments(
    width: int, shard_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield window segments with their anchor, or a null anchor for duplicates within a shard."""
    for shard in _iter_document_shards(batches, width, shard_bytes):
        is_duplicate = shard.all_but(shard.firsts)
        hashes, anchor_positions = _compute_minimizers(shard.data, width)
        new_starts, new_counts = _find_label_runs(
            (anchor_positions + 1)
            * (shard.eligible ^ is_duplicate)[: len(anchor_positions)]
        )
        dup_starts, dup_counts = _find_label_runs(is_duplicate)
        anchors = [
            pa.array(hashes[anchor_positions[new_starts]]),
            pa.nulls(len(dup_starts), pa.int64()),
        ]
        doc_keys, start = shard.locate(np.concatenate([new_starts, dup_starts]))
        n_windows = np.concatenate([new_counts, dup_counts])
        yield pa.record_batch(
            [*doc_keys, start, n_windows, pa.concat_arrays(anchors)], _SEGMENT_SCHEMA
        )


def _extract_excerpts(
    width: int, shard_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of candidate segments, splitting those with no anchor into single windows."""
    for batch in arrays.limit_batch_bytes(batches, "data", shard_bytes):
        segments, offsets = arrays.flatten_lists(batch["wanted"])
        segments = list(zip(*(field.to_pylist() for field in segments.flatten())))
        documents = zip(
            *batch.select([*DOCUMENT_KEY_COLUMNS, "data"]).to_pydict().values()
        )
        rows = []
        for (rank, key, data), list_start, list_stop in zip(
            documents, offsets, offsets[1:]
        ):
            covered_end = 0
            for start, n_windows, anchor in segments[list_start:list_stop]:
                # Rows of the same document in different shards may produce overlapping segments.
                start, covered_end = max(start, covered_end), max(
                    start + n_windows, covered_end
                )
                step = 1 if anchor is None else n_windows
                for position in range(start, covered_end, step):
                    stop = min(position + step, covered_end) + width - 1
                    rows.append((rank, key, position, anchor, data[position:stop]))
        yield pa.record_batch(list(map(list, zip(*rows))), _EXCERPT_SCHEMA)


def _merge_buckets(
    width: int, shard_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield spans that duplicate an earlier window. Each bucket's excerpts must be in corpus order."""
    for _, bucket in arrays.stream_groups(batches, "bucket"):
        seen_windows = MergedWindows(width)
        for batch in arrays.limit_batch_bytes(bucket, "data", shard_bytes):
            # Duplicate excerpts add no new suffixes, so they can skip the sort.
            codes = batch["data"].dictionary_encode().indices.to_numpy()
            is_first = arrays.run_start_mask(np.maximum.accumulate(codes))
            yield batch.select(_SPAN_SCHEMA.names).filter(~is_first).cast(_SPAN_SCHEMA)
            shard = _Shard(batch.filter(is_first), width)
            starts, counts = _find_label_runs(
                shard.all_but(seen_windows.merge(shard.data, shard.firsts))
            )
            doc_keys, start = shard.locate(starts)
            yield pa.record_batch(
                [*doc_keys, start, start + counts + width - 1], _SPAN_SCHEMA
            )


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 2**17,
    max_anchor_uses: int = 2**16,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a previous document or at a lower offset in the same one. Substrings may
    overlap, never cross document boundaries, and are matched against the original input. Returns
    the same columns as ``remove_spans``.

    Null, empty and short texts are unchanged, and texts longer than a shard are read in overlapping
    chunks. Duplicate rows count as one document, so they are not deduplicated against each other.
    Null ids sort last, and documents with the same id are ordered by a hash. Other columns are
    passed through, and empty input gives an empty result.

    ``shard_bytes`` and ``max_anchor_uses`` do not affect the result. To limit skew, windows whose
    anchor occurs more than ``max_anchor_uses`` times are bucketed individually by content hash.
    """
    if not 8 <= min_bytes <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(f"need 8 <= min_bytes <= shard_bytes <= {MAX_SHARD_BYTES}")
    corpus = (
        prepare_corpus(docs)
        .select(*DOCUMENT_KEY_COLUMNS, F.col("text").cast("binary").alias("data"))
        .where(F.octet_length("data") >= min_bytes)
    )
    corpus_bytes = corpus.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    estimated_segments = _SEGMENTS_PER_WINDOW_WIDTH * corpus_bytes / min_bytes
    n_windows = F.col("windows").cast("long")

    with workspace(docs.sparkSession) as persist_result:
        find_segments = partial(_find_anchor_segments, min_bytes, shard_bytes)
        segments = materialize(
            find_duplicate_entries(
                corpus, find_segments, _SEGMENT_SCHEMA, estimated_segments
            )
        )
        intra_shard_spans = segments.where(F.col("fingerprint").isNull()).select(
            *DOCUMENT_KEY_COLUMNS,
            "start",
            (F.col("start") + n_windows + min_bytes - 1).alias("stop"),
        )

        skewed_anchors = materialize(
            segments.where(F.col("uses") > max_anchor_uses)
            .select("fingerprint", F.lit(True).alias("crowded"))
            .distinct()
        )
        anchor = F.when(F.col("crowded").isNull(), F.col("fingerprint"))
        excerpt_bytes = F.when(F.col("crowded"), n_windows * min_bytes).otherwise(
            n_windows + min_bytes - 1
        )
        candidates = materialize(
            segments.where(F.col("fingerprint").isNotNull())
            .join(skewed_anchors, "fingerprint", "left")
            .groupBy(DOCUMENT_KEY_COLUMNS)
            .agg(
                F.sort_array(F.collect_set(F.struct("start", "windows", anchor))).alias(
                    "wanted"
                ),
                F.sum(excerpt_bytes).alias("wanted_bytes"),
            )
        )
        candidate_bytes = candidates.agg(F.sum("wanted_bytes")).first()[0] or 1
        n_buckets = math.ceil(candidate_bytes / (_SHARDS_PER_BUCKET * shard_bytes))

        cross_shard_spans = (
            corpus.dropDuplicates(DOCUMENT_KEY_COLUMNS)
            .join(candidates, DOCUMENT_KEY_COLUMNS)
            .mapInArrow(
                partial(_extract_excerpts, min_bytes, shard_bytes),
                from_arrow_schema(_EXCERPT_SCHEMA),
            )
            .withColumn(
                "bucket",
                F.pmod(F.coalesce("anchor", F.xxhash64("data")), F.lit(n_buckets)),
            )
            .drop("anchor")
            .repartition("bucket")
            .sortWithinPartitions("bucket", *DOCUMENT_KEY_COLUMNS, "start")
            .withColumn("stop", F.col("start") + F.octet_length("data"))
            .mapInArrow(
                partial(_merge_buckets, min_bytes, shard_bytes),
                from_arrow_schema(_SPAN_SCHEMA),
            )
        )
        spans = persist_result(cross_shard_spans.union(intra_shard_spans))
    return remove_spans(docs, spans)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal stats and output checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_strings(docs, min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
