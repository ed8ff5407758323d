"""Detect periodic runs (tandem repeats) in text and collapse each to a single period.

Generated and scraped texts often repeat a word, a phrase or a whole paragraph many times in a row.
Such a *run* is a maximal repetition: a span of words that equals itself shifted by its smallest
``period`` and cannot be extended in either direction.

Every run ends in exactly one *branching* square of its period: two equal halves followed by
different words. The suffixes starting at the two halves then lie in different children of the
longest common prefix (LCP) interval whose depth is the period, which takes one inverse suffix array
lookup to check (Stoye and Gusfield; Abouelhoda, Kurtz and Ohlebusch). Only suffixes outside an
interval's largest child are tested, so a text of n words costs O(n log n) regardless of its
periods. No suffix tree is built: intervals are suffix array ranges, and the tests are vectorized.

Runs never span texts, so the job is a single scan with no shuffle. Very long texts are indexed in
chunks, split only at positions that no run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sessionflow.llm import arrays
from sessionflow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    sort_pairs,
)
from sessionflow.llm.corpus import prepare_corpus, with_input_columns

# Texts are batched into one suffix array up to this size, so that its arrays fit in the CPU cache.
_BATCH_BYTES = 512 * 1024
# Longer texts are split into chunks of about this many words, each with its own suffix array.
_PIECE_WORDS = 1 << 17
# Maximum number of suffixes tested, or symbols compared, in one vectorized step.
_STEP_ITEMS = 1 << 20

_RUN_TYPE = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
_COLLAPSE_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "runs": pa.list_(_RUN_TYPE),
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
    }
)


class Runs(NamedTuple):
    """Runs stored as parallel arrays."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class _ChildIntervals(NamedTuple):
    """Child LCP intervals, with the bounds of each child, its parent and its largest sibling."""

    first: np.ndarray
    stop: np.ndarray
    depth: np.ndarray
    parent_first: np.ndarray
    parent_stop: np.ndarray
    largest_first: np.ndarray
    largest_stop: np.ndarray


def _match_lengths(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int
) -> np.ndarray:
    """Return the longest common extension of each pair of positions, in direction ``step``."""
    lengths, pending, width = np.zeros(len(a), np.int64), np.arange(len(a)), 1
    while len(pending):
        offsets = step * (lengths[pending, None] + np.arange(width))
        left, right = (
            symbols.take(pos[pending, None] + offsets, mode="clip") for pos in (a, b)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending = pending[~has_mismatch]
        width = min(2 * width, 1 + _STEP_ITEMS // (len(pending) + 1))
    return lengths


def _next_smaller(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value for each of ``indices``.

    The values at ``indices`` must be positive, and the last value must be 0.
    """
    minima = [values]
    while (level := minima[-1]).any():
        level = np.append(level, 0) if len(level) % 2 else level
        minima.append(np.minimum(level[0::2], level[1::2]))
    cursors = indices + 1
    query_values = values[indices]
    heights = range(len(minima) - 1)
    # Skip aligned blocks that contain no smaller value, in increasing and then decreasing size.
    for height in heights:
        is_aligned = (cursors & ((2 << height) - 1)) == 1 << height
        cursors += (
            is_aligned & (minima[height][cursors >> height] >= query_values)
        ) << height
    for height in reversed(heights):
        is_aligned = (cursors & ((1 << height) - 1)) == 0
        cursors += (
            is_aligned & (minima[height][cursors >> height] >= query_values)
        ) << height
    return cursors


class EnhancedSuffixArray:
    """A suffix array with its inverse and LCP array.

    Symbols must be non-negative, and the first and last must be unique sentinels.

    Attributes:
        order: Suffix array: the start positions of the suffixes in lexicographic order.
        inverse: Inverse suffix array: the index of each position in ``order``.
        shared: LCP array: each suffix's common prefix length with its predecessor, plus a final 0.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.order, self.inverse = self._sort()
        self.shared = self._common_prefixes()

    def _sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the suffix array and its inverse by prefix doubling, re-sorting only ties."""
        size = len(self.symbols)
        order = np.empty(size, np.int64)
        rank = np.empty(size, np.int64)
        slots = suffixes = np.arange(size)
        keys, depth = self.symbols, 1
        while len(slots):
            keys, suffixes = sort_pairs(keys, suffixes)
            is_group_start = run_start_mask(keys)
            groups = np.maximum.accumulate(slots * is_group_start)
            order[slots], rank[suffixes] = suffixes, groups
            tied = ~(is_group_start & np.append(is_group_start[1:], True))
            slots, suffixes = slots[tied], suffixes[tied]
            keys = groups[tied] * size + rank[suffixes + depth]
            depth = 2 * depth
        return order, rank

    def _common_prefixes(self) -> np.ndarray:
        """Build the LCP array, comparing symbols only for irreducible entries.

        If adjacent suffixes are preceded by the same symbol, their match ends at the same position
        as the match between the suffixes that start one symbol earlier.
        """
        symbols = self.symbols
        current = self.order[1:]
        previous = self.order[:-1]
        is_irreducible = symbols[current - 1] != symbols[previous - 1]
        current = current[is_irreducible]
        previous = previous[is_irreducible]
        match_ends = np.arange(len(symbols))
        match_ends[current] += _match_lengths(symbols, current, previous, 1)
        return np.append(np.maximum.accumulate(match_ends)[self.order] - self.order, 0)

    def _smaller_children(self) -> _ChildIntervals:
        """Return all but the largest child of every LCP interval with positive depth."""
        lcp, size = self.shared, len(self.symbols)
        splits = np.flatnonzero(lcp)
        first = size - _next_smaller(lcp[::-1], size - splits)
        stop = _next_smaller(lcp, splits)
        interval, splits = sort_pairs(first * (size + 1) + stop, splits)
        # One child starts at the interval's left bound, and one at each of its split points.
        starts = np.flatnonzero(run_start_mask(interval))
        depth = np.insert(lcp[splits], starts, lcp[splits[starts]])
        parent_first, parent_stop = np.divmod(
            np.insert(interval, starts, interval[starts]), size + 1
        )
        first = np.insert(splits, starts, interval[starts] // (size + 1))
        is_first_child = first == parent_first
        stop = np.where(np.roll(is_first_child, -1), parent_stop, np.roll(first, -1))
        size_keys = (stop - first) * len(first) + np.arange(len(first))
        largest = np.maximum.reduceat(size_keys, np.flatnonzero(is_first_child)) % len(
            first
        )
        largest = largest[np.cumsum(is_first_child) - 1]
        columns = (
            first,
            stop,
            depth,
            parent_first,
            parent_stop,
            first[largest],
            stop[largest],
        )
        smaller = np.flatnonzero(largest != np.arange(len(first)))
        return _ChildIntervals(*(column[smaller] for column in columns))

    def _test(self, children: _ChildIntervals) -> Iterator[np.ndarray]:
        """Yield starts and periods of branching squares with either half starting in ``children``."""
        offsets = lengths_to_offsets(children.stop - children.first)
        child = offsets_to_segment_ids(offsets)
        position = self.order[
            np.arange(len(child)) + (children.first - offsets[:-1])[child]
        ]
        depth = children.depth[child]

        def in_interval(
            rank: np.ndarray, first: np.ndarray, stop: np.ndarray
        ) -> np.ndarray:
            return (first[child] <= rank) & (rank < stop[child])

        right_rank = self.inverse[position + depth]
        is_first_half = in_interval(
            right_rank, children.parent_first, children.parent_stop
        )
        is_first_half &= ~in_interval(right_rank, children.first, children.stop)
        yield np.stack([position[is_first_half], depth[is_first_half]])
        left_rank = self.inverse[np.maximum(position - depth, 0)]
        is_second_half = in_interval(
            left_rank, children.largest_first, children.largest_stop
        )
        yield np.stack([(position - depth)[is_second_half], depth[is_second_half]])

    def branching_squares(self) -> np.ndarray:
        """Return starts and periods of squares whose halves are followed by different symbols."""
        children = self._smaller_children()
        batch_offsets = arrays.run_offsets(
            np.cumsum(children.stop - children.first) // _STEP_ITEMS
        )
        squares = [np.empty((2, 0), np.int64)]
        for start, stop in pairwise(batch_offsets):
            squares += self._test(
                _ChildIntervals(*(column[start:stop] for column in children))
            )
        return np.concatenate(squares, axis=1)


def find_runs(symbols: np.ndarray) -> Runs:
    """Find all runs of at least two periods, sorted by start and period.

    Among the branching squares that end at the same position, the shortest is left-rotated as far
    as possible to form a run. Longer squares inside that run only repeat its period and are merged
    into it. The process repeats for the few squares that remain. See ``EnhancedSuffixArray`` for
    the requirements on ``symbols``.
    """
    start, period = EnhancedSuffixArray(symbols).branching_squares()
    stop, period = sort_pairs(start + 2 * period, period)
    results = [np.empty((3, 0), np.int64)]
    while len(stop):
        is_shortest = run_start_mask(stop)
        end = stop[is_shortest]
        min_period = period[is_shortest]
        length = 2 * min_period + _match_lengths(
            symbols, end - 2 * min_period - 1, end - min_period - 1, -1
        )
        results.append(np.stack([end - length, length, min_period]))
        exceeds_run = 2 * period > length[np.cumsum(is_shortest) - 1]
        stop = stop[exceeds_run]
        period = period[exceeds_run]
    runs = np.concatenate(results, axis=1)
    return Runs(*runs[:, np.lexsort([runs[2], runs[0]])])


def _find_split_points(symbols: np.ndarray, min_repeats: float) -> list[int]:
    """Return chunk boundaries, including both ends, that no run of ``min_repeats`` periods crosses.

    A run of k periods contains each of its bigrams at least k - 1 times, so it can neither contain
    a rarer bigram nor be extended across one.
    """
    splits = []
    if starts := range(_PIECE_WORDS, len(symbols) - 1, _PIECE_WORDS):
        bigrams = symbols[:-1] * (symbols.max() + 1) + symbols[1:]
        sorted_bigrams = np.sort(bigrams)
        for start in starts:
            window = bigrams[start : start + _PIECE_WORDS]
            counts = sorted_bigrams.searchsorted(
                window, "right"
            ) - sorted_bigrams.searchsorted(window)
            if counts.min() < int(min_repeats) - 1:
                splits.append(start + int(counts.argmin()) + 1)
    return [0, *splits, len(symbols)]


def find_periodic_runs(symbols: np.ndarray, min_words: int, min_repeats: float) -> Runs:
    """Find runs of at least ``min_words`` symbols and ``min_repeats`` periods, sorted by start."""
    results = []
    for first, stop in pairwise(_find_split_points(symbols, min_repeats)):
        start, length, period = find_runs(
            np.concatenate([[0], symbols[first:stop] + 2, [1]])
        )
        is_long_enough = length >= np.maximum(min_words, min_repeats * period)
        results.append(np.stack([start + first - 1, length, period])[:, is_long_enough])
    return Runs(*np.concatenate(results, axis=1))


def _span_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by a span. Spans may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, stops, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class _Words:
    """Tokenized texts. Words are byte ranges in ``data``, where a space precedes every text."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = arrays.flatten_bytes(texts)
        self.data = data = np.insert(data, offsets, ord(" "))
        self.added_spaces = offsets + np.arange(len(offsets))
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        self.edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.ends = self.edges[1::2]
        self.offsets = self.edges[0::2].searchsorted(self.added_spaces)

    def symbols(self) -> np.ndarray:
        """Encode words as ids that are disjoint across texts, with unique sentinels around texts."""
        gaps_and_words = arrays.to_binary_array(self.data, np.append(0, self.edges))
        encoded = gaps_and_words.take(
            np.arange(1, len(self.edges), 2)
        ).dictionary_encode()
        separators = np.arange(len(self.offsets)) * (len(encoded.dictionary) + 1)
        word_ids = (
            separators[offsets_to_segment_ids(self.offsets)]
            + encoded.indices.to_numpy()
            + 1
        )
        return np.insert(word_ids, self.offsets, separators)


def _collapse_batch(
    texts: pa.Array, min_words: int, min_repeats: float
) -> pa.StructArray:
    words = _Words(texts)
    start, length, period = find_periodic_runs(words.symbols(), min_words, min_repeats)
    text_ids = (words.offsets + np.arange(len(words.offsets))).searchsorted(start) - 1
    start = start - text_ids - 1

    dropped_words = _span_coverage_mask(start + period, start + length, len(words.ends))
    dropped_bytes = _span_coverage_mask(
        words.ends[start + period - 1], words.ends[start + length - 1], len(words.data)
    )
    dropped_bytes[words.added_spaces] = True
    text_offsets = words.added_spaces - np.flatnonzero(dropped_bytes).searchsorted(
        words.added_spaces
    )
    runs = pa.StructArray.from_arrays(
        [start - words.offsets[text_ids], length, period], type=_RUN_TYPE
    )
    columns = [
        arrays.to_binary_array(words.data[~dropped_bytes], text_offsets),
        pa.ListArray.from_arrays(
            text_ids.searchsorted(np.arange(len(texts) + 1)), runs
        ),
        np.diff(words.offsets),
        arrays.sum_segments(dropped_words, words.offsets),
    ]
    return pa.StructArray.from_arrays(columns, type=_COLLAPSE_RESULT_TYPE)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: float = 4
) -> DataFrame:
    """Collapse runs of at least ``min_words`` words and ``min_repeats`` periods to one period.

    Text is tokenized on ASCII whitespace, and words are compared exactly. A word is dropped, along
    with its preceding whitespace, if it lies in any run beyond that run's first period.

    Returns the input columns with the collapsed ``text``, plus statistics on the original text:
    ``runs`` (structs of 0-based word offset ``start``, ``length`` and ``period``, sorted by start
    and period), ``n_words`` and ``n_dropped``. Runs may overlap or be nested.

    Null and empty texts have no runs and are returned unchanged. Each row is searched in full and
    independently, regardless of length, so null ids, ties and duplicate rows have no effect. Other
    columns are passed through unless a result column has the same name, and empty input produces an
    empty result.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")

    def collapse(texts: pa.Array) -> pa.Array:
        batches = (texts[rows] for rows in arrays.slice_by_bytes(texts, _BATCH_BYTES))
        return pa.concat_arrays(
            [_collapse_batch(batch, min_words, min_repeats) for batch in batches]
        )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    report = F.arrow_udf(
        collapse, from_arrow_type(_COLLAPSE_RESULT_TYPE)
    ).asNondeterministic()("text")
    result_cols = {name: F.col("report")[name] for name in _COLLAPSE_RESULT_TYPE.names}
    result_cols["text"] = F.when(
        F.col("row.text").isNotNull(), result_cols["text"].cast("string")
    )
    return with_input_columns(
        prepare_corpus(docs).select("row", report.alias("report")), **result_cols
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        repeats_more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(repeats_more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)
