"""Deduplicate lines, paragraphs and passages by the digests of their normalized words.

Passages are sliding windows that start at every word, which yields too many digests to shuffle.
Instead, each passage gets a *minimizer*, its word n-gram with the lowest hash, and consecutive
passages with the same minimizer are grouped into a *stretch*. Identical passages have the same
minimizer regardless of position. Duplicate stretches are removed whole, and only distinct stretches
that share a minimizer are compared passage by passage. This is equivalent to comparing all passages.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import arrays
from sessionflow.llm.arrays import Batches
from sessionflow.llm.corpus import DOCUMENT_KEY_COLUMNS, prepare_corpus, remove_spans
from sessionflow.llm.matching import find_duplicate_entries
from sessionflow.scratch import materialize, workspace

_BATCH_BYTES = 1024**2
_SEPARATOR_PATTERNS = {
    "line": re.compile(rb"\n"),
    "paragraph": re.compile(rb"\n(?:[ \t\r]*\n)+"),
}
# UTF-8 encodings of the whitespace that ``str.split`` recognizes but ``bytes.split`` does not.
_UNICODE_SPACE_PATTERN = re.compile(
    rb"\x1c|\x1d|\x1e|\x1f|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
    rb"|\xe2\x81\x9f|\xe3\x80\x80"
)
_ANCHOR_WORDS = 8
_BYTES_PER_UNIT = 35
# A unit's 128-bit digest is split into a fingerprint and a second half that confirms a match.
_DIGEST_COLUMNS = ["fingerprint", "confirmation"]
_UNIT_SCHEMA = pa.schema(
    {"priority": pa.float64()}
    | dict.fromkeys(
        [*DOCUMENT_KEY_COLUMNS, "start", "stop", "fingerprint", "confirmation"],
        pa.int64(),
    )
)


class _Words:
    """Byte offsets and hashes of the words in a batch's concatenated texts."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        self.owners = batch.select(["priority", *DOCUMENT_KEY_COLUMNS])
        self.data = b"\n".join([*texts, b""])
        self.text_starts = arrays.lengths_to_offsets([len(text) + 1 for text in texts])

        ascii_spaced = _UNICODE_SPACE_PATTERN.sub(
            lambda match: b" " * len(match[0]), self.data
        )
        byte_values = np.frombuffer(ascii_spaced, np.uint8)
        in_word = (byte_values != ord(" ")) & (
            (byte_values < ord("\t")) | (byte_values > ord("\r"))
        )
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_bounds[0::2].copy()
        word_ends = word_bounds[1::2]
        # A word's span includes trailing whitespace, unless it is the last word on its line.
        words_before_newline = self.starts.searchsorted(
            np.flatnonzero(byte_values == ord("\n"))
        )
        last_word_indices = words_before_newline[words_before_newline > 0] - 1
        self.stops = np.roll(self.starts, -1)
        self.stops[last_word_indices] = word_ends[last_word_indices]

        # NFKC normalization can insert a space inside a word; it must not split that word.
        text = ascii_spaced.replace(b" ", b"\t").decode(errors="replace")
        lines = [
            unicodedata.normalize("NFKC", line).casefold() for line in text.split("\n")
        ]
        self.hashes, _ = arrays.hash_words(
            pa.array([line.replace(" ", "\xa0") for line in lines])
        )

    def entries(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        minimizers: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Return each non-blank span's position and digest; ``minimizers`` replace fingerprints."""
        start_indices = self.starts.searchsorted(starts)
        stop_indices = self.starts.searchsorted(stops)
        hashes = memoryview(self.hashes)
        digests = b"".join(
            xxhash.xxh3_128_digest(hashes[start_index:stop_index])
            for start_index, stop_index in zip(
                start_indices.tolist(), stop_indices.tolist()
            )
        )
        fingerprints, confirmations = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        row_indices = self.text_starts.searchsorted(starts, "right") - 1
        columns = [
            *self.owners.take(row_indices).columns,
            starts - self.text_starts[row_indices],
            stops - self.text_starts[row_indices],
            fingerprints if minimizers is None else minimizers,
            confirmations,
        ]
        return pa.record_batch(columns, _UNIT_SCHEMA).filter(
            stop_indices > start_indices
        )

    def stretches(
        self, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Group passages of ``window_size`` words into stretches.

        Returns the passage starts, passage stops, stretch offsets and stretch minimizers.
        """
        window_starts = np.flatnonzero(
            arrays.window_start_mask(
                self.starts.searchsorted(self.text_starts), window_size
            )
        )
        ngram_size = min(_ANCHOR_WORDS, window_size)
        ngram_hashes = np.zeros_like(self.hashes)
        for shift in range(ngram_size):
            ngram_hashes = arrays.mix64(ngram_hashes ^ np.roll(self.hashes, -shift))
        min_hashes = ngram_hashes.copy()
        minimizer_offsets = np.zeros(len(ngram_hashes), np.int32)
        for shift in range(1, window_size - ngram_size + 1):
            np.putmask(
                minimizer_offsets[:-shift],
                ngram_hashes[shift:] < min_hashes[:-shift],
                shift,
            )
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        offsets = arrays.run_offsets(window_starts + minimizer_offsets[window_starts])
        minimizers = min_hashes[window_starts[offsets[:-1]]].view(np.int64)
        return (
            self.starts[window_starts],
            self.stops[window_starts + window_size - 1],
            offsets,
            minimizers,
        )


@dataclass(frozen=True)
class DedupUnitConfig:
    """Deduplication granularity: every non-blank ``line`` or ``paragraph``, regardless of length.

    Matching ignores case, Unicode compatibility forms and the amount of whitespace. Copied text is
    often pasted mid-sentence or rewrapped, so every window of ``passage_words`` consecutive words
    is also a unit, even across line breaks. Set it to ``None`` to disable passage matching.
    """

    kind: str = "line"
    passage_words: int | None = 20

    def __post_init__(self) -> None:
        if self.kind not in _SEPARATOR_PATTERNS:
            raise ValueError(f"kind must be one of {sorted(_SEPARATOR_PATTERNS)}")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("a unit needs at least one word")

    def digests(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield an entry per line or paragraph (with its trailing separator) and per stretch."""
        for batch in arrays.limit_batch_bytes(batches, "text", _BATCH_BYTES):
            words, spans = _Words(batch), []
            for start, next_start in pairwise(words.text_starts.tolist()):
                separators = _SEPARATOR_PATTERNS[self.kind].finditer(
                    words.data, start, next_start - 1
                )
                spans += pairwise(
                    [start, *(match.end() for match in separators), next_start - 1]
                )
            yield words.entries(*np.array(spans).T)
            if self.passage_words:
                starts, stops, offsets, minimizers = words.stretches(self.passage_words)
                yield words.entries(
                    starts[offsets[:-1]], stops[offsets[1:] - 1], minimizers
                )

    def passage_digests(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield an entry per passage in the stretches listed in each row's ``stretch_starts``."""
        for batch in arrays.limit_batch_bytes(batches, "text", _BATCH_BYTES):
            words = _Words(batch)
            stretch_starts, row_offsets = arrays.flatten_lists(batch["stretch_starts"])
            stretch_starts = (
                stretch_starts.to_numpy()
                + words.text_starts[arrays.offsets_to_segment_ids(row_offsets)]
            )
            starts, stops, offsets, _ = words.stretches(self.passage_words)
            is_candidate = np.repeat(
                np.isin(starts[offsets[:-1]], stretch_starts), np.diff(offsets)
            )
            yield words.entries(starts[is_candidate], stops[is_candidate])


def _split_first_and_duplicates(
    occurrences_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``first`` occurrence of each digest and the spans of its duplicates."""
    occurrences_df = materialize(occurrences_df)
    first_occurrence = F.min(
        F.struct("priority", *DOCUMENT_KEY_COLUMNS, "start")
    ).alias("first")
    first_occurrences_df = materialize(
        occurrences_df.groupBy(_DIGEST_COLUMNS).agg(first_occurrence)
    )
    is_first = (F.col("key") == F.col("first.key")) & (
        F.col("start") == F.col("first.start")
    )
    # The rebalance hint lets AQE split partitions skewed by very common units.
    duplicates_df = occurrences_df.join(
        first_occurrences_df.hint("rebalance"), _DIGEST_COLUMNS
    ).filter(~is_first)
    return first_occurrences_df, duplicates_df.select(
        *DOCUMENT_KEY_COLUMNS, "start", "stop"
    )


def remove_repeated_units(
    docs_df: DataFrame,
    config: DedupUnitConfig = DedupUnitConfig(),
    priority: Column | None = None,
) -> DataFrame:
    """Deduplicate units across the corpus, keeping the first occurrence of each.

    Occurrences are ordered by the numeric ``priority``, such as a source rank (ascending, nulls
    last), then by document order, then by position. Returns the same columns as ``remove_spans``,
    with offsets relative to the original text.

    Null or empty texts and units without words are unchanged; units may be any length. Duplicate
    rows count as one document, so they are not deduplicated against each other. Null IDs sort last,
    and documents with the same ID are ordered by hash. Other columns are passed through, and empty
    input produces an empty result.
    """
    priority_col = F.lit(0.0) if priority is None else priority.cast("double")
    corpus_df = prepare_corpus(
        docs_df, F.coalesce(priority_col, F.lit(float("inf"))).alias("priority")
    )
    corpus_df = corpus_df.select("priority", *DOCUMENT_KEY_COLUMNS, "text")
    corpus_bytes = corpus_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    with workspace(docs_df.sparkSession) as persist_result:
        first_occurrences_df, duplicate_spans_df = _split_first_and_duplicates(
            find_duplicate_entries(
                corpus_df, config.digests, _UNIT_SCHEMA, corpus_bytes / _BYTES_PER_UNIT
            )
        )
        if config.passage_words:
            # Distinct stretches can still have passages in common if they share a minimizer.
            shared_minimizers_df = (
                first_occurrences_df.groupBy("fingerprint")
                .count()
                .filter(F.col("count") > 1)
            )
            stretches_df = materialize(
                first_occurrences_df.join(
                    shared_minimizers_df.hint("rebalance"), "fingerprint"
                )
                .select("first.*")
                .groupBy(DOCUMENT_KEY_COLUMNS)
                .agg(F.collect_list("start").alias("stretch_starts"))
            )
            n_stretches = (
                stretches_df.agg(F.sum(F.size("stretch_starts"))).first()[0] or 0
            )
            n_passages = n_stretches * max(config.passage_words - _ANCHOR_WORDS + 1, 1)
            candidate_docs_df = corpus_df.join(
                stretches_df.hint("rebalance"), DOCUMENT_KEY_COLUMNS
            )
            _, duplicate_passages_df = _split_first_and_duplicates(
                find_duplicate_entries(
                    candidate_docs_df, config.passage_digests, _UNIT_SCHEMA, n_passages
                )
            )
            duplicate_spans_df = duplicate_spans_df.union(duplicate_passages_df)
        duplicate_spans_df = persist_result(duplicate_spans_df)
    return remove_spans(docs_df, duplicate_spans_df)


def repeated_unit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, returning each document with its removed spans."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return remove_repeated_units(docs_df).drop("kept_bytes")
