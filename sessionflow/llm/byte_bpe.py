"""Byte-level BPE encoding and decoding from a table of merge ranks.

Token ids are packed into one binary value per document as little-endian uint32, the layout that
training loaders memory-map. Use ``training_tokens.unpack_token_ids`` to convert them to an array.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import arrays
from sessionflow.llm.arrays import Batches
from sessionflow.llm.corpus import prepare_corpus
from sessionflow.sources import files

# Matches contractions, then letters, digits or symbols after an optional space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BATCH_BYTES = 8 * 1024**2
_SPLIT_BYTES = 64 * 1024


class RankQueue:
    """Bucket priority queue of token positions, keyed by merge rank.

    A three-level bitmap tracks the non-empty buckets, so finding the lowest rank takes three
    find-first-set operations regardless of queue size.
    """

    def __init__(self, num_ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self._top = 0
        self._middle = [0] * ((num_ranks >> 12) + 1)
        self._bottom = [0] * ((num_ranks >> 6) + 1)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        ranks, positions = arrays.sort_pairs(ranks, positions)
        run_offsets = arrays.run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[run_offsets[:-1]].tolist(), pairwise(run_offsets.tolist())
        ):
            if rank not in self.buckets:
                self.buckets[rank], word_idx = [], rank >> 6
                self._bottom[word_idx] |= 1 << (rank & 63)
                self._middle[word_idx >> 6] |= 1 << (word_idx & 63)
                self._top |= 1 << (word_idx >> 6)
            self.buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions."""
        top = self._top
        block_idx = (top & -top).bit_length() - 1
        middle = self._middle[block_idx]
        word_idx = (block_idx << 6) + (middle & -middle).bit_length() - 1
        bottom = self._bottom[word_idx]
        rank = (word_idx << 6) + (bottom & -bottom).bit_length() - 1
        self._bottom[word_idx] = bottom = bottom & (bottom - 1)
        if not bottom:
            self._middle[block_idx] = middle = middle & (middle - 1)
            if not middle:
                self._top = top & (top - 1)
        return rank, np.concatenate(self.buckets.pop(rank))


class ByteBpe:
    """Byte-level BPE tokenizer whose token ids are also their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # Sentinel above every valid id, used for an empty token slot or an unmergeable pair's rank.
        self._none = max(tokens_by_rank) + 1
        self._tokens = pa.array(map(tokens_by_rank.get, range(self._none)), pa.binary())
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pairs = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, self._none)]
        ).T.copy()

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Load a tokenizer from a file with one Base64-encoded token and its rank per line."""
        fields = files.read_bytes(spark, path).split()
        return cls(
            dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]))),
            pattern,
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._none
        )

    def _merge_in_place(self, tokens: np.ndarray) -> None:
        """Merge the lowest-rank pair, leftmost on ties, until no mergeable pairs remain.

        Tokens form a doubly linked list indexed by start position. The queue uses lazy deletion:
        entries invalidated by a merge are skipped when their bucket is popped.
        """
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens) - 1)
        ranks = self._rank_of(tokens[:-1], tokens[1:])
        queue = RankQueue(self._none)

        def enqueue(positions: np.ndarray) -> None:
            positions = positions[ranks[positions] < self._none]
            queue.push(ranks[positions], positions)

        enqueue(np.arange(len(ranks)))
        while queue.buckets:
            rank, pending = queue.pop()
            pending = np.sort(pending[ranks[pending] == rank])
            if not len(pending):
                continue
            starts = pending[arrays.run_start_mask(pending)]
            if (overlaps := next_pos[starts[:-1]] == starts[1:]).any():
                # Pairs overlap in a run of identical tokens, so merge every other pair.
                indices = np.arange(len(starts))
                run_start = np.maximum.accumulate(indices * np.append(True, ~overlaps))
                starts = starts[(indices - run_start) % 2 == 0]
            stops = next_pos[next_pos[starts]]
            prev_tokens = tokens[prev_pos[starts]]
            prev_tokens[1:][stops[:-1] == starts[1:]] = rank
            left_ranks = self._rank_of(prev_tokens, rank)
            right_ranks = self._rank_of(rank, tokens[stops])
            if (has_lower_rank := np.minimum(left_ranks, right_ranks) < rank).any():
                # A new lower-rank pair takes priority, so requeue the rest of this bucket.
                limit = has_lower_rank.argmax() + 1
                starts = starts[:limit]
                stops = stops[:limit]
                left_ranks = left_ranks[:limit]
                right_ranks = right_ranks[:limit]
                enqueue(pending)
            right_pos = next_pos[starts]
            tokens[right_pos] = ranks[right_pos] = self._none
            tokens[starts], next_pos[starts], prev_pos[stops] = rank, stops, starts
            ranks[starts], ranks[prev_pos[starts]] = right_ranks, left_ranks
            enqueue(np.concatenate([prev_pos[starts], starts]))

    def merge(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-token, using one queue to batch merges by rank."""
        pretokens = pretokens.cast(pa.binary())
        data, offsets = arrays.flatten_bytes(pretokens)
        tokens = np.insert(self._byte_ids[data], offsets, self._none)
        self._merge_in_place(tokens)
        token_positions = np.flatnonzero(tokens < self._none)
        offsets = token_positions.searchsorted(offsets + np.arange(len(offsets)))
        merged = arrays.to_binary_array(tokens[token_positions].astype("<u4"), offsets)
        # An exact vocabulary match for a pre-token takes precedence over its merge result.
        vocab_ids = arrays.to_binary_array(
            np.arange(self._none, dtype="<u4"), np.arange(self._none + 1)
        )
        return pc.coalesce(vocab_ids.take(pc.index_in(pretokens, self._tokens)), merged)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        pretokenize = partial(self._pattern.findall, concurrent=False)
        matches = [
            pa.array(
                map(pretokenize, texts[row_slice].to_pylist()), pa.list_(pa.string())
            )
            for row_slice in arrays.slice_by_bytes(texts, _SPLIT_BYTES)
        ]
        return arrays.map_and_concat_parts(
            *arrays.flatten_lists(pa.concat_arrays(matches)), self.merge
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids.

        The default pattern never matches across a visible ASCII character followed by a space.
        Texts are pre-split at those boundaries so the regex scans a repeated word only once.
        """
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._encode_whole(texts)
        data, offsets = arrays.flatten_bytes(texts)
        spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
        split_points = spaces[
            (data[spaces - 1] > ord(" ")) & (data[spaces - 1] <= ord("~"))
        ]
        insert_idx = split_points.searchsorted(offsets)
        words = arrays.to_binary_array(
            data, np.insert(split_points, insert_idx, offsets)
        ).view(pa.string())
        return arrays.map_and_concat_parts(
            words, insert_idx + np.arange(len(insert_idx)), self._encode_whole
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        data, offsets = arrays.flatten_bytes(packed_ids)
        if (offsets % 4).any():
            raise ValueError("packed ids take four bytes each")
        ids = data.view("<u4")
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = arrays.flatten_bytes(tokens)
        return arrays.to_binary_array(data, token_offsets[offsets // 4])


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id``, packed ``ids`` and ``n_tokens``.

    ``with_decoded`` adds a ``decoded`` column of decoded bytes for verifying a lossless round trip.
    No special tokens are used. Null and empty texts produce no tokens, and encoding time is roughly
    linear in pre-token length. Null ids, duplicate ids and duplicate rows get no special handling.
    Other columns are dropped, and empty input produces an empty result.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        arrays.BroadcastByValue(tokenizer)
    )

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches, "text", _BATCH_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": tokenizer_bc.value.encode(batch["text"]),
            }
            if with_decoded:
                columns["decoded"] = tokenizer_bc.value.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids binary" + (", decoded binary" if with_decoded else "")
    encoded_docs = (
        prepare_corpus(docs).select("doc_id", "text").mapInArrow(encode_batches, schema)
    )
    return encoded_docs.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode_documents(encoded_docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode the packed ``ids`` column into a binary ``decoded`` column.

    Null ``ids`` are treated as empty, and an unknown token id raises an error. Each row is decoded
    independently and in full, so duplicate document ids and rows need no special handling. Input
    columns are preserved, except that an existing ``decoded`` column is overwritten. Empty input
    produces an empty result.
    """
    tokenizer_bc = encoded_docs.sparkSession.sparkContext.broadcast(
        arrays.BroadcastByValue(tokenizer)
    )

    def decode(packed_ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(packed_ids.fill_null(b""))

    return encoded_docs.withColumn("decoded", F.arrow_udf(decode, "binary")("ids"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes.

    ``tokenizer_dir`` contains the rank file and defaults to the local directory ``$TOKENIZER_DIR``.
    """
    tokenizer_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    tokenizer = ByteBpe.load(spark, f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, tokenizer, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
