"""Tokenize documents for training: grammar-compressed token datasets and sequence packing.

Both jobs encode full texts with a ``tokenizers`` tokenizer file. In DataFrames, token IDs are
*packed* into one little-endian uint32 binary value, the layout that training loaders memory-map.

A token dataset is a directory with two Parquet tables:

- ``shards``: one row per group of consecutive whole documents. Sorting by ``part`` and ``offset``
  gives all token IDs in document order. Each row stores its ``doc_ids`` and ``doc_lengths``, plus
  each array of its ``Grammar``, serialized as a one-byte item size followed by the items as
  little-endian unsigned integers.
- ``parts``: the global token offset of each partition. It is written last, so a partially written
  dataset cannot be read.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from sessionflow.llm import arrays
from sessionflow.llm.arrays import Batches, lengths_to_offsets, run_offsets, sort_pairs
from sessionflow.llm.corpus import DOCUMENT_KEY_COLUMNS, prepare_corpus
from sessionflow.scratch import materialize, create_folder
from sessionflow.sources import files

TRAINING_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_BATCH_BYTES = 16 * 1024**2
# Encoding uses about 10x the batch size in memory.
_PACKING_BATCH_BYTES = 4 * 1024**2
# Pipeline config of a tokenizer that lowercases text, drops whitespace, and encodes each
# run of letters or punctuation independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_END_OF_WORD_SUFFIX = "</w>"
# Plain words: the pipeline above only lowercases them and splits off trailing punctuation.
_PUNCTUATION_PATTERN = r"""[.,:;!?"()#*$%&-]"""
_PLAIN_WORD_PATTERN = rf"^[A-Za-zÀ-ÖØ-öø-ÿ]+{_PUNCTUATION_PATTERN}*$"

# Storing a rule takes two symbols and a length, so replacing rarer pairs saves no space.
MIN_PAIR_COUNT = 4
# Each pass replaces the pairs whose count is within this factor of the highest count.
_FREQUENCY_BAND = 8
_SEEK_INDEX_INTERVAL = 256


def unpack_token_ids(packed_ids: Column) -> Column:
    """Convert packed binary token IDs to an array of integers."""
    hex_ids = F.regexp_extract_all(F.hex(packed_ids), F.lit(".{8}"), 0)
    return F.transform(
        hex_ids,
        lambda hex_id: F.conv(
            F.regexp_replace(hex_id, "(..)" * 4, "$4$3$2$1"), 16, 10
        ).cast("long"),
    )


def _encodes_word_by_word(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    # Each Spark task gets one core, so tokenizer threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids, offsets = array("I"), [0]
    for row_slice in arrays.slice_by_bytes(texts, 4096):
        for encoding in tokenizer.encode_batch_fast(
            texts[row_slice].to_pylist(), add_special_tokens=False
        ):
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
    return arrays.to_binary_array(np.array(ids, "<u4"), np.array(offsets))


class DocumentTokenizer:
    """Encodes full texts without special tokens and appends ``eos_token_id`` to each.

    If the tokenizer config shows that words are encoded independently, each distinct word in a
    batch is encoded once, and plain words are passed directly to the BPE model.
    """

    def __init__(self, tokenizer_json: str, eos_token_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_token_id
        self._by_words = _encodes_word_by_word(json.loads(tokenizer_json))
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        tokenizer_dir: str | None = None,
        filename: str = TRAINING_VOCABULARY,
        eos_token_id: int = EOS_TOKEN_ID,
    ) -> DocumentTokenizer:
        """Load a tokenizer JSON file from ``tokenizer_dir`` (default: local ``$TOKENIZER_DIR``)."""
        tokenizer_dir = (
            tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        )
        return cls(
            files.read_bytes(spark, f"{tokenizer_dir}/{filename}").decode(),
            eos_token_id,
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens in lines of 256, then split the IDs after each end-of-word token."""
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        bpe_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        lines = pa.ListArray.from_arrays(
            [*range(0, len(pre_tokens), 256), len(pre_tokens)], pre_tokens
        )
        ids = arrays.flatten_bytes(
            _encode_each(bpe_tokenizer, pc.binary_join(lines, " "))
        )[0].view("<u4")
        return arrays.to_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = arrays.to_numpy(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        plain_words = pc.utf8_lower(words.filter(is_plain))
        plain_words = pc.replace_substring_regex(
            plain_words, f"{_PUNCTUATION_PATTERN}+", r" \0"
        )
        plain_ids = arrays.map_and_concat_parts(
            *arrays.split_words(plain_words), self._encode_pre_tokens
        )
        other_ids = _encode_each(self._tokenizer, words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        if self._by_words:
            words, word_offsets = arrays.split_words(texts.cast(pa.string()))
            packed_ids = arrays.map_and_concat_parts(
                words, word_offsets, self._encode_words
            )
        else:
            packed_ids = _encode_each(self._tokenizer, texts)
        data, offsets = arrays.flatten_bytes(packed_ids)
        ids = np.insert(data.view("<u4"), offsets[1:] // 4, self._end_id)
        return ids, offsets // 4 + np.arange(len(offsets))


class Grammar(NamedTuple):
    """A compressed symbol sequence and the production rules that expand it.

    Symbol ``s`` is the token ID ``alphabet[s]`` if it is a terminal. Otherwise it is the pair
    ``left[r]``, ``right[r]`` with ``r = s - len(alphabet)``, which expands to ``lengths[r]`` tokens.
    ``marks`` is a seek index holding the token offset of every 256th symbol in ``sequence``.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, expanding only symbols that overlap it."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        left = self.left.astype(np.int64)
        right = self.right.astype(np.int64)
        seek_index = self.marks.astype(np.int64)
        start_block = seek_index.searchsorted(start, "right") - 1
        stop_block = seek_index.searchsorted(stop)
        symbols = self.sequence[
            start_block * _SEEK_INDEX_INTERVAL : stop_block * _SEEK_INDEX_INTERVAL
        ].astype(np.int64)
        positions = (
            lengths_to_offsets(lengths[symbols]) + seek_index[start_block] - start
        )
        exceeds_range = positions[0] < 0 or positions[-1] > stop - start
        positions = positions[:-1]
        terminals = np.empty(stop - start, np.int64)
        while len(symbols):
            if exceeds_range:
                overlaps_range = (positions < len(terminals)) & (
                    positions + lengths[symbols] > 0
                )
                symbols = symbols[overlaps_range]
                positions = positions[overlaps_range]
            # A nonterminal is overwritten by its leftmost descendant until a terminal is reached.
            terminals[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rules = symbols[nonterminal_indices] - n_terminals
            positions = positions[nonterminal_indices]
            symbols = np.concatenate([left[rules], right[rules]])
            positions = np.concatenate(
                [positions, positions + lengths[symbols[: len(rules)]]]
            )
        return self.alphabet.astype("<u4")[terminals]


def _select_disjoint_pairs(
    left_positions: np.ndarray, right_positions: np.ndarray, priority: np.ndarray
) -> np.ndarray:
    """Return indices of non-overlapping pairs. Expects text order; lower priority values win."""
    is_selected = np.ones(len(left_positions), bool)
    overlaps = np.flatnonzero(right_positions[:-1] == left_positions[1:])
    priority_diff = priority[overlaps + 1] - priority[overlaps]
    is_selected[overlaps[priority_diff < 0]] = False
    is_selected[overlaps[priority_diff > 0] + 1] = False
    # In a run of identical symbols, select every other pair.
    ties = overlaps[priority_diff == 0]
    run_bounds = run_offsets(ties - np.arange(len(ties)))
    index_in_run = np.arange(len(ties)) - np.repeat(
        run_bounds[:-1], np.diff(run_bounds)
    )
    is_selected[ties[index_in_run % 2 == 0] + 1] = False
    return np.flatnonzero(is_selected)


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by replacing frequent adjacent pairs with new symbols until none remain.

    Symbols are stored in a linked list. A rare pair can never become frequent, so each pass only
    counts the pairs that were still frequent in the previous pass or were created by it.
    """
    n_tokens = len(ids)
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    symbols = (np.cumsum(is_used) - 1)[ids]
    lengths = np.ones(len(alphabet), np.int64)
    left = right = np.empty(0, np.int64)
    # Position ``n_tokens`` (also indexed as -1) is the sentinel for both ends of the list.
    next_pos = np.arange(1, n_tokens + 2)
    prev_pos = np.arange(-1, n_tokens)
    is_active = np.ones(n_tokens, bool)
    is_candidate = np.ones(n_tokens + 1, bool)
    while True:
        is_candidate[[n_tokens, prev_pos[n_tokens]]] = False
        positions = np.flatnonzero(is_candidate)
        pairs, positions = sort_pairs(
            symbols[positions] * len(lengths) + symbols[next_pos[positions]], positions
        )
        run_bounds = run_offsets(pairs)
        counts = np.diff(run_bounds)
        if counts.max(initial=0) < MIN_PAIR_COUNT:
            break
        is_candidate[positions[np.repeat(counts < MIN_PAIR_COUNT, counts)]] = False
        is_top = counts >= max(MIN_PAIR_COUNT, counts.max() // _FREQUENCY_BAND)
        top_indices = np.flatnonzero(is_top)
        count_order = np.argsort(-counts[top_indices], kind="stable")
        priority = np.repeat(np.argsort(count_order), counts[top_indices])
        positions, priority = sort_pairs(positions[np.repeat(is_top, counts)], priority)
        selected = _select_disjoint_pairs(positions, next_pos[positions], priority)
        is_rule = np.bincount(priority[selected], minlength=len(top_indices)) > 1
        selected = selected[is_rule[priority[selected]]]
        positions = positions[selected]
        priority = priority[selected]

        new_left, new_right = np.divmod(
            pairs[run_bounds[top_indices[count_order[is_rule]]]], len(lengths)
        )
        symbols[positions] = (len(lengths) + np.cumsum(is_rule) - 1)[priority]
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
        right_positions = next_pos[positions]
        next_pos[positions] = successors = next_pos[right_positions]
        prev_pos[successors] = positions
        is_active[right_positions] = is_candidate[right_positions] = False
        is_candidate[prev_pos[positions]] = True
    sequence = symbols[np.flatnonzero(is_active)]
    seek_index = lengths_to_offsets(lengths[sequence])[::_SEEK_INDEX_INTERVAL]
    return Grammar(
        alphabet, left, right, lengths[len(alphabet) :], sequence, seek_index
    )


_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        **dict.fromkeys(Grammar._fields, pa.binary()),
    }
)
_PARTITION_SCHEMA = "part int, part_start long, part_stop long"


def _pack_integers(values: np.ndarray) -> bytes:
    item_size = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([item_size]) + values.astype(f"<u{item_size}").tobytes()


def _deserialize_grammar(shards: pa.RecordBatch, row_index: int) -> Grammar:
    fields = (shards[name][row_index].as_py() for name in Grammar._fields)
    return Grammar(*(np.frombuffer(field[1:], f"<u{field[0]}") for field in fields))


def write_tokens(
    docs_df: DataFrame,
    dataset_dir: str,
    tokenizer: DocumentTokenizer,
    shard_tokens: int = 2**17,
) -> None:
    """Tokenize every row and write a token dataset in document order. It must not already exist.

    Shards hold about ``shard_tokens`` tokens, but a document is never split, however long it is.
    Null or empty text produces only the EOS token. Null document IDs sort last, ties are broken by
    text hash, and duplicate rows are all written. Other columns are dropped, and empty input
    produces empty tables.
    """
    spark = docs_df.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(
        arrays.BroadcastByValue(tokenizer)
    )

    def compress_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in arrays.limit_batch_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            for start_row, stop_row in pairwise(
                run_offsets(offsets[:-1] // shard_tokens)
            ):
                shard = ids[offsets[start_row] : offsets[stop_row]]
                shard_metadata = batch["part"][0].as_py(), tokens_written, len(shard)
                doc_metadata = batch["doc_id"][start_row:stop_row].to_pylist(), np.diff(
                    offsets[start_row : stop_row + 1]
                )
                row = (
                    *shard_metadata,
                    *doc_metadata,
                    *map(_pack_integers, compress(shard)),
                )
                yield pa.record_batch([[value] for value in row], _SHARD_SCHEMA)
                tokens_written += len(shard)

    # Salt with the source partition ID so heavily duplicated rows can span several partitions.
    (
        prepare_corpus(docs_df)
        .select(
            "doc_id",
            "text",
            *DOCUMENT_KEY_COLUMNS,
            F.spark_partition_id().alias("source"),
        )
        .repartitionByRange(*DOCUMENT_KEY_COLUMNS, "source")
        .sortWithinPartitions(DOCUMENT_KEY_COLUMNS)
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(compress_partition, from_arrow_schema(_SHARD_SCHEMA))
        .write.parquet(f"{dataset_dir}/shards")
    )
    # An unpartitioned window is safe here: it only sees one row per task of the write above.
    part_stop = F.sum("n_tokens").over(Window.orderBy("part"))
    (
        spark.read.schema(from_arrow_schema(_SHARD_SCHEMA))
        .parquet(f"{dataset_dir}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumns(
            {"part_start": part_stop - F.col("n_tokens"), "part_stop": part_stop}
        )
        .drop("n_tokens")
        .write.parquet(f"{dataset_dir}/parts")
    )


def read_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and packed ``ids``."""

    def decompress_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shards in batches:
            for row_index, shard_start in enumerate(shards["start"].to_pylist()):
                offsets = lengths_to_offsets(
                    shards["doc_lengths"][row_index].values.to_numpy()
                )
                ids = _deserialize_grammar(shards, row_index).expand(0, offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": shards["doc_ids"][row_index].values,
                        "start": shard_start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": arrays.to_binary_array(ids, offsets),
                    }
                )

    partitions_df = spark.read.schema(_PARTITION_SCHEMA).parquet(f"{dataset_dir}/parts")
    return (
        spark.read.schema(from_arrow_schema(_SHARD_SCHEMA))
        .parquet(f"{dataset_dir}/shards")
        .join(partitions_df, "part")
        .withColumn("start", F.col("part_start") + F.col("offset"))
        .mapInArrow(
            decompress_shards, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def read_token_range(
    spark: SparkSession, dataset_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and packed ``ids`` per shard.

    Skips the files of partitions outside the range and expands only the required grammar rules.
    """

    def decompress_range(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shards in batches:
            for row_index, shard_start in enumerate(shards["start"].to_pylist()):
                shard_stop = shard_start + shards["n_tokens"][row_index].as_py()
                read_start = max(start, shard_start)
                read_stop = min(stop, shard_stop)
                ids = _deserialize_grammar(shards, row_index).expand(
                    read_start - shard_start, read_stop - shard_start
                )
                yield pa.record_batch({"start": [read_start], "ids": [ids.tobytes()]})

    partitions_df = spark.read.schema(_PARTITION_SCHEMA).parquet(f"{dataset_dir}/parts")
    partitions_df = partitions_df.where(
        (F.col("part_stop") > start) & (F.col("part_start") < stop)
    )
    min_partition, max_partition = partitions_df.agg(
        F.min("part"), F.max("part")
    ).first()
    shard_stop_col = F.col("start") + F.col("n_tokens")
    return (
        spark.read.schema(from_arrow_schema(_SHARD_SCHEMA))
        .parquet(f"{dataset_dir}/shards")
        .where(F.col("part").between(min_partition, max_partition))
        .join(partitions_df, "part")
        .withColumn("start", F.col("part_start") + F.col("offset"))
        .where(F.greatest("start", F.lit(start)) < F.least(shard_stop_col, F.lit(stop)))
        .mapInArrow(decompress_range, "start long, ids binary")
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token dataset, then read back each document's offset, token count and checksum."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dataset_dir = output_dir or create_folder(spark, "tokens")
    write_tokens(docs_df, dataset_dir, DocumentTokenizer.load(spark, tokenizer_dir))
    return read_tokens(spark, dataset_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by free space in a segment tree.

    Leaf ``r`` stores ``r`` if any bin has that much free space; inner nodes store the subtree max.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def _update(self, free_space: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        tree[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin that fits it, or a new bin; return bin ID and offset."""
        if self._tree[1] >= length:
            free_space = self._tightest(length)
            bin_id = self._bins[free_space].pop()
            self._update(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._bins[free_space - length].append(bin_id)
            self._update(free_space - length)
        return bin_id, self._capacity - free_space


def _tokenize_and_chunk(
    tokenizer: Broadcast, capacity: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each row's token chunks. ``copy`` numbers duplicates to spread them across pools."""
    key_counts: Counter[int] = Counter()
    for batch in arrays.limit_batch_bytes(batches, "text", _PACKING_BATCH_BYTES):
        copy_numbers = []
        for key in batch["key"].to_pylist():
            key_counts[key] += 1
            copy_numbers.append(key_counts[key])
        ids, offsets = tokenizer.value.encode(batch["text"])
        chunk_counts = -(-np.diff(offsets) // capacity)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(chunk_counts)[row_indices]
        )
        chunk_offsets = np.append(
            offsets[row_indices] + chunk_indices * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": arrays.to_binary_array(ids, chunk_offsets),
                "key": batch["key"].take(row_indices),
                "copy": np.array(copy_numbers)[row_indices],
            }
        )


def _assign_chunks_to_bins(
    capacity: int, pools: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for pool_id, pool_batches in arrays.stream_groups(batches, "pool"):
        packer = BestFitPacker(capacity)
        for batch in pool_batches:
            bin_ids, offsets = map(
                np.array, zip(*map(packer.place, batch["length"].to_pylist()))
            )
            batch = batch.append_column(
                "sequence_id", pa.array(bin_ids * pools + pool_id)
            )
            yield batch.append_column("offset", pa.array(offsets)).drop_columns("pool")


def pack_documents(
    docs_df: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 4096,
    pool_bytes: int = 32 * 1024**2,
    with_ids: bool = True,
) -> DataFrame:
    """Bin-pack documents into sequences of at most ``capacity`` tokens.

    Only longer documents are split, into ``capacity``-sized chunks plus a remainder. Returns one
    row per chunk: ``doc_id``, ``piece`` (chunk index), ``start`` within the document, ``length``,
    packed ``ids``, ``sequence_id`` and ``offset`` within the sequence. If ``with_ids`` is false,
    the checksum ``ids_crc32`` replaces the token IDs, which are then neither stored nor shuffled.

    Chunks are hash-partitioned into pools of about ``pool_bytes`` of text, so all pools have the
    same length distribution. Each pool is packed independently in a streaming best-fit-decreasing
    pass. Packing only needs lengths; token IDs stay in a scratch table and are joined back later.

    Null or empty text produces only the EOS token. Null document IDs, ties and duplicate rows are
    packed like any other row. Other columns are dropped, and empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    corpus_df = prepare_corpus(docs_df).select("doc_id", "key", "text")
    corpus_bytes = corpus_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    pools = math.ceil(corpus_bytes / pool_bytes)
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        arrays.BroadcastByValue(tokenizer)
    )
    chunk_schema = "doc_id long, piece int, start long, length long, ids binary, key long, copy long"
    chunks_df = corpus_df.mapInArrow(
        partial(_tokenize_and_chunk, broadcast_tokenizer, capacity), chunk_schema
    )
    metadata_columns = chunks_df.columns[:4]
    assignment_columns = ["sequence_id", "offset"]

    def assign_sequences(df: DataFrame, *columns: str) -> DataFrame:
        pool_id = F.pmod(F.xxhash64("key", "copy", "piece"), F.lit(pools)).cast("int")
        passthrough_schema = df.select(*columns).schema.toNullable().toDDL()
        output_schema = f"{passthrough_schema}, sequence_id long, offset long"
        return (
            df.withColumn("pool", pool_id)
            .repartitionById(pools, "pool")
            .sortWithinPartitions("pool", F.desc("length"), "key", "piece")
            .select(*columns, "pool")
            .mapInArrow(partial(_assign_chunks_to_bins, capacity, pools), output_schema)
        )

    if not with_ids:
        return assign_sequences(
            chunks_df.withColumn("ids_crc32", F.crc32("ids")),
            *metadata_columns,
            "ids_crc32",
        )
    materialized_df = materialize(
        chunks_df.withColumn("piece_id", F.monotonically_increasing_id())
    )
    broadcast_tokenizer.destroy()
    assignments_df = assign_sequences(materialized_df, "piece_id", "length").drop(
        "length"
    )
    return materialized_df.join(assignments_df.hint("shuffle_hash"), "piece_id").select(
        *metadata_columns, "ids", *assignment_columns
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Return one row per sequence with packed ``ids`` and its chunks' ``doc_ids`` and ``offsets``.

    Null and duplicate document IDs are preserved, other columns are ignored, and empty input
    produces an empty result.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each chunk's position."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = DocumentTokenizer.load(spark, tokenizer_dir)
    return pack_documents(docs_df, tokenizer, capacity=4096, with_ids=False)
