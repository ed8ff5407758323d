import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sessionflow.llm.training_tokens import (
    BestFitPacker,
    assemble_sequences,
    best_fit_packing,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, generate_text, table

ROWS = [*EDGE_CASE_ROWS, (1, "a " * 127), (2, "a " * 128)]
ROWS += [(n, generate_text(n, n % 37)) for n in range(3, 400)]


@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 17, 31]))
def test_places_each_item_in_best_fit_bin(lengths, capacity):
    packer = BestFitPacker(capacity)
    bin_loads = defaultdict(int)
    for length in lengths:
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = packer.place(length)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


@pytest.mark.parametrize("pool_bytes", [2**25, 30_000])
def test_chunks_cover_all_documents_and_pack_near_optimally(
    spark, tokenizer, library_ids, pool_bytes
):
    chunks = pack_documents(table(spark, ROWS), tokenizer, 128, pool_bytes)
    expected = [
        (
            doc_id,
            start // 128,
            start,
            len(chunk := ids[start : start + 128]),
            chunk.tobytes(),
        )
        for doc_id, text in ROWS
        for ids in [np.array(library_ids(text), "<u4")]
        for start in range(0, len(ids), 128)
    ]
    actual = sorted(chunks.collect(), key=lambda row: row.offset)
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)

    sequences = defaultdict(list)
    for row in actual:
        sequences[row.sequence_id].append(row)
    for sequence_chunks in sequences.values():
        *offsets, size = [0, *accumulate(row.length for row in sequence_chunks)]
        assert [row.offset for row in sequence_chunks] == offsets and size <= 128
    assert len(sequences) <= 1.04 * math.ceil(sum(row.length for row in actual) / 128)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(chunks).collect()
    } == {
        sequence_id: b"".join(row.ids for row in sequence_chunks)
        for sequence_id, sequence_chunks in sequences.items()
    }


def test_longest_chunks_are_placed_first(spark, tokenizer):
    rows = [(n, "a " * (length - 1)) for n, length in enumerate([3, 4, 6, 7])]
    chunks = pack_documents(table(spark, rows), tokenizer, capacity=10)
    assert sorted(row.doc_ids for row in assemble_sequences(chunks).collect()) == [
        [2, 1],
        [3, 0],
    ]


def test_packing_is_independent_of_partitioning(spark, tokenizer):
    rows = list(dict.fromkeys(ROWS))
    single_partition, multi_partition = (
        pack_documents(table(spark, rows, n), tokenizer, 128, 30_000) for n in (1, 4)
    )
    assert to_sorted_tuples(single_partition.collect()) == to_sorted_tuples(
        multi_partition.collect()
    )


def test_layout_query_returns_checksum_per_chunk(
    spark, tokenizer, library_ids, tmp_path
):
    docs = table(spark, list(dict.fromkeys(ROWS)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    layout = best_fit_packing(spark, str(tmp_path)).collect()
    chunks = pack_documents(docs, tokenizer).collect()
    assert to_sorted_tuples(layout) == to_sorted_tuples(
        (*row[:4], zlib.crc32(row.ids), *row[5:]) for row in chunks
    )
    total_tokens = sum(len(library_ids(text)) for _, text in dict.fromkeys(ROWS))
    assert max(row.length for row in layout) == 4096
    assert len({row.sequence_id for row in layout}) == math.ceil(total_tokens / 4096)


def test_empty_table(spark, tokenizer):
    assert (
        assemble_sequences(pack_documents(table(spark, []), tokenizer)).collect() == []
    )
