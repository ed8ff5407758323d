import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from sessionflow.llm.training_tokens import (
    MIN_PAIR_COUNT,
    DocumentTokenizer,
    compress,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, generate_text, table


def unpack_tokens(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None)
@given(st.lists(st.text("aA 's\n\t~.1́ \x1cΣİ漢", max_size=30), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    ids, _ = DocumentTokenizer(tokenizer_json, 7).encode(
        pa.array(["to be  or\nnot to be"])
    )
    assert ids.tolist() == [
        *Tokenizer.from_str(tokenizer_json).encode("to be  or\nnot to be").ids,
        7,
    ]


def test_word_token_ids_match_reference_tokenizer(tokenizer, library_ids):
    chars = [chr(code) for code in range(33, 384)]
    words = [
        f"{char}x{char}{suffix}"
        for char in chars
        for suffix in ("", ".", ",", ".,", "?!)", "%'s")
    ]
    text = " ".join([*chars, *words, "<|ENDOFTEXT|>", "a<|endoftext|>."])
    assert tokenizer.encode(pa.array([text]))[0].tolist() == library_ids(text)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1),
    st.integers(1, 40),
    st.data(),
)
def test_grammar_round_trips_any_range_and_replaces_all_frequent_pairs(
    pattern, repeats, data
):
    noise = np.random.default_rng(repeats).integers(3, 40, 30 * repeats).tolist()
    ids = pattern * repeats + noise + pattern
    grammar = compress(np.array(ids, "<u4"))
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]
    assert (
        max(Counter(zip(grammar.sequence, grammar.sequence[1:])).values())
        < MIN_PAIR_COUNT
    )


def test_compress_replaces_most_frequent_pair_first_and_halves_runs():
    grammar = compress(np.array([5, 6, 7] * 4 + [6, 7, 9, 6, 7], "<u4"))
    assert grammar.alphabet[[grammar.left[0], grammar.right[0]]].tolist() == [6, 7]
    assert grammar.lengths.tolist() == [2, 3]
    assert compress(np.zeros(1024, "<u4")).lengths.tolist() == [
        2,
        4,
        8,
        16,
        32,
        64,
        128,
        256,
    ]


def test_token_files_round_trip_all_rows_in_order(
    spark, tokenizer, library_ids, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n * 37 % 101, generate_text(n % 20, 150)) for n in range(101)),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(table(spark, rows), str(tmp_path), tokenizer, shard_tokens=2000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{tmp_path}/parts").count() > 1
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert to_sorted_tuples(
        (row.doc_id, unpack_tokens(row.ids)) for row in actual
    ) == to_sorted_tuples((doc_id, library_ids(text)) for doc_id, text in rows)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_doc_ids, None, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    all_tokens = unpack_tokens(b"".join(row.ids for row in actual))
    end = len(all_tokens)
    for start, stop in [
        (0, 1),
        (1234, 19_000),
        (50, 50),
        (end - 3, end + 9),
        (end + 1, end + 9),
    ]:
        parts = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert (
            unpack_tokens(b"".join(part.ids for part in parts))
            == all_tokens[start:stop]
        )


def test_empty_table_round_trips_and_overwrite_raises(spark, tokenizer, tmp_path):
    write_tokens(table(spark, []), str(tmp_path), tokenizer)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(table(spark, []), str(tmp_path), tokenizer)
