import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    RankQueue,
    byte_bpe_round_trip,
    decode_documents,
    encode_documents,
)
from sessionflow.llm.training_tokens import unpack_token_ids
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, table

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def build_tiktoken_encoding(name):
    lines = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_queue_pops_in_rank_order_across_all_levels():
    queue = RankQueue(300_000)
    ranks = [4096, 63, 299_999, 0, 64, 4095, 63]
    queue.push(np.array(ranks[:3]), np.arange(3))
    queue.push(np.array(ranks[3:]), np.arange(3, 7))
    popped = [
        (rank, positions.tolist())
        for rank, positions in (queue.pop() for _ in range(6))
    ]
    assert popped == [
        (0, [3]),
        (63, [1, 6]),
        (64, [4]),
        (4095, [5]),
        (4096, [0]),
        (299_999, [2]),
    ]
    assert not queue.buckets


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=15),
    st.text("ab", min_size=5, max_size=40),
)
def test_merge_matches_naive_bpe_even_if_longer_tokens_rank_lower(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    parts = [char.encode() for char in text]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    expected = np.array([ranks[part] for part in parts], "<u4").tobytes()
    assert (
        ByteBpe(ranks).merge(pa.array([text, "b", text])).to_pylist()[::2]
        == [expected] * 2
    )


def test_splitting_on_spaces_preserves_token_ids(spark):
    name = "byte_bpe_50k.tiktoken"
    rng = random.Random(1)
    bpe = ByteBpe.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["".join(rng.choices("as'   \n\xa0é1.\x1c", k=n % 12)) for n in range(5000)]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in bpe.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == list(map(build_tiktoken_encoding(name).encode_ordinary, texts))
    assert bpe.encode(pa.array(["", ""])).to_pylist() == [b"", b""]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_word),
        (2, "=" * 9001),
        (3, "a  b \n\n c   "),
        (4, "I'LL 'll"),
    ]
    bpe = ByteBpe.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    reference_encoding = build_tiktoken_encoding(name)
    encoded = encode_documents(table(spark, rows), bpe, with_decoded=True)
    expected = [
        (
            doc_id,
            ids := reference_encoding.encode_ordinary(text or ""),
            len(ids),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    for result in (encoded, decode_documents(encoded.drop("decoded"), bpe)):
        actual = result.select(
            "doc_id", unpack_token_ids(result["ids"]), "n_tokens", "decoded"
        )
        assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_query_digests_match_tiktoken_on_sample_documents(spark, sample_dir):
    reference_encoding = build_tiktoken_encoding("byte_bpe_50k.tiktoken")
    expected = [
        (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
        for text in [row.text or ""]
        for ids in [np.array(reference_encoding.encode_ordinary(text), "<u4")]
    ]
    assert to_sorted_tuples(
        byte_bpe_round_trip(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_rejects_unknown_token_ids_and_incomplete_vocabularies():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        ByteBpe(BYTE_RANKS).decode(pa.array([np.array([256], "<u4").tobytes()]))
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_empty_table(spark):
    encoded = encode_documents(table(spark, []), ByteBpe(BYTE_RANKS))
    assert (
        encoded.collect()
        == decode_documents(encoded, ByteBpe(BYTE_RANKS)).collect()
        == []
    )
