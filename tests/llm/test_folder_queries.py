"""Check the data-directory queries, with their built-in settings, against brute-force results."""

import unicodedata
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from sessionflow.llm.lm_scoring import context_tree_scores
from sessionflow.llm.suffix_dedup import suffix_array_dedup
from sessionflow.llm.training_tokens import token_file_round_trip
from sessionflow.llm.unit_dedup import repeated_unit_dedup
from tests.llm import test_suffix_dedup
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, generate_text, table
from tests.llm.test_lm_scoring import SequentialTree

_QUOTED_WORDS = generate_text(50, 60).split()
# Each document quotes a passage with different line breaks; every third has a boilerplate line.
ROWS = [
    (
        n,
        f"{generate_text(n, 12)} {' '.join(_QUOTED_WORDS[n : 3 * n])}\n{' '.join(_QUOTED_WORDS[3 * n : 4 * n + 15])} "
        + generate_text(100 + n, 5)
        + "\nShare this page" * (n % 3 == 0),
    )
    for n in range(12)
] + EDGE_CASE_ROWS[:6]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    table(spark, ROWS[::-1]).write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


def test_suffix_array_dedup(spark, data_dir):
    reference = test_suffix_dedup.brute_force(
        [(doc_id, text or "") for doc_id, text in ROWS], 100
    )
    expected = [
        (*stats, len(bounds) // 2, sha256(deduped_bytes).hexdigest())
        for *stats, bounds, deduped_bytes in reference.values()
    ]
    assert any(row[3] for row in expected)
    assert to_sorted_tuples(
        suffix_array_dedup(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def test_token_file_round_trip(spark, data_dir, library_ids):
    encoded = [np.array(library_ids(text), "<u4") for _, text in ROWS]
    offsets = accumulate(map(len, encoded), initial=0)
    assert sorted(token_file_round_trip(spark, data_dir).collect()) == [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), offset, ids in zip(ROWS, offsets, encoded)
    ]


def test_repeated_unit_dedup_removes_duplicate_lines_and_passages(spark, data_dir):
    seen_lines = set()
    seen_passages = set()
    expected = {}
    for doc_id, text in ROWS:
        words, normalized_words, removed_positions = [], [], set()
        for line in (text or "").split("\n"):
            normalized_line = tuple(
                unicodedata.normalize("NFKC", word).casefold() for word in line.split()
            )
            if normalized_line in seen_lines:
                removed_positions.update(
                    range(len(words), len(words) + len(normalized_line))
                )
            seen_lines.add(normalized_line)
            words, normalized_words = words + line.split(), [
                *normalized_words,
                *normalized_line,
            ]
        for pos in range(len(words) - 19):
            if (passage := tuple(normalized_words[pos : pos + 20])) in seen_passages:
                removed_positions.update(range(pos, pos + 20))
            seen_passages.add(passage)
        expected[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    actual = repeated_unit_dedup(spark, data_dir).collect()
    assert {row.doc_id: (row.text or "").split() for row in actual} == expected


def test_context_tree_scores(spark, data_dir):
    held_out_ids = {
        doc_id for doc_id, _ in ROWS if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    tree = SequentialTree(5)
    for doc_id, text in ROWS:
        if doc_id not in held_out_ids:
            tree.code(text, learn=True)
    actual = sorted(context_tree_scores(spark, data_dir).collect())
    assert (
        held_out_ids and {row.doc_id for row in actual if row.held_out} == held_out_ids
    )
    assert [row.score for row in actual] == pytest.approx(
        [tree.code(t, False) for _, t in ROWS]
    )
