import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm.suffix_dedup import (
    MergedWindows,
    build_lcp_array,
    find_distinct_windows,
    remove_repeated_strings,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    sorted_distinct_docs,
    generate_text,
    table,
)

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=150).map(
    bytes
)


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 4), st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, max_lcp):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(data).tolist() == expected_order
    suffixes = [b"", *(text[start:] for start in expected_order)]
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        build_lcp_array(data, build_suffix_array(data), max_lcp).tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(st.lists(small_alphabet_bytes, max_size=5))
def test_merge_deduplicates_windows_across_shards(shards):
    merged, seen = MergedWindows(11), set()
    for text in (b"\0" * 9 + shard.replace(b"a", b"a" * 9) for shard in shards):
        data = np.frombuffer(text, np.uint8)
        first_offsets = {text[i : i + 11]: i for i in reversed(range(len(text) - 10))}
        new_offsets = merged.merge(
            data, find_distinct_windows(data, np.arange(len(text)) < len(text) - 10, 11)
        )
        assert new_offsets.tolist() == [
            first_offsets[window] for window in sorted(first_offsets.keys() - seen)
        ]
        seen |= first_offsets.keys()


def brute_force(documents, min_bytes):
    seen, results = set(), {}
    for doc_id, text in documents:
        data = text.encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            int(duplicate_mask.sum()),
            span_bounds,
            kept_bytes,
        )
    return results


def make_overlapping_docs():
    rng = random.Random(1)
    source = generate_text(1, 400)
    spans = [
        (start, start + rng.randint(60, 300))
        for start in rng.choices(range(2500), k=60)
    ]
    rows = [
        (n, generate_text(n + 2, 9) + source[a:b] + generate_text(n + 99, 9))
        for n, (a, b) in enumerate(spans)
    ]
    rows += [
        (
            100 + n,
            generate_text(200 + n, 5)
            + generate_text(7, 20)
            + generate_text(300 + n, 5),
        )
        for n in range(40)
    ]
    rows += [
        (200, "a" * 5000),
        (201, "ab" * 99),
        (202, generate_text(500, 900) * 2),
        *rows[:9],
        *EDGE_CASE_ROWS,
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 700, "max_anchor_uses": 6},
        {"min_bytes": 21, "shard_bytes": 3000},
    ],
)
def test_dedup_matches_brute_force_regardless_of_sharding(spark, options):
    rows = make_overlapping_docs()
    docs_df = table(spark, rows)
    expected = brute_force(sorted_distinct_docs(docs_df), options.get("min_bytes", 100))
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(sum(row.removed, ())),
            row.kept_bytes,
        )
        for row in remove_repeated_strings(docs_df, **options).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        expected[doc_id, text or ""] for doc_id, text in rows
    )


def test_match_boundary_conditions(spark):
    digits = "".join(f"{n:02}" for n in range(50))
    rows = [
        (1, digits + "é"),
        (2, "<" + digits[:99] + ">"),
        (3, "<" + digits + "è>"),
        (4, "x" * 60),
        (5, "x" * 60),
        (6, "x" * 100),
        (7, "y" * 101),
        (8, None),
    ]
    result = {
        row.doc_id: row for row in remove_repeated_strings(table(spark, rows)).collect()
    }
    assert [result[n].n_removed for n in range(1, 9)] == [0, 0, 102, 0, 0, 0, 100, 0]
    assert (result[3].kept_bytes, result[3].text) == (b"\xa8>", ">")
    assert (result[7].text, result[8].text) == ("y", None)
    assert (result[3]["key"], result[3]["row"], result[3]["a.b"]) == (
        "key",
        "row",
        None,
    )


def test_empty_table(spark):
    assert remove_repeated_strings(table(spark, [])).collect() == []
