import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm import periodic_runs
from sessionflow.llm.periodic_runs import (
    EnhancedSuffixArray,
    collapse_periodic_runs,
    find_periodic_runs,
    find_runs,
    most_repeated_run,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    to_sorted_tuples,
    generate_text,
    table,
)

# Repeat short blocks a few times each to produce nested and overlapping runs.
REPEATED_BLOCKS_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=4), st.integers(1, 5)), max_size=6
)


def brute_force_runs(words, min_words=2, min_repeats=2):
    """Return all runs as (start, length, period) by checking every period at every position."""
    periods = {}
    for period in range(1, int(len(words) // min_repeats) + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if (length := pos + period - start) >= max(
                    min_words, min_repeats * period
                ):
                    periods.setdefault((start, length), period)
                start = pos + 1
    return sorted(
        ((*span, p) for span, p in periods.items()), key=lambda run: (run[0], run[2])
    )


def remove_repeated_runs(words, runs):
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed_positions]


def fibonacci_word(length):
    previous, current = [1], [1, 2]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def make_periodic_sequence(blocks, repeats=1):
    return [
        0,
        *[symbol for block, count in blocks for symbol in block * count] * repeats,
        9,
    ]


@settings(deadline=None, database=None)
@given(REPEATED_BLOCKS_STRATEGY)
def test_builds_sorted_suffix_array_and_lcp_array(blocks):
    symbols = make_periodic_sequence(blocks)
    index = EnhancedSuffixArray(np.array(symbols))
    order = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert index.order.tolist() == order
    assert index.inverse[order].tolist() == list(range(len(symbols)))
    for previous, current, lcp in zip(order, order[1:], index.shared[1:]):
        assert symbols[previous : previous + lcp] == symbols[current : current + lcp]
        assert symbols[previous + lcp] != symbols[current + lcp]


@settings(deadline=None, database=None)
@given(REPEATED_BLOCKS_STRATEGY)
def test_every_branching_square_is_found_once(blocks):
    s = make_periodic_sequence(blocks)
    expected = [
        (pos, period)
        for pos in range(len(s))
        for period in range(1, (len(s) - pos + 1) // 2)
        if s[pos : pos + period] == s[pos + period : pos + 2 * period]
        and s[pos + period] != s[pos + 2 * period]
    ]
    assert (
        sorted(zip(*EnhancedSuffixArray(np.array(s)).branching_squares())) == expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(REPEATED_BLOCKS_STRATEGY, st.integers(1, 3))
def test_runs_match_brute_force(blocks, repeats):
    symbols = make_periodic_sequence(blocks, repeats)
    assert list(zip(*find_runs(np.array(symbols)))) == brute_force_runs(symbols)


def test_finds_fibonacci_word_runs_with_small_step_size(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_STEP_ITEMS", 50)
    symbols = [0, *fibonacci_word(700), 9]
    assert list(zip(*find_runs(np.array(symbols)))) == brute_force_runs(symbols)


@settings(max_examples=300, deadline=None, database=None)
@given(
    REPEATED_BLOCKS_STRATEGY,
    st.integers(1, 3),
    st.integers(1, 9),
    st.sampled_from([2, 2.5, 3, 3.9, 4, 5]),
)
def test_runs_are_not_lost_or_truncated_at_chunk_boundaries(
    blocks, repeats, chunk_words, min_repeats
):
    symbols = make_periodic_sequence(blocks, repeats)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "_PIECE_WORDS", chunk_words)
        actual = find_periodic_runs(np.array(symbols), 3, min_repeats)
    assert list(zip(*actual)) == brute_force_runs(symbols, 3, min_repeats)


def test_index_size_scales_with_longest_run_not_text_length(monkeypatch):
    index_sizes = []

    def find_runs_spy(symbols):
        index_sizes.append(len(symbols))
        return find_runs(symbols)

    monkeypatch.setattr(periodic_runs, "find_runs", find_runs_spy)
    monkeypatch.setattr(periodic_runs, "_PIECE_WORDS", 1000)
    symbols = np.random.default_rng(0).integers(0, 500, 100_000)
    symbols[40_500:45_500] = np.tile(np.arange(500, 1500), 5)
    assert list(zip(*find_periodic_runs(symbols, 6, 4))) == [(40_500, 5000, 1000)]
    assert max(index_sizes) < 7000 and sum(index_sizes) > len(symbols)


def test_long_single_word_repetition_is_one_run():
    symbols = np.concatenate([[0], np.ones(200_000, np.int64), [2]])
    assert list(zip(*find_runs(symbols))) == [(1, 200_000, 1)]


def test_collapses_runs_to_one_period_and_preserves_other_whitespace(spark):
    rows = [
        (1, " Buy\tit:  " + "now or never\n" * 4 + "now then. "),
        (2, "ha ha ha ha ha"),
        (3, "ha ha ha Ha ha ha ha"),
        (4, "no " * 6),
        (5, "no " * 6),
    ]
    actual = {
        row.doc_id: row
        for row in collapse_periodic_runs(table(spark, rows, 1)).collect()
    }
    assert actual[1].text == " Buy\tit:  now or never then. "
    assert (
        to_sorted_tuples(actual[1].runs),
        actual[1].n_words,
        actual[1].n_dropped,
    ) == ([(2, 13, 3)], 16, 10)
    assert [actual[n].text for n in (2, 3, 4, 5)] == [
        rows[1][1],
        rows[2][1],
        "no ",
        "no ",
    ]
    assert (actual[1]["key"], actual[1]["row"], actual[1]["a.b"]) == (
        "key",
        "row",
        None,
    )


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (3, 2.5)])
def test_edge_case_rows_match_brute_force(spark, limits):
    rng = random.Random(13)

    def generate_nested_runs(depth):
        if not depth:
            return rng.choice(["a ", "b\n", "é\x0b", "a\xa0b "])
        return "".join(
            generate_nested_runs(depth - 1) * rng.choice([1, 1, 4, 7]) for _ in range(2)
        )

    rows = [
        *EDGE_CASE_ROWS[:-1],
        *((n % 30, generate_nested_runs(n % 4)) for n in range(40)),
    ]
    expected = []
    for doc_id, text in rows:
        words = WORD_PATTERN.findall(text or "")
        runs = brute_force_runs(words, *limits)
        remaining_words = remove_repeated_runs(words, runs)
        expected.append(
            (
                doc_id,
                text is None,
                remaining_words,
                runs,
                len(words),
                len(words) - len(remaining_words),
            )
        )
    actual = [
        (
            r.doc_id,
            r.text is None,
            WORD_PATTERN.findall(r.text or ""),
            [*map(tuple, r.runs)],
            *r[-2:],
        )
        for r in collapse_periodic_runs(table(spark, rows), *limits).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_text_exceeding_batch_size_is_searched_in_full(spark):
    passage = generate_text(1, 30_000)
    (row,) = collapse_periodic_runs(
        table(spark, [(1, " ".join([passage] * 5))])
    ).collect()
    assert (row.text, to_sorted_tuples(row.runs)) == (passage, [(0, 150_000, 30_000)])


def test_most_repeated_run_returns_first_on_tie(spark):
    rows = [
        (1, "a b " * 6 + "c " * 6 + "d e " * 5),
        (2, "a b " * 6 + "c " * 7),
        (3, "a b c"),
    ]
    actual = collapse_periodic_runs(table(spark, rows)).select(
        "doc_id", most_repeated_run("runs")
    )
    assert dict(actual.collect()) == {1: (0, 12, 2), 2: (12, 7, 1), 3: None}


def test_empty_table(spark):
    assert collapse_periodic_runs(table(spark, [])).collect() == []
