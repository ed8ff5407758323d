import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sessionflow.llm.lm_scoring import compute_byte_probabilities, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, lowercase_words, generate_text, table


class SequentialTree:
    """Reference implementation of standard context-tree weighting, updating one path per bit."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_odds = Counter()

    def code(self, text, learn):
        data = b"\n" * self.depth + " ".join(lowercase_words(text)).encode() + b"\n"
        log_prob = 0
        for byte_pos in range(self.depth, len(data)):
            bits = f"{data[byte_pos]:08b}"
            for bit_pos, bit in enumerate(map(int, bits)):
                weighted_prob = None
                for depth in range(self.depth, -1, -1):
                    node = data[byte_pos - depth : byte_pos], bits[:bit_pos]
                    kt_estimate = (self.counts[node][bit] + 0.5) / (
                        sum(self.counts[node]) + 1
                    )
                    child_prob = kt_estimate if weighted_prob is None else weighted_prob
                    weight = (1 + math.tanh(self.log_odds[node] / 2)) / 2
                    weighted_prob = weight * kt_estimate + (1 - weight) * child_prob
                    if learn:
                        self.counts[node][bit] += 1
                        self.log_odds[node] += math.log(kt_estimate / child_prob)
                log_prob += math.log10(weighted_prob)
        return log_prob


def test_scores_match_sequential_tree_and_unigram_baseline(spark):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        *((n, generate_text(n, 30)) for n in range(12)),
        (13, generate_text(13, 500)),
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 4 == 0
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    tree = SequentialTree(3)
    counts = Counter(t for text in train_texts for t in [*lowercase_words(text), None])
    for text in train_texts:
        tree.code(text, learn=True)

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*lowercase_words(text), None]]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        metrics = (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
            tree.code(text, False),
        )
        return doc_id, doc_id in held_out_ids, *metrics

    scores = score_documents(
        table(spark, rows), F.col("doc_id") % 4 == 0, 3, shard_bytes=3000
    )
    actual = sorted((row[:7] for row in scores.collect()), key=repr)
    assert actual == list(
        map(pytest.approx, sorted((build_expected_row(*row) for row in rows), key=repr))
    )


def test_byte_probabilities_sum_to_one_per_context(spark):
    rng = random.Random(0)
    max_count_by_context = {0x6162: 40, 0x6262: 3, 0x00FF: 0}
    rows = [
        (context << 8 | byte, rng.randint(0, max_count) * (byte % 5 == 0))
        for context, max_count in max_count_by_context.items()
        for byte in range(256)
    ]
    probabilities = compute_byte_probabilities(
        spark.createDataFrame(rows, "gram long, count long"), 2
    )
    totals = (
        probabilities.groupBy(F.shiftright("gram", 8))
        .agg(F.sum(F.pow(10, "log10_p")))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1, 1, 1])


def test_held_out_prose_has_lower_bits_per_byte_than_shuffled_text(spark):
    chars = list(generate_text(2, 300))
    random.Random(0).shuffle(chars)
    rows = [
        (0, generate_text(0, 300_000)),
        (1, generate_text(1, 300)),
        (2, "".join(chars)),
    ]
    scores = score_documents(table(spark, rows), F.col("doc_id") > 0)
    bits_per_byte = dict(scores.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[1] < 2 and bits_per_byte[2] > 8


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    (row,) = score_documents(table(spark, [(1, "ab")]), F.lit(True), depth=1).collect()
    assert (row.train_tokens, row.n_known, row.base_score) == (0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_table(spark):
    assert score_documents(table(spark, []), F.lit(False), depth=1).collect() == []
