import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from sessionflow.llm import jaccard_join
from sessionflow.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    ngram_jaccard_groups,
    find_similar_pairs,
    find_similarity_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    lowercase_words,
    find_connected_components,
    generate_text,
    table,
)


def shingles(text, shingle_size):
    words = lowercase_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, shingle_size, threshold):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    return {
        (i, j): Fraction(len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }


def make_near_duplicates():
    """Generate clusters by randomly editing earlier texts, so many pairs are near the threshold."""
    rng, texts = random.Random(3), []
    for cluster_id, length in enumerate([8, 25, 60, 60, 120, 300]):
        variants = [generate_text(cluster_id, length).split()]
        for i in range(35):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 40)):
                pos = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
                words[pos : pos + rng.randint(0, 1)] = [f"x{i % 5}"] * rng.randint(0, 2)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85),
        SimilarityConfig(5, 0.8, frequency_cells=7, block_sets=3),
    ],
)
def test_groups_match_brute_force(spark, similarity):
    rows = [
        *make_near_duplicates(),
        *EDGE_CASE_ROWS,
        *enumerate(["ONE\n", "one one", "Ä", "ä"], 950),
    ]
    components = find_connected_components(
        brute_force_similar_pairs(rows, similarity.words, similarity.threshold)
    )
    expected = [
        (
            doc_id,
            len(shingles(text, similarity.words)),
            min({rows[j][0] for j in components.get(i, [i])} - {None}, default=None),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    actual = find_similarity_groups(table(spark, rows), similarity).collect()
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(expected)


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark):
    rows = make_near_duplicates()
    similar_pairs = brute_force_similar_pairs(rows, 5, 0.8)
    canonical_by_duplicate = {
        j: i
        for (i, j), jaccard in sorted(similar_pairs.items(), reverse=True)
        if jaccard == 1
    }
    expected = [
        (i, j, float(jaccard))
        for (i, j), jaccard in similar_pairs.items()
        if canonical_by_duplicate.get(j) == i
        or not {i, j} & canonical_by_duplicate.keys()
    ]
    assert to_sorted_tuples(
        find_similar_pairs(table(spark, [*rows, (None, rows[0][1])])).collect()
    ) == to_sorted_tuples(expected)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    rows += [rows[0], (4, None), (5, None)]
    docs = table(spark, rows)
    deduped = drop_near_duplicates(docs, SimilarityConfig(1, 0.85))
    assert deduped.columns == docs.columns
    assert sorted(row.doc_id for row in deduped.collect()) == [1, 3, 4, 5]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_text(1, 200).split()
    candidate_counts = []
    original_links = jaccard_join._links
    rows = [
        (n, " ".join([*words[: n % 200], f"x{n}", *words[n % 200 :]]))
        for n in range(600)
    ]

    def links_spy(candidates, *tables):
        candidate_counts.append(candidates.count())
        return original_links(candidates, *tables)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    assert {
        row.component_id for row in find_similarity_groups(table(spark, rows)).collect()
    } == {0}
    assert candidate_counts[0] < 10 * len(rows)


def test_groups_templated_pages_with_few_comparisons(spark, tmp_path, monkeypatch):
    field_values = np.random.default_rng(5).integers(3, size=(2000, 10))
    rows = []
    for doc_id, fields in enumerate(field_values):
        words = [f"w{n}" for n in range(200)]
        words[10::20] = [f"field{n}={value}" for n, value in enumerate(fields)]
        rows.append((doc_id, " ".join(words)))
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    # Each field appears in four of the 197 shingles, so pages match if at most three fields differ.
    adjacency, labels = (field_values[:, None] != field_values).sum(
        axis=2
    ) <= 3, np.arange(2000)
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, 2000).min(axis=1)
    ):
        labels = next_labels
    candidate_counts = []
    original_links = jaccard_join._links

    def links_spy(candidates, *tables):
        candidate_counts.append(candidates.count())
        return original_links(candidates, *tables)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    actual = sorted(ngram_jaccard_groups(spark, str(tmp_path)).collect())
    assert [row[:3] for row in actual] == [
        (n, 197, label) for n, label in enumerate(labels)
    ]
    assert sum(candidate_counts) < 100 * len(rows)


def test_empty_table(spark):
    assert find_similarity_groups(table(spark, [])).collect() == []
    assert find_similar_pairs(table(spark, [])).collect() == []
