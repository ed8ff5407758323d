import random
from collections import Counter
from itertools import accumulate, chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionflow.llm import arrays, matching
from sessionflow.llm.matching import connected_components, find_duplicate_entries
from tests.llm.corpus import WORD_PATTERN, find_connected_components


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"a\0é \t\r\x0e", "b" * 7, "b" * 16])).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = arrays.hash_words(pa.array(texts, pa.string()))
    words = [WORD_PATTERN.findall(text) for text in texts]
    assert offsets.tolist() == [0, *accumulate(map(len, words))]
    pairs = set(zip(chain(*words), hashes))
    assert len(pairs) == len(set(hashes)) == len(set(chain(*words)))


def test_finds_duplicate_entries_without_hot_key_skew(spark, monkeypatch):
    monkeypatch.setattr(matching, "_BLOCK_ENTRIES", 500)
    rng = random.Random(1)
    fingerprints = [
        rng.choice([7, None, rng.randrange(-900, 900)]) for _ in range(4000)
    ]
    arrow_table = pa.table({"place": range(4002), "fingerprint": [0, *fingerprints, 0]})
    entries_df = spark.createDataFrame(arrow_table).repartition(3)
    duplicates_df = find_duplicate_entries(
        entries_df, lambda batches: batches, arrow_table.schema, len(arrow_table)
    )
    actual = (
        duplicates_df.withColumn("task", F.spark_partition_id())
        .orderBy("uses")
        .collect()
    )

    counts = Counter(arrow_table["fingerprint"].to_pylist())
    expected = [
        row["place"]
        for row in arrow_table.to_pylist()
        if counts[row["fingerprint"]] > 1
    ]
    assert sorted(row.place for row in actual) == expected
    max_counts = {row.fingerprint: row.uses for row in actual}
    assert max_counts == {value: n for value, n in counts.items() if n > 1} | {None: 0}
    assert max(Counter(row.task for row in actual).values()) < counts[7] / 2


@pytest.mark.parametrize("edges_per_task", [1000, 60])
def test_finds_path_star_and_pair_components_for_any_task_count(spark, edges_per_task):
    edges = [(n, n + 1) for n in range(150)] + [(-5, 1000 + n) for n in range(100)]
    edges += [(2**62 + n, 2000 + n) for n in range(30)] + [(7777, 7777), (3, 2)]
    random.Random(0).shuffle(edges)
    edges_df = spark.createDataFrame([*edges, (1, None)], "x long, y long")
    actual = connected_components(edges_df, edges_per_task).collect()
    assert len(actual) == len({node for edge in edges for node in edge})
    assert find_connected_components(actual) == find_connected_components(edges)
    assert len({row.root for row in actual}) == 33


def test_no_edges(spark):
    assert (
        connected_components(spark.createDataFrame([], "a long, b long")).collect()
        == []
    )
