"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from sessionflow.llm.corpus import prepare_corpus

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "é", "ön", "zu", "pe", "ri", "do"]
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "rank",
    "row",
    "start",
    "data",
    "ids",
    "kept",
    "removed",
    "size",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of random sentences unique to the seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return " ".join(sentences)


def lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c "),
    (903, "one"),
    (904, "Ünï cödé 漢字 🙂 é J̌ ΟΔΟΣ \x00\x1c\x85 it's 12.5 ~ a~b <|endoftext|>"),
    (905, generate_text(905, 40)),
    (905, generate_text(905, 40)),
    (906, generate_text(906, 40)),
    (906, generate_text(907, 30) + "\n" + generate_text(906, 40)),
    (None, generate_text(905, 40)),
    (None, None),
    (-3, "\n\n" + generate_text(908, 20) + "\r\n\r\n"),
    (2**62, generate_text(909, 6000)),
]


def table(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text) rows, with extra columns, half of them null."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    for i, name in enumerate(CONFLICTING_COLUMNS):
        columns[name] = pa.array([None if i % 2 else name] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns)).coalesce(num_partitions)


def sorted_distinct_docs(docs) -> list[tuple[int | None, str]]:
    """Return the distinct (doc_id, text) pairs in corpus order."""
    sorted_rows = sorted(
        prepare_corpus(docs).collect(), key=lambda row: (row["rank"], row["key"])
    )
    return list(dict.fromkeys((row.doc_id, row.text) for row in sorted_rows))


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to a sorted list of tuples for order-insensitive comparison."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(edges) -> dict:
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components
