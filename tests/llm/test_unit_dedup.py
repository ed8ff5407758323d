import random
import unicodedata

from pyspark.sql import functions as F

from sessionflow.llm.unit_dedup import DedupUnitConfig, remove_repeated_units
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    sorted_distinct_docs,
    generate_text,
    table,
)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(2)
    lines = [generate_text(n, 8 + n % 6) for n in range(60)] + [
        "",
        "ﬁne " * 10,
        "FINE\t" * 10,
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=6))) for n in range(50, 0, -1)
    ] + EDGE_CASE_ROWS
    docs_df = table(spark, rows)
    seen = set()
    expected = {}
    for doc_id, text in sorted_distinct_docs(docs_df):
        kept_lines = []
        for line in text.replace("\n", "\n\1").split("\1"):
            words = tuple(unicodedata.normalize("NFKC", line).casefold().split())
            if not words or words not in seen:
                kept_lines.append(line)
            seen.add(words)
        expected[doc_id, text] = "".join(kept_lines)
    actual_df = remove_repeated_units(
        docs_df, DedupUnitConfig(passage_words=None)
    ).select("doc_id", "text")
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        (n, text and expected[n, text]) for n, text in rows
    )


def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark):
    shopping_list = "Eggs\nTwo lemons\n\nA bag of flour\n"
    rows = [(1, shopping_list), (2, shopping_list), (3, "Milk\nEGGS\nMilk")]
    result = collect_by_doc_id(remove_repeated_units(table(spark, rows)))
    assert [result[n].text for n in (1, 2, 3)] == [shopping_list, "\n", "Milk\n"]


def test_removes_duplicate_passage_within_line_and_records_offsets(spark):
    passage = generate_text(1, 54)
    prefix = generate_text(2, 18) + " "
    suffix = generate_text(3, 18)
    rows = [
        (1, generate_text(4, 9) + " " + passage),
        (2, f"{prefix}{passage} {suffix}"),
        (3, generate_text(5, 90)),
    ]
    result = collect_by_doc_id(
        remove_repeated_units(table(spark, [*rows, *EDGE_CASE_ROWS]))
    )
    assert [result[n].text for n in (1, 2, 3)] == [
        rows[0][1],
        prefix + suffix,
        rows[2][1],
    ]
    start = len(prefix.encode())
    assert result[2].removed == [(start, start + len(passage.encode()) + 1)]
    assert (result[2]["key"], result[900].text, result[905].n_removed) == (
        "key",
        None,
        0,
    )


def test_passage_dedup_ignores_sentence_boundaries_and_line_breaks(spark):
    words = generate_text(1, 51).replace(".", "").split()
    wrapped = "\n".join("\u00a0".join(words[i : i + 7]) for i in range(0, 51, 7))
    rows = [(1, f"one {' '.join(words)} two"), (2, f"three {wrapped.upper()} four")]
    result = collect_by_doc_id(remove_repeated_units(table(spark, rows)))
    assert (result[1].text, result[2].text) == (rows[0][1], "three four")


def test_passage_dedup_matches_brute_force(spark):
    rng = random.Random(3)
    source = generate_text(1, 1500).split() + ["ha"] * 60 + ["tick", "tock"] * 30
    rows = []
    for doc_id in range(60, 0, -1):
        starts = rng.choices(range(len(source)), k=4)
        excerpts = [" ".join(source[i : i + rng.randint(15, 70)]) for i in starts]
        rows.append((doc_id, " ".join([generate_text(100 + doc_id, 3), *excerpts])))
    docs_df = table(spark, rows + rows[:5])
    seen = set()
    expected = {}
    for doc_id, text in sorted_distinct_docs(docs_df):
        words, removed_indices = text.casefold().split(), set()
        for i in range(len(words) - 19):
            if (passage := tuple(words[i : i + 20])) in seen:
                removed_indices.update(range(i, i + 20))
            seen.add(passage)
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    actual = collect_by_doc_id(remove_repeated_units(docs_df))
    assert {
        doc_id: row.text.casefold().split() for doc_id, row in actual.items()
    } == expected


def test_null_and_blank_texts_are_unchanged(spark):
    rows = [(1, None), (2, ""), (3, " \n\n"), (4, " \n\n")]
    assert (
        to_sorted_tuples(
            remove_repeated_units(table(spark, rows)).select("doc_id", "text").collect()
        )
        == rows
    )


def test_priority_overrides_doc_id_and_paragraph_dedup_ignores_line_breaks(spark):
    words = generate_text(1, 12).split()
    rows = [
        (1, "Title\n\n" + "\n".join(words) + "\n \nEnd"),
        (2, " ".join(words).upper()),
    ]
    priority = F.when(F.col("doc_id") == 2, 5)
    result = collect_by_doc_id(
        remove_repeated_units(
            table(spark, rows), DedupUnitConfig("paragraph"), priority
        )
    )
    assert (result[1].text, result[2].text) == ("Title\n\nEnd", rows[1][1])


def test_empty_table(spark):
    assert remove_repeated_units(table(spark, [])).collect() == []
