import random
import textwrap
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from sessionflow.llm import quality_rules
from sessionflow.llm.quality_rules import (
    RULES,
    QualityRules,
    apply_quality_rules,
    quality_verdicts,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    to_sorted_tuples,
    generate_text,
    table,
)

# Synthetic junk lines, keyed by the rule each one violates.
JUNK_LINES = {
    "punctuation": "a heading without an end",
    "symbols": "win $$$ now ### ok.",
    "shouting": "THIS LINE IS ALL IN CAPITALS.",
    "navigation": "News | Sport » Weather | About us.",
    "boilerplate": "This site uses cookies to improve your visit.",
}
BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_indices = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeat_indices) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_indices),
        failed,
    )


def is_junk(line):
    words = WORD_PATTERN.findall(line)
    n_symbols = sum(map(line.count, "#*$%&|<>!"))
    n_separators = sum(word in quality_rules._MENU_SEPARATORS for word in words)
    menu_pattern = rf"(?i)[^\pL\pN]*({'|'.join(quality_rules._MENU_ENTRIES)})[^\pL\pN]*"
    without_notices = regex.sub("(?i)" + "|".join(QualityRules.notices), "", line)
    is_notice = 2 * sum(map(str.isalnum, without_notices)) < sum(map(str.isalnum, line))
    return bool(
        (n_symbols >= 3 and n_symbols > 0.1 * len("".join(words)))
        or (len(words) >= 5 and line.isupper())
        or (n_separators >= 2 and 4 * n_separators >= len(words))
        or (len(words) <= 30 and (is_notice or regex.fullmatch(menu_pattern, line)))
    )


def brute_force_clean(text):
    """Return the cleaned text and whether the document is kept, scanning lines in reverse."""
    kept_lines = []
    next_is_continuation = False
    end_pattern = quality_rules._SENTENCE_END_PATTERN
    for line in reversed(text.split("\n")):
        words = WORD_PATTERN.findall(line)
        is_paragraph = len(words) >= 10 and regex.search(rf"{end_pattern}\s", line)
        has_sentence_end = is_paragraph or regex.search(rf"{end_pattern}\s*$", line)
        is_prose = (
            has_sentence_end or 35 <= len(line) <= 100 and next_is_continuation
        ) and not is_junk(line)
        next_is_continuation = words and is_prose and len(line) <= 100
        if is_prose or not words:
            kept_lines.insert(0, line)
    total_chars, kept_chars = (
        len("".join(WORD_PATTERN.findall(part)))
        for part in (text, " ".join(kept_lines))
    )
    return (
        "\n".join(kept_lines),
        not compute_base_metrics(text)[-1]
        and total_chars - kept_chars <= 0.3 * total_chars,
    )


def test_cleaned_text_and_verdicts_match_brute_force(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    rng = random.Random(8)
    lines = [
        *JUNK_LINES.values(),
        "",
        "Weiter…",
        generate_text(1, 40),
        *textwrap.wrap(generate_text(2, 120), 60),
    ]
    rows = [*zip(documents["doc_id"], documents["text"]), *EDGE_CASE_ROWS]
    rows += [(-n, "\n".join(rng.sample(lines, 6))) for n in range(200)]
    actual = (
        apply_quality_rules(table(spark, rows))
        .select("doc_id", "text", "kept")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *brute_force_clean(text or "")) for doc_id, text in rows
    )


@pytest.mark.parametrize("width", [60, 72, 100])
def test_preserves_line_wrapped_prose(width):
    text = "\n\n".join(
        textwrap.fill(generate_text(seed, 70), width) for seed in range(3)
    )
    assert QualityRules().inspect(pa.array([text]))[0]["text"].as_py() == text


@pytest.mark.parametrize(
    "line, is_notice",
    [
        # Synthetic sentences and boilerplate notices.
        ("The court found that the privacy policy of the bank was misleading.", False),
        ("Most bakers use cookies from the day before for the crust.", False),
        ("Privacy Policy and Terms of Use.", True),
        ("Alle Rechte vorbehalten.", True),
        ("© 2024 Éditions Exemple. Tous droits réservés.", True),
        ("Utilizamos cookies para mejorar su experiencia.", True),
    ],
)
def test_boilerplate_notice_must_cover_most_of_line(line, is_notice):
    report = QualityRules().inspect(pa.array([line]))[0].as_py()
    assert report["n_boilerplate_lines"] == report["n_removed_lines"] == is_notice


def test_base_metrics_match_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows += [*EDGE_CASE_ROWS, (1, "a " * 6), (2, "x\n \nx\n \nx \nX")]
    rows += [
        (3, "a b c d e " * 2 + generate_text(1, 40)),
        (4, "a b c d e " * 2 + generate_text(1, 39)),
    ]
    actual = (
        apply_quality_rules(table(spark, rows))
        .select("doc_id", *BASE_METRIC_COLUMNS, "kept")
        .collect()
    )
    assert to_sorted_tuples(row[:-1] for row in actual) == to_sorted_tuples(
        (n, *compute_base_metrics(text or "")) for n, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_each_rule_removes_matching_line_and_excess_junk_rejects_document(spark):
    clean_text = f'{generate_text(1, 40)}\n\nShe asked: "Is it 5% or more?"\r\n你好。'
    rows = [(n, f"{line}\n{clean_text}") for n, line in enumerate(JUNK_LINES.values())]
    rows += [(10, "\n".join([generate_text(2, 12), *JUNK_LINES.values()])), (11, None)]
    result = {
        row.doc_id: row for row in apply_quality_rules(table(spark, rows)).collect()
    }
    for n, violated_rule in enumerate(JUNK_LINES):
        assert [rule for rule in RULES if result[n][f"n_{rule}_lines"]] == [
            violated_rule
        ]
        assert (result[n].text, result[n].kept) == (clean_text, True)
    assert (
        result[10].n_removed_lines == 5
        and not result[10].base_failed
        and not result[10].kept
    )
    assert (result[11].text, result[11].kept, result[11]["row"]) == ("", False, "row")


def test_keeps_truncated_paragraph_and_removes_keyword_list(spark):
    rows = [
        (1, generate_text(1, 40).rstrip(".")),
        (2, generate_text(1, 40).replace(".", "")),
    ]
    actual = (
        apply_quality_rules(table(spark, rows))
        .select("doc_id", "text", "kept")
        .collect()
    )
    assert to_sorted_tuples(actual) == [(*rows[0], True), (2, "", False)]


def test_verdicts_agree_with_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts_df = (
        quality_verdicts(spark, sample_dir)
        .filter("n_words >= 10")
        .join(labels_df, "doc_id")
    )
    keep_rates = dict(
        verdicts_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.1


def test_empty_table(spark):
    assert apply_quality_rules(table(spark, [])).collect() == []
