import math
import random
import re
from collections import Counter, defaultdict

import pytest

from sessionflow.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_recurring_templates,
    template_line_dedup,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    sorted_distinct_docs,
    generate_text,
    table,
)

NAMES = ["ann", "bob", "cy", "dee", "eve", "flo"]
PAGES = [
    (n, f"Page {n} of 6\n{generate_text(n, 20)}\n\nPosted  by {name} in\tthe forum\r")
    for n, name in enumerate(NAMES)
]


def brute_force(documents, config, keep_first):
    def parse_line(line):
        words = re.findall(r"[^ \t\r]+", line)
        tokens = [
            "<*>" if re.search(r"[0-9]|.@.|://", word) else word for word in words
        ]
        return (
            tuple(words),
            (len(tokens), *tokens[: config.leading_tokens]),
            tuple(tokens),
        )

    support = Counter(
        (leaf, *field)
        for _, text in documents
        for _, leaf, tokens in set(map(parse_line, text.split("\n")))
        for field in enumerate(tokens)
    )

    def extract_template(line):
        _, leaf, tokens = parse_line(line)
        counts = [support[leaf, *field] for field in enumerate(tokens)]
        required_matches = math.ceil(round(config.agreement * len(tokens), 6))
        min_support = sorted(counts)[-required_matches] if tokens else 0
        if min_support >= config.min_documents:
            threshold = max(min_support / 2, config.min_documents)
            return tuple(
                token if n >= threshold else "<*>" for token, n in zip(tokens, counts)
            )

    docs_by_template = defaultdict(dict)
    for document in documents:
        for template in filter(None, map(extract_template, document[1].split("\n"))):
            docs_by_template[template][document] = True

    def should_keep(line, document):
        matching_docs = list(docs_by_template[extract_template(line)])
        return (
            len(matching_docs) < config.min_documents
            or keep_first
            and matching_docs[0] == document
        )

    return {
        d: "\n".join(line for line in d[1].split("\n") if should_keep(line, d))
        for d in documents
    }


def test_numbers_and_variable_words_become_wildcards(spark):
    actual = find_recurring_templates(table(spark, PAGES)).collect()
    assert to_sorted_tuples(actual) == [
        ("Page <*> of <*>", 6),
        ("Posted by <*> in the forum", 6),
    ]


def test_drops_only_templates_meeting_min_document_frequency(spark):
    rows = [*PAGES, (10, "Hello there\n" * 9), *[(11, "Hello there")] * 9]
    rows += [
        (12, "Posted by me a b c"),
        (13, "Hello there"),
        (14, "Hello there"),
        (15, None),
    ]
    cleaned = drop_template_lines(table(spark, rows), keep_first=False)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
    result = {row.doc_id: row for row in cleaned.collect()}
    assert [result[n].text for n in range(6)] == [
        generate_text(n, 20) + "\n" for n in range(6)
    ]
    assert (result[0].removed_lines, result[0].n_removed_lines) == ([0, 3], 2)
    assert all(result[doc_id].text == text for doc_id, text in rows[6:])
    assert (result[0]["key"], result[0]["row"], result[0]["a.b"]) == (
        "key",
        "row",
        None,
    )


@pytest.mark.parametrize(
    ("tree", "keep_first"),
    [(TemplateTreeConfig(), True), (TemplateTreeConfig(1, 0.5, 2), False)],
)
def test_result_matches_brute_force(spark, tree, keep_first):
    rng = random.Random(5)

    def generate_line():
        words = ["a", "b", "c", "7", "x@y", f"r{'z' * rng.randrange(50)}"]
        return " ".join(rng.choices(words, [20, 3, 1, 1, 1, 3], k=rng.randrange(7)))

    rows = [
        (n % 70, "\n".join(generate_line() for _ in range(5))) for n in range(80)
    ] + EDGE_CASE_ROWS
    rows += [(1000 + n, EDGE_CASE_ROWS[-1][1]) for n in range(4)]
    docs = table(spark, rows)
    expected = brute_force(sorted_distinct_docs(docs), tree, keep_first)
    actual = (
        drop_template_lines(docs, tree, keep_first).select("doc_id", "text").collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, text and expected[doc_id, text]) for doc_id, text in rows
    )


def test_keeps_only_first_occurrence_of_duplicated_text(spark, tmp_path):
    text = "\n".join(generate_text(n, 30) for n in range(70, 74))
    docs = table(spark, [*PAGES, *((n, text) for n in range(100, 121))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = dict(
        template_line_dedup(spark, str(tmp_path)).select("doc_id", "text").collect()
    )
    assert [actual[n] for n in range(100, 121)] == [text, *[""] * 20]
    expected = brute_force(
        sorted_distinct_docs(docs), TemplateTreeConfig(), keep_first=True
    )
    assert actual == {
        doc_id: cleaned_text for (doc_id, _), cleaned_text in expected.items()
    }


def test_spare_copies_drops_only_lines_dropped_from_original(spark):
    text = "\n".join(generate_text(n, 30) for n in range(70, 74))
    boilerplate = "Page 9 of 9"
    near_duplicates = {n: f"{text}\n{generate_text(n, 12)}" for n in range(100, 108)}
    rows = [
        *PAGES,
        *((n, f"{boilerplate}\n{body}") for n, body in near_duplicates.items()),
        (200, f"{boilerplate}\nHi"),
    ]
    cleaned = drop_template_lines(table(spark, rows + rows[-3:]), spare_copies=True)
    actual = dict(cleaned.where("doc_id >= 100").select("doc_id", "text").collect())
    assert actual == near_duplicates | {200: "Hi"}


def test_empty_table(spark):
    assert drop_template_lines(table(spark, []), spare_copies=True).collect() == []
    assert find_recurring_templates(table(spark, [])).collect() == []
