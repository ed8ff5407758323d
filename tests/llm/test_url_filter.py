"""Tests for URL filtering. All hosts and labels are synthetic."""

import math
import random
import re
from collections import defaultdict
from itertools import cycle, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sessionflow.frames import create_small_dataframe
from sessionflow.llm.url_filter import (
    CRAWL_RULES,
    PathTreeConfig,
    UrlRule,
    classify_urls,
    learn_path_templates,
    url_verdicts,
)
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict", "template", "purity"]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/1",
    "://",
    "http://net",
    "http://net/",
    "http://planet/",
    "HTTP://Example.NET/en/?x=/de/",
    "http://badexample.net/en/1",
    "http://a.example.net/EN/1",
    "http://a.example.net:80/de/",
    "http://user@ÉXAMPLE.org/fr/#top",
    "http://example.com?/de/",
    "a?b#c://example.com/de/x://org/fr/",
    "http://example.com/de/line\nbreak//*/",
    "http://deep.example" + "/a" * 5000,
]


def pages(spark, rows):
    """Build a (page_id, url) DataFrame with extra columns to test for name collisions."""
    columns = {
        "page_id": pa.array([row[0] for row in rows], pa.int64()),
        "url": pa.array([row[1] for row in rows], pa.string()),
    }
    for name in ("salt", "shape", "row", "host", "bad", "a.b"):
        columns[name] = pa.array([name] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "url string, bad boolean")


def locate(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    return host.encode().lower().decode(), path


def brute_force(rows, labelled_urls, rules, tree_config):
    def split_path(path):
        def is_variable(part):
            number = re.fullmatch(r"[0-9][0-9._-]*(\.[A-Za-z]+)?", part)
            digest = re.fullmatch("[0-9A-Fa-f-]{8,}", part) and re.search("[0-9]", part)
            return number or digest or re.search("[0-9]{4}", part)

        parts = filter(
            None, re.split("/+", path.strip("/"), maxsplit=tree_config.max_depth - 1)
        )
        return ["*" if is_variable(part) else part for part in parts]

    def get_labels(samples):
        return [is_bad for _, is_bad, _ in samples if is_bad is not None]

    def smooth_rate(n_bad, n_labels, prior):
        return (n_bad + tree_config.smoothing * prior) / (
            n_labels + tree_config.smoothing
        )

    def is_significant_split(branch, parent):
        branch_labels = get_labels(branch)
        parent_labels = get_labels(parent)
        n_others = len(parent_labels) - len(branch_labels)
        support = max(len(branch_labels), len(branch) - len(branch_labels))
        if (
            not branch_labels
            or not n_others
            or len(set(parent_labels)) < 2
            or support < tree_config.min_support
        ):
            return False
        pooled_rate = sum(parent_labels) / len(parent_labels)
        rate_diff = (
            sum(branch_labels) / len(branch_labels)
            - (sum(parent_labels) - sum(branch_labels)) / n_others
        )
        std_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / len(branch_labels) + 1 / n_others)
        )
        return abs(rate_diff) > tree_config.z_score * std_error

    leaf_by_url = {}

    def build_tree(samples, template, prior):
        branches = defaultdict(list)
        children = defaultdict(list)
        parent_labels = get_labels(samples)
        for url, is_bad, segments in samples:
            branches[segments[0] if segments else None].append(
                (url, is_bad, segments[1:])
            )
        for segment, branch in branches.items():
            children[
                (
                    segment
                    if segment is None or is_significant_split(branch, samples)
                    else "*"
                )
            ] += branch
        for segment, child in children.items():
            child_labels = get_labels(child)
            child_prior = smooth_rate(
                sum(parent_labels) - sum(child_labels),
                len(parent_labels) - len(child_labels),
                prior,
            )
            if segment is None:
                leaf = template or "/", smooth_rate(
                    sum(child_labels), len(child_labels), child_prior
                )
                leaf_by_url.update((url, leaf) for url, _, _ in child)
            else:
                build_tree(child, f"{template}/{segment}", child_prior)

    label_by_url = dict(sorted(row for row in labelled_urls if None not in row))
    samples_by_host = defaultdict(list)
    for url, is_bad in [*((url, None) for _, url in rows), *label_by_url.items()]:
        host, path = locate(url)
        samples_by_host[host].append((url, is_bad, split_path(path)))
    for samples in samples_by_host.values():
        build_tree(samples, "", tree_config.prior)

    for page_id, url in rows:
        (host, path), (template, purity) = locate(url), leaf_by_url[url]
        host_rules = [
            rule
            for rule in rules
            if host == rule.host or host.endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        verdict = (
            rule.verdict
            if rule
            else "block" if purity >= tree_config.reject_purity else "allow"
        )
        yield page_id, host, path, rule and rule.host + rule.path, verdict, template, purity


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://a.net/x": ("net/", "block"),
        "http://a.net": (None, "allow"),
        "http://planet/x": (None, "allow"),
        "https://M.Example.NET/en/1?q": ("example.net/en/", "allow"),
        "https://myexample.net/en/1": ("net/", "block"),
        "https://example.com/de/": ("example.com/de/", "block"),
        "https://example.com/de": (None, "allow"),
        "https://a.org/fr/1": ("org/fr/", "allow"),
        "https://ab.org/fr/1": ("ab.org/", "block"),
    }
    rules = [*CRAWL_RULES, UrlRule("block", "ab.org")]
    verdicts_df = classify_urls(
        pages(spark, list(enumerate(expected))), make_labels_df(spark, []), rules
    )
    actual = verdicts_df.collect()
    assert {row.url: (row.rule, row.verdict) for row in actual} == expected
    assert (actual[0].salt, actual[0].row, actual[0]["a.b"]) == ("salt", "row", "a.b")
    assert not re.search(
        "Python|Pandas|InArrow", verdicts_df._jdf.queryExecution().toString()
    )


def test_blocks_unlabelled_pages_in_bad_sections(spark):
    rng = random.Random(11)
    rows, ground_truth = [], {}
    hosts = ["shop.example", "news.example", "farm.example"]
    sections = ["story", "item", "tag"]
    for page_id, (host, language, section) in zip(
        range(6000), cycle(product(hosts, ["en", "de"], sections))
    ):
        slug = rng.choice([str(page_id), "".join(rng.choices("ghijklmnop", k=9))])
        rows.append((page_id, f"https://{host}/{language}/{section}/{slug}"))
        ground_truth[page_id] = host == "farm.example" or (host, section) == (
            "shop.example",
            "tag",
        )
    noisy_labels = [
        (url, ground_truth[page_id] != (rng.random() < 0.08))
        for page_id, url in rows[:900]
    ]
    pages_df = pages(spark, rows[900:])
    labels_df = make_labels_df(spark, noisy_labels)

    actual = classify_urls(pages_df, labels_df).collect()
    assert (
        sum((row.verdict == "block") == ground_truth[row.page_id] for row in actual)
        > 0.99 * 5100
    )
    shop_templates = [
        row
        for row in learn_path_templates(pages_df, labels_df).collect()
        if row.host == "shop.example"
    ]
    assert {row.template for row in shop_templates if row.verdict == "block"} == {
        "/*/tag/*"
    }
    assert sum(row.pages + row.labelled for row in shop_templates) == sum(
        "shop" in url for _, url in rows
    )


def test_single_bad_label_does_not_block_deep_paths(spark):
    rows = [(n, f"http://a.example/w/x/y/{n}") for n in range(20)]
    actual = classify_urls(
        pages(spark, rows), make_labels_df(spark, [(rows[0][1], True)] * 9)
    ).collect()
    assert {(row.template, row.verdict) for row in actual} == {("/*/*/*/*", "allow")}
    assert actual[0].purity == pytest.approx((1 + 2 * 0.2) / 3)


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(3)
    tree_config = PathTreeConfig(max_depth=3, z_score=1.7)
    segments = ["a", "a", "b", "c", "2024", "7.html", "deadbeef01", "mp3", "*"]
    urls = [
        f"http://{rng.choice('xyz')}.example/"
        + "/".join(rng.choices(segments, k=rng.randrange(5)))
        + f"?{n % 50}"
        for n in range(1500)
    ]
    rows = [
        *enumerate(urls + EDGE_CASE_URLS),
        *[(7, urls[7])] * 700,
        (None, urls[1]),
        (2, urls[3]),
    ]
    labelled_urls = [
        (url, rng.random() < (0.9 if "/b" in url else 0.15)) for url in urls[::2]
    ]
    labelled_urls += [
        (urls[1], None),
        *((url, True) for url in [*EDGE_CASE_URLS, "http://uncrawled.example"]),
    ]
    actual_df = classify_urls(
        pages(spark, rows),
        make_labels_df(spark, labelled_urls),
        CRAWL_RULES,
        tree_config,
    )
    expected = list(brute_force(rows, labelled_urls, CRAWL_RULES, tree_config))
    assert {row[4] for row in expected if row[3] is None} == {"allow", "block"}
    assert_same_rows(actual_df.select(RESULT_COLUMNS), expected)


def test_sample_pages_match_brute_force(spark, sample_dir):
    page_data = pq.read_table(f"{sample_dir}/pages.parquet").to_pydict()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    is_bad = {row["doc_id"]: row["quality"] == 0 or row["toxic"] == 1 for row in labels}
    doc_id_by_url = {
        url: int(re.findall("[0-9]+", locate(url)[1])[-1]) for url in page_data["url"]
    }
    labelled_urls = [(url, is_bad.get(doc_id)) for url, doc_id in doc_id_by_url.items()]
    rows = list(zip(page_data["page_id"], page_data["url"]))
    actual_df = url_verdicts(spark, sample_dir)
    assert actual_df.columns == RESULT_COLUMNS
    assert_same_rows(
        actual_df, brute_force(rows, labelled_urls, CRAWL_RULES, PathTreeConfig())
    )


def test_empty_table(spark):
    assert (
        classify_urls(
            pages(spark, []), make_labels_df(spark, [("http://a/", True)])
        ).collect()
        == []
    )
    assert (
        learn_path_templates(pages(spark, []), make_labels_df(spark, [])).collect()
        == []
    )
