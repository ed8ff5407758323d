from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from sessionflow import frames
from sessionflow.operators import flows
from sessionflow.plans import memory, traffic
from sessionflow.plans.sql import inline_dependencies
from tests.support.brute_force import fetch_sql_records
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import make_visit_rows, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_domain_reach_is_close_to_the_exact_counts(spark, data_dir):
    sql = """-- uses: categorize_visits
        SELECT domain, count(*), count(DISTINCT user_id), count(DISTINCT url)
        FROM categorize_visits WHERE domain IS NOT NULL GROUP BY domain
    """
    exact = sorted(run_sql(inline_dependencies(sql), data_dir)[1])
    estimated = sorted(traffic.approx_domain_reach(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert actual[2:] == pytest.approx(expected[2:], rel=0.02)


def assert_top_pages(top_pages, urls):
    exact_counts = Counter(url for url in urls if url)
    total = exact_counts.total()
    frequent_urls = {
        url for url, count in exact_counts.items() if count >= total / 1000
    }
    assert frequent_urls <= {row.clean_url for row in top_pages}
    for url, estimate, total_visits in top_pages:
        assert total_visits == total
        assert exact_counts[url] >= 0.0008 * total
        assert abs(estimate - exact_counts[url]) <= 0.0001 * total


def test_approx_top_pages_are_within_error_bounds(spark, data_dir):
    urls = [row["url"] for row in fetch_sql_records("categorize_visits", data_dir)]
    assert_top_pages(traffic.approx_top_pages(spark, data_dir).collect(), urls)


def test_approx_ram_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sql = """-- uses: usable_samples
        SELECT user_id, list(used_mb) FROM usable_samples WHERE used_mb IS NOT NULL GROUP BY user_id
    """
    usage_by_user = {
        user_id: np.array(used_mb)
        for user_id, used_mb in run_sql(inline_dependencies(sql), data_dir)[1]
    }
    rows = memory.approx_ram_quantiles(spark, data_dir).collect()
    assert {row.user_id for row in rows} == set(usage_by_user)
    for user_id, count, *estimates, peak in rows:
        assert (count, peak) == (
            len(usage_by_user[user_id]),
            usage_by_user[user_id].max(),
        )
        for p, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in usage_by_user[user_id]
            assert (usage_by_user[user_id] < estimate).mean() <= p + 0.001
            assert (usage_by_user[user_id] <= estimate).mean() >= p - 0.001


def solve_exact_flow_rank(data_dir):
    visits = fetch_sql_records("ordered_visits", data_dir)
    domain_index = {
        domain: i
        for i, domain in enumerate({v["domain"] for v in visits if v["domain"]})
    }
    transitions = np.zeros((len(domain_index), len(domain_index)), int)
    for visit in visits:
        source = visit["previous_domain"]
        target = visit["domain"]
        if source and target and source != target and not visit["new_session"]:
            transitions[domain_index[source], domain_index[target]] += 1
    damped_probs = (
        0.85 * transitions / np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    )
    weights = np.linalg.solve(
        np.eye(len(domain_index)) - damped_probs.T, np.ones(len(domain_index))
    )
    metrics = (
        transitions.sum(axis=0),
        transitions.sum(axis=1),
        weights / max(weights.sum(), 1),
    )
    return list(zip(domain_index, *(column.tolist() for column in metrics)))


def test_flow_rank_matches_exact_pagerank(spark, data_dir):
    assert_same_rows(
        traffic.domain_flow_rank(spark, data_dir), solve_exact_flow_rank(data_dir)
    )


def test_salting_hub_edges_preserves_flow_rank(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(flows, "_EDGES_PER_SHARD", 3)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10)
    assert_same_rows(
        traffic.domain_flow_rank(spark, awkward_dir), solve_exact_flow_rank(awkward_dir)
    )


@pytest.mark.parametrize("sites", ["a", "cababab"], ids=["no moves", "a closed loop"])
def test_flow_rank_converges_on_worst_case_graphs(spark, tmp_path, sites):
    visits = make_visit_rows(1, datetime(2025, 3, 3), [*enumerate(sites), (5000, "z")])
    data_dir = write_tables(tmp_path, visits=visits)
    assert_same_rows(
        traffic.domain_flow_rank(spark, data_dir), solve_exact_flow_rank(data_dir)
    )
