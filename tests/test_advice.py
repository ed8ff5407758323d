import json
from datetime import datetime

import pytest

from sessionflow.operators.advice import build_rules
from sessionflow.plans import advice
from sessionflow.settings import AdviceSettings
from tests.support.tables import make_visit_rows, write_tables

MORNING = datetime(2025, 3, 3, 9)
# Offsets in seconds from MORNING to 22:00, midnight and the next morning.
LATE, MIDNIGHT, DAY = 46_800, 54_000, 86_400


def collect_fired_rules(df):
    rules_by_user = {}
    for row in df.orderBy("rank_no").collect():
        rules_by_user.setdefault(row.user_id, {})[row.rule_no] = row.observed
    return rules_by_user


def test_recommendations_for_evening_visits(spark, evening_dir, tmp_path):
    advice_df = advice.recommendations(spark, evening_dir, str(tmp_path)).filter(
        "rule_no != 8"
    )
    expected = {1: 1, 2: 6000, 3: 2, 4: 38000 / 9, 5: 1 / 3, 6: 22, 9: 5 / 9}
    assert collect_fired_rules(advice_df) == {1: pytest.approx(expected)}
    parts = (tmp_path / "recommendations.json").glob("*.json")
    records = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    evidence = {record["rule_no"]: record["evidence"] for record in records}
    assert (
        "1 of 3" in evidence[1]
        and "4222.22" in evidence[4]
        and "social.example" in evidence[9]
    )


def test_uses_thresholds_from_settings(spark, evening_dir):
    lenient_settings = AdviceSettings(
        late_hour=23, heavy_category_mb=6001, spike_floor_mb=6001, fragmented_switches=7
    )
    advice_df = advice.recommendations(
        spark, evening_dir, settings=lenient_settings
    ).filter("rule_no != 8")
    assert list(collect_fired_rules(advice_df)[1]) == [4, 9]


def make_daily_sessions(*sessions):
    """Convert each session's sites to (offset in seconds, site) pairs, one session per day."""
    return [
        (day * DAY + second, site)
        for day, sites in enumerate(sessions)
        for second, site in enumerate(sites)
    ]


FRAGMENTED_SESSION_SITES = ["search", "social"] * 3 + ["search"]


@pytest.mark.parametrize(
    "rule, at_threshold, beyond",
    [
        (
            advice.late_social,
            [(LATE - 1, "social"), (MIDNIGHT, "social")],
            [(LATE, "social")],
        ),
        (
            advice.late_peak,
            [(0, "a"), (LATE, "a")],
            [(0, "a"), (LATE, "a"), (LATE, None)],
        ),
        (
            advice.fragmentation,
            make_daily_sessions(
                *[FRAGMENTED_SESSION_SITES] * 3, *[FRAGMENTED_SESSION_SITES[1:]] * 17
            ),
            make_daily_sessions(
                *[FRAGMENTED_SESSION_SITES] * 3, *[FRAGMENTED_SESSION_SITES[1:]] * 16
            ),
        ),
        (
            advice.learning_balance,
            make_daily_sessions(["video"], *"a" * 9),
            make_daily_sessions(["video"], *"a" * 8),
        ),
        (
            advice.learning_balance,
            make_daily_sessions(["school"], *[["video"]] * 4),
            make_daily_sessions(["school"], *[["video"]] * 5),
        ),
        (
            advice.dominant_domain,
            make_daily_sessions("aaabcdefgh"),
            make_daily_sessions([*"aaabcdefg", None]),
        ),
    ],
    ids=[
        "late social",
        "late peak",
        "fragmentation",
        "media share",
        "learning share",
        "domain",
    ],
)
def test_rule_fires_only_beyond_threshold(spark, tmp_path, rule, at_threshold, beyond):
    visits = make_visit_rows(1, MORNING, at_threshold) + make_visit_rows(
        2, MORNING, beyond
    )
    data_dir = write_tables(tmp_path, visits=visits)
    assert [row.user_id for row in rule(spark, data_dir).collect()] == [2]


@pytest.mark.parametrize(
    "rule, limit", [(advice.heavy_categories, 300.0), (advice.ram_spikes, 500.0)]
)
def test_memory_rule_threshold_is_inclusive(spark, tmp_path, rule, limit):
    visits = make_visit_rows(1, MORNING, [(0, "a")]) + make_visit_rows(
        2, MORNING, [(0, "a")]
    )
    ram_log = [
        (user, user, str(MORNING), None, used_mb, None, None)
        for user, used_mb in [(1, limit - 0.01), (2, limit)]
    ]
    data_dir = write_tables(tmp_path, visits=visits, ram_log=ram_log)
    assert [row.user_id for row in rule(spark, data_dir).collect()] == [2]
