"""Rule-based recommendations for each user, with supporting evidence.

Each ``*_signals`` function aggregates a table to one row of metrics per user. A
``RecommendationRule`` is a condition on those metrics, so it can be evaluated independently on its
own signals or together with the other rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.operators.activity import peak_hours
from sessionflow.settings import AdviceSettings

# Category names used by the rules; these must match the names in the domain map.
SOCIAL = "Social Media"
ENTERTAINMENT = "Entertainment/Media"
LEARNING = "Learning/Education"

# Session feature columns used by the rules.
SESSION_INPUT_COLUMNS = (
    "session_start",
    "primary_category",
    "category_switches",
    "mean_used_mb",
    "peak_used_mb",
)
BALANCED_RULE_NO = 10


def session_signals(
    sessions: DataFrame, settings: AdviceSettings = AdviceSettings()
) -> DataFrame:
    """Aggregate per-user metrics from the ``SESSION_INPUT_COLUMNS`` present in ``sessions``.

    An exact percentile is safe because the session gap limits a user to under 100 sessions a day.
    """
    session_count = F.count("*")
    signals = [session_count.alias("session_count")]
    if "primary_category" in sessions.columns:
        category = F.col("primary_category")
        is_late = F.hour("session_start") >= settings.late_hour
        signals += [
            F.count_if(is_late & (category == SOCIAL)).alias("late_sessions"),
            (F.count_if(category == LEARNING) / session_count).alias("learning_share"),
            (F.count_if(category == ENTERTAINMENT) / session_count).alias(
                "media_share"
            ),
        ]
    if "category_switches" in sessions.columns:
        fragmented = F.count_if(
            F.col("category_switches") >= settings.fragmented_switches
        )
        signals += [
            fragmented.alias("fragmented_sessions"),
            (fragmented / session_count).alias("fragmented_share"),
        ]
    if "peak_used_mb" in sessions.columns:
        peak = F.col("peak_used_mb")
        min_threshold = F.lit(settings.spike_floor_mb)
        peak_quantile = F.percentile(peak, settings.spike_quantile).over(
            Window.partitionBy("user_id")
        )
        sessions = sessions.withColumn(
            "threshold_mb", F.greatest(peak_quantile, min_threshold)
        )
        signals += [
            F.count_if(peak >= F.col("threshold_mb")).alias("spike_sessions"),
            F.max("threshold_mb").alias("threshold_mb"),
            F.avg("mean_used_mb").alias("average_mb"),
        ]
    return sessions.groupBy("user_id").agg(*signals)


def category_signals(
    category_stats: DataFrame, settings: AdviceSettings = AdviceSettings()
) -> DataFrame:
    """Return each user's memory-heavy categories, sorted by descending peak usage."""
    peak = F.col("peak_used_mb")
    by_peak = F.sort_array(F.collect_list(F.struct(-peak, "category")))
    return (
        category_stats.filter(peak >= settings.heavy_category_mb)
        .groupBy("user_id")
        .agg(
            by_peak["category"].alias("heavy_categories"),
            F.max(peak).alias("top_peak_mb"),
        )
        .withColumn("top_category", F.col("heavy_categories")[0])
    )


def hour_signals(visits: DataFrame) -> DataFrame:
    """Return each user's peak hour of the day and its mean visits per active date."""
    peak_hour_df = peak_hours(visits, limit=1)
    return peak_hour_df.select(
        "user_id", F.col("visit_hour").alias("peak_hour"), "mean_visits"
    )


def domain_signals(visits: DataFrame) -> DataFrame:
    """Return each user's most visited domain and its share of visits with a non-null domain."""
    return (
        visits.groupBy("user_id", "domain")
        .agg(F.count("domain").alias("visits"))
        .filter(F.col("visits") > 0)
        .groupBy("user_id")
        .agg(
            F.min(F.struct(-F.col("visits"), "domain"))["domain"].alias("domain"),
            F.max("visits").alias("event_count"),
            (F.max("visits") / F.sum("visits")).alias("visit_share"),
        )
    )


@dataclass(frozen=True, eq=False)
class RecommendationRule:
    """A recommendation and the condition that triggers it.

    Attributes:
        condition: Predicate on a user's signals that triggers the recommendation.
        metric: The condition as displayed to the user.
        figures: Signal columns included in a standalone report for this rule.
        observed: Name of the primary signal column.
        evidence: Message describing the observed signal.
    """

    number: int
    severity: str
    title: str
    rationale: str
    condition: Column
    metric: str
    figures: tuple[str, ...]
    observed: str | None
    evidence: Column

    def flagged_users(self, signals: DataFrame) -> DataFrame:
        """Return the users who trigger the rule, with its signal columns and severity."""
        severity = F.lit(self.severity).alias("severity")
        return signals.filter(self.condition).select("user_id", *self.figures, severity)

    def advice(self) -> Column:
        """Build the recommendation struct from a user's signals."""
        observed = F.col(self.observed) if self.observed else F.lit(None)
        return F.struct(
            F.lit(self.number).alias("rule_no"),
            F.lit(self.severity).alias("severity"),
            observed.cast("double").alias("observed"),
            F.lit(self.title).alias("title"),
            F.lit(self.rationale).alias("rationale"),
            self.evidence.alias("evidence"),
            F.lit(self.metric).alias("metric"),
        )


def build_rules(
    settings: AdviceSettings = AdviceSettings(),
) -> dict[str, RecommendationRule]:
    """Build the recommendation rules, keyed by name, in output order."""
    return {
        "late_social": RecommendationRule(
            number=1,
            severity="medium",
            title="Put the feeds away before bed",
            rationale="A social media session that begins late in the evening eats into sleep.",
            condition=F.col("late_sessions") > 0,
            metric="late_sessions > 0",
            figures=("late_sessions", "session_count"),
            observed="late_sessions",
            evidence=F.format_string(
                f"Mostly social, and begun at {settings.late_hour}:00 or later: %d of %d sessions.",
                "late_sessions",
                "session_count",
            ),
        ),
        "heavy_categories": RecommendationRule(
            number=2,
            severity="high",
            title="Leave fewer demanding sites open",
            rationale="Tabs of the categories with the highest peaks free the most memory.",
            condition=F.col("top_peak_mb") >= settings.heavy_category_mb,
            metric=f"top_peak_mb >= {settings.heavy_category_mb}",
            figures=("heavy_categories", "top_category", "top_peak_mb"),
            observed="top_peak_mb",
            evidence=F.format_string(
                "Memory use reached %.2f MB during %s. Over the limit: %s.",
                "top_peak_mb",
                "top_category",
                F.array_join("heavy_categories", "; "),
            ),
        ),
        "ram_spikes": RecommendationRule(
            number=3,
            severity="medium",
            title="Find out what your heaviest sessions had open",
            rationale="A few sessions need much more memory than is usual for you.",
            condition=F.col("spike_sessions") > 0,
            metric="spike_sessions > 0",
            figures=("threshold_mb", "spike_sessions", "session_count"),
            observed="spike_sessions",
            evidence=F.format_string(
                "%d of %d sessions peaked at %.2f MB or more.",
                "spike_sessions",
                "session_count",
                "threshold_mb",
            ),
        ),
        "average_ram": RecommendationRule(
            number=4,
            severity="low",
            title="Lower your everyday memory use",
            rationale="Idle tabs and extensions hold memory in every session.",
            condition=F.col("average_mb").isNotNull(),
            metric="average_mb is known",
            figures=("average_mb",),
            observed="average_mb",
            evidence=F.format_string(
                "A session runs at %.2f MB on average.", "average_mb"
            ),
        ),
        "fragmentation": RecommendationRule(
            number=5,
            severity="medium",
            title="Stay with one topic for longer",
            rationale="Every jump to another kind of site costs some concentration.",
            condition=F.col("fragmented_share") > settings.fragmented_share,
            metric=f"fragmented_share > {settings.fragmented_share}",
            figures=("fragmented_sessions", "session_count", "fragmented_share"),
            observed="fragmented_share",
            evidence=F.format_string(
                f"%.1f%% of sessions change category {settings.fragmented_switches} times or more.",
                100 * F.col("fragmented_share"),
            ),
        ),
        "late_peak": RecommendationRule(
            number=6,
            severity="low",
            title="Move some browsing into the daytime",
            rationale="You are most active online at an hour better spent winding down.",
            condition=F.col("peak_hour") >= settings.late_hour,
            metric=f"peak_hour >= {settings.late_hour}",
            figures=("peak_hour", "mean_visits"),
            observed="peak_hour",
            evidence=F.format_string(
                "The hour from %d:00 is your busiest, with %.1f visits per active day.",
                "peak_hour",
                "mean_visits",
            ),
        ),
        "learning_balance": RecommendationRule(
            number=7,
            severity="low",
            title="Swap the odd entertainment session for a lesson",
            rationale="Entertainment has a firm place in your browsing, and learning a small one.",
            condition=(F.col("learning_share") < settings.learning_share)
            & (F.col("media_share") > settings.media_share),
            metric=(
                f"learning_share < {settings.learning_share}"
                f" AND media_share > {settings.media_share}"
            ),
            figures=("learning_share", "media_share"),
            observed="learning_share",
            evidence=F.format_string(
                "%.1f%% of sessions are mainly learning, and %.1f%% mainly entertainment.",
                100 * F.col("learning_share"),
                100 * F.col("media_share"),
            ),
        ),
        "predicted_media": RecommendationRule(
            number=8,
            severity="low",
            title="Decide on your next visit before habit does",
            rationale="Sessions that end like your latest one tend to go on to feeds or videos.",
            condition=F.col("next_category").isin(SOCIAL, ENTERTAINMENT),
            metric=f"next_category IN ('{SOCIAL}', '{ENTERTAINMENT}')",
            figures=("next_category", "next_prob"),
            observed="next_prob",
            evidence=F.format_string(
                "%s is the likeliest next category, with probability %.3f.",
                "next_category",
                "next_prob",
            ),
        ),
        "dominant_domain": RecommendationRule(
            number=9,
            severity="medium",
            title="Check whether one site deserves so much of your time",
            rationale="When one site takes this many visits, they are often made out of habit.",
            condition=F.col("visit_share") > settings.dominant_share,
            metric=f"visit_share > {settings.dominant_share}",
            figures=("domain", "event_count", "visit_share"),
            observed="visit_share",
            evidence=F.format_string(
                "%.1f%% of visits go to %s.",
                100 * F.col("visit_share"),
                F.coalesce(
                    F.nullif("domain", F.lit("")), F.lit("addresses without a host")
                ),
            ),
        ),
    }


def build_recommendations(
    visits: DataFrame,
    session_features: DataFrame,
    category_stats: DataFrame,
    forecasts: DataFrame | None = None,
    settings: AdviceSettings = AdviceSettings(),
) -> DataFrame:
    """Build one recommendation per user and triggered rule, with ``rank_no`` in rule order.

    The ``predicted_media`` rule is skipped when ``forecasts`` is not provided.
    """
    rules = build_rules(settings)
    signals = [
        session_signals(session_features, settings),
        category_signals(category_stats, settings),
        hour_signals(visits),
        domain_signals(visits),
    ]
    if forecasts is None:
        del rules["predicted_media"]
    else:
        signals.append(forecasts.select("user_id", "next_category", "next_prob"))
    user_signals = reduce(
        lambda left, right: left.join(right, "user_id", "left"), signals
    )

    fallback_rule = RecommendationRule(
        number=BALANCED_RULE_NO,
        severity="low",
        title="Your browsing is balanced",
        rationale="Nothing in this period calls for a change.",
        condition=F.size("fired") == 0,
        metric="baseline",
        figures=(),
        observed=None,
        evidence=F.format_string(
            "No rule fired on any of your %d sessions.", "session_count"
        ),
    )
    candidates = (F.when(rule.condition, rule.advice()) for rule in rules.values())
    recommendations = F.when(
        fallback_rule.condition, F.array(fallback_rule.advice())
    ).otherwise(F.col("fired"))
    return (
        user_signals.withColumn("fired", F.array_compact(F.array(*candidates)))
        .select("user_id", F.posexplode(recommendations).alias("place", "advice"))
        .select(
            "user_id",
            "advice.rule_no",
            (F.col("place") + 1).alias("rank_no"),
            "advice.severity",
            "advice.observed",
            "advice.title",
            "advice.rationale",
            "advice.evidence",
            "advice.metric",
        )
    )
