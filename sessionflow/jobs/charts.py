"""Build the tables that a BI tool uses to render report charts and dashboard panels."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sessionflow import scratch
from sessionflow.frames import create_small_dataframe
from sessionflow.models.clusters import cluster_profiles
from sessionflow.models.points import SESSION_KEY_COLUMNS
from sessionflow.models.predictor import Predictor
from sessionflow.operators import activity, durations, memory, traffic
from sessionflow.operators.sequences import get_latest_session_histories
from sessionflow.parallel import run_concurrently
from sessionflow.settings import OVERALL, Settings, Timeline
from sessionflow.sources.results import (
    Results,
    ResultWriter,
    require_distinct_folders,
    write_results,
)

log = logging.getLogger(__name__)

_STATUS_SCHEMA = "table_name string, written boolean, row_count bigint, error string"


def write_chart_tables(
    spark: SparkSession,
    output_dir: str,
    model_dir: str,
    chart_dir: str,
    settings: Settings = Settings(),
) -> Results:
    """Write one table per chart and dashboard panel from the outputs of ``train``.

    If a table fails, the error is logged and the others are still written. The ``status`` table
    records the outcome for each one.
    """
    require_distinct_folders(spark, output_dir, model_dir, chart_dir)
    results = Results.open(spark, output_dir)
    models = Results.open(spark, model_dir)
    builders = _get_table_builders(results, models, settings.timeline)
    with (
        scratch.scope(spark),
        write_results(spark, chart_dir, settings.files.result_format) as charts,
    ):
        status_rows = run_concurrently(
            *(partial(_attempt, charts, *item) for item in builders.items())
        )
        charts.save(
            "status", create_small_dataframe(spark, status_rows, _STATUS_SCHEMA)
        )
    return charts


def _get_table_builders(
    results: Results, models: Results, timeline: Timeline
) -> dict[str, Callable[[], DataFrame]]:
    """Return the table builders in submission order, slowest first to avoid stragglers."""
    return {
        "next_category": lambda: _build_next_category_table(results, models, timeline),
        "ram_timeline": lambda: memory.ram_timeline(results["ram_log"], timeline),
        "category_ram_box": lambda: memory.category_ram_box(results["merged_visits"]),
        "category_distribution": lambda: traffic.category_distribution(
            results["visits"], OVERALL
        ),
        "category_peak_ram": lambda: memory.category_ram_ranking(
            results["merged_visits"]
        ),
        "top_domains": lambda: traffic.top_domains(results["visits"], OVERALL),
        "hour_weekday_activity": lambda: activity.hour_weekday_activity(
            results["visits"]
        ),
        "weekday_activity": lambda: activity.weekday_activity(
            results["visits"], OVERALL
        ),
        "duration_histogram": lambda: durations.duration_histogram(
            results["session_summary"]
        ),
        "duration_density": lambda: durations.duration_density(
            results["session_summary"]
        ),
        "cluster_sweep": lambda: models["cluster_sweep"].drop("centers"),
        "cluster_profiles": lambda: cluster_profiles(models["cluster_centers"]),
        "session_clusters": lambda: _build_session_cluster_table(results),
        "training_history": lambda: models["training_history"],
        "confusion_matrix": lambda: results["confusion_matrix"],
        "headline_figures": lambda: results["metrics"],
        "recommendations": lambda: results["recommendations"],
    }


def _build_session_cluster_table(results: Results) -> DataFrame:
    """Build the session scatter plot data, including the metrics shown in tooltips."""
    tooltip_metrics = results["session_features"].select(
        *SESSION_KEY_COLUMNS, "session_duration_minutes", "page_count", "peak_used_mb"
    )
    return results["session_projection"].join(
        tooltip_metrics, list(SESSION_KEY_COLUMNS)
    )


def _build_next_category_table(
    results: Results, models: Results, timeline: Timeline
) -> DataFrame:
    """Build each user's full next-category distribution, the baseline for what-if analysis."""
    predictor = Predictor.load(models.spark, models.folder)
    histories = get_latest_session_histories(
        results["visits"],
        predictor.categories,
        predictor.settings.sequence_length,
        timeline,
    )
    return predictor.rank_categories(histories)


def _attempt(charts: ResultWriter, name: str, build: Callable[[], DataFrame]) -> tuple:
    try:
        return name, True, charts.save(name, build()).count(), None
    except Exception as error:
        log.exception("chart table %s could not be written", name)
        return name, False, None, f"{type(error).__name__}: {error}".splitlines()[0]
