"""Training job: preprocess, fit and evaluate both models, and write forecasts and recommendations."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow import scratch
from sessionflow.jobs.preprocess import (
    Inputs,
    open_inputs,
    process,
    protect_inputs,
    save_clustered,
)
from sessionflow.models import clusters, evaluation, training
from sessionflow.models.clusters import Sweep
from sessionflow.models.points import SESSION_KEY_COLUMNS, standardized_points
from sessionflow.models.predictor import Predictor
from sessionflow.models.projection import with_principal_components
from sessionflow.models.training import Training
from sessionflow.operators import advice, sequences
from sessionflow.operators.sessions import compute_run_metrics
from sessionflow.parallel import run_concurrently
from sessionflow.settings import OVERALL, ClusterSettings, Settings
from sessionflow.sources.results import Results, ResultWriter, write_results

log = logging.getLogger(__name__)


def train(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    settings: Settings = Settings(),
) -> Results:
    """Write the ``preprocess`` outputs, fit and save both models, and build user recommendations.

    Also writes ``vocabulary``, ``training_windows``, ``confusion_matrix``, ``session_projection``,
    ``forecasts``, ``recommendations`` and ``metrics`` to ``output_dir``. Both models and their
    summary tables are saved to ``model_dir``. The metrics include read and dropped record counts
    for each input, so results can be traced back to the source data.

    Raises:
        ValueError: If the visits yield fewer than two training windows. Existing models are left
            unchanged.
    """
    protect_inputs(spark, input_dir, settings.files, output_dir, model_dir)
    with scratch.scope(spark):
        inputs = open_inputs(spark, input_dir, settings.files)
        return _train(inputs, output_dir, model_dir, settings)


def _train(
    inputs: Inputs, output_dir: str, model_dir: str, settings: Settings
) -> Results:
    spark = inputs.visits.sparkSession
    options = settings.files
    with write_results(
        spark, output_dir, options.result_format, options.compress_csv
    ) as results:
        tables, timeline = process(inputs, results, settings)
        settings = replace(settings, timeline=timeline)
        visits = tables["visits"]
        features = tables.pop("session_features")
        vocabulary = results.save(
            "vocabulary", sequences.build_category_vocabulary(visits)
        )
        categories = sequences.collect_category_names(vocabulary)
        tables["visits"] = sequences.with_category_ids(visits, categories)

        def fit_and_apply_predictor() -> Training:
            training_run, _ = run_concurrently(
                lambda: _fit_predictor(visits, categories, settings),
                lambda: results.save_all(tables),
            )
            run_concurrently(
                lambda: _save_predictions(training_run, results),
                lambda: _save_recommendations(
                    visits, features, training_run.predictor, results, settings
                ),
            )
            return training_run

        # Clustering runs many short jobs that queue behind the training epochs and usually finish
        # later, so steps that depend only on the predictor do not wait for it.
        training_run, sweep = run_concurrently(
            fit_and_apply_predictor,
            lambda: _fit_clusters(features, results, settings.clustering),
        )
        with write_results(spark, model_dir, "json") as models:
            run_concurrently(
                lambda: _save_clusters(sweep, results, models),
                lambda: save_predictor(training_run, models),
                lambda: _save_scores(results, models),
                lambda: _save_metrics(
                    training_run, sweep, results, settings.clustering
                ),
            )
    log.info(
        "test accuracy %.4f; models saved in %s",
        training_run.epochs[-1].test_accuracy,
        model_dir,
    )
    return results


def save_predictor(training_run: Training, models: ResultWriter) -> None:
    """Write a trained predictor's weights, vocabulary, settings and epoch history."""
    training_run.predictor.save(models.spark, models.folder)
    models.save("training_history", training_run.history, "json")


def save_evaluation(
    training_run: Training, results: ResultWriter, models: ResultWriter
) -> DataFrame:
    """Write the test metrics and the windows with their test predictions; return the windows."""
    _save_predictions(training_run, results)
    _save_scores(results, models)
    return results["training_windows"]


def _save_predictions(training_run: Training, results: ResultWriter) -> None:
    windows = results.save("training_windows", training_run.heldout_predictions())
    test_windows = windows.filter(F.col("split") == "test")
    confusion = evaluation.confusion_matrix(
        test_windows, training_run.predictor.categories
    )
    results.save("confusion_matrix", confusion)


def _save_scores(results: Results, models: ResultWriter) -> None:
    test_windows = results["training_windows"].filter(F.col("split") == "test")
    scores = {
        "classification_report": evaluation.classification_report(
            results["confusion_matrix"]
        ),
        "test_accuracy": evaluation.accuracy(test_windows, OVERALL),
    }
    models.save_all(scores, "json")


def _fit_predictor(
    visits: DataFrame, categories: list[str], settings: Settings
) -> Training:
    windows = training.split_windows(
        visits, categories, settings.predictor, settings.timeline
    )
    training_run = training.train(windows, categories, settings.predictor)
    if training_run.predictor is None:
        raise ValueError(
            "too few training windows: both sides of the split need at least one"
        )
    return training_run


def _fit_clusters(
    features: DataFrame, results: ResultWriter, settings: ClusterSettings
) -> Sweep:
    """Run the elbow sweep and write each session's cluster assignment and PCA projection."""
    with standardized_points(features, settings) as points:
        sweep = clusters.elbow_sweep(points, settings)
        clustered = save_clustered(features, sweep.model, results)
        projected = with_principal_components(clustered, points)
    session_projection = projected.select(
        *SESSION_KEY_COLUMNS, "pca1", "pca2", "cluster_id"
    )
    results.save("session_projection", session_projection)
    return sweep


def _save_clusters(sweep: Sweep, results: Results, models: ResultWriter) -> None:
    sweep.model.save(models.spark, models.folder)
    centers = clusters.cluster_centers(
        results["session_features"], sweep.model.scaling.features
    )
    models.save_all({"cluster_centers": centers, "cluster_sweep": sweep.table})


def _save_recommendations(
    visits: DataFrame,
    features: DataFrame,
    predictor: Predictor,
    results: ResultWriter,
    settings: Settings,
) -> None:
    forecasts = predictor.forecast_latest_sessions(visits, settings.timeline)
    forecasts = results.save("forecasts", forecasts)
    recommendations = advice.build_recommendations(
        visits, features, results["category_ram_stats"], forecasts, settings.advice
    )
    results.save("recommendations", recommendations, "json")


def _save_metrics(
    training_run: Training,
    sweep: Sweep,
    results: ResultWriter,
    settings: ClusterSettings,
) -> None:
    last_epoch = training_run.epochs[-1]
    counts_by_step = {row.step: row for row in results["row_accounts"].collect()}
    counts = {
        "visit_records": counts_by_step["visits"].records_read,
        "visits_dropped": counts_by_step["visits"].rows_dropped,
        "sample_records": counts_by_step["ram_log"].records_read,
        "samples_dropped": counts_by_step["ram_log"].rows_dropped,
        "samples": counts_by_step["ram_log"].rows_kept,
    }
    metrics = compute_run_metrics(results["merged_visits"], OVERALL).withColumns(
        {
            "clusters": F.lit(settings.clusters),
            "test_windows": F.lit(last_epoch.test_windows).cast("bigint"),
            "test_accuracy": F.lit(last_epoch.test_accuracy),
            "silhouette": F.lit(sweep.silhouette).cast("double"),
            "silhouette_low": F.lit(sweep.scores.low).cast("double"),
            "silhouette_high": F.lit(sweep.scores.high).cast("double"),
            **{name: F.lit(count).cast("bigint") for name, count in counts.items()},
        }
    )
    results.save("metrics", metrics, "json")
