"""Import visit history from exports of a browser's URL table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.clock import browser_time_to_local
from sessionflow.operators.local_time import with_time_zone
from sessionflow.sources.csv_files import read_csv, write_csv


def build_browser_history(
    browser_urls: DataFrame, user_settings: DataFrame
) -> DataFrame:
    """Map each exported row to a visit, with its last visit time as a user-local time string."""
    local_ts = browser_time_to_local(F.col("last_visit_time"), F.col("time_zone"))
    return with_time_zone(browser_urls, user_settings).select(
        "row_id", "user_id", local_ts.cast("string").alias("ts"), "url", "title"
    )


def import_browser_history(
    browser_urls: DataFrame, user_settings: DataFrame, folder: str
) -> DataFrame:
    """Write the history to ``visits.csv`` in ``folder`` as job input, and return the written rows.

    Within each file, a user's rows are ordered newest first. This requires a sort within
    partitions but no shuffle.
    """
    history = build_browser_history(browser_urls, user_settings)
    path = f"{folder}/visits.csv"
    write_csv(
        history.sortWithinPartitions("user_id", F.desc("ts"), F.desc("row_id")), path
    )
    return read_csv(browser_urls.sparkSession, path, history.schema)
