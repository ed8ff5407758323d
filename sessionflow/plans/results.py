"""Queries that save the processed tables and read them back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow import scratch
from sessionflow.jobs.preprocess import Inputs, process, reload_tables
from sessionflow.operators.memory import SAMPLE_REF_COLUMNS
from sessionflow.operators.sessions import SWITCH_FLAG_COLUMNS
from sessionflow.sources.results import Results, write_results
from sessionflow.sources.schemas import DOMAIN_MAP, RAM_LOG, VISITS

log = logging.getLogger(__name__)


def _save_results(
    spark: SparkSession, data_dir: str, output: str | None, file_format: str
) -> Results:
    visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    inputs = Inputs(visits.drop("received_at"), ram_log, domain_map)
    output_dir = output or scratch.create_folder(spark, "results")
    with (
        scratch.scope(spark),
        write_results(spark, output_dir, file_format, compress_csv=True) as results,
    ):
        results.save_all(process(inputs, results).tables)
    return results


def row_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the processed tables, and return each step's input, retained and dropped row counts."""
    return _save_results(spark, data_dir, output, "parquet")["row_accounts"]


def save_and_reload_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the processed tables as CSV, reload them, and return the merged visits.

    The top domains are recomputed from the reloaded visits and logged.
    """
    tables = reload_tables(spark, _save_results(spark, data_dir, output, "csv").folder)
    top_domains = (
        tables["domain_counts"].filter(F.col("rank_no") <= 15).orderBy("rank_no")
    )
    log.info("top domains: %s", [row.domain for row in top_domains.collect()])
    return tables["merged_visits"].drop(*SWITCH_FLAG_COLUMNS, *SAMPLE_REF_COLUMNS)


def reload_domain_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the processed tables as CSV, reload them, and rank all domains by visit count."""
    return reload_tables(spark, _save_results(spark, data_dir, output, "csv").folder)[
        "domain_counts"
    ]
