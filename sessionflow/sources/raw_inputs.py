"""Load the two raw inputs: visit history and the memory log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.accounting import AuditedInput
from sessionflow.frames import quote_column_name
from sessionflow.operators.cleaning import clean_ram_log, drop_bad_timestamps
from sessionflow.scratch import materialize
from sessionflow.settings import FileSettings
from sessionflow.sources import files
from sessionflow.sources.csv_files import read_csv_by_name, require_columns
from sessionflow.sources.schemas import RAM_METRICS

log = logging.getLogger(__name__)

# Assigned to rows without a user_id, such as those from a single-user export.
DEFAULT_USER_ID = 0


def read_table(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    settings: FileSettings = FileSettings(),
) -> DataFrame:
    """Read CSV, Parquet or JSON based on the path's extension, and validate required columns."""
    file_format = files.infer_format(path)
    if file_format == "csv":
        return read_csv_by_name(
            spark, path, required, settings.multiline_csv, settings.fallback_encoding
        )
    df = _read_recursive(spark, path, file_format)
    require_columns(df.columns, required, path)
    return df


def _read_recursive(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read all files under ``path``, with partition columns from folders like ``user_id=7``.

    Spark uses either partition discovery or recursive lookup, and silently skips what the chosen
    mode does not cover. Raises ``ValueError`` if partitioned and unpartitioned files are mixed.
    """
    files.require_exists(spark, path)
    input_files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    keys = dict(zip(input_files, files.get_partition_keys(spark, path, input_files)))
    is_partitioned = any(keys.values())
    if is_partitioned and (
        unpartitioned_files := [file for file in input_files if not keys[file]]
    ):
        raise ValueError(
            f"{unpartitioned_files[0]} lies outside the partition folders of {path}"
        )
    return spark.read.load(path, file_format, recursiveFileLookup=not is_partitioned)


def read_raw_visits(
    spark: SparkSession, path: str, settings: FileSettings = FileSettings()
) -> DataFrame:
    """Read unvalidated visit records. Only the timestamp and ``url`` columns are required."""
    return _read_records(spark, path, ["url"], settings)


def read_raw_samples(
    spark: SparkSession, path: str, settings: FileSettings = FileSettings()
) -> DataFrame:
    """Read unvalidated memory samples. The timestamp and all four metric columns are required."""
    return _read_records(spark, path, RAM_METRICS, settings)


def get_valid_visits(records: DataFrame) -> DataFrame:
    """Return visits with valid timestamps, with ID and title columns. Other columns are kept."""
    visits = _with_ids(records, "event_id", "row_id")
    if "title" not in visits.columns:
        visits = visits.withColumn("title", F.lit(None).cast("string"))
    return drop_bad_timestamps(
        _move_columns_first(visits, "event_id", "user_id", "ts", "url", "title")
    )


def get_valid_samples(records: DataFrame) -> DataFrame:
    """Return samples with valid timestamps. Non-numeric and non-finite metrics become null."""
    samples = _with_ids(records, "sample_id", "reading_id")
    return clean_ram_log(
        _move_columns_first(samples, "sample_id", "user_id", "ts", *RAM_METRICS)
    )


def read_visits(
    spark: SparkSession, path: str, settings: FileSettings = FileSettings()
) -> DataFrame:
    """Read the visits at ``path`` and clean them with ``get_valid_visits``."""
    return get_valid_visits(read_raw_visits(spark, path, settings))


def read_ram_log(
    spark: SparkSession, path: str, settings: FileSettings = FileSettings()
) -> DataFrame:
    """Read the memory log at ``path`` and clean it with ``get_valid_samples``."""
    return get_valid_samples(read_raw_samples(spark, path, settings))


def load_visits(
    spark: SparkSession, path: str, settings: FileSettings = FileSettings()
) -> DataFrame:
    """Like ``read_visits``, but materialize the result as Parquet and log audit counts."""
    return _clean_and_materialize(
        "visits", read_raw_visits(spark, path, settings), get_valid_visits, settings
    )


def load_ram_log(
    spark: SparkSession, path: str, settings: FileSettings = FileSettings()
) -> DataFrame:
    """Like ``read_ram_log``, but materialize the result as Parquet and log audit counts."""
    return _clean_and_materialize(
        "ram_log", read_raw_samples(spark, path, settings), get_valid_samples, settings
    )


def _read_records(
    spark: SparkSession, path: str, required: Sequence[str], settings: FileSettings
) -> DataFrame:
    records = read_table(spark, path, [settings.time_column, *required], settings)
    return records.withColumnRenamed(settings.time_column, "ts")


def _clean_and_materialize(
    step: str,
    records: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    settings: FileSettings,
) -> DataFrame:
    audited_input = AuditedInput(step, records, clean)
    valid_df = materialize(audited_input.rows)
    audit_counts = audited_input.account(settings.max_dropped_share)
    log.info("loaded %d rows: %s", audit_counts.rows_kept, audit_counts)
    return valid_df


def _with_ids(df: DataFrame, id_col: str, source_id_col: str) -> DataFrame:
    """Ensure that every row of a raw input has a ``user_id`` and a row ID.

    The row ID is only a tiebreaker within the same second, and is taken from ``source_id_col`` if
    ``id_col`` is absent. Missing IDs fall back to a row hash, so that the ordering does not depend
    on how the input is partitioned.
    """
    if id_col not in df.columns and source_id_col in df.columns:
        df = df.withColumn(id_col, F.col(source_id_col).try_cast("bigint"))
    row_hash = F.xxhash64(*(quote_column_name(name) for name in sorted(df.columns)))
    return df.withColumns(
        {
            id_col: _parse_id_or_default(df, id_col, row_hash),
            "user_id": _parse_id_or_default(
                df, "user_id", F.lit(DEFAULT_USER_ID).cast("bigint")
            ),
        }
    )


def _parse_id_or_default(df: DataFrame, id_col: str, default: Column) -> Column:
    if id_col not in df.columns:
        return default
    raw_id = F.col(id_col)
    cast_error = F.raise_error(
        F.format_string(f"{id_col} is not a whole number: %s", raw_id)
    )
    return F.when(raw_id.isNull(), default).otherwise(
        F.coalesce(raw_id.try_cast("bigint"), cast_error)
    )


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *columns,
        *(quote_column_name(name) for name in df.columns if name not in columns),
    )
