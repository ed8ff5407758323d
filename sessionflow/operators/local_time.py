"""Conversion of event timestamps to each user's local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.frames import quote_column_name
from sessionflow.functions import clock
from sessionflow.sources.files import get_java_class

# IANA time zone names that the JVM omits, mapped to supported equivalents.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def _get_supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the time zone names Spark supports. Spark raises an error on unsupported names."""
    zone_ids = get_java_class(spark, "java.time.ZoneId").getAvailableZoneIds()
    names = get_java_class(spark, "java.lang.String").join(" ", zone_ids).split()
    return sorted(name for name in names if not name.startswith("SystemV/"))


def with_time_zone(df: DataFrame, user_settings: DataFrame) -> DataFrame:
    """Add each user's ``time_zone``, using UTC unless their setting is an exact IANA zone name.

    The settings table grows with the user count, so Spark picks the join strategy by size, and
    adaptive query execution splits partitions skewed by very active users.
    """
    raw_zone = F.col("time_zone")
    supported_zones = F.split(
        F.lit(" ".join(_get_supported_time_zones(df.sparkSession))), " "
    )
    resolved_zone = F.when(F.array_contains(supported_zones, raw_zone), raw_zone)
    for alias, canonical_name in _ZONE_ALIASES.items():
        resolved_zone = resolved_zone.when(raw_zone == alias, canonical_name)
    user_zones = user_settings.select("user_id", resolved_zone.alias("time_zone"))
    return df.join(user_zones, "user_id", "left").select(
        *map(quote_column_name, df.columns),
        F.coalesce("time_zone", F.lit("UTC")).alias("time_zone"),
    )


def normalize_event_time(events: DataFrame, user_settings: DataFrame) -> DataFrame:
    """Replace ``iso_text`` and ``epoch_seconds`` with the local timestamp, minute, hour and epoch.

    ``iso_text`` takes precedence when both are set. Text without an offset is treated as local
    time; text with an offset and epoch seconds are converted to it. Invalid input yields nulls.
    """
    iso_text = F.col("iso_text")
    zone = F.col("time_zone")
    local_ts = F.col("local_ts")
    parsed_ts = F.col("_shown")
    offset = F.col("_offset")
    epoch_ts = clock.epoch_to_utc(F.col("epoch_seconds"))
    return (
        with_time_zone(events, user_settings)
        .withColumns(
            {
                "_shown": clock.parse_iso_wall_clock(iso_text),
                "_offset": clock.parse_iso_offset(iso_text),
            }
        )
        .withColumn(
            "_utc", F.when(iso_text.isNull(), epoch_ts).otherwise(parsed_ts - offset)
        )
        .withColumn(
            "local_ts",
            F.coalesce(
                F.when(offset.isNull(), parsed_ts),
                clock.utc_to_local(F.col("_utc"), zone),
            ),
        )
        .withColumns(
            {
                "minute_ts": clock.floor_time(local_ts, 60),
                "local_hour": F.hour(local_ts),
                "wall_epoch": clock.wall_clock_to_epoch(local_ts),
            }
        )
        .drop("iso_text", "epoch_seconds", "time_zone", "_shown", "_offset", "_utc")
    )
