"""Schemas of the input tables. Timestamps are timezone-naive.

Reading a table with an explicit schema avoids a Spark job for schema inference.
"""

RAM_METRICS = ("total_mb", "used_mb", "available_mb", "usage_percent")

# One row per page visit. ts is an unvalidated string; event_id breaks ties within a second.
VISITS = (
    "event_id bigint, user_id bigint, ts string, url string, title string, "
    "received_at timestamp_ntz"
)
# One row per system memory sample; sample_id breaks ties within a second.
RAM_LOG = (
    "sample_id bigint, user_id bigint, ts string, total_mb double, used_mb double, "
    "available_mb double, usage_percent double"
)
# Raw memory counters before ingestion into the memory log.
RAM_READINGS = (
    "reading_id bigint, user_id bigint, read_at timestamp_ntz, total_bytes bigint, "
    "used_bytes bigint, available_bytes bigint, usage_percent double"
)
# Exports of a browser's URL table: one row per user, export and URL.
BROWSER_URLS = (
    "row_id bigint, user_id bigint, exported_at timestamp_ntz, last_visit_time bigint, "
    "url string, title string"
)
# Event timestamps in client-specific formats.
EVENT_TIMES = "mark_id bigint, user_id bigint, iso_text string, epoch_seconds double"
# Prediction requests, each with a category history ordered oldest first.
WHATIF_REQUESTS = "request_id bigint, user_id bigint, recent_categories array<string>"
# Each user's time zone and reporting period.
USER_SETTINGS = (
    "user_id bigint, time_zone string, window_start timestamp_ntz, window_days int"
)
DOMAIN_MAP = "domain string, category string"
# A next-category model serialized as a single row.
SAVED_MODEL = (
    "model_name string, sequence_length int, categories array<string>, "
    "embedding array<array<float>>, "
    "layers array<struct<w_input: array<array<float>>, w_hidden: array<array<float>>, "
    "b_input: array<float>, b_hidden: array<float>>>, "
    "out_weight array<array<float>>, out_bias array<float>"
)

INPUT_SCHEMAS = {
    "visits": VISITS,
    "ram_log": RAM_LOG,
    "ram_readings": RAM_READINGS,
    "browser_urls": BROWSER_URLS,
    "event_times": EVENT_TIMES,
    "whatif_requests": WHATIF_REQUESTS,
    "user_settings": USER_SETTINGS,
    "domain_map": DOMAIN_MAP,
    "saved_model": SAVED_MODEL,
}
