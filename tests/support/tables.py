"""Test data and builders for the input tables.

All rows are synthetic, including the URL credentials and the corrupted text.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionflow.frames import create_small_dataframe
from sessionflow.sources.schemas import INPUT_SCHEMAS

RECEIVED_AT = datetime(2025, 1, 1)

DOMAIN_MAP = [
    ("search.example", "Search"),
    ("social.example", "Social Media"),
    ("video.example", "Entertainment/Media"),
    ("school.example", "Learning/Education"),
    ("Social.example", "Cafés, Bars"),
    ("social.example ", "Never Visited"),
    ("dev.example:8080", "e-Tools"),
    ("listed.example", "Other"),
]
MODEL_CATEGORIES = [
    "Social Media",
    "Other",
    "Retired",
    "Search",
    "Entertainment/Media",
    "e-Tools",
]

EVENING_VISITS = [
    (event_id, 1, ts, url, None, RECEIVED_AT)
    for event_id, ts, url in [
        (1, "2024-01-01 21:30:00", "https://www.search.example/q?x=1#top"),
        (2, "2024-01-01 21:45:00", "https://social.example/feed"),
        (3, "2024-01-01 22:00:01", "https://social.example/a"),
        (4, "2024-01-01 22:00:01", "https://m.social.example/"),
        (5, "2024-01-01 22:01:00", "https://social.example/b"),
        (6, "2024-01-01 22:02:00", "https://search.example/"),
        (7, "2024-01-01 22:03:00", "https://social.example/c"),
        (8, "2024-01-01 22:04:00", "file:///tmp/a.pdf"),
        (9, "2024-01-01 22:07:01", "https://social.example/d"),
        (10, "2024-01-02 09:00:00", "http://[bad?t=1"),
        (11, "2024-01-02 09:01:00", None),
        (12, "junk", "https://social.example/"),
    ]
]
EVENING_RAM = [
    (1, 1, "2024-01-01 21:45:00", 8000.0, 2000.0, 6000.0, 25.0),
    (2, 1, "2024-01-01 22:00:00", 8000.0, 3000.0, 5000.0, 37.5),
    (3, 1, "2024-01-01 22:00:00", 8000.0, 4000.0, 4000.0, 50.0),
    (4, 1, "2024-01-01 22:02:30", 8000.0, None, None, None),
    (5, 1, "2024-01-01 22:04:00", 8000.0, 6000.0, 2000.0, 75.0),
]

PLAIN_URLS = [f"https://{domain}/page" for domain, _ in DOMAIN_MAP] + [
    "http://unlisted.example"
]
EDGE_CASE_URLS = [
    None,
    "",
    " ",
    "?",
    "about:blank",
    "//social.example",
    "social.example/p?q=https://video.example/",
    "HTTPS://WWW.social.example/P",
    "https://awww.example/",
    "https://wwwww.w.example/",
    "http://guest:demo@dev.example:8080?x=1",
    "http://[::1]:80/",
    "http://[bad?t=]",
    "http://bad]/[",
    "\x00\x1f ht\ttps:\n/\r/www\t.video.example/a b#f?x",
    "1http://social.example/",
    "https://bücher.example/\U0001f989|\\ ",
    "https://\U0001f989.example/",
    "https://～.example/",
    "https://search.example/" + "long/" * 1800 + "?q",
]
EDGE_CASE_TITLES = [None, "", "NULL", " spaced ", 'say "hi", twice']
EDGE_CASE_TITLES += ["back\\slash\\", "a\nb", "a\r\nb", "\r", "é🦉"]
BAD_TIMESTAMPS = [
    None,
    "",
    "ts",
    "2025-02-29 10:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 23:59:60",
    "0000-01-01 00:00:00",
    "2025-03-09T10:00:00",
    " 2025-03-09 10:00:00",
    "2025-03-09 10:00:00\n",
    "2025-03-09 10:00:00.5",
    "2025-03-09 10:00",
    "２０２５-03-09 10:00:00",
]
EDGE_CASE_METRICS = [None, math.nan, math.inf, -math.inf, 0.0, -5.0, 300.0, 500.0]
ISO_TEXTS = [
    "2025-03-09",
    "2025-03-09T02:30",
    "2025-03-09 02:30:59.999999",
    "2025-03-09T06:59:59.5Z",
    "2025-03-09T07:00Z",
    "2025-11-02T01:30:00-04:00",
    "2025-03-09T00:10-00:30",
    "2025-03-09T10:00:00+18:00",
    "2025-03-09T10:00:00+18:01",
    "2025-03-09T10:00:00+05:60",
    "2025-03-09T10:00:00+0530",
    "2025-03-09T10:00:00.1234567",
    "2025-03-09T10:00:00.",
    "2025-03-09Z",
    "2025-03-09t10:00",
    "2025-03-09T24:00",
    "2025-02-30",
    "2025-03-09\n",
    "0000-01-01",
    "0001-01-01T00:00:00.25",
    "1969-12-31T23:59:59.5",
    "1969-12-31T23:59:59Z",
    "1969-12-31T23:00:00-01:00",
    "9998-12-31T23:59:59Z",
    "9999-01-01T00:00:00Z",
    "9999-12-31T23:59:59",
    "",
]
EPOCHS = [None, math.nan, math.inf, 0.0, -1.0, 1e300]
EPOCHS += [1741503599.9999996, 1741503600.25, 1741503600000.0]
BROWSER_TIMES = [
    None,
    -1,
    0,
    999_999,
    11644473599_999999,
    11644473600_000000,
    13348540800_999999,
    13385977199_000000,
    13385977200_000000,
    265015238399_999999,
    265015238400_000000,
    2**63 - 1,
]
USER_SETTINGS = [
    (1, "America/New_York", datetime(2025, 3, 7, 2, 30), 5),
    (2, "Asia/Kathmandu", datetime(2025, 3, 8, 23, 59, 59, 500), 1),
    (3, "europe/berlin", None, 4),
    (4, "+02:00", datetime(2025, 3, 8), 0),
    (5, None, datetime(2025, 3, 8), -1),
    (6, "PST", datetime(2025, 3, 8), None),
    (99, "UTC", datetime(2025, 3, 8), 2),
]
# The dirty tables span the spring-forward DST transition in the test session's time zone.
_BEFORE_DST_TRANSITION = datetime(2025, 3, 8, 21, 50)


def make_input_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return create_small_dataframe(spark, rows, INPUT_SCHEMAS[name])


def write_parquet(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are empty or use default rows."""
    rows_by_table = {
        "domain_map": DOMAIN_MAP,
        "saved_model": [make_model_row()],
        **rows_by_table,
    }
    for name in INPUT_SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def make_model_row(
    embedding_dim: int = 3, hidden_size: int = 4, num_layers: int = 3
) -> tuple:
    """Build a ``saved_model`` row for a small predictor with random weights."""
    rng = np.random.default_rng(7)

    def init_weights(*shape: int) -> list:
        return rng.normal(0, 1.5, shape).astype(np.float32).tolist()

    layers = [
        {
            "w_input": init_weights(4 * hidden_size, input_size),
            "w_hidden": init_weights(4 * hidden_size, hidden_size),
            "b_input": [0.25] * 4 * hidden_size,
            "b_hidden": [-0.125] * 4 * hidden_size,
        }
        for input_size in [embedding_dim] + [hidden_size] * (num_layers - 1)
    ]
    vocab_size = len(MODEL_CATEGORIES)
    bias = [index / 16 for index in range(vocab_size)]
    return (
        "test",
        5,
        MODEL_CATEGORIES,
        init_weights(vocab_size, embedding_dim),
        layers,
        init_weights(vocab_size, hidden_size),
        bias,
    )


def make_visit_rows(
    user_id: int, start: datetime, events: Sequence[tuple[float, str | None]]
) -> list:
    """Build a user's visits from (seconds after ``start``, domain without ``.example``) pairs."""
    return [
        (
            user_id * 1_000_000 + index,
            user_id,
            str(start + timedelta(seconds=seconds)),
            site and f"https://{site}.example/",
            None,
            RECEIVED_AT,
        )
        for index, (seconds, site) in enumerate(events)
    ]


def make_dirty_tables() -> dict[str, list[tuple]]:
    """Generate input tables with nulls, duplicates, malformed values and edge cases.

    The data is skewed: the first of eight users has about a third of the visits.
    """
    rng = random.Random(5)
    ids = iter(rng.sample(range(-10_000, 10_000), 20_000))
    visits, ram_log, readings, exports, event_times, requests = [], [], [], [], [], []

    def sample_timestamps(count: int, gap_seconds: list[float]) -> list[datetime]:
        offsets = np.cumsum(rng.choices(gap_seconds, k=count))
        return [_BEFORE_DST_TRANSITION + timedelta(seconds=float(s)) for s in offsets]

    def sample_metric(scale: float) -> float | None:
        return (
            rng.choice(EDGE_CASE_METRICS)
            if rng.random() < 0.15
            else round(rng.random() * scale, 2)
        )

    for user, count in zip(range(1, 8), [330, 200, 150, 120, 100, 60, 1]):
        url = rng.choice(PLAIN_URLS)
        gap_seconds = [
            0,
            0,
            1,
            5,
            20,
            40,
            60,
            61,
            300,
            600,
            899,
            900,
            900,
            901,
            3601,
            70_000,
        ]
        for ts in sample_timestamps(count, gap_seconds):
            if rng.random() < 0.6:
                url = rng.choice(
                    EDGE_CASE_URLS if rng.random() < 0.3 else PLAIN_URLS[: user + 2]
                )
            visits.append(
                (
                    next(ids),
                    user,
                    str(ts),
                    url,
                    rng.choice(EDGE_CASE_TITLES),
                    RECEIVED_AT,
                )
            )
    for user in (1, 2, 3, 4, 5, 50):
        visit_times = [
            datetime.fromisoformat(v[2]) for v in visits if v[1] == user
        ] or [RECEIVED_AT]
        for _ in range(250):
            ts = rng.choice(visit_times)
            ts += timedelta(seconds=rng.choice([-61, -60, -5, 0, 0, 5, 60, 61]))
            metrics = (
                8192.0,
                sample_metric(user * 350),
                sample_metric(99),
                sample_metric(99),
            )
            ram_log.append((next(ids), user, str(ts), *metrics))
    visits += [
        (next(ids), 2, "2025-03-09 02:30:00", url, None, RECEIVED_AT)
        for url in EDGE_CASE_URLS
    ]
    visits += [
        (next(ids), 3, ts, PLAIN_URLS[0], "", RECEIVED_AT) for ts in BAD_TIMESTAMPS
    ]
    visits += [
        (-(2**63), 4, "0001-01-01 00:00:00", PLAIN_URLS[1], None, RECEIVED_AT),
        (next(ids), 4, "1582-10-10 12:00:00", PLAIN_URLS[1], None, RECEIVED_AT),
        (2**63 - 1, 4, "9999-12-31 23:59:59", PLAIN_URLS[1], None, RECEIVED_AT),
        (next(ids), 8, "2025-03-09 22:00:00", None, None, RECEIVED_AT),
        (next(ids), 9, None, None, None, RECEIVED_AT),
    ]
    ram_log += [(next(ids), 3, ts, 1.0, 1.0, 1.0, 1.0) for ts in BAD_TIMESTAMPS]

    edge_case_bytes = [131072, 393216, 655360, None, 0, 2**40 + 1]
    for user in (1, 2):
        for ts in sample_timestamps(150, [0, 0.25, 0.999999, 5, 30, 1200]):
            byte_counts = [
                rng.choice([*edge_case_bytes, rng.randrange(2**33)]) for _ in range(3)
            ]
            readings.append((next(ids), user, ts, *byte_counts, sample_metric(99)))
    readings.append(
        (next(ids), 3, datetime(1969, 12, 31, 23, 59, 59, 5), None, None, None, None)
    )

    for user in range(1, 8):
        for last_visit in BROWSER_TIMES * 2:
            exported_at = RECEIVED_AT + timedelta(days=rng.randrange(3))
            url = rng.choice(EDGE_CASE_URLS[:4] + PLAIN_URLS[:3])
            exports.append(
                (
                    next(ids),
                    user,
                    exported_at,
                    last_visit,
                    url,
                    rng.choice(EDGE_CASE_TITLES),
                )
            )
        event_times += [
            (next(ids), user, text, rng.choice(EPOCHS)) for text in ISO_TEXTS
        ]
        event_times += [(next(ids), user, None, epoch) for epoch in EPOCHS]

    categories = [*MODEL_CATEGORIES, None, "", "search", " Other", "Learning/Education"]
    histories = [None, [], [None], ["search"], rng.choices(categories, k=400)]
    histories += [rng.choices(categories, k=rng.randrange(1, 9)) for _ in range(60)]
    requests += [(next(ids), 1, history) for history in histories]

    rows_by_table = {
        "visits": visits,
        "ram_log": ram_log,
        "ram_readings": readings,
        "browser_urls": exports,
        "event_times": event_times,
        "whatif_requests": requests,
    }
    for rows in rows_by_table.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[5]] * 8
        rng.shuffle(rows)
    return {**rows_by_table, "user_settings": USER_SETTINGS}
