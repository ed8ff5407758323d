"""Run settings and their defaults."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, replace
from pathlib import Path

# Session features used for clustering, in centroid coordinate order.
CLUSTER_FEATURES = (
    "session_duration_minutes",
    "page_count",
    "unique_domains",
    "unique_categories",
    "domain_switches",
    "category_switches",
    "avg_time_per_page_seconds",
    "mean_used_mb",
    "peak_used_mb",
    "mean_usage_percent",
    "peak_usage_percent",
    "session_start_hour",
    "session_start_dayofweek",
)

# Grouping keys for per-user and global results.
PER_USER = ("user_id",)
OVERALL = ()


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        if not getattr(settings, name) > 0:
            raise ValueError(f"{name} must be positive, got {getattr(settings, name)}")


@dataclass(frozen=True)
class Timeline:
    """Settings for ordering and sessionizing visits.

    Attributes:
        keys: Non-null columns that partition rows into timelines. Empty means one global timeline.
        gap_seconds: An inactivity gap longer than this starts a new session.
        max_slot_rows: Approximate row count at which a time slot is considered skewed and split
            across tasks. ``None`` assumes no slot is skewed and skips the detection scan.
    """

    keys: tuple[str, ...] = PER_USER
    gap_seconds: int = 900
    max_slot_rows: int | None = 4_000_000

    def __post_init__(self) -> None:
        _require_positive(self, "gap_seconds")
        if self.max_slot_rows is not None:
            _require_positive(self, "max_slot_rows")


@dataclass(frozen=True)
class ClusterSettings:
    """Settings for clustering sessions by behaviour.

    Attributes:
        starts: Number of independent k-means runs. The run with the lowest inertia is kept.
        tolerance: A run converges when the sum of squared centroid shifts is at most this value.
        max_clusters: Largest cluster count evaluated by the sweep.
        silhouette_tolerance: Maximum absolute error of a reported silhouette score.
    """

    clusters: int = 2
    starts: int = 10
    seed: int = 42
    max_iterations: int = 300
    tolerance: float = 1e-4
    max_clusters: int = 8
    silhouette_tolerance: float = 0.02
    features: tuple[str, ...] = CLUSTER_FEATURES

    def __post_init__(self) -> None:
        _require_positive(self, "clusters", "starts", "max_iterations", "max_clusters")
        _require_positive(self, "silhouette_tolerance")


@dataclass(frozen=True)
class PredictorSettings:
    """Architecture and training hyperparameters of the next-category network.

    Attributes:
        shards: Number of parallel training tasks. Defaults to 8 for fewer than 3,072 batches,
            otherwise to the smallest multiple of 24 that gives each task at most 2,048 batches.
            The value used is saved with the model.
    """

    sequence_length: int = 5
    embedding_size: int = 128
    hidden_size: int = 256
    layers: int = 2
    dropout: float = 0.5
    batch_size: int = 64
    epochs: int = 10
    learning_rate: float = 0.001
    test_share: float = 0.2
    seed: int = 42
    shards: int | None = None

    def __post_init__(self) -> None:
        _require_positive(
            self, "sequence_length", "embedding_size", "hidden_size", "layers"
        )
        _require_positive(self, "batch_size", "epochs", "learning_rate")
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"dropout must be at least 0 and below 1, got {self.dropout}"
            )
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, got {self.test_share}"
            )


@dataclass(frozen=True)
class AdviceSettings:
    """Thresholds that trigger the advice rules."""

    late_hour: int = 22
    heavy_category_mb: float = 300
    spike_floor_mb: float = 500
    spike_quantile: float = 0.9
    fragmented_switches: int = 6
    fragmented_share: float = 0.15
    learning_share: float = 0.2
    media_share: float = 0.1
    dominant_share: float = 0.3


@dataclass(frozen=True)
class FileSettings:
    """Input paths, relative to the input folder, and read/write options.

    Attributes:
        visits, ram_log, domain_map: Path to a file or folder. The extension determines the format.
        time_column: Name of the source column to rename to ``ts``.
        multiline_csv: Whether quoted fields may contain line breaks. Detecting them takes an extra
            scan, so disable this for files that are known to have none.
        fallback_encoding: Single-byte encoding, such as ``cp1252``, for CSV lines that are not
            valid UTF-8. If unset, such a line fails the run.
        max_dropped_share: Maximum fraction of an input's records that may have invalid timestamps
            before the run fails, for example after an export changes its timestamp format.
        result_format: ``parquet``, ``csv`` or ``json``.
        compress_csv: Whether to gzip processed tables that are written as CSV.
    """

    visits: str = "visits.csv"
    ram_log: str = "ram_log.csv"
    domain_map: str = "domain_map.csv"
    time_column: str = "ts"
    multiline_csv: bool = True
    fallback_encoding: str | None = None
    max_dropped_share: float = 1.0
    result_format: str = "parquet"
    compress_csv: bool = True

    def __post_init__(self) -> None:
        if self.result_format not in ("parquet", "csv", "json"):
            raise ValueError(f"unknown result_format {self.result_format!r}")
        if not 0 <= self.max_dropped_share <= 1:
            raise ValueError(
                f"max_dropped_share must lie in [0, 1], got {self.max_dropped_share}"
            )


@dataclass(frozen=True)
class Settings:
    """Top-level run settings. Each attribute maps to a section of the settings file."""

    files: FileSettings = FileSettings()
    timeline: Timeline = Timeline()
    clustering: ClusterSettings = ClusterSettings()
    predictor: PredictorSettings = PredictorSettings()
    advice: AdviceSettings = AdviceSettings()

    def __post_init__(self) -> None:
        if self.timeline.keys != PER_USER:
            raise ValueError(
                "jobs keep one timeline per user_id; use the operators for other keys"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read settings from a TOML file, using defaults for omitted values."""
        defaults = cls()
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        _reject_unknown(defaults, sections)
        updated_sections = {}
        for name, values in sections.items():
            section = getattr(defaults, name)
            _reject_unknown(section, values)
            overrides = {
                k: tuple(v) if isinstance(v, list) else v for k, v in values.items()
            }
            updated_sections[name] = replace(section, **overrides)
        return replace(defaults, **updated_sections)


def _reject_unknown(settings: object, values: dict) -> None:
    unknown_keys = sorted(set(values) - {field.name for field in fields(settings)})
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
