import pytest

from sessionflow import cli
from sessionflow.settings import Settings
from sessionflow.sources.raw_inputs import read_visits
from sessionflow.sources.results import Results
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    EVENING_RAM,
    EVENING_VISITS,
)


def test_job_applies_settings_file(spark, evening_dir, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("""
        [files]
        visits = "visits.parquet"
        ram_log = "ram_log.parquet"
        domain_map = "domain_map.parquet"
        result_format = "csv"
        [timeline]
        gap_seconds = 3600
        [clustering]
        features = ["page_count", "no_such_feature"]
        """)
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "preprocess",
            f"--input={evening_dir}",
            "--output",
            output_dir,
            f"--settings={settings_path}",
        ]
    )
    sessions = Results.open(spark, output_dir)["session_features"]
    assert_same_rows(sessions.select("page_count", "cluster_id"), [(9, 0), (1, 1)])
    assert (tmp_path / "out" / "merged_visits.csv").is_dir()


def test_imported_history_can_be_read_as_visits(spark, awkward_dir, tmp_path):
    exports_arg = f"--exports={awkward_dir}/browser_urls.parquet"
    user_settings_arg = f"--user-settings={awkward_dir}/user_settings.parquet"
    cli.main(["import-history", exports_arg, user_settings_arg, f"--output={tmp_path}"])
    assert not read_visits(spark, f"{tmp_path}/visits.csv").isEmpty()


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("[timelines]", "unknown settings: timelines"),
        ("[advice]\nlate = 21", "unknown settings: late"),
        ("[predictor]\ndropout = 1.0", "dropout"),
        ("[timeline]\ngap_seconds = 0", "gap_seconds must be positive"),
    ],
)
def test_rejects_invalid_settings(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        Settings.from_toml(tmp_path / "settings.toml")
