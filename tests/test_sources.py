import csv
import gzip
import logging
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.frames import create_small_dataframe
from sessionflow.plans import inputs
from sessionflow.settings import FileSettings
from sessionflow.sources import raw_inputs
from sessionflow.sources.csv_files import read_csv_by_name, write_csv
from sessionflow.sources.results import Results, write_results
from tests.support.compare import assert_same_rows
from tests.support.tables import BAD_TIMESTAMPS, EDGE_CASE_TITLES, make_dirty_tables

NOON = datetime(2025, 3, 1, 12)


@settings(max_examples=4, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_csv_round_trip_preserves_special_characters(spark, tmp_path_factory, rng):
    # Synthetic text designed to stress CSV quoting, escaping and encoding.
    tokens = ['""', "\r\n", "NULL", *'",\\\n\r \t\0#é🦉a']

    def make_random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    rows = [
        (make_random_text(), str(index), make_random_text()) for index in range(1500)
    ]
    path = str(tmp_path_factory.mktemp("csv") / "rows.csv")
    write_csv(create_small_dataframe(spark, rows, "a string, n string, b string"), path)
    assert_same_rows(read_csv_by_name(spark, path), rows)


def test_visit_files_are_unioned_by_column_name(spark, tmp_path, caplog):
    input_dir = tmp_path / "my visits"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"event_id,user_id,ts,url,title\n1,5,{NOON},http://a,A\n"
    )
    (input_dir / "b [2].csv").write_text(
        f"url,tab.no,ts,event_id\r\nhttp://b,7,{NOON},2\r\n,8,x,3\r\n",
        encoding="utf-8-sig",
    )
    (input_dir / "c.csv.gz").write_bytes(
        gzip.compress(f"ts,url,event_id\n{NOON},,4\n".encode())
    )
    (input_dir / "empty.csv").write_text("")
    with caplog.at_level(logging.INFO, "sessionflow"):
        visits = raw_inputs.load_visits(spark, str(input_dir))
    assert visits.columns == ["event_id", "user_id", "ts", "url", "title", "tab.no"]
    assert_same_rows(
        visits,
        [
            (1, 5, NOON, "http://a", "A", None),
            (2, 0, NOON, "http://b", None, "7"),
            (4, 0, NOON, None, None, None),
        ],
    )
    assert "loaded 3 rows" in caplog.text


def test_missing_ids_are_generated_for_single_user_export(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text(
        f"timestamp,url\n{NOON},http://a\n{NOON},http://b\n{NOON},http://a\n"
    )
    rows = raw_inputs.read_visits(
        spark, str(path), FileSettings(time_column="timestamp")
    ).collect()
    assert [(row.user_id, row.ts) for row in rows] == [(0, NOON)] * 3
    assert rows[0].event_id == rows[2].event_id != rows[1].event_id


def test_unnamed_index_column_is_passed_through(spark, tmp_path):
    path = tmp_path / "indexed.csv"
    path.write_text(f",ts,url\n0,{NOON},http://a\n")
    (visit,) = raw_inputs.load_visits(spark, str(path)).collect()
    assert visit[2:] == (NOON, "http://a", None, "0")


def test_repeated_header_row_is_dropped_as_invalid_timestamp(spark, tmp_path):
    path = tmp_path / "joined.csv"
    path.write_text(f"event_id,user_id,ts,url\n1,1,{NOON},a\n" * 2)
    assert raw_inputs.read_visits(spark, str(path)).filter("user_id = 1").count() == 2


def test_non_numeric_and_non_finite_values_become_null(spark, tmp_path):
    path = tmp_path / "ram.csv"
    header = "usage_percent,ts,total_mb,used_mb,available_mb,host"
    path.write_text(f"{header}\nn/a,{NOON},8.5,NaN,-Inf,pc\n")
    samples = raw_inputs.read_ram_log(spark, str(path)).drop("sample_id")
    assert_same_rows(samples, [(0, NOON, 8.5, None, None, None, "pc")])


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        raw_inputs.read_visits(spark, str(tmp_path / "nowhere.csv"))
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        raw_inputs.read_visits(spark, str(tmp_path))
    path = tmp_path / "short.csv"
    path.write_text(f"ts,total_mb,usage_percent\n{NOON},1,2\n")
    with pytest.raises(ValueError, match="columns: url"):
        raw_inputs.read_visits(spark, str(path))
    with pytest.raises(ValueError, match="columns: used_mb, available_mb"):
        raw_inputs.read_ram_log(spark, str(path))


def test_imported_history_is_newest_first_and_loads_as_visits(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        history = inputs.import_browser_history(spark, awkward_dir, str(tmp_path))
    assert history.count() == len(make_dirty_tables()["browser_urls"])
    for part_file in (tmp_path / "visits.csv").glob("*.csv"):
        with part_file.open(newline="") as file:
            rows = list(csv.DictReader(file))
        for user_id in {row["user_id"] for row in rows}:
            timestamps = [row["ts"] for row in rows if row["user_id"] == user_id]
            assert timestamps == sorted(timestamps, reverse=True)
    visits = raw_inputs.read_visits(spark, str(tmp_path / "visits.csv"))
    assert visits.count() == history.filter("ts IS NOT NULL").count()


def test_rows_with_invalid_timestamps_are_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    inputs.input_quality_report(spark, awkward_dir, str(tmp_path))
    quarantine = Results.open(spark, str(tmp_path))
    for table_name in ("visits", "ram_log"):
        invalid_rows = [
            row for row in make_dirty_tables()[table_name] if row[2] in BAD_TIMESTAMPS
        ]
        assert_same_rows(quarantine[f"quarantined_{table_name}"], invalid_rows)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_results_round_trip_preserves_types_and_values(spark, tmp_path, file_format):
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, 1), datetime(1, 1, 1), None]
    rows = [
        (t, ts, date(1582, 10, 10), 0.1 + 0.2, True, 2**62)
        for t in EDGE_CASE_TITLES
        for ts in timestamps
    ]
    schema = "t string, ts timestamp_ntz, d date, x double, b boolean, n long"
    flat_df = create_small_dataframe(spark, rows, schema)
    array_df = create_small_dataframe(spark, [([1, 2],), (None,)], "ids array<int>")
    for _ in range(2):
        with write_results(spark, str(tmp_path), file_format) as results:
            results.save_all({"flat": flat_df, "lists": array_df})
    saved = Results.open(spark, str(tmp_path))
    assert saved["flat"].dtypes == flat_df.dtypes
    assert_same_rows(saved["flat"], rows)
    assert_same_rows(saved["lists"], array_df)


def test_interrupted_run_leaves_no_readable_results(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Results.open(spark, str(tmp_path))
    with write_results(spark, str(tmp_path)) as results:
        results.save_all({"first": spark.range(1), "second": spark.range(1)})
    with pytest.raises(InterruptedError), write_results(
        spark, str(tmp_path)
    ) as results:
        results.save("first", spark.range(2))
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="second"):
        Results.open(spark, str(tmp_path))["second"]
