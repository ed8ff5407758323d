"""Test that a CSV file larger than one input split is read by multiple tasks without data loss."""

import pytest
from pyspark.sql import functions as F

from sessionflow.sources.csv_files import read_csv_by_name, write_csv
from tests.support.compare import assert_same_rows


def create_session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.mark.parametrize("name", ["visits", "ram_log"])
def test_split_read_matches_unsplit_read(spark, awkward_dir, tmp_path, name):
    write_csv(
        spark.read.parquet(f"{awkward_dir}/{name}.parquet").coalesce(1), str(tmp_path)
    )
    actual_df = read_csv_by_name(
        create_session_with_split_size(spark, 5000), str(tmp_path)
    )
    assert len(set(actual_df.select(F.spark_partition_id()).collect())) > 2
    assert_same_rows(actual_df, read_csv_by_name(spark, str(tmp_path)))


def test_field_can_span_splits_and_mid_field_quote_is_literal(spark, tmp_path):
    # Synthetic adversarial input: each line of the multiline field looks like a separate record.
    long_field = '9,""x""\r\n' * 200
    text = f'id,the note\r\n1,5" disk\r\n2,"{long_field}"\r\n\r\n3,""\r\n4,'
    (tmp_path / "notes.csv").write_bytes(text.encode())
    actual_df = read_csv_by_name(
        create_session_with_split_size(spark, 300), f"{tmp_path}/notes.csv"
    )
    expected = [
        ("1", '5" disk'),
        ("2", long_field.replace('""', '"')),
        ("3", ""),
        ("4", None),
    ]
    assert actual_df.columns == ["id", "the note"]
    assert_same_rows(actual_df, expected)


def test_detects_headers_when_files_share_tasks_or_span_splits(spark, tmp_path):
    expected = []
    for file_index, row_count in enumerate([1, 9, 0, 3, 200, 7]):
        rows = [
            (f"{file_index}.{row_index}", f"note {row_index}")
            for row_index in range(row_count)
        ]
        step = -1 if file_index % 2 else 1
        lines = [",".join(fields[::step]) for fields in [("id", "note"), *rows]]
        (tmp_path / f"part {file_index}.csv").write_text("\n".join(lines))
        expected += rows
    (tmp_path / "empty.csv").touch()
    session = create_session_with_split_size(spark, 500)
    assert_same_rows(
        read_csv_by_name(session, str(tmp_path)).select("id", "note"), expected
    )

    (tmp_path / "short.csv").write_text("id\n1")
    with pytest.raises(ValueError, match="short.csv lacks required columns: note"):
        read_csv_by_name(session, str(tmp_path), ["id", "note"])
