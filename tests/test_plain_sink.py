"""Test exactly-once streaming appends to a plain directory, regardless of where the query stops."""

import shutil

from sessionflow.streaming.plain_sink import append_stream
from sessionflow.streaming.runner import read_input_stream
from tests.support.compare import assert_same_rows
from tests.support.tables import EVENING_RAM, write_parquet


def test_restart_completes_partially_published_batch(spark, tmp_path):
    sink_dir = tmp_path / "log"
    source_dir = tmp_path / "inbox"
    write_parquet(sink_dir / "older.parquet", "ram_log", EVENING_RAM[:1])
    rows_by_file = [EVENING_RAM, EVENING_RAM[:2] * 2, EVENING_RAM[3:]]
    for file_index, rows in enumerate(rows_by_file):
        write_parquet(source_dir / f"{file_index}.parquet", "ram_log", rows)
    append_stream(read_input_stream(spark, "ram_log", str(source_dir)), str(sink_dir))
    expected = sum(rows_by_file, EVENING_RAM[:1])
    assert_same_rows(spark.read.parquet(str(sink_dir)), expected)
    first_part, *other_parts = sorted(path.name for path in sink_dir.glob("part-*"))
    assert len(other_parts) == 2

    # Copy the sink to simulate interruptions after one task has committed and after all three have.
    for name, unpublished_parts in [("early", other_parts), ("late", [])]:
        ignore = shutil.ignore_patterns("commits", *unpublished_parts)
        interrupted_dir = shutil.copytree(sink_dir, tmp_path / name, ignore=ignore)
        append_stream(
            read_input_stream(spark, "ram_log", str(source_dir)), str(interrupted_dir)
        )
        assert_same_rows(spark.read.parquet(str(interrupted_dir)), expected)
        assert (interrupted_dir / first_part).read_bytes() == (
            sink_dir / first_part
        ).read_bytes()


def test_batches_leave_no_temporary_files(spark, tmp_path):
    for file_index, row in enumerate(EVENING_RAM[:3]):
        write_parquet(tmp_path / "inbox" / f"{file_index}.parquet", "ram_log", [row])
    sink_dir = tmp_path / "log"
    append_stream(
        read_input_stream(spark, "ram_log", f"{tmp_path}/inbox", max_files=1),
        str(sink_dir),
    )
    assert (
        len(list(sink_dir.glob("*.parquet")))
        == len(list(sink_dir.rglob("*.parquet")))
        == 3
    )
    assert [path.name for path in sink_dir.glob("*/*")] == ["checkpoint"]
