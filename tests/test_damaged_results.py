"""Test that saved tables load completely or raise an error. All corruption is simulated."""

import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sessionflow.sources.files import FORMATS
from sessionflow.sources.results import Results, write_results
from tests.support.compare import assert_same_rows

ROWS = [(n,) for n in range(1000, 1090)]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Save a three-file table per format, named after the format, plus one empty table."""
    results_dir = tmp_path_factory.mktemp("saved")
    with write_results(spark, str(results_dir)) as writer:
        for file_format in FORMATS:
            writer.save(
                file_format, spark.range(1000, 1090, numPartitions=3), file_format
            )
        writer.save("nothing", spark.range(0), "json")
    return results_dir


def copy_without(source_dir, target_dir, *patterns):
    """Simulate a file transfer that omits checksums, markers and files matching ``patterns``."""
    return shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns(".*", "_*", *patterns)
    )


def test_reads_results_copied_to_path_with_glob_characters(spark, saved, tmp_path):
    results = Results.open(spark, str(copy_without(saved, tmp_path / "run [1] {a,b}")))
    for file_format in FORMATS:
        assert_same_rows(results[file_format], ROWS)
    assert results["nothing"].isEmpty()


@pytest.mark.parametrize("lost", ["part-00001-*", "part-*"])
@pytest.mark.parametrize("file_format", FORMATS)
def test_rejects_table_with_missing_part_files(
    spark, saved, tmp_path, file_format, lost
):
    results = Results.open(spark, str(copy_without(saved, tmp_path / "run", lost)))
    with pytest.raises(OSError, match="has changed since it was saved"):
        results[file_format]


@pytest.mark.parametrize("name", [None, "stray.csv"], ids=["cut short", "added to"])
def test_size_mismatch_rejects_only_affected_table(spark, saved, tmp_path, name):
    results_dir = copy_without(saved, tmp_path / "run")
    part = next(results_dir.glob("csv.csv/part-00000-*"))
    part.with_name(name or part.name).write_text("id\n1000\n")
    results = Results.open(spark, str(results_dir))
    with pytest.raises(OSError, match="has changed since it was saved"):
        results["csv"]
    assert_same_rows(results["json"], ROWS)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_type_mismatch_raises_instead_of_returning_null(
    spark, saved, tmp_path, file_format
):
    results_dir = copy_without(saved, tmp_path / "run")
    part = next(results_dir.glob(f"{file_format}.{file_format}/part-00000-*"))
    part.write_text(part.read_text().replace("1007", '"no"'))
    df = Results.open(spark, str(results_dir))[file_format]
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        df.collect()
