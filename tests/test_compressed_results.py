import csv
import gzip
from datetime import datetime

import pytest

from sessionflow.plans import results
from sessionflow.sources.results import Results
from tests.support.tables import make_visit_rows, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    events = [(n, ("search", "social", "video")[n % 3]) for n in range(900)]
    visits = make_visit_rows(1, datetime(2025, 3, 3, 9), events)
    return write_tables(tmp_path_factory.mktemp("tables"), visits=visits)


def assert_compressed_csv(table_dir, expected_row_count):
    """Assert that the part files are standard gzipped CSV with all rows and over 3x compression."""
    parts = [part.read_bytes() for part in table_dir.glob("part-*.csv.gz")]
    texts = [gzip.decompress(part).decode() for part in parts]
    assert (
        sum(len(list(csv.DictReader(text.splitlines()))) for text in texts)
        == expected_row_count
    )
    assert 3 * sum(map(len, parts)) < sum(map(len, texts))


def test_save_compresses_tables_and_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        assert (
            results.save_and_reload_results(spark, data_dir, str(tmp_path)).count()
            == 900
        )
    assert_compressed_csv(tmp_path / "merged_visits.csv", 900)
    assert Results.open(spark, str(tmp_path))["ram_log"].isEmpty()


def test_ranks_domains_from_compressed_visits(spark, data_dir, tmp_path):
    ranking = results.reload_domain_counts(spark, data_dir, str(tmp_path)).orderBy(
        "rank_no"
    )
    assert [(row.rank_no, row.event_count) for row in ranking.collect()] == [
        (rank, 300) for rank in (1, 2, 3)
    ]
    assert_compressed_csv(tmp_path / "visits.csv", 900)
