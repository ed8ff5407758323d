"""Test that the loaders return the same rows regardless of line ending, file size and split size.

All file contents are synthetic, and many are deliberately hard to parse.
"""

import csv
import gzip
import io
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sessionflow.settings import FileSettings
from sessionflow.sources import raw_inputs
from sessionflow.sources.csv_files import read_csv_by_name
from tests.support.compare import assert_same_rows, collect_tuples
from tests.test_large_csv import create_session_with_split_size

NOON = datetime(2025, 3, 1, 12)
LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}
# Maps each raw CSV field to its expected parsed value.
TEXTS = {
    "plain": "plain",
    "": None,
    '""': "",
    '"two\nlines"': "two\nlines",
    '"two\r\nlines"': "two\r\nlines",
    '"two\rlines"': "two\rlines",
    '"\n\r\n\r"': "\n\r\n\r",
    '" a, ""b""\\ "': ' a, "b"\\ ',
    '5" disk \uffff\u2028': '5" disk \uffff\u2028',
}


def write_file_per_line_ending(data_dir, header, records):
    """Write one CSV file per line ending, with the ending's name in the first column."""
    for name, ending in LINE_ENDINGS.items():
        lines = [f"ending,{header}", *(f"{name},{record}" for record in records), ""]
        (data_dir / f"{name}.csv").write_bytes(ending.join(lines).encode())
    return str(data_dir)


def make_texts(count):
    """Return raw CSV fields where every ninth cycles through ``TEXTS`` and the rest are plain."""
    return [list(TEXTS)[n // 9 % len(TEXTS) if n % 9 == 0 else 0] for n in range(count)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("count", [400, 100_000])
def test_read_visits_preserves_all_characters(spark, tmp_path, count):
    titles = make_texts(count)
    records = [
        f"{n},{NOON},http://a.example/{n},{title}" for n, title in enumerate(titles)
    ]
    data_dir = write_file_per_line_ending(tmp_path, "event_id,ts,url,title", records)
    visits = raw_inputs.read_visits(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(visits))
    assert sorted(collect_tuples(visits), key=lambda row: (row[0], row[-1])) == [
        (n, 0, NOON, f"http://a.example/{n}", TEXTS[title], name)
        for n, title in enumerate(titles)
        for name in sorted(LINE_ENDINGS)
    ]


@pytest.mark.parametrize("count", [400, 100_000])
def test_read_ram_log_preserves_all_rows(spark, tmp_path, count):
    header = "note,sample_id,ts,total_mb,used_mb,available_mb,usage_percent"
    notes = make_texts(count)
    records = [f"{note},{n},{NOON},8.5,{n}.25,,50" for n, note in enumerate(notes)]
    samples = raw_inputs.read_ram_log(
        spark, write_file_per_line_ending(tmp_path, header, records)
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(samples))
    assert sorted(collect_tuples(samples), key=lambda row: (row[0], row[-2])) == [
        (n, 0, NOON, 8.5, n + 0.25, None, 50.0, name, TEXTS[note])
        for n, note in enumerate(notes)
        for name in sorted(LINE_ENDINGS)
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_log_with_single_line_records_is_split_without_shuffle(
    spark, tmp_path, multiline
):
    header = "sample_id,ts,total_mb,used_mb,available_mb,usage_percent"
    data_dir = write_file_per_line_ending(
        tmp_path, header, [f'{n},"{NOON}",8,4,4,50' for n in range(500)]
    )
    settings = FileSettings(multiline_csv=multiline)
    samples = raw_inputs.read_ram_log(
        create_session_with_split_size(spark, 5000), data_dir, settings
    )
    assert not re.search("Exchange|parquet", get_executed_plan(samples))
    rows = samples.select("ending", F.spark_partition_id(), "usage_percent").collect()
    assert len(rows) == 1500 and {row.usage_percent for row in rows} == {50}
    assert all(
        len({row for row in rows if row.ending == name}) > 2 for name in LINE_ENDINGS
    )


@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_matches_stdlib_csv_reader_on_fuzzed_files(spark, tmp_path, split_bytes):
    rng, expected = random.Random(split_bytes), []

    def make_random_field():
        tokens = ['""', ",", "\n", "\r", "\r\n", "é", "1,2,3"]
        content = "".join(rng.choices(tokens, k=rng.randrange(6)))
        return rng.choice(
            [f'"{content}"', f'"{content}"x"', 'a"b', 'a""', " ", "x", "x", ""]
        )

    for file_index, ending in enumerate(LINE_ENDINGS.values()):
        text = f'\ufeff{ending}n,"a,b",c{ending}'
        for n in range(150):
            text += f"{n},{make_random_field()},{make_random_field()}" + rng.choice(
                [ending] * 9 + ["\n", "\r", "\n\n"]
            )
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        expected += [
            row for row in csv.reader(io.StringIO(text[1:], newline="")) if row
        ][1:]
    actual_df = read_csv_by_name(
        create_session_with_split_size(spark, split_bytes), str(tmp_path)
    )
    assert actual_df.columns == ["n", "a,b", "c"]
    assert_same_rows(actual_df.fillna(""), expected)


def test_handles_ragged_rows_blank_lines_and_duplicate_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('url,URL,"x\ny"\n1\n \n1,2,3,4\nurl,URL,"x\ny"\n')
    actual_df = read_csv_by_name(spark, str(tmp_path))
    assert actual_df.columns == ["url", "URL.1", "x\ny"]
    assert_same_rows(actual_df, [("1", None, None), ("1", "2", "3")])


@pytest.mark.parametrize("text", ['a,b\n1,"cut off\n2,x\n3,y\n', 'a,"b\n1,2\n'])
def test_rejects_unclosed_quote(spark, tmp_path, text):
    (tmp_path / "broken.csv").write_text(text)
    with pytest.raises(ValueError, match="broken.csv has a quote .*never closed"):
        read_csv_by_name(spark, str(tmp_path))
