"""Test that the CSV loaders decode a file correctly or reject it. All data is synthetic."""

import re

import pytest
from pyspark.errors import PySparkException
from sessionflow.sources.csv_files import read_csv_by_name
from tests.support.compare import assert_same_rows
from tests.test_large_csv import create_session_with_split_size
from tests.test_line_endings import LINE_ENDINGS, get_executed_plan


@pytest.mark.parametrize(
    "content",
    [
        "n,note\n1,café\n".encode("utf-16"),
        ("n,note\n" + "1,plain\n" * 9000 + "2,café\n").encode("cp1252"),
    ],
    ids=["from the start", "far from the header"],
)
def test_non_utf8_file_raises_error_with_filename(spark, tmp_path, content):
    (tmp_path / "export.csv").write_bytes(content)
    with pytest.raises(PySparkException, match="export.csv is not UTF-8"):
        read_csv_by_name(spark, str(tmp_path), multiline=False).collect()


def test_reads_mixed_utf8_and_fallback_encoded_files(spark, tmp_path):
    notes = ["plain", "café für 5 €", "“two”,\r\nlines…", "ÿ"]
    rows = [(str(n), notes[n % len(notes)]) for n in range(100)]
    lines = [
        "n,Größe",
        *(f'{n},"{note}"' if "," in note else f"{n},{note}" for n, note in rows),
    ]
    for encoding, ending in [
        ("cp1252", "crlf"),
        ("utf-8-sig", "crlf"),
        ("cp1252", "cr"),
    ]:
        content = LINE_ENDINGS[ending].join(lines).encode(encoding)
        (tmp_path / f"{encoding}-{ending}.csv").write_bytes(content)
    session = create_session_with_split_size(spark, 500)
    actual_df = read_csv_by_name(
        session, str(tmp_path), ["Größe"], fallback_encoding="cp1252"
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(actual_df))
    assert_same_rows(actual_df, rows * 3)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "shift_jis", "cp500"])
def test_fallback_encoding_must_be_single_byte_ascii_superset(
    spark, tmp_path, encoding
):
    (tmp_path / "a.csv").write_text("n\n1\n")
    with pytest.raises(ValueError, match="single-byte"):
        read_csv_by_name(spark, str(tmp_path), fallback_encoding=encoding)


def test_header_detection_skips_blank_lines(spark, tmp_path):
    (tmp_path / "padded.csv").write_bytes(b"  \r\n\r\n \r\nn,note\r\n1,x\r\n")
    (tmp_path / "blank.csv").write_bytes(b" \n  ")
    assert_same_rows(
        read_csv_by_name(spark, str(tmp_path), ["n", "note"]), [("1", "x")]
    )
