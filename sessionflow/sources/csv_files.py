"""Lossless CSV reading and writing.

The dialect is RFC 4180. Null is an unquoted empty field and the empty string is ``""``. Whitespace,
backslashes and line breaks in values are preserved. Spark's defaults differ on all of these points.
"""

from __future__ import annotations

import csv
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionflow.sources import files
from sessionflow.sources.csv_records import files_by_layout, read_fields

# The default charToEscapeQuoteEscaping would treat NUL as a special character inside quotes.
_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
# An unquoted empty field is always read as null. A nullValue sentinel that never occurs in the
# data prevents Spark from also reading quoted empty strings as null.
_READ_OPTIONS = {**_DIALECT, "nullValue": uuid.uuid4().hex}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Cap the file size so the output can be read in parallel without splitting files.
_MAX_ROWS_PER_FILE = 1_000_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, compress: bool = False) -> None:
    """Write ``df`` as CSV files with headers, optionally gzipped, overwriting ``path``."""
    df.write.mode("overwrite").options(
        **_DIALECT,
        **(_GZIP if compress else {}),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(schema).options(**_READ_OPTIONS)
    return reader.csv(
        files.escape_glob(path), multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    multiline: bool = True,
    fallback_encoding: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder as string columns, resolving names from each file's header.

    By default, Spark applies one file's header to all files. Here column order may vary between
    files, and columns missing from a file are filled with null. Duplicate column names get a
    suffix, as in ``url.1``. Each file may use LF, CRLF or CR line endings.

    Subfolders are read recursively, except those whose names start with ``_`` or ``.``. A partition
    folder such as ``user_id=7`` adds its column unless the file's header already contains it.

    Lines that are not valid UTF-8 are decoded with the single-byte ``fallback_encoding``, so a
    folder may mix both encodings. If unset, such a line fails the job with an error naming the file.

    Raises:
        FileNotFoundError: If the path does not exist or contains no file with a header.
        ValueError: If a file is missing a ``required`` column or ends inside a quoted field.
    """
    layouts = files_by_layout(spark, path, fallback_encoding)
    if not layouts:
        raise FileNotFoundError(f"no CSV file with a header in {path}")
    file_groups = defaultdict(list)
    for layout, paths in layouts.items():
        columns = tuple(_parse_column_names(layout.header))
        header_names = {name.lower() for name in columns}
        for file, keys in zip(paths, files.get_partition_keys(spark, path, paths)):
            partition_cols = {
                key.lower(): key for key in keys if key.lower() not in header_names
            }
            require_columns([*columns, *partition_cols.values()], required, file)
            file_groups[layout, columns, tuple(partition_cols.values())].append(file)
    read = partial(
        read_fields, spark, multiline=multiline, fallback_encoding=fallback_encoding
    )
    dfs = [
        read(
            paths if len(file_groups) > 1 else [path], layout, columns, folder_keys=keys
        )
        for (layout, columns, keys), paths in file_groups.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def require_columns(
    columns: Sequence[str], required: Sequence[str], source: str
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``source``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")


def _parse_column_names(header: str) -> list[str]:
    names: dict[str, str] = {}
    for name in next(csv.reader([header])):
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[unique_name.lower()] = unique_name
    return list(names.values())
