"""Small-file I/O and folder listings through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

FORMATS = ("parquet", "csv", "json")


def get_java_class(spark: SparkSession, name: str) -> Any:
    """Look up a class in Spark's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless the file or folder exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no such file or folder: {path}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return _qualify_path(spark, path) == _qualify_path(spark, other_path)


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return _qualify_path(spark, path).startswith(_qualify_path(spark, folder))


def get_partition_keys(
    spark: SparkSession, root: str, paths: Iterable[str]
) -> list[tuple[str, ...]]:
    """Return the Hive-style partition keys below ``root`` for each fully qualified file path."""
    root_depth = len(re.findall("[^/]+", _qualify_path(spark, root)))
    subfolders = ("/".join(re.findall("[^/]+", path)[root_depth:-1]) for path in paths)
    return [
        tuple(re.findall(r"(?a)(?:\A|/)(\w+)=", subfolder)) for subfolder in subfolders
    ]


def count_entries(spark: SparkSession, folder: str) -> int:
    """Return the number of direct children of ``folder``, or 0 if it does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    return (
        len(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else 0
    )


def get_data_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files Spark would read from a folder, without opening them."""
    listing = spark.read.format("binaryFile").load(escape_glob(folder))
    return listing.groupBy().sum("length").first()[0] or 0


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def infer_format(path: str) -> str:
    """Infer the file format from the extension, as in ``visits.parquet``. Defaults to CSV."""
    suffixes = path.rstrip("/").rsplit("/", 1)[-1].split(".")[1:]
    return next((suffix for suffix in reversed(suffixes) if suffix in FORMATS), "csv")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode("utf-8"))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    require_exists(spark, path)
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(
            get_java_class(spark, "org.apache.commons.io.IOUtils").toByteArray(stream)
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))
