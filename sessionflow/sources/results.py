"""Persist named result tables so downstream jobs can read them instead of recomputing them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from sessionflow.parallel import run_concurrently
from sessionflow.scratch import materialize
from sessionflow.sources import files
from sessionflow.sources.csv_files import read_csv, write_csv

_MANIFEST_FILE = "manifest.json"
_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Results:
    """The output tables of a run, with a manifest of their formats, schemas and sizes.

    The manifest is cleared when a run starts and populated when it completes, so the partial
    output of an interrupted run is never treated as a result. The recorded sizes also detect
    incomplete copies and partially expired tables, whose remaining files Spark would otherwise
    read as if they were complete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: dict[str, dict]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._tables = tables
        self._sizes: dict[str, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Results:
        """Open the results of a completed run in ``folder``."""
        return cls(spark, folder, files.read_json(spark, f"{folder}/{_MANIFEST_FILE}"))

    @property
    def names(self) -> list[str]:
        """The names of the saved tables."""
        return sorted(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table using the schema in the manifest. Malformed values fail the job.

        Raises:
            FileNotFoundError: If the table is missing.
            OSError: If its total file size differs from the size in the manifest.
        """
        if name not in self._tables:
            raise FileNotFoundError(
                f"no finished run has saved {name!r} in {self.folder}"
            )
        metadata = self._tables[name]
        path = f"{self.folder}/{name}.{metadata['format']}"
        files.require_exists(self.spark, path)
        if name not in self._sizes:
            self._sizes[name] = files.get_data_size_bytes(self.spark, path)
        size = self._sizes[name]
        if size != metadata.get("bytes", size):
            size_change = f"from {metadata['bytes']} to {size} bytes"
            raise OSError(f"{path} has changed since it was saved, {size_change}")
        schema = StructType.fromJson(metadata["schema"])
        if metadata["format"] == "csv":
            return read_csv(self.spark, path, schema)
        reader = self.spark.read.schema(schema).format(metadata["format"])
        return reader.load(files.escape_glob(path), mode="FAILFAST")


class ResultWriter(Results):
    """Writer for the result tables of a run. Use ``write_results`` to create one."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str,
        compress_csv: bool = False,
    ) -> None:
        super().__init__(spark, folder, {})
        self.file_format = file_format
        self.compress_csv = compress_csv

    def save(
        self, name: str, df: DataFrame, file_format: str | None = None
    ) -> DataFrame:
        """Write a table in overwrite mode and return the written rows.

        CSV does not support nested types, so tables that contain them are written as JSON instead.
        """
        file_format = file_format or self.file_format
        is_nested = any(
            isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in df.schema
        )
        if file_format == "csv" and is_nested:
            file_format = "json"
        path = f"{self.folder}/{name}.{file_format}"
        if file_format == "csv":
            write_csv(df, path, self.compress_csv)
        else:
            options = _JSON_OPTIONS if file_format == "json" else {}
            df.write.mode("overwrite").options(**options).format(file_format).save(path)
        size = self._sizes[name] = files.get_data_size_bytes(self.spark, path)
        schema = df.schema.jsonValue()
        self._tables[name] = {"format": file_format, "schema": schema, "bytes": size}
        return self[name]

    def save_for_reuse(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a Parquet-backed DataFrame for repeated downstream reads."""
        if self.file_format == "parquet":
            return self.save(name, df)
        materialized_df = materialize(df)
        self.save(name, materialized_df)
        return materialized_df

    def save_all(
        self, tables: Mapping[str, DataFrame], file_format: str | None = None
    ) -> None:
        """Write multiple independent tables concurrently."""
        run_concurrently(
            *(partial(self.save, *table, file_format) for table in tables.items())
        )

    def write_manifest(self) -> None:
        """Overwrite the manifest so that readers see only the tables saved so far."""
        files.write_json(self.spark, f"{self.folder}/{_MANIFEST_FILE}", self._tables)


def require_distinct_folders(spark: SparkSession, *folders: str) -> None:
    """Raise a ``ValueError`` if two outputs would share a folder, and therefore a manifest."""
    for folder, other_folder in combinations(folders, 2):
        if files.is_same_path(spark, folder, other_folder):
            raise ValueError(
                f"{folder} is named for two kinds of output; each needs its own folder"
            )


@contextmanager
def write_results(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    compress_csv: bool = False,
) -> Iterator[ResultWriter]:
    """Clear the manifest in ``folder``, yield a writer, and commit its tables on success."""
    writer = ResultWriter(spark, folder, file_format, compress_csv)
    writer.write_manifest()
    yield writer
    writer.write_manifest()
