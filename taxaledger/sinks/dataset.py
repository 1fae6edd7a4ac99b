"""A published dataset: a directory of named tables and exports, each versioned independently.

Every write goes to a new version directory (`<dataset>/<name>/v000001`, `v000002` and so on) and is
committed by a marker file. Readers use the latest committed version, so an interrupted job leaves
the previous version intact and a rerun never mixes its output with it. No data is renamed or
deleted, which also makes this safe on object stores. Each name supports one writer at a time.

For external readers, `<dataset>/<name>/CURRENT` lists the current version's relative paths, one per
line: its directory, or its data files if it shares files with other versions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from taxaledger.folders import HadoopDirectory
from taxaledger.sinks import european_csv
from taxaledger.sinks.manifest import Manifest
from taxaledger.workspace import new_temp_path

PUBLISHED_MARKER = "_PUBLISHED"
POINTER_FILE = "CURRENT"


class Dataset:
    """A versioned dataset at `path`, or at a new path in the shared temp directory by default."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path or new_temp_path(spark, "dataset"))

    def __truediv__(self, name: str) -> Dataset:
        return Dataset(self.spark, (self.folder / name).path)

    def write_version(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version of `name` using `write_fn`, commit it and return its path."""
        version_dir = self._version(name, max(self._attempts(name), default=0) + 1)
        write_fn(version_dir.path)
        version_dir.mark(PUBLISHED_MARKER)
        (self.folder / name).replace(
            POINTER_FILE, "".join(f"{path}\n" for path in _version_paths(version_dir))
        )
        return version_dir.path

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish `rows` as the Parquet table `name` and return the table read back from storage."""
        path = self.write_version(name, rows.write.partitionBy(*partition_by).parquet)
        stored_df = self.spark.read.schema(rows.schema).parquet(path)
        return stored_df.select(*rows.columns) if partition_by else stored_df

    def export(
        self, name: str, rows: DataFrame, sort_keys: Sequence[Column | str]
    ) -> str:
        """Publish `rows` as the sorted CSV export `<name>.csv` and return its directory."""
        return self.write_version(
            f"{name}.csv", partial(european_csv.write, rows, sort_keys)
        )

    def publish(
        self, name: str, rows: DataFrame, sort_keys: Sequence[Column | str]
    ) -> DataFrame:
        """Publish `rows` as both a Parquet table and a CSV export, computing them only once."""
        stored_df = self.replace(name, rows)
        # Use the partition id as a tiebreaker so the sort can split large groups of equal keys.
        self.export(name, stored_df, [*sort_keys, spark_partition_id()])
        return stored_df

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        version_dir = HadoopDirectory(self.spark, self.path(name))
        manifest = Manifest.load(version_dir)
        if manifest:
            return manifest.read(self.folder / name)
        return self.spark.read.parquet(version_dir.path)

    def manifest(self, name: str) -> Manifest | None:
        """Return the manifest of a table's current version, or None for a plain table."""
        return Manifest.load(HadoopDirectory(self.spark, self.path(name)))

    def names(self) -> list[str]:
        """Return the sorted names of all published tables and exports."""
        return [name for name in self.folder.names() if self.has(name)]

    def has(self, name: str) -> bool:
        """Return whether `name` has been published."""
        return self._current(name) is not None

    def path(self, name: str) -> str:
        """Return the directory of the current version of `name`."""
        current_version = self._current(name)
        if current_version is None:
            raise FileNotFoundError(
                f"{name} has not been published in {self.folder.path}"
            )
        return self._version(name, current_version).path

    def versions(self, name: str) -> list[str]:
        """Return the directories of all published versions of `name`, oldest first."""
        version_dirs = (self._version(name, number) for number in self._attempts(name))
        return [
            version_dir.path
            for version_dir in version_dirs
            if version_dir.has(PUBLISHED_MARKER)
        ]

    def superseded(self, name: str) -> list[str]:
        """Return older directories not referenced by the current version, for a retention job."""
        current_version = self._current(name) or 0
        referenced_dirs = {
            path.split("/")[0]
            for path in _version_paths(self._version(name, current_version))
        }
        older_paths = (
            self._version(name, n).path
            for n in self._attempts(name)
            if n < current_version
        )
        return [
            path
            for path in older_paths
            if path.rsplit("/", 1)[1] not in referenced_dirs
        ]

    def _current(self, name: str) -> int | None:
        newest_first = reversed(self._attempts(name))
        return next(
            (n for n in newest_first if self._version(name, n).has(PUBLISHED_MARKER)),
            None,
        )

    def _attempts(self, name: str) -> list[int]:
        entries = (self.folder / name).names()
        return sorted(
            int(entry[1:]) for entry in entries if re.fullmatch(r"v[0-9]+", entry)
        )

    def _version(self, name: str, number: int) -> HadoopDirectory:
        return self.folder / name / f"v{number:06d}"


def _version_paths(version_dir: HadoopDirectory) -> list[str]:
    """Return a version's data paths, relative to the table directory."""
    manifest = Manifest.load(version_dir)
    return (
        [file.path for file in manifest.files]
        if manifest
        else [version_dir.path.rsplit("/", 1)[1]]
    )
