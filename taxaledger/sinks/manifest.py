"""Manifests that list each version's Parquet files, for tables whose versions share files."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from taxaledger.folders import HadoopDirectory

MANIFEST_FILE = "_MANIFEST.json"


@dataclass(frozen=True)
class DataFile:
    """A data file's path relative to the table directory, row count and min/max keys."""

    path: str
    rows: int
    low: tuple
    high: tuple


@dataclass(frozen=True)
class Manifest:
    """A version's `files` in key order, its 1-based `number` and its streaming `batch` id."""

    schema: StructType
    files: tuple[DataFile, ...] = ()
    number: int = 0
    batch: int | None = None

    @classmethod
    def load(cls, version_dir: HadoopDirectory) -> Manifest | None:
        """Load the manifest from a version directory, or return None for a plain table."""
        if not version_dir.has(MANIFEST_FILE):
            return None
        payload = json.loads(version_dir.read(MANIFEST_FILE))
        files = tuple(
            DataFile(
                file["path"], file["rows"], tuple(file["low"]), tuple(file["high"])
            )
            for file in payload["files"]
        )
        return cls(
            StructType.fromJson(payload["schema"]),
            files,
            payload["number"],
            payload["batch"],
        )

    def save(self, version_dir: HadoopDirectory) -> None:
        """Write the manifest to the directory of the version being published."""
        payload = {**asdict(self), "schema": self.schema.jsonValue()}
        version_dir.create(
            MANIFEST_FILE, json.dumps(payload, ensure_ascii=False).encode()
        )

    def read(
        self, table_dir: HadoopDirectory, files: Iterable[DataFile] | None = None
    ) -> DataFrame:
        """Read the given data files, or all files in the manifest by default."""
        paths = (
            (table_dir / file.path).path
            for file in (self.files if files is None else files)
        )
        return table_dir.spark.read.schema(self.schema).parquet(*sorted(paths))
