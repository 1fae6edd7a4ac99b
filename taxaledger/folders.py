"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Names the JVM reports for the file name encoding in the C and POSIX locales.
_ASCII_ENCODINGS = ("ANSI_X3.4-1968", "US-ASCII")


@dataclass(frozen=True)
class HadoopDirectory:
    """A directory accessed through the Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._locate(self.path)
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called `name`."""
        fs, path = self._locate((self / name).path)
        return fs.exists(path)

    def read(self, name: str) -> str:
        """Read the small file `name` as text."""
        fs, path = self._locate((self / name).path)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def mark(self, name: str) -> None:
        """Create the empty marker file `name`, which must not exist yet."""
        self.create(name, b"")

    def create(self, name: str, content: bytes) -> None:
        """Write the small file `name`, which must not exist yet."""
        fs, path = self._locate((self / name).path)
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def replace(self, name: str, text: str) -> None:
        """Write the small file `name` via a temp file, so readers never see a partial write."""
        temp_name = f".{name}-{uuid.uuid4().hex}"
        self.create(temp_name, text.encode())
        (fs, source), (_, target) = (
            self._locate((self / n).path) for n in (temp_name, name)
        )
        if fs.exists(target) or not fs.rename(source, target):
            hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                fs.getUri(), fs.getConf()
            )
            file_context.rename(source, target, options)

    def uri(self) -> str:
        """Return the directory's absolute, percent-encoded URI, as reported by file scans."""
        fs, path = self._locate(self.path)
        _, qualified_path = self._locate(fs.makeQualified(path).toString())
        return qualified_path.toUri().toString()

    def shows_accented_names(self) -> bool:
        """Return whether listings include non-ASCII file names.

        They are omitted for local directories when the JVM runs in an ASCII locale.
        """
        encoding = self.spark._jvm.System.getProperty("sun.jnu.encoding")
        return encoding not in _ASCII_ENCODINGS or not self.uri().startswith("file:")

    def _locate(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
