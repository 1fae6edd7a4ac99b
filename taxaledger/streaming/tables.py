"""Append and upsert tables for streaming micro-batch output.

Each batch is published under its batch ID, so writes are idempotent: a replayed batch overwrites
its earlier attempt instead of duplicating it. Write cost is proportional to the batch size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from taxaledger.sinks.dataset import Dataset

_BATCH = "_batch"
_DELETED = "_deleted"
_SNAPSHOT_SUFFIX = "-snapshot"


class AppendTable:
    """An append-only table written one batch at a time."""

    def __init__(self, dataset: Dataset):
        self.dataset = dataset

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the stored rows."""
        return self.dataset.replace(_batch_part_name(batch_id), batch_df)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return _read_parts(self.dataset, self.dataset.names())


class UpsertTable:
    """A merge-on-read table in which each batch upserts or deletes rows by key. Keys may be null.

    Reads apply the latest change for each key. A snapshot is written every `snapshot_every`
    batches to limit the number of changes a reader has to merge.
    """

    def __init__(self, dataset: Dataset, keys: Sequence[str], snapshot_every: int = 16):
        self.dataset = dataset
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def write(
        self, changes: DataFrame, batch_id: int, delete: Column | None = None
    ) -> None:
        """Write a batch of changes, one per key. Rows matching `delete` become tombstones."""
        metadata_columns = {
            _BATCH: lit(batch_id),
            _DELETED: lit(False) if delete is None else delete,
        }
        self.dataset.replace(
            _batch_part_name(batch_id), changes.withColumns(metadata_columns)
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            self.dataset.replace(
                _batch_part_name(batch_id) + _SNAPSHOT_SUFFIX, self._latest()
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._latest().drop(_BATCH, _DELETED)

    def _latest(self) -> DataFrame:
        parts = []
        for name in reversed(self.dataset.folder.names()):
            if self.dataset.has(name):
                parts.append(name)
                if name.endswith(_SNAPSHOT_SUFFIX):
                    break
        changes = _read_parts(self.dataset, parts)
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_BATCH))
        )
        is_current = (col("_age") == 1) & ~col(_DELETED)
        return changes.withColumn("_age", recency_rank).filter(is_current).drop("_age")


def _batch_part_name(batch_id: int) -> str:
    return f"batch-{batch_id:09d}"


def _read_parts(dataset: Dataset, names: Sequence[str]) -> DataFrame:
    if not names:
        raise FileNotFoundError(f"no batch has been written to {dataset.folder.path}")
    return dataset.spark.read.parquet(*(dataset.path(name) for name in names))
