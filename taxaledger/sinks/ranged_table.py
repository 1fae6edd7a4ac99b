"""A table range-partitioned by taxon, so that an update rewrites only a few files (copy-on-write).

Every commit creates a new version of a `Dataset` table. Its manifest lists the newly written files
and those reused from earlier versions, each with its key range. Reads and updates of specific taxa
prune files by key range, so their cost is independent of the table size. Files are immutable:
earlier versions stay readable and an interrupted write leaves the table unchanged.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from taxaledger.folders import HadoopDirectory
from taxaledger.functions.constants import constant_array
from taxaledger.operators.changes import DELETE, build_change_log
from taxaledger.operators.frames import union_tables
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.scans import with_count_up_to
from taxaledger.sinks.dataset import Dataset
from taxaledger.sinks.manifest import DataFile, Manifest
from taxaledger.workspace import materialize, materialize_and_count

ROWS_PER_FILE = 500_000

# Approximate number of keys sampled per full file when choosing split points.
_SAMPLE_SIZE = 32
_LOWEST_LOT, _HIGHEST_LOT = -(2**63), 2**63 - 1


class RangePartitionedTable:
    """The table `name` of a dataset, range-partitioned by `cd_ref`.

    With `group_cols`, it is partitioned by those columns first and each file holds a single group.
    A file that exceeds roughly `rows_per_file` is split into half-full files, even within a single
    taxon. Keys are strings or integers, and null is a valid key.
    """

    def __init__(
        self,
        dataset: Dataset,
        name: str,
        group_cols: Sequence[str] = (),
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.dataset = dataset
        self.name = name
        self.rows_per_file = rows_per_file
        self.order = [*group_cols, "cd_ref"]
        self.folder = dataset.folder / name

    def manifest(self) -> Manifest | None:
        """Return the current manifest, or None if the table is missing or is now a plain table."""
        return self.dataset.manifest(self.name) if self.dataset.has(self.name) else None

    def history(self) -> list[Manifest]:
        """Return the manifests of the published versions, oldest first."""
        version_dirs = (
            HadoopDirectory(self.dataset.spark, path)
            for path in self.dataset.versions(self.name)
        )
        return list(filter(None, map(Manifest.load, version_dirs)))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally semi-joined to `among` on all of its columns.

        `among` must include the table's partition columns.
        """
        if among is None:
            return self.dataset.read(self.name)
        current = self.manifest()
        files = _find_files_containing(current.files, self._probe(current, among))
        return _join_on_key_values(current.read(self.folder, files), among, "left_semi")

    def write(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, as a new version that reuses no files."""
        self._change(None, rows)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Merge a micro-batch into its target files, unless it was already committed."""
        current = self.manifest()
        if current is None or current.batch != batch:
            self._change(current, rows, batch=batch)

    def replace(self, among: DataFrame, rows: DataFrame) -> None:
        """Replace the result of `read(among)` with `rows`, which must all match `among`."""
        self._change(self.manifest(), rows, among)

    def synchronise(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Publish `rows`, which must be unique on `keys`, rewriting only the files that change."""
        if self.manifest() is None or self.read().dtypes != rows.dtypes:
            self.write(rows)
            return
        change_log = materialize(build_change_log(self.read(), rows, keys), "changes")
        self.replace(
            change_log.select(*keys),
            change_log.filter(col("change") != DELETE).drop("change"),
        )

    def _change(
        self,
        base: Manifest | None,
        rows: DataFrame,
        delete_keys: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        rows, row_count = materialize_and_count(rows, "added")
        base = base or Manifest(rows.schema)
        probes = self._probe(base, rows if delete_keys is None else delete_keys)
        target_files = {
            key: _find_target_file(base.files, slot, key) for slot, key in probes
        }
        affected_files = set(filter(None, target_files.values()))
        if delete_keys is not None:
            affected_files |= _find_files_containing(base.files, probes)
        existing_df = base.read(self.folder, affected_files)

        min_keys = {file: file.low for file in affected_files}
        for key, target in target_files.items():
            min_keys[target or key] = min(
                key, min_keys.get(target, key), key=_nulls_first_sort_key
            )
        lower_bounds = sorted(
            {(*min_key, _LOWEST_LOT) for min_key in min_keys.values()},
            key=_nulls_first_sort_key,
        )
        if row_count + sum(file.rows for file in affected_files) > self.rows_per_file:
            lower_bounds = self._split(existing_df.unionByName(rows), lower_bounds)
        reused_files = [file for file in base.files if file not in affected_files]
        version = (self.manifest() or base).number + 1

        def write_snapshot(path: str) -> None:
            files = list(reused_files)
            if lower_bounds:
                files += self._write_files(
                    self._merge(existing_df, rows, delete_keys, lower_bounds), path
                )
            files.sort(
                key=lambda file: (
                    _nulls_first_sort_key(file.low),
                    _nulls_first_sort_key(file.high),
                )
            )
            Manifest(base.schema, tuple(files), version, batch).save(
                HadoopDirectory(rows.sparkSession, path)
            )

        self.dataset.write_version(self.name, write_snapshot)

    def _probe(self, manifest: Manifest, rows: DataFrame) -> list[tuple[int, tuple]]:
        """Return a (slot, minimum key) pair for each slot and group in `rows`.

        A key's *slot* is its insertion index: the number of files whose minimum key is <= the key.
        """
        keys_df = rows.select(*self.order)
        slots_df = _with_slot(
            keys_df, map(col, self.order), [file.low for file in manifest.files]
        )
        return [
            (slot, min_key) for slot, _, min_key, _ in self._ranges(slots_df, "_slot")
        ]

    def _ranges(self, rows: DataFrame, partition_col: str) -> list[tuple]:
        """Return (value, row count, min key, max key) for each `partition_col` value and group.

        Min and max are computed on `cd_ref` alone, as composite keys would force a sort of all rows.
        """
        min_or_null = when(count("cd_ref") == count("*"), F.min("cd_ref"))
        stats_df = rows.groupBy(partition_col, *self.order[:-1]).agg(
            count("*"), min_or_null, F.max("cd_ref")
        )
        return [
            (value, row_count, (*group, min_cd_ref), (*group, max_cd_ref))
            for value, *group, row_count, min_cd_ref, max_cd_ref in stats_df.collect()
        ]

    def _split(self, rows: DataFrame, lower_bounds: list[tuple]) -> list[tuple]:
        """Add split points to every range that a sample estimates to exceed `rows_per_file`."""
        *key_cols, salt = self._place(rows)
        sample_df = rows.filter(pmod(salt, self.rows_per_file) < _SAMPLE_SIZE).select(
            *key_cols, salt
        )
        sampled_keys = sorted(
            map(tuple, sample_df.collect()), key=_nulls_first_sort_key
        )
        sortable_bounds = list(map(_nulls_first_sort_key, lower_bounds))
        samples_per_file = min(_SAMPLE_SIZE, self.rows_per_file)
        new_bounds = set(lower_bounds)
        for _, range_keys in groupby(
            sampled_keys,
            lambda key: bisect_right(sortable_bounds, _nulls_first_sort_key(key)),
        ):
            samples = list(range_keys)
            num_splits = (
                math.ceil(2 * len(samples) / samples_per_file)
                if len(samples) > samples_per_file
                else 1
            )
            new_bounds.update(
                samples[i * len(samples) // num_splits] for i in range(1, num_splits)
            )
        return sorted(new_bounds, key=_nulls_first_sort_key)

    def _merge(
        self,
        existing_df: DataFrame,
        new_df: DataFrame,
        delete_keys: DataFrame | None,
        lower_bounds: list[tuple],
    ) -> DataFrame:
        """Merge new and existing rows into one sorted partition per lower bound.

        Existing rows that match `delete_keys` are dropped. Each such key is sent as a tombstone to
        every partition that may contain it, where it sorts just before its rows. Unlike an anti
        join, this shuffles each row only once.
        """
        is_existing = col("_old")
        key_cols = list(map(col, self.order))
        combined_df = existing_df.withColumn("_old", lit(True)).unionByName(
            new_df.withColumn("_old", lit(False))
        )
        dfs = [_with_slot(combined_df, self._place(existing_df), lower_bounds)]
        if delete_keys is not None:
            tombstones = _with_slot(
                delete_keys.distinct(), [*key_cols, lit(_LOWEST_LOT)], lower_bounds
            )
            tombstones = tombstones.withColumnRenamed("_slot", "_first")
            tombstones = _with_slot(
                tombstones, [*key_cols, lit(_HIGHEST_LOT)], lower_bounds
            )
            slots = explode(sequence("_first", "_slot")).alias("_slot")
            dfs.append(tombstones.select(*delete_keys.columns, slots))
        assigned_df = union_tables(dfs).withColumn("_slot", col("_slot") - 1)
        partitioned_df = assigned_df.repartitionById(len(lower_bounds), col("_slot"))
        if delete_keys is not None:
            merge_keys = list(dict.fromkeys([*self.order, *delete_keys.columns]))
            window = Window.partitionBy("_slot").orderBy(
                *merge_keys, is_existing.asc_nulls_first()
            )
            window = window.rowsBetween(Window.unboundedPreceding, 0)
            last_tombstone = last(
                when(is_existing.isNull(), struct(*merge_keys)), ignorenulls=True
            ).over(window)
            flagged_df = partitioned_df.withColumn(
                "_marked", last_tombstone.eqNullSafe(struct(*merge_keys))
            )
            partitioned_df = flagged_df.filter(
                is_existing.eqNullSafe(False) | ~col("_marked")
            )
        return partitioned_df.sortWithinPartitions("_slot", *key_cols).to(
            existing_df.schema
        )

    def _write_files(self, rows: DataFrame, path: str) -> list[DataFile]:
        """Write one file per partition, then read back each file's row count and key range."""
        rows.write.parquet(path)
        written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        version, files = path.rsplit("/", 1)[1], []
        stats = sorted(
            self._ranges(written_df, "_metadata.file_name"), key=itemgetter(0)
        )
        for name, file_stats in groupby(stats, itemgetter(0)):
            _, counts, min_keys, max_keys = zip(*file_stats)
            key_range = min(min_keys, key=_nulls_first_sort_key), max(
                max_keys, key=_nulls_first_sort_key
            )
            files.append(DataFile(f"{version}/{name}", sum(counts), *key_range))
        return files

    def _place(self, rows: DataFrame) -> list[Column]:
        """Return the key columns plus a row-hash salt that spreads each key's rows evenly."""
        return [*map(col, self.order), xxhash64(*rows.columns)]


def _with_slot(
    rows: DataFrame, key: Iterable[Column], lower_bounds: Sequence[tuple]
) -> DataFrame:
    """Add `_slot`, the number of sorted `lower_bounds` that are <= the row's `key`."""
    fields = [column.alias(f"k{index}") for index, column in enumerate(key)]
    keyed_df = rows.withColumn("_key", struct(*fields))
    key_type = keyed_df.schema["_key"].dataType
    bound_structs = (dict(zip(key_type.names, bound)) for bound in lower_bounds)
    keyed_df = keyed_df.withColumn(
        "_starts", constant_array(bound_structs, key_type.simpleString())
    )
    return with_count_up_to(
        keyed_df, "_slot", "_starts", "_key", len(lower_bounds)
    ).drop("_key", "_starts")


def _find_files_containing(
    files: Sequence[DataFile], probes: list[tuple[int, tuple]]
) -> set[DataFile]:
    """Return the files whose range contains a probed key. A taxon may span several files."""
    matches = set()
    for slot, key in probes:
        while slot and _nulls_first_sort_key(
            files[slot - 1].high
        ) >= _nulls_first_sort_key(key):
            slot -= 1
            matches.add(files[slot])
    return matches


def _find_target_file(
    files: Sequence[DataFile], slot: int, key: tuple
) -> DataFile | None:
    """Return the file to insert `key` into: the first adjacent to `slot` in its group, if any."""
    neighbours = files[max(slot - 1, 0) : slot + 1]
    return next((file for file in neighbours if file.low[:-1] == key[:-1]), None)


def _nulls_first_sort_key(key: tuple) -> tuple:
    """Order keys as Spark does, with nulls first."""
    return tuple((value is not None, value) for value in key)


def _join_on_key_values(rows: DataFrame, among: DataFrame, how: str) -> DataFrame:
    cast_cols = (
        col(name).try_cast(rows.schema[name].dataType) for name in among.columns
    )
    # Sorting structs for a join is slow; a leading hash key short-circuits most comparisons.
    join_keys = {"_lead": F.hash(*cast_cols), "_wanted": struct(*among.columns)}
    keys_df = among.distinct().withColumns(join_keys).select(*join_keys)
    return skew_aware_join(
        rows.withColumns(join_keys), keys_df, list(join_keys), how
    ).drop(*join_keys)
