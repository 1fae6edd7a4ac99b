"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, desc, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import taxaledger
from taxaledger.folders import HadoopDirectory
from taxaledger.llm.arrays import to_binary_column, lengths_to_offsets
from taxaledger.llm.words import hash_rows
from taxaledger.session import shuffle_partitions
from taxaledger.workspace import new_temp_path

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Bytes of text per batch. Intermediate arrays take tens of times as much memory.
BATCH_BYTES = 1 << 20
# Distinct strings that a task buffers before flushing their counts to the shuffle.
MAX_BUFFERED_COUNTS = 1 << 19
# Maximum number of distinct keys that a task aggregates in memory.
KEYS_PER_TASK = 1 << 21
# Block size used when reducing arrays across tasks.
BLOCK_BYTES = 1 << 16

_CODEC = "zstd"


def select_id_and_text(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and `extra_cols`."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text, *extra_cols
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Pass each partition's Arrow batches to `func`, which yields columns matching `schema`."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches of about `max_bytes` in `column`. Its output must match `schema`."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, column, max_bytes)), schema
    )


def drop_texts(
    documents: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Drop rows whose `text` matches `predicate`, without a shuffle. Null is treated as empty."""
    ship_package(documents.sparkSession)

    @arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            iter([pa.record_batch({"text": texts})]), max_bytes=max_bytes
        )
        return pa.chunked_array(
            [predicate(b["text"]) for b in batches], pa.bool_()
        ).combine_chunks()

    return documents.where(~is_rejected(coalesce(col("text").cast("string"), lit(""))))


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group to columns matching `schema`. The grouping keys must bound the group size."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def split_batches(
    batches: Batches, column: str = "text", max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each holds at most `max_bytes` in `column`, plus one whole row.

    In a list column, each element counts as one byte.
    """
    for batch in batches:
        size_of = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = size_of(batch[column]).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def count_strings(df: DataFrame, tokenise: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Count each `word` that `tokenise` extracts from `text`, with map-side aggregation."""

    def merge_counts(buffer: list[pa.StructArray]) -> Columns:
        table = pa.Table.from_struct_array(pa.chunked_array(buffer))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return [sums["values"].combine_chunks(), sums["counts_sum"].combine_chunks()]

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in split_batches(batches):
            buffer.append(tokenise(batch["text"]).value_counts())
            if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_df = map_partitions(
        df.select("text"), count_partition, "word string, count long"
    )
    return partial_df.groupBy("word").agg(F.sum("count").alias("count"))


def sum_by_key(
    df: DataFrame, count_func: Callable[[Batches], Iterable[Columns]], key_schema: str
) -> DataFrame:
    """Sum `count` by key. `count_func` yields the columns of `key_schema` followed by the counts.

    Each task pre-aggregates its output in Arrow, using a bounded buffer.
    """
    schema = f"{key_schema}, count long"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def pre_aggregate(batches: Batches) -> Iterator[Columns]:
        return (
            sums.columns for sums in _partial_sums(count_func(batches), arrow_schema)
        )

    partial_df = map_partitions(df, pre_aggregate, schema)
    return partial_df.groupBy(*partial_df.columns[:-1]).agg(
        F.sum("count").alias("count")
    )


def sum_frequent_keys(
    df: DataFrame,
    count_func: Callable[[Batches], Iterable[Columns]],
    key_schema: str,
    min_count: int,
    max_keys: int,
) -> DataFrame:
    """Like `sum_by_key`, but return only the keys whose total is at least `min_count`.

    Intended for up to `max_keys` keys, few of which are frequent. Each task serialises its partial
    sums into one compressed row per reducer, so the many rare keys never become Spark rows. There
    are enough reducers for each to fit its keys in memory.
    """
    schema = f"{key_schema}, count long"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    num_partitions = max(
        shuffle_partitions(df.sparkSession), math.ceil(max_keys / KEYS_PER_TASK)
    )

    def partition_and_serialise(batches: Batches) -> Iterator[Columns]:
        for sums in _partial_sums(count_func(batches), arrow_schema):
            partition_ids = (
                hash_rows(sums.columns[:-1]) % np.uint64(num_partitions)
            ).astype(np.int32)
            unique_ids, sizes = np.unique(partition_ids, return_counts=True)
            sorted_sums = sums.take(pc.sort_indices(partition_ids))
            payloads = [
                sorted_sums.slice(*span).serialize()
                for span in zip(lengths_to_offsets(sizes), sizes)
            ]
            compressed = [
                pa.compress(payload, _CODEC, asbytes=True) for payload in payloads
            ]
            yield [unique_ids, [payload.size for payload in payloads], compressed]

    def deserialise(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for size, payload in zip(batch["size"].to_pylist(), batch["pack"]):
                message = pa.decompress(payload.as_buffer(), size, _CODEC)
                yield pa.ipc.read_record_batch(message, arrow_schema).columns

    def merge_and_filter(batches: Batches) -> Iterator[Columns]:
        totals = []
        for sums in _partial_sums(deserialise(batches), arrow_schema):
            totals = [_sum_batches([*totals, sums]) if totals else sums]
        return (
            sums.filter(pc.greater_equal(sums["count"], min_count)).columns
            for sums in totals
        )

    packed_df = map_partitions(
        df, partition_and_serialise, "share int, size long, pack binary"
    )
    return map_partitions(
        packed_df.repartitionById(num_partitions, col("share")),
        merge_and_filter,
        schema,
    )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `count` from a materialised DataFrame.

    Tied rows that straddle the limit are all excluded. The cutoff comes from a histogram of the
    counts, so no task has to merge the rows themselves.
    """
    histogram = (
        counts.groupBy("count").agg(count("*")).orderBy(desc("count")).limit(limit + 1)
    )
    values, row_counts = (column.to_numpy() for column in histogram.toArrow().columns)
    return counts.where(
        col("count") > int(values[np.cumsum(row_counts) > limit].max(initial=0))
    )


def reduce_arrays(
    df: DataFrame,
    build_array: Callable[[Batches], np.ndarray],
    zero_value: np.ndarray,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Run `reduce_blocks` on arrays like `zero_value`, collecting only the final array."""
    reduced_df = reduce_blocks(
        df, build_array, zero_value.dtype, zero_value.shape[1:], combine
    )
    result = zero_value.copy()
    for start, block in unpack_blocks(
        reduced_df.toArrow(), zero_value.dtype, zero_value.shape[1:]
    ):
        result[start : start + len(block)] = block
    return result


def reduce_blocks(
    df: DataFrame,
    build_array: Callable[[Batches], np.ndarray],
    dtype: DTypeLike,
    row_shape: tuple[int, ...],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> DataFrame:
    """Build one array per partition and reduce them, row by row, into a single array.

    The arrays are split into row blocks, and executors reduce matching blocks as they stream in.
    All-zero blocks are not shuffled, so zero must be the identity of `combine`. Read the result
    with `unpack_blocks`.
    """
    block_rows = max(1, BLOCK_BYTES // np.zeros(row_shape, dtype).nbytes)
    schema = "start long, block binary"

    def pack_blocks(blocks: dict[int, np.ndarray]) -> Iterator[Columns]:
        starts = list(blocks)
        blocks_per_batch = max(1, BATCH_BYTES // BLOCK_BYTES)
        for offset in range(0, len(starts), blocks_per_batch):
            batch = starts[offset : offset + blocks_per_batch]
            values = [blocks[start].ravel() for start in batch]
            yield [
                batch,
                to_binary_column(
                    np.concatenate(values), lengths_to_offsets(list(map(len, values)))
                ),
            ]

    def build_blocks(batches: Batches) -> Iterator[Columns]:
        array = build_array(batches).astype(dtype, copy=False)
        blocks = (
            (start, array[start : start + block_rows])
            for start in range(0, len(array), block_rows)
        )
        return pack_blocks({start: block for start, block in blocks if block.any()})

    def merge_blocks(batches: Batches) -> Iterator[Columns]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in unpack_blocks(batch, dtype, row_shape):
                blocks[start] = (
                    combine(blocks[start], block) if start in blocks else block
                )
        return pack_blocks(blocks)

    return map_partitions(
        map_partitions(df, build_blocks, schema).repartition("start"),
        merge_blocks,
        schema,
    )


def unpack_blocks(
    blocks: pa.RecordBatch | pa.Table, dtype: DTypeLike, row_shape: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's starting row index and its deserialised array."""
    for start, block in zip(blocks["start"].to_pylist(), blocks["block"]):
        yield start, np.frombuffer(block.as_py(), dtype).reshape(-1, *row_shape)


def write_shared_file(
    spark: SparkSession, label: str, suffix: str, content: bytes
) -> str:
    """Write a uniquely named file to shared storage and return a URI that executors can fetch."""
    directory = HadoopDirectory(spark, new_temp_path(spark, label))
    name = directory.path.rsplit("/", 1)[1] + suffix
    directory.create(name, content)
    return (directory / name).uri()


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed, once per session."""
    root = Path(taxaledger.__file__).parent
    if not root.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(root.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_shared_file(spark, root.name, ".zip", archive.getvalue())
    )


def _partial_sums(counts: Iterable[Columns], schema: pa.Schema) -> Batches:
    buffer = []
    for columns in counts:
        buffer.append(pa.record_batch(list(columns), schema=schema))
        if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
            yield _sum_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield _sum_batches(buffer)


def _sum_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Sum the last column grouped by the others, then release unused Arrow memory to the OS."""
    *keys, count_col = batches[0].schema.names
    groups = pa.Table.from_batches(batches).group_by(keys, use_threads=False)
    sums = groups.aggregate([(count_col, "sum")])
    columns = [sums[name].combine_chunks() for name in [*keys, f"{count_col}_sum"]]
    pa.default_memory_pool().release_unused()
    return pa.record_batch(columns, schema=batches[0].schema)
