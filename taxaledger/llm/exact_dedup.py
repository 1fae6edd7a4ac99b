"""Exact deduplication using a two-pass partitioned Bloom filter.

Texts are read once and reduced to digests, which stay in the *blocks* of rows they were read in.
The filter is partitioned by digest into *slices*, one per task, and each block sends an eight-byte
prefix of each digest to the matching slice. The first pass adds these hashes to the filter. The
second returns the possible duplicates to each block. Rows known to be unique pass straight through,
and only the candidates are shuffled and grouped. A false positive costs an extra shuffled row but
never changes the result.

All slices run in parallel, and no filter is shuffled, collected or broadcast.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    monotonically_increasing_id,
    shiftright,
)

from taxaledger.llm import bloom
from taxaledger.llm.arrays import (
    to_binary_column,
    unpack_binary_column,
    lengths_to_offsets,
)
from taxaledger.llm.filters import join_decisions
from taxaledger.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    select_id_and_text,
    map_batches,
    map_groups,
    map_partitions,
)
from taxaledger.operators.joins import skew_aware_join
from taxaledger.session import shuffle_partitions
from taxaledger.workspace import materialize, materialized_in_buckets

# A block holds at most 2**18 consecutive rows from one input partition.
BLOCK_BITS = 18


def find_exact_duplicates(
    documents: DataFrame, rows_per_filter: int = 20_000_000
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: `doc_id`, `keep_id` (the largest id in its group), `group_size`,
    `kept` and `text_sha256` (of the lowercased text in UTF-8).

    Null and empty texts form one group. Repeated rows each count toward `group_size` and get the
    same result. A row with a null id is kept only if every id in its group is null.

    Each filter slice covers at most about `rows_per_filter` rows and uses 3 bytes per row.
    """
    flagged = flag_duplicate_candidates(documents, rows_per_filter)
    candidates = flagged.filter("suspect").drop("suspect")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = skew_aware_join(
        candidates, materialize(groups, "copies"), "digest", frequency="group_size"
    )
    unique = flagged.filter("NOT suspect").selectExpr(
        "doc_id", "digest", "doc_id AS keep_id", "1L AS group_size"
    )
    return unique.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Remove documents whose ids are not marked `kept`, preserving all columns."""
    duplicate_ids = (
        find_exact_duplicates(documents).filter("NOT kept").select("doc_id").distinct()
    )
    return join_decisions(documents, materialize(duplicate_ids, "dropped"), "left_anti")


def flag_duplicate_candidates(documents: DataFrame, rows_per_filter: int) -> DataFrame:
    """Compute each document's `digest` and set `suspect` if it may have a duplicate."""
    row_count = documents.count()
    num_slices = max(
        shuffle_partitions(documents.sparkSession),
        math.ceil(row_count / rows_per_filter),
    )
    digests = map_batches(
        select_id_and_text(documents), _compute_digests, "doc_id long, digest binary"
    )
    digests = digests.withColumn(
        "block", shiftright(monotonically_increasing_id(), BLOCK_BITS)
    )
    with materialized_in_buckets(digests, "digests", "block", num_slices) as blocks:
        candidates = _find_candidate_hashes(
            _pack_hashes(blocks, num_slices),
            num_slices,
            math.ceil(row_count / num_slices),
        )
        cogrouped = blocks.groupBy("block").cogroup(candidates.groupBy("block"))
        flagged = cogrouped.applyInArrow(
            _flag_block, "doc_id long, digest binary, suspect boolean"
        )
        return materialize(flagged, "suspects")


def _compute_digests(batch: pa.RecordBatch) -> Columns:
    texts = pc.ascii_lower(batch["text"])
    return [
        batch["doc_id"],
        [hashlib.sha256(text.as_buffer()).digest() for text in texts],
    ]


def _digest_prefixes(block: pa.Table) -> np.ndarray:
    """Return the first eight bytes of each digest as a uint64."""
    return unpack_binary_column(block["digest"].combine_chunks())[0].view("<u8")[::4]


def _pack_hashes(blocks: DataFrame, num_slices: int) -> DataFrame:
    """Pack `hashes` by `block` and `slice`, keeping at most the two copies needed to detect a duplicate."""

    def pack_block(block: pa.Table) -> Columns:
        unique_hashes, counts = np.unique(_digest_prefixes(block), return_counts=True)
        hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
        # Slices are equal-width hash ranges, so sorted hashes are already in slice order.
        slice_ids, sizes = np.unique(
            (hashes >> 32) * num_slices >> 32, return_counts=True
        )
        block_ids = np.full(len(slice_ids), block["block"][0].as_py())
        return [
            block_ids,
            slice_ids.astype(np.int32),
            to_binary_column(hashes, lengths_to_offsets(sizes)),
        ]

    schema = "block long, slice int, hashes binary"
    return map_groups(blocks.select("block", "digest"), ["block"], pack_block, schema)


def _find_candidate_hashes(
    packed_hashes: DataFrame, num_slices: int, rows: int
) -> DataFrame:
    """Return each `block`'s possibly duplicated `hashes`, using filters sized for `rows` rows each."""

    def build_and_probe(batches: Batches) -> Iterator[Columns]:
        bloom_filter = bloom.create_empty_filter(rows)
        for batch in split_batches(batches, "hashes"):
            to_add, to_probe = (
                batch.filter(pc.equal(batch["pass"], pass_number))
                for pass_number in (1, 2)
            )
            bloom.add(bloom_filter, _unpack_hashes(to_add["hashes"])[0])
            hashes, offsets = _unpack_hashes(to_probe["hashes"])
            is_candidate = bloom.may_be_duplicate(bloom_filter, hashes)
            offsets = lengths_to_offsets(is_candidate)[offsets]
            columns = to_probe["block"], to_binary_column(hashes[is_candidate], offsets)
            yield [column.filter(np.diff(offsets) > 0) for column in columns]

    # Duplicate the rows after the shuffle so the task can stream both passes without buffering.
    partitioned = packed_hashes.repartitionById(num_slices, col("slice"))
    both_passes = partitioned.selectExpr(
        "block", "hashes", "explode(array(1, 2)) AS pass"
    )
    return map_partitions(
        both_passes.sortWithinPartitions("pass"),
        build_and_probe,
        "block long, hashes binary",
    )


def _unpack_hashes(packed_hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashes and each row's offset into it."""
    data, offsets = unpack_binary_column(packed_hashes)
    return data.view("<u8"), offsets // 8


def _flag_block(block: pa.Table, alarms: pa.Table) -> pa.Table:
    is_candidate = np.isin(
        _digest_prefixes(block), _unpack_hashes(alarms["hashes"].combine_chunks())[0]
    )
    return block.select(["doc_id", "digest"]).append_column(
        "suspect", pa.array(is_candidate)
    )
