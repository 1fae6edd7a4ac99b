"""Detect benchmark contamination in a corpus using word-level fuzzy matching.

Benchmark items are indexed in blocks of bounded size. Each block is broadcast and matched against
all documents in one pass without a shuffle; `edit_matching` implements the per-batch matching.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
)

from taxaledger.llm.edit_matching import PieceIndex
from taxaledger.llm.filters import join_decisions
from taxaledger.llm.tasks import Columns, drop_texts, select_id_and_text, map_batches
from taxaledger.operators.frames import union_tables
from taxaledger.workspace import materialize


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    A document matches if the word-level edit distance between any span of it and the item's `text`
    is at most `error_percent` percent of the item's word count, rounded down. Short items therefore
    require an exact match. Case, punctuation and whitespace are ignored, and in scripts without
    spaces each character is a word. Only null items and items with no words can never match.

    `block_bytes` is the approximate size of items per broadcast and does not affect the results.
    """

    error_percent: int = 20
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must be from 0 to 99")


def match_benchmark(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each matching (`doc_id`, `item_id`) pair with its minimum edit `distance`.

    Duplicate documents produce duplicate rows, but items are deduplicated. Null ids are preserved.
    """
    texts = select_id_and_text(documents)
    schema = "doc_id long, item_id long, distance int"
    return union_tables(
        materialize(
            map_batches(texts, partial(_match_batch, block), schema),
            "benchmark-matches",
        )
        for block, _ in _broadcast_index_blocks(benchmark, config)
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted `item_ids` and their `min_distance` for every row.

    Clean, null and empty texts have no item ids and a null distance. Rows with a null id cannot be
    identified, so their `contaminated` is null. An item with a null id is listed as null.
    """
    item_ids = sort_array(collect_set(struct("item_id"))).item_id.alias("item_ids")
    matches = match_benchmark(documents, benchmark, config)
    doc_matches = matches.groupBy("doc_id").agg(
        item_ids, F.min("distance").alias("min_distance")
    )
    has_match = col("min_distance").isNotNull()
    return join_decisions(
        select_id_and_text(documents).select("doc_id"), doc_matches, "left"
    ).select(
        "doc_id",
        when(col("doc_id").isNotNull(), has_match).alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        "min_distance",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, keeping all columns. Documents are not shuffled."""
    for block, is_last in _broadcast_index_blocks(benchmark, config):
        documents = drop_texts(documents, partial(_contains_any_item, block))
        if not is_last:
            documents = materialize(documents, "decontaminated")
    return documents


def _broadcast_index_blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[tuple[Broadcast, bool]]:
    """Broadcast the index and item ids one block at a time, yielding `(block, is_last)`.

    Always yields at least one block. Each broadcast is destroyed when the next is requested.
    """
    items = benchmark.selectExpr("CAST(item_id AS long)", "CAST(text AS string)")
    items = items.filter("text != ''")
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    for block_id in reversed(range(num_blocks)):
        block_items = (
            items.filter(pmod(F.hash("item_id", "text"), num_blocks) == block_id)
            .distinct()
            .toArrow()
        )
        texts = block_items["text"].combine_chunks()
        index = PieceIndex.build(texts, config.error_percent)
        block = benchmark.sparkSession.sparkContext.broadcast(
            (index, block_items["item_id"].to_pylist())
        )
        yield block, not block_id
        if block_id:
            block.destroy()


def _match_batch(block: Broadcast, batch: pa.RecordBatch) -> Columns:
    index, item_ids = block.value
    matches = index.matches(batch["text"])
    rows = pa.array([text_idx for text_idx, _ in matches], pa.int64())
    return [
        batch["doc_id"].take(rows),
        [item_ids[item_idx] for _, item_idx in matches],
        list(matches.values()),
    ]


def _contains_any_item(block: Broadcast, texts: pa.Array) -> np.ndarray:
    index, _ = block.value
    return np.isin(
        np.arange(len(texts)), [text_idx for text_idx, _ in index.matches(texts)]
    )
