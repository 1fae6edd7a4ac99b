"""Cross-tokenizer alignment, for transferring labels or logits from one tokenizer to another.

Two tokens are *linked* if their byte spans overlap. Token boundaries common to both tokenizers
split a text into *groups*, and links never cross a group boundary. Each text is aligned within its
partition by `diagonals`; only the counts of linked ids are shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, monotonically_increasing_id, pmod

from taxaledger.llm.arrays import (
    unpack_binary_column,
    unpack_list_column,
    to_list_column,
    lengths_to_offsets,
    ranges,
    row_sums,
    count_unique_per_row,
)
from taxaledger.llm.diagonals import find_overlapping_spans
from taxaledger.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    select_id_and_text,
    map_batches,
    sum_by_key,
)
from taxaledger.llm.tokenizer_pair import TokenizerPair, Tokens
from taxaledger.operators.frames import union_tables
from taxaledger.workspace import materialize, materialize_and_count

_ALIGNMENT_SCHEMA = "doc_id long, a_ids array<int>, b_ids array<int>, b_starts array<int>, b_stops array<int>"
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SUMMARY_SCHEMA = f"doc_id long, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, groups_sha256 string"
_BATCH_PAIRS = 1 << 20
# Each id pair is packed into one int64, with B's id in the low bits.
_ID_BITS = 32


def align_documents(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each row's `doc_id`, token ids `a_ids` and `b_ids`, and the links between them.

    Token `i` of A overlaps the B tokens in the half-open range `[b_starts[i], b_stops[i])`. It ends
    a group if the next token's range starts at `b_stops[i]`.

    Both tokenizers encode the full text with a leading space and treat special-token strings as
    plain text. All four arrays are empty if the text is null, empty or does not round-trip exactly
    through either tokenizer. Duplicate rows and null ids are preserved.
    """
    tokenizers_bc = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def align_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            *Alignment.of(batch["text"], tokenizers_bc.value).columns(),
        ]

    return map_batches(select_id_and_text(documents), align_batch, _ALIGNMENT_SCHEMA)


def summarise_alignments(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Align like `align_documents`, reducing each row map-side to metrics and distinct links.

    The metrics are `n_a`, `n_b`, `n_groups`, `n_links` and `groups_sha256`, the digest of the ids
    serialised as `a1,a2|b1;a3|b2,b3` (an empty string for a text without tokens). `pairs` holds
    the distinct packed id pairs, and `times` holds each pair's occurrence count in the text.
    """
    tokenizers_bc = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def summarise_batch(batch: pa.RecordBatch) -> Columns:
        alignment = Alignment.of(batch["text"], tokenizers_bc.value)
        pairs, counts, offsets = count_unique_per_row(
            alignment.pairs(), alignment.link_offsets
        )
        bounds = (
            alignment.a.offsets,
            alignment.b.offsets,
            alignment.group_offsets,
            alignment.link_offsets,
        )
        pair_cols = to_list_column(pairs, offsets), to_list_column(
            counts.astype(np.int32), offsets
        )
        return [
            batch["doc_id"],
            *map(np.diff, bounds),
            alignment.group_digests(),
            *pair_cols,
        ]

    schema = f"{_SUMMARY_SCHEMA}, pairs array<long>, times array<int>"
    return map_batches(select_id_and_text(documents), summarise_batch, schema)


def count_links(summaries_df: DataFrame) -> DataFrame:
    """Compute the document frequency (`documents`) of each linked `a_id` and `b_id` pair.

    `is_best` flags the most frequent `b_id` for each `a_id`, including ties, so the result maps one
    vocabulary to the other. Duplicate rows are counted as separate documents.
    """

    def count_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "pairs", _BATCH_PAIRS):
            yield batch["pairs"].flatten().value_counts().flatten()

    aggregated_df = sum_by_key(
        summaries_df.select("pairs"), count_pairs, "pair long"
    ).selectExpr(
        f"int(shiftright(pair, {_ID_BITS})) AS a_id",
        f"int(pair % {1 << _ID_BITS}) AS b_id",
        "count AS documents",
    )
    counts_df = materialize(aggregated_df, "link-counts")
    # Safe to broadcast: at most one narrow row per token in A's vocabulary.
    max_counts_df = broadcast(
        counts_df.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    joined_df = counts_df.join(max_counts_df, "a_id")
    return joined_df.selectExpr(*counts_df.columns, "documents = highest AS is_best")


def score_alignments(
    documents: DataFrame, tokenizers: TokenizerPair, pairs_per_pass: int = 2_000_000
) -> DataFrame:
    """Align each row and score its links by their frequency across the corpus.

    Returns the metrics from `summarise_alignments`, plus `n_best`, the number of the row's links
    flagged `is_best` by `count_links`, and `count_sum`, the sum of `documents` over its links.

    The number of pairs is bounded by the two vocabulary sizes. Each pass broadcasts a shard of
    about `pairs_per_pass` pairs and looks up every row's materialized links in it. The shard size
    does not affect the result.
    """
    aligned_df = summarise_alignments(documents, tokenizers)
    summaries_df = materialize(
        aligned_df.withColumn("key", monotonically_increasing_id()), "aligned"
    )
    counts_df, num_pairs = materialize_and_count(
        count_links(summaries_df), "link-dictionary"
    )
    num_shards = max(1, math.ceil(num_pairs / pairs_per_pass))
    schema = f"{_SUMMARY_SCHEMA}, key long, n_best long, count_sum long"

    def score_shard(shard_id: int) -> DataFrame:
        shard = counts_df.filter(
            pmod(F.hash("a_id", "b_id"), num_shards) == shard_id
        ).toArrow()
        shard_bc = aligned_df.sparkSession.sparkContext.broadcast(
            shard.combine_chunks()
        )
        scores_df = map_batches(
            summaries_df, partial(_score_batch, shard_bc), schema, "pairs", _BATCH_PAIRS
        )
        materialized_df = materialize(scores_df, "link-scores")
        shard_bc.destroy()
        return materialized_df

    sum_exprs = [F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    shard_scores_df = union_tables(map(score_shard, range(num_shards)))
    scored_df = shard_scores_df.groupBy(
        "key", "doc_id", *_COUNT_COLUMNS, "groups_sha256"
    ).agg(*sum_exprs)
    return scored_df.select(
        "doc_id", *_COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


@dataclass(frozen=True)
class Alignment:
    """Token alignment for a batch of texts.

    `starts` and `stops` give the half-open range of B tokens that each A token overlaps.
    """

    a: Tokens
    b: Tokens
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tokenizers: TokenizerPair) -> Alignment:
        """Encode and align texts inside a task."""
        a, b = tokenizers.encode(texts)
        return cls(a, b, *find_overlapping_spans(a.ends, b.ends))

    @cached_property
    def cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset of each group in A's and B's tokens, followed by the token totals."""
        group_ends = np.flatnonzero(
            self.stops == np.append(self.starts, len(self.b.ids))[1:]
        )
        return np.append(0, group_ends + 1), np.append(0, self.stops[group_ends])

    @property
    def group_offsets(self) -> np.ndarray:
        """The offset of each text's first group, followed by the total number of groups."""
        return np.searchsorted(self.cuts[0], self.a.offsets)

    @cached_property
    def link_offsets(self) -> np.ndarray:
        """The offset of each text's first link, followed by the total number of links."""
        return lengths_to_offsets(row_sums(self.stops - self.starts, self.a.offsets))

    def columns(self) -> list[pa.ListArray]:
        """Return list columns of A's ids, B's ids, and starts and stops relative to each text."""
        text_starts = np.repeat(self.b.offsets[:-1], np.diff(self.a.offsets))
        spans = [
            (bounds - text_starts).astype(np.int32)
            for bounds in (self.starts, self.stops)
        ]
        ids = [
            to_list_column(tokens.ids, tokens.offsets) for tokens in (self.a, self.b)
        ]
        return [*ids, *(to_list_column(bounds, self.a.offsets) for bounds in spans)]

    def pairs(self) -> np.ndarray:
        """Return the id pair of each link, packed into one int64."""
        widths = self.stops - self.starts
        return _pack_id_pairs(
            np.repeat(self.a.ids, widths), self.b.ids[ranges(self.starts, widths)]
        )

    def group_digests(self) -> list[str]:
        """Return a SHA-256 digest per text of its delimited A and B ids, interleaved by group."""
        a_bounds, b_bounds = self.cuts
        sizes = np.column_stack([np.diff(a_bounds), np.diff(b_bounds)])
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        a_indices = 3 * self.a.ids
        b_indices = 3 * self.b.ids
        a_indices[a_bounds[1:] - 1] += 1
        b_indices[b_bounds[1:] - 1] += 2
        indices = np.empty(len(is_a), np.int32)
        indices[np.flatnonzero(is_a)], indices[np.flatnonzero(~is_a)] = (
            a_indices,
            b_indices,
        )
        id_bits = int(indices.max(initial=0) // 3).bit_length()
        serialised, offsets = unpack_binary_column(
            _build_serialised_ids(id_bits).take(indices)
        )
        text_bounds = offsets[self.a.offsets + self.b.offsets].tolist()
        return [
            (
                hashlib.sha256(serialised[start : end - 1]).hexdigest()
                if start < end
                else ""
            )
            for start, end in zip(text_bounds, text_bounds[1:])
        ]


@cache
def _build_serialised_ids(bits: int) -> pa.Array:
    """Build a lookup table with three strings per id, one for each trailing delimiter.

    Within a group, ',' separates ids, '|' ends A's ids and ';' ends B's ids.
    """
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(1 << bits)
            for delimiter in ",|;"
        ]
    )


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << _ID_BITS | b_ids


def _score_batch(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    a_ids, b_ids, doc_freqs, is_best = (
        column.to_numpy() for column in shared.value.columns
    )
    counts, offsets = unpack_list_column(batch["times"])
    indices = pc.index_in(
        batch["pairs"].flatten(), pa.array(_pack_id_pairs(a_ids, b_ids))
    )
    indices = indices.fill_null(-1).to_numpy()
    sums = (
        row_sums(np.append(values, 0)[indices] * counts, offsets)
        for values in (is_best, doc_freqs)
    )
    return [*batch.drop_columns(["pairs", "times"]).columns, *sums]
