"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Spark counts hashed n-grams per class
across all labelled texts. The most discriminative n-grams become features, each scaled by the log
ratio of its two class counts, and a logistic regression learns their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, pmod, zeroifnull

from taxaledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_code_points,
    unpack_list_column,
    to_list_column,
    offsets_to_row_indices,
    ranges,
    row_sums,
)
from taxaledger.llm.factorisation import SparseRows
from taxaledger.llm.labelled import bounded_sample
from taxaledger.llm.optimisers import minimise, sigmoid
from taxaledger.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    drop_texts,
    select_id_and_text,
    map_batches,
    reduce_blocks,
    unpack_blocks,
)
from taxaledger.workspace import materialize, materialize_and_measure

# The hash space bounds the feature count, and so the feature data collected and broadcast.
_HASH_BITS = 22
_BATCH_BYTES = 1 << 18
# Counts are normalised by text length. This many characters are added to smooth very short texts.
_LENGTH_PRIOR = 200
# An n-gram that is independent of the label reaches this G statistic with probability 1e-6.
_SIGNIFICANCE_THRESHOLD = 24
# Keep the top n-grams even when there are too few examples for any to be significant.
_MIN_FEATURES = 200
# The regression processes this many examples at a time to keep its intermediate arrays small.
_BLOCK_ROWS = 512
# The sample is bounded, so its size sets its task and file counts, regardless of session settings.
_SAMPLE_TASK_BYTES = 8 << 20


@dataclass(frozen=True)
class NgramFeatures:
    """The n-gram `widths`, and the hash and log-count ratio of each feature."""

    widths: Sequence[int]
    hashes: np.ndarray
    ratios: np.ndarray

    @classmethod
    def from_counts(cls, counts: DataFrame, widths: Sequence[int]) -> NgramFeatures:
        """Select the hashes that discriminate between `clean` and `toxic`, using a G-test."""
        classes = ("clean", "toxic")
        totals = (
            np.array([total or 0 for total in counts.groupBy().sum(*classes).first()])
            + 1.0
        )
        ngram_total = col("clean") + col("toxic")
        g_statistic = sum(
            zeroifnull(2 * col(name) * log(col(name) / (ngram_total * float(prior))))
            for name, prior in zip(classes, totals / totals.sum())
        )
        scored_df = counts.withColumn("evidence", g_statistic).filter("evidence > 0")
        selected = (
            scored_df.filter(col("evidence") >= _SIGNIFICANCE_THRESHOLD)
            .drop("evidence")
            .toArrow()
        )
        if len(selected) < _MIN_FEATURES:
            selected = (
                scored_df.orderBy(desc("evidence"), "hash")
                .limit(_MIN_FEATURES)
                .toArrow()
            )
        selected = selected.sort_by("hash")
        # Smoothing in proportion to the class sizes keeps a rare n-gram's log ratio close to zero.
        frequencies = (
            np.column_stack([selected[name].to_numpy() for name in classes]) / totals
        )
        log_clean, log_toxic = np.log(frequencies + 0.5 / totals.min()).T
        return cls(widths, selected["hash"].to_numpy(), log_toxic - log_clean)

    @cached_property
    def numbers(self) -> np.ndarray:
        """A lookup table from hash to feature index, with -1 for unselected hashes."""
        indices = np.full(1 << _HASH_BITS, -1, np.int32)
        indices[self.hashes] = np.arange(len(self.hashes))
        return indices

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorise texts into CSR feature indices, values and row offsets.

        Each value is the square root of the feature's frequency, multiplied by its log-count ratio.
        """
        keys = []
        for rows, hashes in _hash_ngrams(texts, self.widths):
            indices = self.numbers[hashes]
            selected = np.flatnonzero(indices >= 0)
            keys.append(rows[selected] << _HASH_BITS | indices[selected])
        pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows, indices = np.divmod(pairs, 1 << _HASH_BITS)
        lengths = pc.utf8_length(texts).to_numpy() + _LENGTH_PRIOR
        values = np.sqrt(counts / lengths[rows]) * self.ratios[indices]
        return indices, values, np.searchsorted(rows, np.arange(len(texts) + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on scaled n-gram features. The last entry of `weights` is the bias."""

    features: NgramFeatures
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        widths: Sequence[int] = (3, 4, 5, 6, 7),
        sample_bytes: int = 64 << 20,
        penalty: float = 0.001,
    ) -> ToxicityModel:
        """Train on documents whose `label` is 1 (toxic) or 0; other rows are ignored.

        The ratios are computed from all examples. The regression, with an L2 `penalty`, is fitted
        on a sample of whole texts totalling about `sample_bytes`, downsampled further if their
        features would exceed half that size. Duplicate texts count each time in the ratios and once
        in the regression; a text with both labels counts in each class. Without any toxic examples,
        all scores are below 0.5.
        """
        examples = materialize(
            select_id_and_text(examples, "label").filter("label IN (0, 1)"), "examples"
        )
        features = NgramFeatures.from_counts(_count_ngrams(examples, widths), widths)
        broadcast_features = examples.sparkSession.sparkContext.broadcast(features)

        def extract_features(batch: pa.RecordBatch) -> Columns:
            indices, values, offsets = broadcast_features.value.of(batch["text"])
            sparse = to_list_column(indices, offsets), to_list_column(values, offsets)
            return [batch["lot"], batch["label"], batch["weight"], *sparse]

        schema = "lot long, label int, weight double, numbers array<int>, values array<float>"
        sample_df = bounded_sample(examples.drop("doc_id"), sample_bytes)
        sample_df = sample_df.coalesce(
            max(1, math.ceil(sample_bytes / _SAMPLE_TASK_BYTES))
        )
        train_df = map_batches(
            sample_df, extract_features, schema, max_bytes=_BATCH_BYTES
        )
        weights = _fit_logistic_regression(
            _collect_sample_blocks(train_df, sample_bytes // 2),
            len(features.ratios),
            penalty,
        )
        pa.default_memory_pool().release_unused()
        return cls(features, weights)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the toxicity `score` of its full text, from 0 to 1.

        A score depends only on the text. Null and empty texts have no n-grams and are scored by
        the bias alone. Duplicate rows and null ids are preserved.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return [batch["doc_id"], broadcast_model.value.probabilities(batch["text"])]

        schema = "doc_id long, score double"
        return map_batches(
            select_id_and_text(documents), score_batch, schema, max_bytes=_BATCH_BYTES
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, with all columns and without a shuffle."""
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        return drop_texts(
            documents,
            lambda texts: broadcast_model.value.probabilities(texts) >= threshold,
            _BATCH_BYTES,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute toxicity probabilities for a batch of texts inside a task."""
        indices, values, offsets = self.features.of(texts)
        return sigmoid(
            row_sums(values * self.weights[indices], offsets) + self.weights[-1]
        )


def _hash_ngrams(
    texts: pa.Array, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield row indices and n-gram hashes of the lowercased, space-padded texts."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    code_points = np.maximum(code_points, ord(" ")).astype(np.uint64)
    rows = offsets_to_row_indices(offsets)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for width in range(1, max(widths) + 1):
        hashes = (hashes[:-1] + code_points[width - 1 :]) * GOLDEN_GAMMA
        if width in widths:
            within_row = rows[: len(hashes)] == rows[width - 1 :]
            buckets = hashes[within_row] >> np.uint64(64 - _HASH_BITS)
            yield rows[width - 1 :][within_row], buckets.view(np.int64)


def _count_ngrams(examples: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Sum the square roots of the per-text n-gram counts by `hash` and class.

    Uses fixed-point arithmetic in units of 1/4, so the result is independent of summation order.
    """
    shape = (1 << _HASH_BITS, 2)

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape, np.uint32)
        for batch in split_batches(batches, max_bytes=_BATCH_BYTES):
            for rows, hashes in _hash_ngrams(batch["text"], widths):
                pairs, pair_counts = np.unique(hashes << 32 | rows, return_counts=True)
                flat_indices = (
                    2 * (pairs >> 32) + batch["label"].to_numpy()[pairs & 0xFFFFFFFF]
                )
                np.add.at(
                    counts.ravel(),
                    flat_indices,
                    np.rint(4 * np.sqrt(pair_counts)).astype(np.uint32),
                )
        return counts

    def blocks_to_rows(batch: pa.RecordBatch) -> Columns:
        starts, blocks = zip(*unpack_blocks(batch, np.uint32, shape[1:]))
        hashes = ranges(np.array(starts), np.array([len(block) for block in blocks]))
        scaled_counts = np.concatenate(blocks)
        nonzero = scaled_counts.any(axis=1)
        return [
            hashes[nonzero],
            scaled_counts[nonzero, 0] / 4,
            scaled_counts[nonzero, 1] / 4,
        ]

    blocks_df = reduce_blocks(
        examples.select("text", "label"), count_partition, np.uint32, shape[1:]
    )
    schema = "hash long, clean double, toxic double"
    return map_batches(
        materialize(blocks_df, "n-gram-counts"), blocks_to_rows, schema, "block"
    )


def _collect_sample_blocks(
    sample_df: DataFrame, max_bytes: int
) -> list[tuple[SparseRows, np.ndarray, np.ndarray]]:
    """Collect a deterministic subsample of about `max_bytes` as (features, labels, weights) blocks."""
    materialized_df, total_bytes = materialize_and_measure(
        sample_df, "sample", F.sum(8 * F.size("numbers"))
    )
    is_sampled = pmod("lot", 2**40) < max_bytes / (total_bytes or 1) * 2**40
    table = materialized_df.filter(is_sampled).toArrow().sort_by("lot")
    blocks = []
    for start in range(0, len(table), _BLOCK_ROWS):
        block = table.slice(start, _BLOCK_ROWS)
        indices, offsets = unpack_list_column(block["numbers"])
        sparse = SparseRows(indices, unpack_list_column(block["values"])[0], offsets)
        blocks.append((sparse, block["label"].to_numpy(), block["weight"].to_numpy()))
    return blocks


def _fit_logistic_regression(
    blocks: Sequence[tuple[SparseRows, np.ndarray, np.ndarray]],
    size: int,
    penalty: float,
) -> np.ndarray:
    """Fit the weights and bias, regularising towards a shared weight (i.e. naive Bayes)."""
    # One clean example with no features keeps the problem well defined when the input is empty.
    empty_row = SparseRows(np.zeros(0, np.int32), np.zeros(0), np.zeros(2, np.int64))
    blocks = [*blocks, (empty_row, np.zeros(1), np.ones(1))]
    mean_sample_weight = np.concatenate(
        [sample_weights for *_, sample_weights in blocks]
    ).mean()

    def params_to_weights(params: np.ndarray) -> np.ndarray:
        return np.append(params[:size] + params[size], params[-1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params_to_weights(params)
        loss = 0.0
        gradient = np.zeros(size + 2)
        for rows, labels, sample_weights in blocks:
            margins = (
                row_sums(rows.values * weights[rows.numbers], rows.offsets) + params[-1]
            )
            errors = sample_weights * (sigmoid(margins) - labels)
            gradient_terms = rows.values * np.repeat(errors, np.diff(rows.offsets))
            loss += sample_weights @ (np.logaddexp(0, margins) - labels * margins)
            gradient[:size] += np.bincount(rows.numbers, gradient_terms, size)
            gradient[size:] += gradient_terms.sum(), errors.sum()
        loss = loss / mean_sample_weight
        gradient = gradient / mean_sample_weight
        return loss + penalty / 2 * (params @ params), gradient + penalty * params

    return params_to_weights(minimise(objective, np.zeros(size + 2)))
