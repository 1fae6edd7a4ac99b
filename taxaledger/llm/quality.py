"""A quality classifier: a factorisation machine on hashed words, text structure and metadata.

The model learns pairwise feature interactions that a linear model cannot express, such as a long
text combined with few distinct words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, log2, signum
from pyspark.sql.types import NumericType

from taxaledger.llm.arrays import (
    unpack_binary_column,
    unpack_list_column,
    to_list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from taxaledger.llm.factorisation import FactorisationMachine, SparseRows
from taxaledger.llm.labelled import bounded_sample
from taxaledger.llm.optimisers import sigmoid
from taxaledger.llm.shingles import SortedSets, hashed_shingles
from taxaledger.llm.tasks import Columns, select_id_and_text, map_batches
from taxaledger.llm.words import TokenisedTexts, hash_strings

_WORD_FEATURES = 1 << 18
_METADATA_FEATURES = 1 << 14
# Each statistic lies in [0, 1] and is encoded by linear interpolation between its two nearest knots.
_NUM_KNOTS = 12
_NUM_STATISTICS = 13
_NUM_FEATURES = _WORD_FEATURES + _METADATA_FEATURES + _NUM_STATISTICS * _NUM_KNOTS
# Character classes whose relative frequencies are used as statistics.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@[\\]^_`{|}~",
    b"\n",
)


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the names of its metadata columns."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        metadata: Sequence[str] = (),
        rank: int = 8,
        sample_bytes: int = 48 << 20,
    ) -> QualityModel:
        """Train on documents whose `label` is 1 (high quality) or 0; other rows are ignored.

        Numeric `metadata` columns are bucketed on a log scale and all others are categorical, with
        null as its own category. The model is fitted on a sample of about `sample_bytes` of whole
        texts, deduplicated by text and label. With no training examples, every text scores 0.5.
        """

        def featurise_batch(batch: pa.RecordBatch) -> Columns:
            feature_rows = features(batch["text"], batch["metadata"])
            sparse_columns = (
                to_list_column(array, feature_rows.offsets)
                for array in (feature_rows.numbers, feature_rows.values)
            )
            return [batch["lot"], batch["label"], batch["weight"], *sparse_columns]

        inputs = (
            _select_inputs(examples, metadata, "label")
            .filter("label IN (0, 1)")
            .drop("doc_id")
        )
        sample = bounded_sample(inputs, sample_bytes)
        schema = "lot long, label int, weight double, numbers array<int>, values array<float>"
        table = map_batches(sample, featurise_batch, schema).toArrow().sort_by("lot")
        feature_ids, offsets = unpack_list_column(table["numbers"])
        feature_rows = SparseRows(
            feature_ids, unpack_list_column(table["values"])[0], offsets
        )
        labels = table["label"].to_numpy()
        weights = table["weight"].to_numpy()
        model = FactorisationMachine.fit(
            feature_rows, labels, weights, _NUM_FEATURES, rank
        )
        return cls(model, tuple(metadata))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a quality `score` in [0, 1] for its full text.

        A null or empty text is scored from its metadata and all-zero statistics.
        Duplicate rows and null ids are preserved.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self.machine)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            feature_rows = features(batch["text"], batch["metadata"])
            return [
                batch["doc_id"],
                sigmoid(broadcast_model.value.margins(feature_rows)),
            ]

        return map_batches(
            _select_inputs(documents, self.metadata),
            score_batch,
            "doc_id long, score double",
        )


def features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build a sparse feature vector from each text and its metadata values."""
    words = TokenisedTexts.split(texts)
    rows = np.arange(len(texts))
    buckets = (words.hashes() % _WORD_FEATURES).view(np.int64)
    occurrences = offsets_to_row_indices(words.offsets) * _WORD_FEATURES + buckets
    pairs, counts = np.unique(occurrences, return_counts=True)
    word_rows, word_buckets = np.divmod(pairs, _WORD_FEATURES)
    coo_parts = [
        (word_rows, word_buckets, np.sqrt(counts / words.lengths[word_rows]) / 4)
    ]

    metadata_buckets = (hash_strings(metadata.flatten()) % _METADATA_FEATURES).view(
        np.int64
    )
    coo_parts.append(
        (
            np.repeat(rows, metadata.value_lengths()),
            _WORD_FEATURES + metadata_buckets,
            metadata_buckets * 0 + 1,
        )
    )

    for index, statistic in enumerate(structure_statistics(texts, words)):
        position = np.clip(statistic, 0, 1) * (_NUM_KNOTS - 1)
        knot = np.minimum(position.astype(np.int64), _NUM_KNOTS - 2)
        lower_id = _WORD_FEATURES + _METADATA_FEATURES + index * _NUM_KNOTS + knot
        coo_parts += [
            (rows, lower_id, 1 - (position - knot)),
            (rows, lower_id + 1, position - knot),
        ]

    row_indices, feature_ids, values = map(np.concatenate, zip(*coo_parts))
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        feature_ids[order],
        values[order].astype("f4"),
        lengths_to_offsets(np.bincount(row_indices)),
    )


def structure_statistics(texts: pa.Array, words: TokenisedTexts) -> list[np.ndarray]:
    """Compute length, repetition and character-class statistics per text, scaled to about [0, 1]."""
    data, offsets = unpack_binary_column(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.lengths, 1)
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1):
        class_by_byte[list(chars)] = class_id
    char_classes = class_by_byte[data]
    char_ratios = [
        row_sums(char_classes == class_by_byte[c[0]], offsets, np.int32) / n_bytes
        for c in _CHARACTER_CLASSES
    ]

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    line_ids = np.array(lines.flatten().dictionary_encode().indices)
    return [
        *np.sqrt(char_ratios),
        np.log1p(words.lengths) / 12,
        row_sums(word_lengths, words.offsets) / n_words / 16,
        row_sums(word_lengths <= 3, words.offsets, np.int32) / n_words,
        SortedSets.of(words.ids.copy(), words.offsets).sizes / n_words,
        hashed_shingles(words, 2).sizes / np.maximum(n_words - 1, 1),
        hashed_shingles(words, 5).sizes / np.maximum(n_words - 4, 1),
        1
        - SortedSets.of(line_ids, lengths_to_offsets(line_counts)).sizes / line_counts,
    ]


def _select_inputs(
    documents: DataFrame, metadata: Sequence[str], *extra_columns: str
) -> DataFrame:
    def encode_metadata(name: str) -> Column:
        value = col(f"`{name}`")
        if isinstance(documents.schema[name].dataType, NumericType):
            value = signum(value) * F.round(log2(1 + F.abs(value.cast("double"))))
        return concat_ws("=", lit(name), value.cast("string"))

    encoded_metadata = F.array(*map(encode_metadata, metadata)).cast("array<string>")
    inputs = documents.select(
        "doc_id", "text", encoded_metadata.alias("metadata"), *extra_columns
    )
    return select_id_and_text(inputs, "metadata", *extra_columns)
