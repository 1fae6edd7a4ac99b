"""Labelled data utilities for the classifiers: folds, label joins and size-bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    octet_length,
    pmod,
    when,
    xxhash64,
)

# Per-row overhead added to the text size, so the number of empty texts in a sample is also bounded.
_ROW_BYTES = 200


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check if CRC-32 of the decimal `doc_id` mod `num_folds` is `fold_index`; false for null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def with_labels(
    documents: DataFrame, labels: DataFrame, label_col: str, max_labels: int = 2_000_000
) -> DataFrame:
    """Inner join documents to the 0/1 values in `label_col` of `labels`, adding them as `label`.

    Null labels and null ids are ignored. Conflicting labels for an id resolve to 1. If there are
    more than `max_labels` labels, about that many are sampled by id hash. This bounds the size of
    the broadcast, which avoids shuffling the text.
    """
    valid_labels = labels.selectExpr("doc_id", f"int(`{label_col}`) AS label").filter(
        "label IN (0, 1)"
    )
    sampled = valid_labels.filter(
        _is_sampled("doc_id", max_labels / max(valid_labels.count(), 1))
    )
    deduplicated = sampled.groupBy("doc_id").agg(F.max("label").alias("label"))
    return documents.drop("label").join(broadcast(deduplicated), "doc_id")


def bounded_sample(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample untruncated examples by text hash, up to about `max_bytes` of text.

    Each label gets half of the byte budget, so a rare label is preserved. Texts are deduplicated,
    and `weight` is the inverse of the sampling fraction. Sorting by `lot` gives a deterministic
    pseudo-random order.
    """
    total_bytes = F.sum(octet_length("text") + _ROW_BYTES)
    bytes_by_label = dict(examples.groupBy("label").agg(total_bytes).collect())
    fractions = [
        min(1.0, max_bytes / 2 / bytes_by_label.get(label, 1)) for label in (0, 1)
    ]
    fraction = when(col("label") == 1, fractions[1]).otherwise(fractions[0])
    sampled = examples.filter(_is_sampled("text", fraction))
    other_aggs = [
        F.min(f"`{name}`").alias(name) for name in sampled.drop("text", "label").columns
    ]
    deduplicated = sampled.groupBy("text", "label").agg(
        F.min(1 / fraction).alias("weight"), *other_aggs
    )
    return deduplicated.withColumn("lot", xxhash64("label", "text"))


def _is_sampled(column: str, fraction: Column | float) -> Column:
    """Return a predicate that deterministically selects about `fraction` of a column's values."""
    return pmod(xxhash64(column), 2**40) < fraction * 2**40
