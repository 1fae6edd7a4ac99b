"""Convert a sequence of events into a validity period for each state (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from taxaledger.operators.numbering import SEGMENT, sort_into_segments


def build_validity_periods(
    events: DataFrame, keys: Sequence[str], time_col: str, state: Column
) -> DataFrame:
    """Return the events that start a period, with `version` (1-based per key) and `valid_to`.

    An event starts a period if its `state` is non-null and differs from the previous one. The
    period ends at the next state change. Keys must be non-null, with one event per key and time.

    Keys may be heavily skewed, so no window spans all of a key's events. Events are split into
    evenly sized segments, and only one summary row per segment is shared across segments.
    """
    segment_keys = [*keys, SEGMENT]
    segment_window = Window.partitionBy(*segment_keys).orderBy(time_col)
    is_head = lag(time_col).over(segment_window).isNull()
    event_time = col(time_col)
    state_changed = ~col("state").eqNullSafe(lag("state").over(segment_window))
    # Keep each segment's first event: whether it changes the state depends on the previous segment.
    candidates = (
        sort_into_segments(events.withColumn("state", state), [*keys, time_col])
        .withColumns({"is_head": is_head, "keep": is_head | state_changed})
        .filter("keep")
    )
    changes = candidates.join(
        _segment_boundaries(candidates, keys, event_time), segment_keys
    ).filter(~col("is_head") | col("head_changes"))
    version = col("opened_before") + count("state").over(segment_window)
    valid_to = coalesce(lead(time_col).over(segment_window), "next_change")
    return (
        changes.withColumns({"version": version.cast("int"), "valid_to": valid_to})
        .filter(col("state").isNotNull())
        .select(*events.columns, "version", "valid_to")
    )


def _segment_boundaries(
    candidates: DataFrame, keys: Sequence[str], event_time: Column
) -> DataFrame:
    """Compute the first-event change flag, version offset and next change per key and segment."""
    is_inner = ~col("is_head")
    summaries = candidates.groupBy(*keys, SEGMENT).agg(
        F.min(event_time).alias("head_time"),
        min_by("state", event_time).alias("head_state"),
        max_by("state", event_time).alias("tail_state"),
        F.min(when(is_inner, event_time)).alias("first_inner_change"),
        count(when(is_inner, col("state"))).alias("inner_openings"),
    )
    asc_window = Window.partitionBy(*keys).orderBy(SEGMENT)
    desc_window = Window.partitionBy(*keys).orderBy(desc(SEGMENT))
    preceding, following = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )

    head_changes = col("head_changes")
    head_starts_period = head_changes & col("head_state").isNotNull()
    period_count = col("inner_openings") + head_starts_period.cast("int")
    first_change = when(head_changes, col("head_time")).otherwise(
        col("first_inner_change")
    )
    return summaries.withColumn(
        "head_changes",
        ~col("head_state").eqNullSafe(lag("tail_state").over(asc_window)),
    ).select(
        *keys,
        SEGMENT,
        "head_changes",
        coalesce(F.sum(period_count).over(preceding), lit(0)).alias("opened_before"),
        F.min(first_change).over(following).alias("next_change"),
    )
