"""Process notices: change events that set or withdraw a status between two releases.

Notices may arrive late, out of order or more than once. They are ordered by event time
(`issued_at`), with ties broken by the highest `update_id`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from taxaledger.functions.statuses import (
    STATUS_KEY,
    notice_rejection_reason,
    sets_status,
)
from taxaledger.operators.frames import union_tables
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.periods import build_validity_periods
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_table, read_tables

REGISTER_TABLE = "register"

_STATUS_COLUMNS = (*STATUS_KEY, "code_statut", "rq_statut")


def select_winning_notices(
    notices: DataFrame, keys: Sequence[str] = STATUS_KEY
) -> DataFrame:
    """Return the latest valid notice for each key. `notices` may be a streaming DataFrame."""
    sort_columns = ["issued_at", "update_id", "change_kind", "code_statut", "rq_statut"]
    return (
        notices.filter(notice_rejection_reason().isNull())
        .groupBy(*keys)
        .agg(
            F.max(struct(*(name for name in sort_columns if name not in keys))).alias(
                "winner"
            )
        )
        .select(*keys, "winner.*")
    )


def merge_notices(register: DataFrame, notices: DataFrame) -> DataFrame:
    """Upsert or delete register statuses according to the latest valid notice for each key.

    Rows from the release keep their `ord`; rows from a notice have its `update_id` instead.
    """
    latest_notices = select_winning_notices(notices)
    unchanged = skew_aware_join(
        register, latest_notices.select(*STATUS_KEY), STATUS_KEY, "left_anti"
    )
    merged = union_tables([unchanged, latest_notices.filter(sets_status())])
    return merged.select(*_STATUS_COLUMNS, "ord", "update_id")


def apply_status_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all notices since the release into the table `register`, quarantining invalid ones.

    Each run rebuilds the table from the given release, which it stores as `released_register`. The
    job is therefore safe to rerun as notices accumulate, after a failure or for a new release.
    """
    bdc, notices = read_tables(spark, data_dir, "bdc", "status_updates")
    dataset = Dataset(spark, output_dir)
    register = dataset.replace("released_register", bdc.select(*_STATUS_COLUMNS, "ord"))
    invalid = (
        notices.withColumn("reason", notice_rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )
    dataset.replace("notice_quarantine", invalid)
    return dataset.replace(REGISTER_TABLE, merge_notices(register, notices))


def build_history(notices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of status codes, one row per `valid_from`/`valid_to` period."""
    events = select_winning_notices(notices, [*STATUS_KEY, "issued_at"]).drop(
        "rq_statut"
    )
    # Wrap the code in a struct to distinguish a status with a null code from a withdrawn one.
    state = when(sets_status(), struct("code_statut"))
    return build_validity_periods(events, STATUS_KEY, "issued_at", state).select(
        *STATUS_KEY,
        "version",
        "update_id",
        "code_statut",
        col("issued_at").alias("valid_from"),
        "valid_to",
    )


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the notices as validity periods for point-in-time status lookups."""
    history = build_history(read_table(spark, data_dir, "status_updates"))
    return Dataset(spark, output_dir).replace("status_history", history)
