"""Streaming jobs for status notices.

Notices can arrive months late and duplicates can be arbitrarily far apart, but each notice must
count exactly once. The jobs therefore set no watermark, and their state grows with the number of
notices since the last release.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, spark_partition_id, when

from taxaledger.functions.logic import first_match
from taxaledger.functions.statuses import (
    STATUS_KEY,
    is_late,
    is_threatened,
    has_status_type,
    notice_rejection_reason,
    sets_status,
    severity,
    issue_week_start,
)
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.territories import expand_to_regions
from taxaledger.plans.notices import select_winning_notices
from taxaledger.plans.standing import regional_categories
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.streaming.feeds import process_available_batches, replay_archive
from taxaledger.streaming.tables import AppendTable, UpsertTable
from taxaledger.vocabulary import REGIONAL_RED_LIST
from taxaledger.workspace import materialize

OK = "ok"

_DEDUP_PARTITIONS = 1_024


def deduplicate_notices(notices: DataFrame) -> DataFrame:
    """Deduplicate notices by `update_id`.

    Streaming deduplication has no map-side step, so all copies of a heavily duplicated notice
    would be shuffled to one task. A salted first pass spreads them across tasks to avoid skew.
    """
    return (
        notices.withColumn("share", spark_partition_id() % _DEDUP_PARTITIONS)
        .dropDuplicates(["update_id", "share"])
        .drop("share")
        .dropDuplicates(["update_id"])
    )


def validate_notices(notices: DataFrame, taxref: DataFrame) -> DataFrame:
    """Add a `verdict` and a `late` flag to each notice, and the accepted taxon to valid ones."""
    taxa = taxref.selectExpr("cd_nom AS cd_ref", "cd_ref AS accepted_id", "regne")
    verdict = coalesce(
        notice_rejection_reason(),
        first_match({"unknown_taxon": col("accepted_id").isNull()}, default=OK),
    )
    valid_only_columns = {
        name: when(col("verdict") == OK, col(name)) for name in ("accepted_id", "regne")
    }
    return (
        skew_aware_join(notices, taxa, "cd_ref")
        .withColumns({"verdict": verdict, "late": is_late()})
        .withColumns(valid_only_columns)
    )


def take_in_notices(
    notices: DataFrame, taxref: DataFrame, dataset: Dataset
) -> tuple[AppendTable, AppendTable]:
    """Deduplicate and validate notices, appending each to the `accepted` or `quarantine` table."""
    accepted = AppendTable(dataset / "accepted")
    quarantine = AppendTable(dataset / "quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_notices(materialize(batch_df, "notices"), taxref)
        accepted.write(validated.filter(col("verdict") == OK), batch_id)
        quarantine.write(validated.filter(col("verdict") != OK), batch_id)

    process_available_batches(deduplicate_notices(notices), dataset, write_batch)
    return accepted, quarantine


def maintain_latest_statuses(notices: DataFrame, dataset: Dataset) -> UpsertTable:
    """Maintain the `statuses` table of currently active statuses.

    Withdrawals stay in the streaming state, so an older notice cannot restore a withdrawn status.
    """
    statuses = UpsertTable(dataset / "statuses", STATUS_KEY)
    process_available_batches(
        select_winning_notices(notices),
        dataset,
        lambda batch_df, batch_id: statuses.write(
            batch_df, batch_id, delete=~sets_status()
        ),
    )
    return statuses


def maintain_weekly_counts(notices: DataFrame, dataset: Dataset) -> UpsertTable:
    """Maintain the `weeks` table of notice counts. Late notices count towards their issue week."""
    keys = ["week_start", "lb_type_statut"]
    weeks = UpsertTable(dataset / "weeks", keys)
    counts = (
        deduplicate_notices(
            notices.filter(notice_rejection_reason().isNull()).drop("rq_statut")
        )
        .withColumn("week_start", issue_week_start())
        .groupBy(*keys)
        .agg(
            count_if(sets_status()).alias("set_count"),
            count_if(~sets_status()).alias("withdraw_count"),
            count_if(is_late()).alias("late_count"),
        )
    )
    process_available_batches(counts, dataset, weeks.write)
    return weeks


def raise_threat_alerts(
    notices: DataFrame, bdc: DataFrame, dep: DataFrame, dataset: Dataset
) -> AppendTable:
    """Append to `alerts` when a notice sets a threatened category worse than the register's."""
    alerts = AppendTable(dataset / "alerts")
    published = materialize(regional_categories(bdc, dep), "categories")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        regional = expand_to_regions(
            materialize(batch_df, "notices"), dep, REGIONAL_RED_LIST
        )
        escalations = skew_aware_join(regional, published, ["region", "cd_ref"]).filter(
            severity() > coalesce("severity", lit(0))
        )
        code_columns = [
            col("category").alias("old_code"),
            col("code_statut").alias("new_code"),
        ]
        alerts.write(
            escalations.select(
                "update_id", "region", "cd_ref", *code_columns, "issued_at"
            ),
            batch_id,
        )

    is_threat_notice = (
        sets_status() & has_status_type(REGIONAL_RED_LIST) & is_threatened()
    )
    threat_notices = notices.filter(
        notice_rejection_reason().isNull() & is_threat_notice
    ).drop("rq_statut")
    process_available_batches(deduplicate_notices(threat_notices), dataset, write_batch)
    return alerts


def stream_ingest_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived notices as a stream and return the validation result for each."""
    dataset = Dataset(spark, output_dir) / "notices"
    taxref = read_table(spark, data_dir, "taxref")
    accepted, quarantine = take_in_notices(
        _replay_notice_archive(data_dir, dataset), taxref, dataset
    )
    validated = accepted.read().unionByName(quarantine.read())
    return validated.select("update_id", "verdict", "accepted_id", "regne", "late")


def stream_latest_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the table of active statuses by streaming the archived notices."""
    dataset = Dataset(spark, output_dir) / "latest_statuses"
    statuses = maintain_latest_statuses(
        _replay_notice_archive(data_dir, dataset), dataset
    ).read()
    return statuses.select(
        *STATUS_KEY, "update_id", "code_statut", "rq_statut", "issued_at"
    )


def stream_weekly_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the counts per week and status type by streaming the archived notices."""
    dataset = Dataset(spark, output_dir) / "weekly_counts"
    return maintain_weekly_counts(
        _replay_notice_archive(data_dir, dataset), dataset
    ).read()


def stream_regional_threat_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the regional threat alerts by streaming the archived notices."""
    dataset = Dataset(spark, output_dir) / "threat_alerts"
    bdc, dep = read_tables(spark, data_dir, "bdc", "dep")
    return raise_threat_alerts(
        _replay_notice_archive(data_dir, dataset), bdc, dep, dataset
    ).read()


def _replay_notice_archive(data_dir: str, dataset: Dataset) -> DataFrame:
    return replay_archive(data_dir, "status_updates", dataset)
