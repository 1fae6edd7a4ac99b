"""Context managers for overriding session settings and collecting Spark metrics."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from taxaledger.operators import cells, joins, line_blocks, scans, territories
from taxaledger.sources import delivery, text_files


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings and restore them on exit."""
    original = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original.items():
            spark.conf.set(key, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on small inputs: no broadcasts and many partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(territories, "TERRITORY_BROADCAST_BYTES", -1)
        monkeypatch.setattr(delivery, "HEADER_BROADCAST_BYTES", -1)
        monkeypatch.setattr(line_blocks, "SUMMARY_BROADCAST_BYTES", -1)
        monkeypatch.setattr(text_files, "SPLIT_BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
        for module in (cells, line_blocks, scans):
            monkeypatch.setattr(module, "BLOCK_BITS", 4)
        yield


@contextmanager
def metered(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict filled on exit with the `jobs` started and the bytes `read` and `shuffled`."""
    sc = spark.sparkContext._jsc.sc()

    def get_totals() -> dict[str, int]:
        sc.listenerBus().waitUntilEmpty()
        executor = sc.statusStore().executorList(True).head()
        return {
            "jobs": sc.dagScheduler().numTotalJobs(),
            "read": executor.totalInputBytes(),
            "shuffled": executor.totalShuffleWrite(),
        }

    baseline, metrics = get_totals(), {}
    yield metrics
    metrics.update(
        {name: total - baseline[name] for name, total in get_totals().items()}
    )


@contextmanager
def busiest_task(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict filled on exit with the maximum per-task metrics.

    `rows` is the largest number of shuffle records read by a task. `collected` is the largest
    task result, in bytes, sent to the driver for a collect or broadcast.
    """
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    max_metrics = {"rows": 0, "collected": 0}
    yield max_metrics
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = sc.statusStore().taskList(stage_id, 0, 100_000).iterator()
        while tasks.hasNext():
            metrics = tasks.next().taskMetrics()
            if metrics.isDefined():
                max_metrics["rows"] = max(
                    max_metrics["rows"],
                    metrics.get().shuffleReadMetrics().recordsRead(),
                )
                max_metrics["collected"] = max(
                    max_metrics["collected"], metrics.get().resultSize()
                )
