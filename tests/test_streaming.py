"""Tests that streaming jobs match the batch result regardless of arrival order or restarts."""

import os
import shutil
from datetime import UTC, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from taxaledger.sinks.dataset import Dataset
from taxaledger.sinks.manifest import Manifest
from taxaledger.sources.schemas import SCHEMAS
from taxaledger.sources.tables import read_table, read_tables
from taxaledger.specs import load_spec_sql
from taxaledger.streaming import notices, publication, register
from taxaledger.streaming.feeds import read_feed
from taxaledger.streaming.tables import AppendTable, UpsertTable
from taxaledger.vocabulary import PLANTS, REGIONAL_RED_LIST
from tests.compare import assert_rows, read_current, run_sql, to_tuples
from tests.tables import make_arrow_table, make_df, write_tables

# Maps each job name to its function, streaming source table and static tables.
STREAMS = {
    "stream_ingest_updates": (notices.take_in_notices, "status_updates", ["taxref"]),
    "stream_latest_status": (notices.maintain_latest_statuses, "status_updates", []),
    "stream_weekly_updates": (notices.maintain_weekly_counts, "status_updates", []),
    "stream_regional_threat_alerts": (
        notices.raise_threat_alerts,
        "status_updates",
        ["bdc", "dep"],
    ),
    "stream_refresh_publication": (
        publication.maintain_flora_regions,
        "status_updates",
        ["bdc", "taxref", "dep"],
    ),
    "stream_national_statuses": (register.maintain_national_statuses, "bdc", []),
    "stream_znieff_by_region": (register.maintain_indicator_lists, "bdc", ["dep"]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_restart_after_failure_matches_batch_result(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job, source_table, static_tables = STREAMS[name]
    rows = pq.read_table(f"{odd_dir}/{source_table}.parquet")
    feed_dir = tmp_path / "feed"
    arrival_order = Random(1).sample(range(len(rows)), len(rows))
    feed_dir.mkdir()

    def write_feed_file(index):
        pq.write_table(
            rows.take(arrival_order[index::3]), feed_dir / f"{index}.parquet"
        )

    def run_stream():
        stream_df = read_feed(spark, str(feed_dir), source_table, files_per_batch=1)
        static_dfs = [read_table(spark, odd_dir, table) for table in static_tables]
        return job(stream_df, *static_dfs, Dataset(spark, str(tmp_path / "output")))

    original_write_version = Dataset.write_version

    def fail_on_second_batch(dataset, part, write):
        path = original_write_version(dataset, part, write)
        if part.endswith("1") or path.endswith("Region/v000003"):
            raise RuntimeError("stopped after writing, before the batch was committed")
        return path

    write_feed_file(0)
    write_feed_file(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Dataset, "write_version", fail_on_second_batch)
        run_stream()
    write_feed_file(2)
    outputs = run_stream()

    expected = run_sql(odd_dir, load_spec_sql(name))
    actual = [
        row
        for table in (outputs if isinstance(outputs, tuple) else [outputs])
        for row in to_tuples(table.read().select(*expected.column_names))
    ]
    assert_rows(expected, actual)


def test_backfill_uses_multiple_batches_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path
):
    first_run_rows = to_tuples(
        notices.stream_weekly_updates(spark, odd_dir, str(tmp_path))
    )
    assert_rows(
        notices.stream_weekly_updates(spark, odd_dir, str(tmp_path)), first_run_rows
    )
    assert len(Dataset(spark, str(tmp_path / "weekly_counts" / "weeks")).names()) == 3
    assert (
        "RocksDB"
        in (tmp_path / "weekly_counts" / "checkpoint" / "offsets" / "0").read_text()
    )


def test_each_run_ingests_new_archive_files(spark, odd_dir, tmp_path):
    rows = pq.read_table(f"{odd_dir}/bdc.parquet")
    output_dir = str(tmp_path / "output")
    data_dir = str(
        shutil.copytree(odd_dir, tmp_path / "data", ignore=lambda *_: ["bdc.parquet"])
    )
    archive_dir = tmp_path / "data" / "bdc.parquet"
    archive_dir.mkdir()
    for i in range(4):
        pq.write_table(
            rows.take(list(range(i, len(rows), 4))), archive_dir / f"{i}.parquet"
        )
        expected = to_tuples(
            run_sql(data_dir, load_spec_sql("stream_national_statuses"))
        )
        assert_rows(
            register.stream_national_statuses(spark, data_dir, output_dir), expected
        )
    assert not list(tmp_path.glob("output/*/checkpoint/state"))
    with pytest.raises(ValueError, match="another source"):
        register.stream_national_statuses(spark, odd_dir, output_dir)


def make_status_update(update_id, taxon, code):
    """Build an update that sets a plant's regional red-list code, or withdraws it if None."""
    issued_at = datetime(2025, 1, update_id, tzinfo=UTC)
    return make_red_list_row(taxon, code) | {
        "update_id": update_id,
        "change_kind": "set" if code else "withdraw",
        "issued_at": issued_at,
        "received_at": issued_at,
    }


def make_red_list_row(taxon, code):
    status = {
        "lb_type_statut": REGIONAL_RED_LIST,
        "lb_adm_tr": "Est",
        "code_statut": code,
    }
    return {"ord": taxon, "cd_ref": taxon, "regne": PLANTS, **status}


def test_each_batch_is_published_and_rewrites_only_affected_files(
    spark, tmp_path, monkeypatch
):
    tables = {
        "dep": [{"ord": 1, "anc_reg": "Est"}],
        "taxref": [{"cd_nom": taxon, "regne": PLANTS} for taxon in range(999)],
        "bdc": [make_red_list_row(taxon, "LC") for taxon in range(300)],
    }
    data_dir = write_tables(tmp_path / "release", **tables)
    feed_dir = tmp_path / "feed"
    dataset = Dataset(spark, str(tmp_path / "flora"))
    published_dir = tmp_path / "flora" / "Region"
    feed_dir.mkdir()

    def run_stream(*updates):
        for row in updates:
            arrow_table = make_arrow_table(SCHEMAS["status_updates"], [row])
            pq.write_table(arrow_table, feed_dir / f"{row['update_id']}.parquet")
            os.utime(feed_dir / f"{row['update_id']}.parquet", (row["update_id"],) * 2)
        stream_df = read_feed(spark, str(feed_dir), "status_updates", files_per_batch=1)
        release_dfs = read_tables(spark, data_dir, "bdc", "taxref", "dep")
        publication.maintain_flora_regions(
            stream_df, *release_dfs, dataset, rows_per_file=30
        )

    def read_published_codes():
        return dict(to_tuples(read_current(published_dir).select(["cd_ref", "lrr"])))

    original_save = Manifest.save

    def fail_on_third_batch(manifest, version):
        if manifest.number == 4 and "Region" in version.path:
            raise RuntimeError(
                "stopped with the statuses amended and the table not yet"
            )
        original_save(manifest, version)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Manifest, "save", fail_on_third_batch)
        run_stream(
            make_status_update(1, 7, "EN"),
            make_status_update(2, 150, None),
            make_status_update(3, 500, "CR"),
        )
    expected = {taxon: "LC" for taxon in range(300) if taxon != 150} | {7: "EN"}
    assert read_published_codes() == expected
    run_stream()
    assert read_published_codes() == expected | {500: "CR"}
    for table_dir in (published_dir, tmp_path / "flora" / "live" / "statuses"):
        first_count, *later_counts = (
            len(list(v.glob("*.parquet"))) for v in sorted(table_dir.glob("v*"))
        )
        assert first_count >= 10 and set(later_counts) == {1}

    write_tables(tmp_path / "release", **tables | {"bdc": [make_red_list_row(1, "VU")]})
    with pytest.raises(ValueError, match="another release"):
        run_stream()


def test_append_table_batch_writes_are_idempotent(spark, tmp_path):
    table = AppendTable(Dataset(spark, str(tmp_path)))
    for batch_id in (0, 1, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(0,), (1,)])


def test_snapshots_preserve_upserts_and_deletes(spark, tmp_path):
    table = UpsertTable(Dataset(spark, str(tmp_path)), ["key"], snapshot_every=2)
    batches = [
        [(1, "a"), (2, "a"), (3, "a"), (None, "a")],
        [(1, None), (2, None)],
        [(1, "c"), (None, "c")],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(
            make_df(spark, "key bigint, code string", rows),
            batch_id,
            col("code").isNull(),
        )

    assert_rows(table.read(), [(1, "c"), (3, "a"), (None, "c")])
    assert not any("batch-000000000" in path for path in table.read().inputFiles())
