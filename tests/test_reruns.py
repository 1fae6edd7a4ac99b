"""Tests for rerunning jobs against an existing output dataset."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from taxaledger.plans.notices import apply_status_updates
from taxaledger.plans.release_changes import flora_list_upsert
from taxaledger.plans.whole_release import publish_atomically
from taxaledger.sinks import european_csv
from taxaledger.sinks.dataset import Dataset
from taxaledger.vocabulary import PLANTS
from tests.compare import assert_rows, read_export_text
from tests.tables import write_tables


def make_plant_rows(**ids_by_name):
    defaults = {"regne": PLANTS, "rang": "ES", "fr": "P"}
    return [
        {"cd_nom": n, "cd_ref": n, "lb_nom": name, **defaults}
        for name, n in ids_by_name.items()
    ]


def make_status_row(taxon, code, **extra):
    return {
        "cd_ref": taxon,
        "lb_type_statut": "t",
        "lb_adm_tr": "p",
        "code_statut": code,
        **extra,
    }


def test_upsert_handles_failure_rerun_and_skipped_release(spark, tmp_path, monkeypatch):
    dataset = Dataset(spark, str(tmp_path / "flora"))
    v2_dir = write_tables(
        tmp_path / "2",
        taxref_prev=make_plant_rows(a=1, b=2),
        taxref=make_plant_rows(a=1, c=3),
    )
    v4_dir = write_tables(
        tmp_path / "4",
        taxref_prev=make_plant_rows(d=1),
        taxref=make_plant_rows(d=1, e=5),
    )

    def upsert_and_verify(data_dir, expected_changes, expected_rows):
        changes_df = flora_list_upsert(spark, data_dir, dataset.folder.path)
        assert_rows(changes_df.select("change", "cd_ref"), expected_changes)
        assert_rows(
            dataset.read("Liste_changes").select("change", "cd_ref"), expected_changes
        )
        for df in (
            dataset.read("Liste"),
            european_csv.read(spark, dataset.path("Liste.csv")),
        ):
            assert_rows(df.selectExpr("bigint(cd_ref)", "lb_nom"), expected_rows)

    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patcher, pytest.raises(SystemExit):
        patcher.setattr(Dataset, "export", simulate_crash)
        flora_list_upsert(spark, v2_dir, dataset.folder.path)
    for _ in range(2):
        upsert_and_verify(v2_dir, [("delete", 2), ("insert", 3)], [(1, "a"), (3, "c")])
    upsert_and_verify(v4_dir, [("insert", 5)], [(1, "d"), (5, "e")])


def test_status_updates_are_merged_into_each_input_release(spark, tmp_path):
    update_fields = {
        "issued_at": datetime(2025, 1, 1, tzinfo=UTC),
        "change_kind": "set",
    }
    updates = [
        make_status_row(1, "new", update_id=8, **update_fields),
        *[make_status_row(2, "undated", update_id=9)] * 2,
    ]
    dataset = Dataset(spark, str(tmp_path / "output"))
    for taxa in ([1, 2], [1, 2], [1, 3, 4]):
        bdc = [make_status_row(taxon, "old", ord=taxon) for taxon in taxa]
        data_dir = write_tables(
            tmp_path / str(len(taxa)), bdc=bdc, status_updates=updates
        )
        apply_status_updates(spark, data_dir, dataset.folder.path)
        merged_df = dataset.read("register").select("cd_ref", "code_statut")
        assert_rows(merged_df, [(1, "new"), *((taxon, "old") for taxon in taxa[1:])])
        quarantine_df = dataset.read("notice_quarantine")
        assert_rows(quarantine_df.select("update_id", "reason"), [(9, "no_time")])


def test_release_layers_are_published_atomically(spark, tmp_path):
    def generate_layers(release, should_fail=False):
        yield "first", spark.range(release, release + 1), ["id"]
        if should_fail:
            raise SystemExit
        yield "second", spark.range(release, release + 1), ["id"]

    def assert_current_release(release):
        folder = (
            tmp_path
            / "release"
            / (tmp_path / "release" / "CURRENT").read_text().strip()
        )
        for name in ("first", "second"):
            assert pq.read_table(folder / name).to_pylist() == [{"id": release}]
            assert read_export_text(folder / f"{name}.csv") == f'"ID"\n{release}\n'

    dataset = Dataset(spark, str(tmp_path))
    publish_atomically(dataset, generate_layers(1))
    with pytest.raises(SystemExit):
        publish_atomically(dataset, generate_layers(2, should_fail=True))
    assert_current_release(1)
    publish_atomically(dataset, generate_layers(2))
    assert_current_release(2)
