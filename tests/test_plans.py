"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from taxaledger.operators.joins import (
    fits_broadcast,
    is_estimated_small,
    skew_aware_join,
)
from taxaledger.operators.territories import status_scopes
from taxaledger.plans import (
    national,
    profiling,
    quality,
    regional,
    territory_reports,
    threats,
    trace,
)
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_tables
from taxaledger.vocabulary import NATIONAL_PROTECTION, PLANTS, REGIONAL_PROTECTION
from tests.compare import assert_rows, to_tuples
from tests.conditions import busiest_task
from tests.tables import write_tables


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_register_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "bdc.parquet" in line
    ]


def test_national_cells_use_single_scan_with_pushdown_and_column_pruning(
    spark, odd_dir, plan_of
):
    plan = plan_of(
        national.build_flora_list(*read_tables(spark, odd_dir, "taxref", "bdc"))
    )
    [scan] = find_register_scans(plan)
    assert re.search(r"PushedFilters: .*EqualTo\(regne,Plantae\).*lb_type_statut", scan)
    assert "group2_inpn" not in scan
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize(
    "job",
    [
        quality.regional_taxa_missing_from_list,
        quality.status_classification_mismatch,
        threats.threatened_unprotected,
    ],
)
def test_taxonomy_text_is_not_broadcast_despite_small_file_size(
    spark, odd_dir, plan_of, job
):
    plan_segments = plan_of(job(spark, odd_dir)).split("taxref.parquet")[:-1]
    nearest_exchanges = [
        re.findall(r"\w*Exchange", segment)[-1] for segment in plan_segments
    ]
    assert nearest_exchanges == ["Exchange"]


def test_cells_are_not_broadcast_despite_small_file_size(spark, tmp_path, plan_of):
    status = {
        "regne": PLANTS,
        "lb_type_statut": NATIONAL_PROTECTION,
        "rq_statut": "long " * 400,
    }
    data_dir = write_tables(
        tmp_path, bdc=[{"ord": n, "cd_ref": n, **status} for n in range(9_000)]
    )
    taxref, bdc, lrn_birds = read_tables(spark, data_dir, "taxref", "bdc", "lrn_birds")
    assert is_estimated_small(bdc) and not fits_broadcast(bdc)
    for df in (
        national.build_flora_list(taxref, bdc),
        national.build_fauna_list(taxref, bdc, lrn_birds),
        trace.plants_with_raw_cells(spark, data_dir),
    ):
        assert "Broadcast" not in plan_of(df)
    assert "SortMergeJoin" in plan_of(
        skew_aware_join(taxref, bdc.select("cd_ref", "rq_statut"), "cd_ref")
    )


def test_unpatched_regions_skip_join_and_names_are_resolved_once(
    spark, odd_dir, plan_of
):
    plan = plan_of(regional.fauna_regional_as_written(spark, odd_dir))
    assert "taxref.parquet" not in plan
    assert "SortMergeJoin" not in plan[: plan.index("bdc.parquet")]


@pytest.mark.parametrize(
    ("job", "scans"),
    [(regional.fauna_regional_as_written, 2), (regional.flora_regional_as_written, 2)],
)
def test_regions_share_scans_and_use_scalable_jvm_operators(
    spark, odd_dir, plan_of, job, scans
):
    plan = plan_of(job(spark, odd_dir))
    assert len(find_register_scans(plan)) == scans
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_status_scopes_avoids_shuffle_for_small_territory_table(
    spark, odd_dir, plan_of
):
    assert "Exchange" not in plan_of(status_scopes(*read_tables(spark, odd_dir, "dep")))


@pytest.mark.parametrize(
    "job", [profiling.review_sample, threats.top_threatened_families]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, job):
    assert re.search("WindowGroupLimit .* Partial", plan_of(job(spark, odd_dir)))


def test_read_department_uses_partition_pruning(spark, odd_dir, tmp_path, plan_of):
    all_rows = to_tuples(
        territory_reports.department_status_lookup(spark, odd_dir, str(tmp_path))
    )
    department_df = territory_reports.read_department(
        Dataset(spark, str(tmp_path)), "Isère"
    )
    assert re.search(r"PartitionFilters: \[[^]]*dep-isere", plan_of(department_df))
    assert_rows(department_df, [row for row in all_rows if row[0] == "Isère"])


def test_department_lookup_partition_count_scales_with_output_size(
    spark, tmp_path, monkeypatch, configure
):
    """Each status fans out to six departments, but no task greatly exceeds the input row count."""
    departments, num_taxa = "abcdef", 2_000
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(territory_reports, "STATUSES_PER_TASK", 500, raising=False)
    status = {"lb_type_statut": REGIONAL_PROTECTION, "lb_adm_tr": "Est"}
    data_dir = write_tables(
        tmp_path,
        dep=[
            {"ord": n, "dep": name, "anc_reg": "Est"}
            for n, name in enumerate(departments)
        ],
        bdc=[{"ord": n, "cd_ref": n, **status} for n in range(num_taxa)],
    )
    with busiest_task(spark) as max_task_metrics:
        lookup_df = territory_reports.department_status_lookup(spark, data_dir)
    flags = (False, True, False, False, None)
    assert_rows(
        lookup_df, [(name, n, *flags) for name in departments for n in range(num_taxa)]
    )
    assert 0 < max_task_metrics["rows"] < 2_750
    assert len(lookup_df.inputFiles()) > 2 * len(departments)


def test_unskewed_fauna_cells_shuffle_once(spark, odd_dir, plan_of):
    cells = regional.fauna_register_cells(
        *read_tables(spark, odd_dir, "bdc", "dep"), ()
    )
    assert plan_of(cells).count("Exchange hashpartitioning") == 1


def test_unskewed_flora_cells_shuffle_once_by_department_and_once_by_region(
    spark, odd_dir, plan_of
):
    cells = regional.build_flora_regions(*read_tables(spark, odd_dir, "bdc", "dep"))
    assert plan_of(cells).count("Exchange hashpartitioning") == 2
