"""Sources laid out by taxon, and the curated release. The delivered lines are made up."""

import re
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from taxaledger.operators import joins
from taxaledger.plans import national, quality, regional, territory_reports, threats
from taxaledger.plans.curated_release import stage_cleaned_sources, stage_release
from taxaledger.sinks.bucketed import (
    ANY_KINGDOM,
    per_taxon,
    read_shards,
    stage_by_taxon,
)
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.delivery import STANDARD_LAYOUT
from taxaledger.sources.tables import read_table
from taxaledger.specs import load_spec_sql
from taxaledger.vocabulary import ANIMALS, PLANTS, REGIONAL_PROTECTION
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.odd_tables import SKEWED_TAXON_ID
from tests.tables import delivery_lines, write_tables

REPORTS = [
    quality.checklist_exclusion_funnel,
    quality.conflicting_red_list_codes,
    quality.flora_overseas_statuses,
    quality.orphan_statuses,
    quality.regional_taxa_missing_from_list,
    quality.status_classification_mismatch,
    territory_reports.current_region_statuses,
    territory_reports.departmental_protection,
    territory_reports.flora_status_sheet,
    threats.regional_versus_national_threat,
    threats.status_coverage_rollup,
    threats.threatened_unprotected,
    threats.top_threatened_families,
]
# These return rows that they have stored, so their plans no longer show the register.
STORED_REPORTS = [
    territory_reports.department_status_lookup,
    territory_reports.region_taxon_order,
    threats.regional_threat_summary,
]


@pytest.fixture(scope="module")
def staged(spark, odd_dir, tmp_path_factory):
    """A copy of a staged folder, of which the session's catalog knows nothing."""
    root = tmp_path_factory.mktemp("staged")
    with pytest.MonkeyPatch.context() as limits:
        limits.setattr(joins, "HOT_KEY_ROWS", 200)
        stage_release(spark, odd_dir, str(root / "first"))
    return shutil.copytree(root / "first", root / "l'été 100%")


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_ordinary_taxa_are_pruned_by_kingdom_and_never_shuffled(
    spark, staged, configure
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    (taxref, bdc), _ = read_shards(spark, str(staged), PLANTS, "taxref", "bdc")
    plan = get_executed_plan(national.build_flora_list(taxref, bdc))
    assert (
        len(re.findall(r"Bucketed: true.*PartitionFilters: [^]]*= Plantae", plan)) == 2
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan

    dep = read_table(spark, str(staged), "dep")
    (animals,), _ = read_shards(spark, str(staged), ANIMALS, "bdc")
    fauna = regional.fauna_register_cells(animals, dep, ())
    flora = regional.build_flora_regions(bdc, dep)
    for cells in (fauna, flora, regional.department_labels(bdc, dep)):
        assert not re.search(
            r"Exchange hashpartitioning\([^)]*cd_ref", get_executed_plan(cells)
        )


def test_the_frequent_taxon_is_still_split(spark, staged):
    (ordinary,), (frequent,) = read_shards(spark, str(staged), ANIMALS, "bdc")
    assert set(to_tuples(frequent.select("cd_ref"))) == {(SKEWED_TAXON_ID,), (None,)}
    assert ordinary.filter(f"cd_ref <=> {SKEWED_TAXON_ID}").isEmpty()
    files = staged.glob(f"bdc/*/kingdom={ANIMALS}/share=frequent/*.parquet")
    assert (
        sum(
            SKEWED_TAXON_ID in pq.ParquetFile(f).read()["cd_ref"].to_pylist()
            for f in files
        )
        == 4
    )
    cells = national.national_cells(frequent, national.FAUNA)
    assert re.search(r"Exchange hashpartitioning\([^)]*block", get_executed_plan(cells))


@pytest.mark.parametrize(
    "job",
    [
        national.fauna_national_list,
        national.flora_national_list,
        regional.fauna_regional_statuses,
        regional.flora_regional_statuses,
    ],
)
def test_the_layout_changes_no_row(spark, odd_dir, staged, job):
    assert_matches_sql(job(spark, str(staged)), odd_dir, load_spec_sql(job.__name__))


def test_the_layout_changes_no_row_of_a_report(spark, odd_dir, staged):
    def check(job):
        assert_matches_sql(
            job(spark, str(staged)), odd_dir, load_spec_sql(job.__name__)
        )

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(check, REPORTS + STORED_REPORTS))


@pytest.mark.parametrize("job", REPORTS)
def test_reports_group_ordinary_taxa_in_their_buckets(spark, staged, configure, job):
    """Spark reads by bucket only where that spares it the first shuffle above the scan."""
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    lines = get_executed_plan(job(spark, str(staged))).splitlines()
    scans = [line for line in lines if "/bdc/" in line and "= frequent" not in line]
    assert scans and all("Bucketed: true" in scan for scan in scans)


@pytest.mark.parametrize("table", ["taxref", "bdc"])
def test_the_shares_of_any_kingdom_hold_every_row_once(spark, odd_dir, staged, table):
    rows = per_taxon(lambda share: share, spark, str(staged), ANY_KINGDOM, table)
    assert_rows(rows, to_tuples(read_table(spark, odd_dir, table)))


def test_other_readers_see_plain_tables(spark, odd_dir, staged):
    assert_rows(
        read_table(spark, str(staged), "bdc"),
        to_tuples(read_table(spark, odd_dir, "bdc")),
    )


def test_empty_tables_and_tables_staged_apart(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    for table in ("taxref", "bdc"):
        stage_by_taxon(dataset, {table: read_table(spark, odd_dir, table).limit(0)})
    assert [
        rows.count() for (rows,) in read_shards(spark, str(tmp_path), PLANTS, "bdc")
    ] == [0, 0]
    [share] = read_shards(spark, str(tmp_path), PLANTS, "taxref", "bdc")
    assert [rows.count() for rows in share] == [0, 0]


def test_cleaning_keeps_first_names_and_drops_rows_that_repair_makes_equal(
    spark, tmp_path
):
    statuses = [(2, "CORSE"), (1, "Corse"), (1, "Ailleurs")]
    files = {
        ("taxref", "é"): ["cd_nom\tcd_ref", "2\t2", "x\t1"],
        ("taxref", "z"): ["cd_nom\tcd_ref", "1\t1", "2\t1", "cut"],
        ("dep", "d"): ["dep;anc_reg;reg", "Sud;Corse;Corse"],
        ("bdc", "b"): [
            "cd_ref,lb_adm_tr,lb_type_statut",
            *(f"{taxon},{place},{REGIONAL_PROTECTION}" for taxon, place in statuses),
        ],
        ("lrr_aura", "p"): ["cd_nom;lrr", "n/a;VU"],
    }
    staging = Dataset(spark, str(tmp_path / "staging"))
    delivery = write_tables(tmp_path, delivery_lines=delivery_lines(files))
    stage_cleaned_sources(delivery, staging, STANDARD_LAYOUT)
    assert_rows(staging.read("taxref").select("cd_nom", "cd_ref"), [(1, 1), (2, 1)])
    register = staging.read("bdc").select("ord", "cd_ref", "lb_adm_tr")
    assert_rows(register, [(1, 1, "Corse"), (3, 1, "Ailleurs")])
    aside = staging.read("taxref_quarantine").select("file_name", "line_no", "reason")
    assert_rows(aside, [("é", 2, "repeated_name_id"), ("é", 3, "no_name_id")])
    assert_rows(
        staging.read("quarantine").select("line_text", "reason"),
        [("cut", "wrong_width")],
    )
    assert_rows(staging.read("patches").select("cd_nom", "cited_id"), [(None, "n/a")])
