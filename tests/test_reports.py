"""Tests for the report jobs on a small release, with hand-computed expected rows."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from taxaledger.catalog import jobs, parameters
from taxaledger.plans.field_lists import read_field_list
from taxaledger.sinks.dataset import Dataset
from taxaledger.vocabulary import ANIMALS, AURA, ZNIEFF_DETERMINANT, PLANTS
from tests.compare import assert_rows, read_export_text
from tests.small_release import (
    AUVERGNE,
    ECOUVES,
    LRN,
    LRR,
    PN,
    RHONE,
    make_small_release,
)
from tests.tables import write_tables

PATCHED_REGIONS = (RHONE, AUVERGNE)

EXPECTED = {
    "taxonomy_integrity_audit": [
        (1, "unknown_parent", 77),
        (4, "no_parent", None),
        (6, "ref_not_accepted", 2),
        (6, "kingdom_differs", 2),
        (6, "no_name", None),
    ],
    "orphan_statuses": [
        (2, "not_accepted", 1, 1, 1, 14),
        (99, "unknown", None, 1, 1, 16),
    ],
    "status_classification_mismatch": [(5, "classe", "Liliopsida", None, 1)],
    "unmatched_territories": [(ZNIEFF_DETERMINANT, "ecouves", 1, 1, ECOUVES)],
    "conflicting_red_list_codes": [(1, LRN, "France", "VU, EN", "EN", "EN", 2)],
    "checklist_exclusion_funnel": [
        (PLANTS, "listed", 1, 8),
        (PLANTS, "synonym", 1, 1),
        (PLANTS, "presence", 1, 1),
        (ANIMALS, "listed", 2, 5),
        (ANIMALS, "synonym", 1, 0),
    ],
    "regional_taxa_missing_from_list": [
        (5, "rosa  ALBA", "presence", 1),
        (99, None, "unknown", 1),
    ],
    "flora_overseas_statuses": [(1, LRN, "VU, EN", "LC", ("Guyane",), False)],
    "reconcile_register": [
        *((position, "Liste", "published", ()) for position in (1, 2, 3, 4)),
        (5, "Region", "published", (AUVERGNE, RHONE)),
        *((position, "Region", "published", (RHONE,)) for position in (6, 8, 15)),
        *(
            (position, "Region", "published", (ECOUVES,))
            for position in (7, 10, 11, 16)
        ),
        *((position, "Region", "class", ()) for position in (9, 12)),
        (13, "Liste", "class", ()),
        (14, "Region", "territory", ()),
    ],
    "resolve_patch_names": [
        ("lrr_aura", 3, 3, "Lynx lynx", "accepted", 1),
        ("lrr_aura", 7, None, None, "unknown", None),
        ("lrr_paca_birds", None, None, None, "bad_id", None),
        ("lrr_paca_birds", 2, 1, "Rosa alba", "synonym", 1),
    ],
    "regional_red_list_sources": [
        *((region, 3, "all", "CR", "lrr_aura") for region in PATCHED_REGIONS),
        *((region, None, "all", "VU", "lrr_aura") for region in PATCHED_REGIONS),
        (ECOUVES, 3, "all", "VU", "bdc"),
    ],
    "patch_versus_register": [
        (RHONE, 3, "EN", "CR", "differs"),
        (AUVERGNE, 3, None, "CR", "patch_only"),
        *((region, None, None, "VU", "patch_only") for region in PATCHED_REGIONS),
    ],
    "statuses_lost_to_patches": [("lrr_aura_birds", 4, 1, "VU")],
    "patch_name_drift": [
        ("lrn_birds", 4, None, 4, "found", 1),
        ("lrr_aura", 7, 7, None, "lost", 1),
        ("lrr_paca_birds", 2, 2, 1, "moved", 1),
    ],
    "fauna_regional_merged_patches": [
        *((region, 3, None, "CR") for region in PATCHED_REGIONS),
        (ECOUVES, 3, "R1", "VU"),
    ],
    "regional_threat_summary": [
        (RHONE, PLANTS, "Fleurs", 1, 0, 1, 1.0),
        (RHONE, ANIMALS, "Mammifères", 1, 0, 1, 1.0),
        (AUVERGNE, PLANTS, "Fleurs", 1, 1, 0, 0.0),
        (AUVERGNE, ANIMALS, "Oiseaux", 1, 0, 1, 1.0),
        (ECOUVES, ANIMALS, "Mammifères", 1, 0, 1, 1.0),
    ],
    "threatened_unprotected": [
        (RHONE, 3, "Lynx lynx", "EN"),
        (AUVERGNE, 4, "Pica pica", "VU"),
    ],
    "regional_versus_national_threat": [
        (RHONE, 1, "CR", "EN", 1),
        (AUVERGNE, 1, "NT", "EN", -2),
        (AUVERGNE, 4, "VU", "NT", 1),
    ],
    "status_coverage_rollup": [
        (0, None, None, None, None, 3, 2, 1, 1),
        *((depth, PLANTS, None, None, None, 1, 1, 1, 1) for depth in (1, 2, 3)),
        (4, PLANTS, None, None, "Rosaceae", 1, 1, 1, 1),
        (1, ANIMALS, None, None, None, 2, 1, 0, 0),
        *((depth, ANIMALS, "Aves", None, None, 1, 1, 0, 0) for depth in (2, 3)),
        (4, ANIMALS, "Aves", None, "Corvidae", 1, 1, 0, 0),
        (2, ANIMALS, "Mammalia", None, None, 1, 0, 0, 0),
        (3, ANIMALS, "Mammalia", "Carnivora", None, 1, 0, 0, 0),
        (4, ANIMALS, "Mammalia", "Carnivora", "Felidae", 1, 0, 0, 0),
    ],
    "top_threatened_families": [
        (RHONE, 1, "Rosaceae", 1, 1),
        (RHONE, 2, "Felidae", 1, 0),
        (AUVERGNE, 1, "Corvidae", 1, 0),
        (ECOUVES, 1, "Felidae", 1, 0),
    ],
    "taxonomy_release_diff": [
        (2, "became_synonym", 2, 1, ("cd_ref",)),
        (3, "edited", 3, 3, ("nom_vern",)),
        (4, "added", None, 4, ()),
        (5, "became_accepted", 1, 5, ("cd_ref",)),
        (7, "removed", 7, None, ()),
    ],
    "status_release_diff": [
        (1, PN, "France", "remark_changed", "NV1", "NV1", 1, 1),
        (1, LRN, "France", "added", None, "EN, VU", 0, 2),
        (1, LRR, RHONE, "code_changed", "EN", "CR", 1, 1),
        (2, LRN, "France", "withdrawn", "NT", None, 1, 0),
        (7, LRN, "France", "withdrawn", "VU", None, 1, 0),
    ],
    "red_list_transitions": [("NT", "EN", "worse", 1), ("LC", "LC", "same", 1)],
    "rekey_previous_statuses": [
        *((position, 1, "same", 2, True) for position in (1, 4, 5, 6, 7, 8)),
        *((position, 1, "moved", 2, True) for position in (2, 14)),
        *((position, None, "lost", 0, True) for position in (3, 16)),
        *((position, 3, "same", 1, False) for position in (9, 10, 11)),
        *((position, 4, "same", 0, False) for position in (12, 13)),
        (15, 5, "same", 0, False),
    ],
    "flora_list_upsert": [("update", 1, "VU, EN, LC"), ("delete", 2, "NT")],
    "fauna_list_upsert": [("update", 3, "Lynx", None), ("insert", 4, "Rose", "NT")],
    "flora_region_changes": [(RHONE, 1, "lrr", "NT, EN", "NT, CR")],
    "fauna_region_changes": [
        *(
            (region, 3, "lrr", "changed", ("EN",), ("CR",))
            for region in PATCHED_REGIONS
        ),
        *((region, 7, "lrr", "removed", ("VU",), ()) for region in PATCHED_REGIONS),
        *((region, None, "lrr", "added", (), ("VU",)) for region in PATCHED_REGIONS),
    ],
    "synonym_index": [
        (1, "Rosa alba", 1, (2,), "Rosa nivea"),
        (3, "Lynx lynx", 0, (), None),
        (4, "Pica pica", 0, (), None),
        (5, "rosa  ALBA", 0, (), None),
    ],
    "common_name_index": [
        ("rose", 1, 1, 2),
        ("églantine", 1, 2, 1),
        ("lynx", 3, 1, 1),
        ("rose", 4, 1, 2),
    ],
    "ambiguous_names": [("rosa alba", 2, (1, 5), 1, True)],
    "match_cited_names": [
        (1, "wetland", "id", 1, 1),
        (2, "invasive", "full_name", 1, 1),
        (3, "wetland", "name", 2, None),
        (4, "invasive", "none", 0, None),
    ],
    "suggest_name_corrections": [(4, 3, 3, "Lynx lynx", 1)],
    "attach_extra_lists": [(1, "Rosa alba", "Oui", "Oui", 2)],
    "region_taxon_order": [
        (1, AUVERGNE, 1, 1),
        (2, AUVERGNE, 4, 1),
        (3, ECOUVES, 3, 2),
        (4, ECOUVES, 99, 1),
        (5, RHONE, 1, 2),
        (6, RHONE, 3, 1),
        (7, RHONE, 5, 1),
    ],
    "former_region_directory": [
        (RHONE, AURA, ("Ain",), 3, 1, 1),
        (AUVERGNE, AURA, ("Cantal",), 1, 1, 0),
        (ECOUVES, "Ouest", ("Orne",), 1, 2, 1),
    ],
    "statuses_by_region": [
        *((region, 5, "current") for region in PATCHED_REGIONS),
        *((RHONE, position, "former") for position in (6, 9, 15)),
        (RHONE, 8, "department"),
        (AUVERGNE, 12, "former"),
        (ECOUVES, 10, "former"),
        *((ECOUVES, position, "current") for position in (11, 16)),
    ],
    "departmental_protection": [
        ("Orne", ECOUVES, "Ouest", 1, "Orne : P1", "cueillette", 1)
    ],
    "department_status_lookup": [
        ("Ain", 1, True, False, False, True, "CR"),
        ("Ain", 3, False, False, False, False, "EN"),
        ("Ain", 5, False, True, False, False, None),
        ("Cantal", 1, True, False, False, False, "NT"),
        ("Cantal", 4, False, False, False, False, "VU"),
        ("Orne", 1, True, False, True, False, None),
        ("Orne", 3, False, True, False, False, "VU"),
        ("Orne", 99, False, False, False, False, None),
    ],
    "flora_status_sheet": [(1, "Rosa alba", True, "EN", (), (RHONE,), (RHONE,))],
    "current_region_statuses": [
        (AURA, 1, 2, 0, 1, 2, "NT", "CR"),
        (AURA, 3, 2, 0, 0, 1, "EN", "EN"),
        (AURA, 4, 2, 0, 0, 1, "VU", "VU"),
        (AURA, 5, 2, 1, 0, 0, None, None),
        ("Ouest", 3, 1, 1, 0, 1, "VU", "VU"),
        ("Ouest", 99, 1, 0, 0, 0, None, None),
    ],
    "regional_field_lists": [
        (RHONE, 1, "NV1", None, None, "NT, CR", "Oui"),
        (AUVERGNE, 1, "NV1", None, None, "NT", None),
        (ECOUVES, 1, "NV1", None, "Orne : P1", None, None),
        *((region, 3, None, None, None, "CR", None) for region in PATCHED_REGIONS),
        (ECOUVES, 3, None, None, None, "VU", None),
        *(
            (region, 4, None, "NT", None, None, None)
            for region in (*PATCHED_REGIONS, ECOUVES)
        ),
    ],
}

# For wide results, the subset of columns that EXPECTED covers.
COLUMNS = {
    "reconcile_register": "ord layer fate regions",
    "fauna_regional_merged_patches": "region cd_ref pr lrr",
    "rekey_previous_statuses": "ord new_cd_ref outcome successors needs_review",
    "flora_list_upsert": "change cd_ref lrn",
    "fauna_list_upsert": "change cd_ref nom_vern lrn_n",
    "statuses_by_region": "region ord matched_level",
    "regional_field_lists": "region cd_ref pn lrn_n pd lrr znieff",
}


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    return Dataset(spark, str(tmp_path_factory.mktemp("reports")))


@pytest.fixture(scope="module")
def results(spark, dataset, tmp_path_factory):
    """Run the jobs concurrently, since query planning dominates runtime on small inputs."""
    data_dir = write_tables(tmp_path_factory.mktemp("small"), **make_small_release())

    def run_job(name):
        job = jobs()[name]
        output_args = (
            [(dataset / name).folder.path] if "output_dir" in parameters(job) else []
        )
        return (
            job(spark, data_dir, *output_args)
            .select(*COLUMNS.get(name, "*").split())
            .toArrow()
        )

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(results, name):
    assert_rows(results[name].result(), EXPECTED[name])


def test_unresolved_rows_are_written_to_review_and_quarantine_tables(results, dataset):
    review_df = (dataset / "match_cited_names").read("to_review")
    assert_rows(review_df.select("entry_id", "matched_by"), [(3, "name"), (4, "none")])
    quarantine_df = (dataset / "fauna_regional_merged_patches").read("patch_quarantine")
    assert_rows(
        quarantine_df.select("patch", "cited_id", "reason"),
        [("lrr_aura", "7", "unknown_name"), ("lrr_paca_birds", "n/a", "unusable_id")],
    )


def test_each_region_has_its_own_field_list(results, dataset):
    field_lists = dataset / "regional_field_lists"
    region_df = read_field_list(field_lists, ECOUVES)
    assert_rows(region_df.select("cd_ref", "pr"), [(1, None), (3, "R1"), (4, None)])
    [region_dir] = Path(field_lists.path("field_lists.csv")).glob("*ecouves*")
    assert [
        line.split(";")[:2] for line in read_export_text(region_dir).splitlines()
    ] == [
        ['"REGION"', '"CD_REF"'],
        *([f'"{ECOUVES}"', taxon] for taxon in "431"),
    ]
