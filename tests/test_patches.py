"""Tests for routing each region to a patch or to the status register."""

import pytest
from pyspark.sql.functions import col

from taxaledger.plans import patch_audits, trace
from taxaledger.plans.patches import (
    STANDARD_ROUTES,
    PatchRoute,
    PatchScope,
    patch_for_region,
)
from taxaledger.vocabulary import ANIMALS, BIRDS, PACA, REGIONAL_RED_LIST
from tests.compare import assert_rows, to_tuples
from tests.tables import make_df, write_tables


def test_region_uses_first_matching_route_in_scope(spark):
    routes = [
        PatchRoute("other scope", PatchScope.LAND_VERTEBRATES, regions=("A", "C")),
        PatchRoute("local", PatchScope.BIRDS, regions=("A",)),
        PatchRoute("merged", PatchScope.BIRDS, current_regions=("AB",)),
    ]
    regions = make_df(
        spark, "region string, current_region string", zip("ABC", ["AB", "AB", None])
    )
    actual = regions.select("region", patch_for_region(routes, PatchScope.BIRDS))
    assert_rows(actual, [("A", "local"), ("B", "merged"), ("C", None)])


@pytest.mark.parametrize("routes", [(), STANDARD_ROUTES[1:2]], ids=["none", "one"])
def test_inactive_patch_overrides_no_statuses(spark, odd_dir, routes):
    is_active = col("patch").isin("lrn_birds", *(route.patch for route in routes))
    expected = patch_audits.statuses_lost_to_patches(spark, odd_dir).filter(is_active)
    assert_rows(
        patch_audits.statuses_lost_to_patches(spark, odd_dir, routes),
        to_tuples(expected),
    )


def test_all_assessments_come_from_register_without_patches(spark, odd_dir):
    sources = patch_audits.regional_red_list_sources(spark, odd_dir, routes=())
    assert_rows(
        sources.select("origin", "season").distinct(), [("bdc", "all"), ("bdc", "N")]
    )


def test_bird_rows_come_from_one_source_per_region(spark, tmp_path):
    bird = {
        "cd_ref": 1,
        "regne": ANIMALS,
        "classe": BIRDS,
        "lb_type_statut": REGIONAL_RED_LIST,
    }
    regions = list(enumerate([PACA, "Nord"]))
    data_dir = write_tables(
        tmp_path,
        dep=[{"ord": n, "anc_reg": name} for n, name in regions],
        bdc=[
            {"ord": n, "lb_adm_tr": name, "code_statut": "LC", **bird}
            for n, name in regions
        ],
        taxref=[{"cd_nom": 1, "cd_ref": 1}],
        lrr_paca_birds=[{"cd_nom": "1.0", "lrr_n": "EN"}],
    )
    actual = trace.bird_rows_by_source(spark, data_dir).select(
        "region", "cd_ref", "source", "lrr_n"
    )
    assert_rows(
        actual, [(PACA, 1, "lrr_paca_birds", "EN"), ("Nord", 1, "register", "LC")]
    )
