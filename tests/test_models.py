"""Tests for models, evaluated on held-out data or against a reference computation."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from taxaledger.plans.indicator_lists import (
    region_similarity,
    suggest_indicators,
    suggest_znieff_regions,
)
from taxaledger.plans.range_clusters import cluster_taxa_by_range
from taxaledger.plans.threat_model import (
    predict_threat,
    build_species_examples,
    threat_score,
)
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_tables
from taxaledger.specs import load_spec_sql
from taxaledger.vocabulary import (
    ZNIEFF_DETERMINANT,
    NATIONAL_RED_LIST,
    REGIONAL_PROTECTION,
)
from tests.compare import assert_rows, run_sql, to_tuples
from tests.tables import make_df, write_tables

LABELS_SQL = """
SELECT cd_ref,
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN cd_ref % 5 = 0 THEN 'test' ELSE 'train' END,
    label
FROM taxref LEFT JOIN (
    SELECT cd_ref, max((code_statut IN ('VU', 'EN', 'CR'))::INTEGER) AS label
    FROM bdc
    WHERE lb_type_statut = 'Liste rouge nationale' AND code_statut IN ('LC', 'NT', 'VU', 'EN', 'CR')
        AND lb_adm_tr IN ('France', 'France métropolitaine')
    GROUP BY cd_ref
) labels USING (cd_ref)
WHERE cd_nom = cd_ref AND rang = 'ES'
"""


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_threat_model_ranks_held_out_species(spark, data_dir, tmp_path, configure):
    scored = predict_threat(spark, data_dir, str(tmp_path))
    assert_rows(scored.drop("score"), to_tuples(run_sql(data_dir, LABELS_SQL)))
    rows = to_tuples(scored)
    assert all(0 <= score <= 1 for *_, score in rows)
    negative_scores, positive_scores = (
        np.array([r[3] for r in rows if r[1:3] == ("test", n)]) for n in (0, 1)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8

    dataset = Dataset(spark, str(tmp_path))
    metrics = dataset.read("threat_model_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)
    saved_model_score = threat_score(dict(to_tuples(dataset.read("threat_model"))))
    examples = build_species_examples(*read_tables(spark, data_dir, "taxref", "bdc"))
    assert_rows(examples.select("cd_ref", "split", "label", saved_model_score), rows)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_rows(predict_threat(spark, data_dir), rows)


def test_predictors_exclude_national_red_list_case_insensitively(spark, odd_dir):
    taxref, bdc = read_tables(spark, odd_dir, "taxref", "bdc")
    uppercased_df = bdc.replace(NATIONAL_RED_LIST, NATIONAL_RED_LIST.upper())
    no_red_list_df = bdc.where(col("lb_type_statut") != NATIONAL_RED_LIST)
    actual, expected = (
        build_species_examples(taxref, df).select("cd_ref", "predictors.*")
        for df in (bdc.union(uppercased_df.subtract(bdc)), no_red_list_df)
    )
    assert_rows(actual, to_tuples(expected))


def test_threat_model_returns_neutral_score_without_labels(spark, tmp_path):
    data_dir = write_tables(tmp_path, taxref=[{"cd_nom": 1, "cd_ref": 1, "rang": "ES"}])
    assert_rows(predict_threat(spark, data_dir), [(1, "unlabelled", None, 0.5)])


def test_threat_model_handles_edge_case_rows(spark, odd_dir):
    scored = predict_threat(spark, odd_dir)
    assert_rows(scored.drop("score"), to_tuples(run_sql(odd_dir, LABELS_SQL)))
    assert all(0 <= score <= 1 for *_, score in to_tuples(scored))


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_clusters_explain_range_variance(spark, request, tables, tmp_path, configure):
    data_dir = request.getfixturevalue(tables)
    taxon_regions_sql = f"""
        SELECT DISTINCT cd_ref, region FROM ({load_spec_sql("statuses_by_region")})
        WHERE matched_level <> 'department' AND cd_ref IS NOT NULL
    """
    ranges = (
        run_sql(data_dir, taxon_regions_sql)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
    )
    profiles = ranges.div(np.sqrt(ranges.sum(axis=1)), axis=0)

    clustered = cluster_taxa_by_range(spark, data_dir, str(tmp_path))
    actual = clustered.toArrow().to_pandas().set_index("cd_ref").sort_index()
    assert actual.regions.to_dict() == ranges.sum(axis=1).to_dict()
    assert set(actual.cluster) == set(range(5))
    assert len(ranges.join(actual.cluster).drop_duplicates()) == len(
        ranges.drop_duplicates()
    )
    by_cluster = profiles.groupby(actual.cluster)
    squared_distances = ((profiles - by_cluster.transform("mean")) ** 2).sum(axis=1)
    assert np.allclose(actual.distance, squared_distances)
    assert (
        squared_distances.sum()
        <= 0.85 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )
    saved_profiles = (
        Dataset(spark, str(tmp_path)).read("cluster_profiles").toArrow().to_pandas()
    )
    centroids = saved_profiles.pivot(
        index="cluster", columns="region", values="mean_entry"
    )
    assert np.allclose(centroids.fillna(0), by_cluster.mean())

    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    reclustered = cluster_taxa_by_range(spark, data_dir)
    assert_rows(reclustered.drop("distance"), to_tuples(clustered.drop("distance")))


@pytest.mark.parametrize("profiles", [2, 6])
def test_cluster_count_is_min_of_distinct_profiles_and_k(spark, tmp_path, profiles):
    dep = [{"ord": n, "anc_reg": f"R{n}"} for n in range(profiles)]
    region_ids = [0] * 200 + list(range(profiles))
    bdc = [
        {
            "ord": n,
            "cd_ref": n,
            "lb_type_statut": REGIONAL_PROTECTION,
            "lb_adm_tr": f"R{region_id}",
        }
        for n, region_id in enumerate(region_ids)
    ]
    actual = to_tuples(
        cluster_taxa_by_range(spark, write_tables(tmp_path, bdc=bdc, dep=dep))
    )
    assert {cluster for _, _, cluster, _ in actual} == set(range(min(profiles, 5)))


def test_suggestions_recover_held_out_indicator_listings(spark, data_dir):
    listings = {
        row[:2]
        for row in to_tuples(run_sql(data_dir, load_spec_sql("indicator_flags")))
        if row[1]
    }
    held_out = set(sorted(listings)[::7])
    bdc, dep, taxref = read_tables(spark, data_dir, "bdc", "dep", "taxref")
    schema = "lb_adm_tr string, cd_ref bigint, lb_type_statut string"
    train_df = make_df(
        spark,
        schema,
        [(*listing, ZNIEFF_DETERMINANT) for listing in listings - held_out],
    )
    register = bdc.where(col("lb_type_statut") != ZNIEFF_DETERMINANT).unionByName(
        train_df, True
    )

    suggestions = to_tuples(suggest_indicators(register, dep, taxref, size=10))
    suggested = {(region, taxon) for region, _, taxon, *_ in suggestions}
    num_regions, num_taxa = (len(set(values)) for values in zip(*listings))
    assert len(suggested) == 10 * num_regions
    assert not suggested & (listings - held_out)
    baseline_precision = len(held_out) / (
        num_regions * num_taxa - len(listings - held_out)
    )
    assert len(suggested & held_out) / len(suggested) >= 8 * baseline_precision


def test_suggests_taxa_listed_by_similar_regions(spark, tmp_path):
    coastal_taxa = range(1, 31)
    mountain_taxa = range(31, 61)
    absent_taxon = 61
    synonym = 62
    taxa_by_region = {
        "Côte nord": [*coastal_taxa, absent_taxon, synonym, None, 1, 1],
        "Côte sud": coastal_taxa[1:],
        "Monts est": mountain_taxa,
        "Monts ouest": mountain_taxa[1:],
        "Nulle part": coastal_taxa,
        None: mountain_taxa,
    }
    listings = [
        (region, taxon) for region, taxa in taxa_by_region.items() for taxon in taxa
    ]
    data_dir = write_tables(
        tmp_path,
        dep=[
            {"ord": n, "anc_reg": region}
            for n, region in enumerate(list(taxa_by_region)[:4])
        ],
        bdc=[
            {
                "ord": n,
                "cd_ref": taxon,
                "lb_type_statut": ZNIEFF_DETERMINANT,
                "lb_adm_tr": region,
            }
            for n, (region, taxon) in enumerate(listings)
        ],
        taxref=[
            *(
                {"cd_nom": taxon, "cd_ref": taxon, "fr": "P"}
                for taxon in [*coastal_taxa, *mountain_taxa]
            ),
            {"cd_nom": absent_taxon, "cd_ref": absent_taxon, "fr": "A"},
            {"cd_nom": synonym, "cd_ref": 1, "fr": "P"},
        ],
    )
    high_score_df = suggest_znieff_regions(spark, data_dir).where(col("score") > 0.5)
    assert_rows(
        high_score_df.select("region", "position", "cd_ref"),
        [("Côte sud", 1, 1), ("Monts ouest", 1, 31)],
    )


def test_models_support_large_number_of_regions(spark, tmp_path):
    count = 1_001
    listings = [
        (taxon, (taxon + offset) % count) for taxon in range(count) for offset in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        dep=[{"ord": n, "anc_reg": f"R{n}"} for n in range(count)],
        bdc=[
            {
                "ord": n,
                "cd_ref": taxon,
                "lb_type_statut": ZNIEFF_DETERMINANT,
                "lb_adm_tr": f"R{region_id}",
            }
            for n, (taxon, region_id) in enumerate(listings)
        ],
        taxref=[
            {"cd_nom": taxon, "cd_ref": taxon, "fr": "P"} for taxon in range(count)
        ],
    )
    overlaps = region_similarity(spark, data_dir).groupBy("shared").count()
    assert_rows(overlaps, [(1, count), (0, count * (count - 3) // 2)])
    assert cluster_taxa_by_range(spark, data_dir).count() == count
    suggested = suggest_znieff_regions(spark, data_dir, size=2).where("region = 'R500'")
    assert_rows(suggested.select("cd_ref"), [(498,), (501,)])
