"""Tests that sketches and samples stay within their error bounds, using exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from taxaledger.plans import profiling
from tests.compare import assert_rows, to_tuples
from tests.tables import write_tables


@pytest.fixture(params=["sample release", "awkward rows"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "awkward rows" else str(data_root / "sf0.01")


@pytest.fixture
def register(data_dir):
    return pq.read_table(f"{data_dir}/bdc.parquet").to_pylist()


def test_approx_taxa_per_territory(spark, data_dir, register):
    taxa_by_group = defaultdict(list)
    for row in register:
        taxon = row["cd_ref"]
        status_type = row["lb_type_statut"]
        territory = row["lb_adm_tr"]
        if None not in (taxon, status_type, territory):
            taxa_by_group["type_territory", status_type, territory].append(taxon)
            taxa_by_group["type", status_type, None].append(taxon)
            taxa_by_group["territory", None, territory].append(taxon)
            taxa_by_group["all", None, None].append(taxon)

    actual = to_tuples(profiling.approx_taxa_per_territory(spark, data_dir))
    assert Counter(row[:4] for row in actual) == Counter(
        (*k, len(v)) for k, v in taxa_by_group.items()
    )
    for *group, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(taxa_by_group[tuple(group)])), rel=0.05, abs=3
        )


def test_approx_remark_lengths(spark, data_dir, register):
    sizes = defaultdict(list)
    for row in register:
        if row["rq_statut"]:
            sizes[row["lb_type_statut"]].append(len(row["rq_statut"].encode()))

    actual = to_tuples(profiling.approx_remark_lengths(spark, data_dir))
    assert {row[:4] for row in actual} == {
        (k, len(v), sum(v), max(v)) for k, v in sizes.items()
    }
    for status_type, count, _, _, *quantiles in actual:
        sorted_sizes = sorted(sizes[status_type])
        tolerance = 0.002 * count + 1
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_sizes, size) + 1
            max_rank = bisect_right(sorted_sizes, size)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_frequent_remarks(actual, counts):
    total = counts.total()
    assert {text for text, _, _ in actual} >= {
        t for t, n in counts.items() if n >= 0.005 * total
    }
    for text, size, estimate in actual:
        assert counts[text] >= 0.004 * total
        assert size == len(text.encode())
        assert abs(estimate - counts[text]) <= 0.001 * total


def test_approx_frequent_remarks(spark, data_dir, register):
    counts = Counter(row["rq_statut"] for row in register if row["rq_statut"])
    assert_frequent_remarks(
        to_tuples(profiling.approx_frequent_remarks(spark, data_dir)), counts
    )


def test_approx_frequent_remarks_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = Counter({"écrit 🌿": 30_000, "just in": 500, "just out": 399})
    counts.update(f"unique {n}" for n in range(100_000 - counts.total()))
    rows = ({"ord": n, "rq_statut": text} for n, text in enumerate(counts.elements()))
    single_file_dir = write_tables(tmp_path / "one", bdc=rows)
    spark.read.parquet(f"{single_file_dir}/bdc.parquet").repartition(6).write.parquet(
        str(tmp_path / "bdc.parquet")
    )
    assert_frequent_remarks(
        to_tuples(profiling.approx_frequent_remarks(spark, str(tmp_path))), counts
    )


def test_stratified_sample_is_complete_uniform_and_deterministic(
    spark, data_dir, register, tmp_path
):
    strata = defaultdict(list)
    for row in sorted(register, key=lambda row: row["ord"]):
        strata[row["regne"], row["lb_type_statut"]].append(row["ord"])
    by_position = {row["ord"]: row for row in register}

    sample = profiling.review_sample(spark, data_dir)
    sampled_rows = to_tuples(sample)
    expected_counts = {stratum: min(25, len(rows)) for stratum, rows in strata.items()}
    assert Counter(row[1:3] for row in set(sampled_rows)) == expected_counts
    relative_ranks = []
    for *source_values, stratum_size, weight in sampled_rows:
        stratum = strata[source_values[1], source_values[2]]
        assert source_values == [
            by_position[source_values[0]][name] for name in sample.columns[:-2]
        ]
        assert (stratum_size, weight) == (
            len(stratum),
            len(stratum) / min(25, len(stratum)),
        )
        if stratum_size > 25:
            relative_ranks.append(
                (stratum.index(source_values[0]) + 0.5) / stratum_size
            )
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )
    assert_rows(
        profiling.review_sample(spark, write_tables(tmp_path, bdc=register[::-1])),
        sampled_rows,
    )
