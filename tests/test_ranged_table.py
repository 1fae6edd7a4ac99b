"""Tests for range-partitioned tables with shared data files and incremental region publishing."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from taxaledger.plans.republication import (
    republish_fauna_regions,
    build_version_report,
    versioned_regions,
)
from taxaledger.sinks.dataset import Dataset
from taxaledger.sinks.manifest import Manifest
from taxaledger.sinks.ranged_table import RangePartitionedTable
from taxaledger.vocabulary import ANIMALS, PACA, REGIONAL_PROTECTION
from tests.compare import assert_rows, read_current, to_tuples
from tests.conditions import metered
from tests.tables import make_df, write_tables

SCHEMA = "cd_ref bigint, code string"


def make_ranged_table(spark, folder, *partition_cols, rows_per_file=32):
    return RangePartitionedTable(
        Dataset(spark, str(folder)), "t", partition_cols, rows_per_file
    )


def statuses(ids_df):
    return ids_df.select(
        col("id").alias("cd_ref"), sha2(F.hex("id"), 512).alias("remark")
    )


def test_sync_is_atomic_and_rewrites_only_affected_files(spark, tmp_path, monkeypatch):
    old_codes = dict.fromkeys([None, *range(0, 2_000, 2)], "LC")
    new_codes = old_codes | dict.fromkeys(
        [None, -5, 10, 11, 700, 1_200, 1_201, 1_500, 9_999], "EN"
    )
    del new_codes[400]
    table = make_ranged_table(spark, tmp_path)
    table.synchronise(make_df(spark, SCHEMA, old_codes.items()), ["cd_ref"])
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(Manifest, "save", lambda *_: 1 / 0)
        table.synchronise(make_df(spark, SCHEMA, new_codes.items()), ["cd_ref"])
    assert_rows(read_current(tmp_path / "t"), old_codes.items())

    for _ in range(2):
        table.synchronise(make_df(spark, SCHEMA, new_codes.items()), ["cd_ref"])
    v1, v2, v3 = table.history()
    assert len(v1.files) > 50 and len(set(v1.files) - set(v2.files)) <= 7
    assert (v3.number, v3.files) == (3, v2.files)
    assert_rows(read_current(tmp_path / "t"), new_codes.items())
    assert_rows(v1.read(table.folder), old_codes.items())
    assert table.dataset.superseded("t") == [str(tmp_path / "t" / "v000002")]


def test_appends_and_replaces_preserve_rows_and_file_order(
    spark, tmp_path, as_if_large
):
    rng, table, expected = Random(1), make_ranged_table(spark, tmp_path, "region"), []

    def to_df(rows):
        return make_df(spark, "region string, cd_ref bigint, ord bigint", rows)

    for batch_id, regions in enumerate(
        [[], ["b"], ["b", "É", None], ["", "b", "z"], ["b", "É"]] * 2
    ):
        taxa = [None, 7, 7, 7, *rng.sample(range(-50, 50), 3)]
        keys = [(region, taxon) for region in regions for taxon in taxa]
        new_rows = [
            (*key, rng.getrandbits(60))
            for key in keys
            for _ in range(rng.randrange(25))
        ]
        keys_df = make_df(spark, "region string, cd_ref bigint", keys)
        if batch_id % 3 == 2:
            table.replace(keys_df, to_df(new_rows))
            expected = [row for row in expected if row[:2] not in keys]
        else:
            table.append(to_df(new_rows), batch_id)
            table.append(to_df(new_rows), batch_id)
        expected += new_rows
        assert_rows(table.read(keys_df), [row for row in expected if row[:2] in keys])
    assert_rows(table.read(), expected)

    files = table.manifest().files
    assert all(file.low[0] == file.high[0] and file.rows <= 32 for file in files)
    bounds = [
        [(v is not None, v) for v in bound]
        for file in files
        for bound in (file.low, file.high)
    ]
    assert all(earlier <= later for earlier, later in pairwise(bounds))


def test_batch_read_volume_does_not_grow_with_table_size(spark, tmp_path):
    table = make_ranged_table(spark, tmp_path, rows_per_file=2_000)
    rng = Random(2)
    read_volumes = []
    for batch, (start, end) in enumerate(pairwise([0, 20_000, 200_000])):
        table.append(statuses(spark.range(start, end)), 2 * batch)
        sample_df = statuses(
            make_df(spark, "id bigint", zip(rng.sample(range(end), 6)))
        )
        with metered(spark) as metrics:
            table.append(sample_df, 2 * batch + 1)
            assert len(to_tuples(table.read(among=sample_df.select("cd_ref")))) == 12
        read_volumes.append(metrics["read"])
    assert 0 < read_volumes[1] < 2 * read_volumes[0]


def test_read_volume_is_stable_over_fifty_batches(spark, tmp_path):
    """Each batch contains 995 new taxa and late-arriving rows for five existing taxa."""
    table = make_ranged_table(spark, tmp_path, rows_per_file=1_500)
    rng = Random(3)
    read_volumes = []
    table.append(statuses(spark.range(995)), 0)
    for batch_id in range(1, 51):
        num_existing = 995 * batch_id
        taxa = [
            *rng.sample(range(num_existing), 5),
            *range(num_existing, num_existing + 995),
        ]
        batch_df = statuses(make_df(spark, "id bigint", zip(taxa)))
        with metered(spark) as metrics:
            table.append(batch_df, batch_id)
            assert len(to_tuples(table.read(among=batch_df.select("cd_ref")))) >= 1_005
        read_volumes.append(metrics["read"])
    assert 0 < sum(read_volumes[40:]) < 1.5 * sum(read_volumes[10:20])


def test_updated_red_list_rewrites_only_its_region(spark, tmp_path):
    status = {
        "regne": ANIMALS,
        "lb_type_statut": REGIONAL_PROTECTION,
        "code_statut": "P",
    }
    region_taxa = enumerate([(PACA, 1), ("Corse", 1), ("Corse", None)])
    sources = {
        "dep": [{"ord": 1, "anc_reg": PACA}, {"ord": 2, "anc_reg": "Corse"}],
        "taxref": [{"cd_nom": taxon, "cd_ref": taxon} for taxon in (1, 2, 3)],
        "bdc": [
            {"ord": n, "lb_adm_tr": r, "cd_ref": t, **status}
            for n, (r, t) in region_taxa
        ],
    }
    table = versioned_regions(Dataset(spark, str(tmp_path / "fauna")))
    for revision, codes in enumerate(
        [{"1": "LC", "2": "VU"}, {"1": "é", "3": "NT", "9": "CR"}]
    ):
        patch = [
            {"cd_nom": cited_id, "lrr_n": code} for cited_id, code in codes.items()
        ]
        data_dir = write_tables(
            tmp_path / str(revision), **sources, lrr_paca_birds=patch
        )
        report_df = republish_fauna_regions(spark, data_dir, table.dataset.folder.path)
    expected_v1 = [(1, PACA, 2, 3, 5, 2, 0, 0), (1, "Corse", 2, 2, 2, 2, 0, 0)]
    expected_v2 = [(2, PACA, 2, 3, 5, 1, 1, 1), (2, "Corse", 2, 2, 2, 0, 0, 0)]
    assert_rows(report_df, expected_v2)
    assert_rows(build_version_report(table), expected_v1 + expected_v2)
    version_by_region = {
        file.low[0]: file.path.split("/")[0] for file in table.manifest().files
    }
    assert version_by_region == {"Corse": "v000001", PACA: "v000002"}


def test_replace_shuffles_retained_rows_only_once(spark, tmp_path, as_if_large):
    table = make_ranged_table(spark, tmp_path, rows_per_file=4_000)
    df = statuses(spark.range(10_000))
    with metered(spark) as write_metrics:
        table.write(df)
    with metered(spark) as replace_metrics:
        table.replace(df.filter("cd_ref % 100 = 0"), df.filter("cd_ref % 200 = 0"))
    assert_rows(table.read(), to_tuples(df.filter("cd_ref % 200 != 100")))
    assert 0 < replace_metrics["shuffled"] < 1.5 * write_metrics["shuffled"]


def test_replace_handles_taxon_spanning_multiple_files(spark, tmp_path):
    schema = f"{SCHEMA}, ord bigint"
    table = make_ranged_table(spark, tmp_path)
    existing_rows = [
        (taxon, ["LC", None, ""][n % 3], n) for taxon in (None, 7, 8) for n in range(90)
    ]
    keys = [(None, "LC"), (7, None), (7, None), (9, "")]
    new_rows = [(7, None, 1)] * 2
    table.write(make_df(spark, schema, existing_rows))
    table.replace(make_df(spark, SCHEMA, keys), make_df(spark, schema, new_rows))
    assert_rows(
        table.read(), [row for row in existing_rows if row[:2] not in keys] + new_rows
    )
