"""Compact per-region lists of animals and plants with their status codes, for fieldwork."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    map_from_entries,
    map_keys,
    nvl2,
    sha1,
    struct,
    substring,
    try_element_at,
)

from taxaledger.functions.constants import constant_array
from taxaledger.functions.text import fold_name
from taxaledger.operators.frames import union_with_source
from taxaledger.operators.joins import shuffle_join
from taxaledger.operators.territories import region_names
from taxaledger.plans.national import build_fauna_list, build_flora_list
from taxaledger.plans.patches import (
    STANDARD_ROUTES,
    PatchRoute,
    read_patches,
    resolve_names,
)
from taxaledger.plans.regional import build_flora_regions, merge_fauna_regions
from taxaledger.sinks import european_csv
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_tables
from taxaledger.vocabulary import ANIMALS, PLANTS

FIELD_LISTS = "field_lists"

_NAME_COLUMNS = ("cd_ref", "regne", "groupe", "lb_nom", "nom_vern")
_NATIONAL_COLUMNS = ("pn", "lrn", "lrn_n", "lrn_h", "lrn_p", "dh", "do")
_REGIONAL_COLUMNS = ("pr", "pd", "lrr", "lrr_n", "lrr_h", "lrr_p", "znieff")


def build_field_lists(
    taxa: DataFrame, statuses: DataFrame, dep: DataFrame
) -> DataFrame:
    """Return one row per region and checklist taxon with a national or regional status there.

    Taxa are joined to their regional `statuses` before being exploded by region, so the result,
    which is many times larger than the inputs, is never shuffled for the join.
    """
    entry = struct("region", struct(*_REGIONAL_COLUMNS))
    by_region = (
        statuses.dropna("all", subset=list(_REGIONAL_COLUMNS))
        .groupBy("cd_ref", "regne")
        .agg(map_from_entries(collect_list(entry)).alias("by_region"))
    )
    all_regions = constant_array(region_names(dep), "string")
    taxon_regions = nvl2(
        coalesce(*_NATIONAL_COLUMNS), all_regions, map_keys("by_region")
    )
    return (
        shuffle_join(
            taxa.select(*_NAME_COLUMNS, *_NATIONAL_COLUMNS),
            by_region,
            ["cd_ref", "regne"],
        )
        .withColumn("region", explode(taxon_regions))
        .withColumn("local", try_element_at("by_region", "region"))
        .select("region", *_NAME_COLUMNS, *_NATIONAL_COLUMNS, "local.*")
    )


def regional_field_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
) -> DataFrame:
    """Publish the field lists partitioned by region, as a table and as CSVs sorted by name."""
    sources = read_tables(spark, data_dir, "taxref", "bdc", "dep", "lrn_birds")
    taxref, bdc, dep, lrn_birds = sources
    patches = resolve_names(read_patches(spark, data_dir, routes), taxref).dropna(
        subset="cd_ref"
    )
    taxa = {
        ANIMALS: build_fauna_list(taxref, bdc, lrn_birds),
        PLANTS: build_flora_list(taxref, bdc),
    }
    statuses = {
        ANIMALS: merge_fauna_regions(bdc, dep, patches, routes),
        PLANTS: build_flora_regions(bdc, dep),
    }
    field_lists = build_field_lists(
        union_with_source(taxa, "regne"), union_with_source(statuses, "regne"), dep
    )

    dataset = Dataset(spark, output_dir)
    with_partition_key = field_lists.withColumn(
        "folder", _partition_dir_name(col("region"))
    )
    published = dataset.replace(FIELD_LISTS, with_partition_key, ["folder"])
    order_by = [
        asc_nulls_last(name) for name in ("regne", "groupe", "lb_nom", "cd_ref")
    ]
    write_csv = partial(european_csv.write_groups, published, "folder", order_by)
    dataset.write_version(f"{FIELD_LISTS}.csv", write_csv)
    return published.drop("folder")


def read_field_list(dataset: Dataset, region: str) -> DataFrame:
    """Read one region's published field list, scanning only its partition."""
    df = dataset.read(FIELD_LISTS)
    return df.filter(col("folder") == _partition_dir_name(lit(region))).drop("folder")


def _partition_dir_name(region: Column) -> Column:
    """Build a portable directory name. The hash suffix prevents accent and case collisions."""
    return concat_ws(
        "-", lit("region"), fold_name(region), substring(sha1(region), 1, 10)
    )
