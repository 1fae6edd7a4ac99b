"""End-to-end pipeline from a raw delivery to both published datasets, via reusable staged sources.

The output directory contains the `fauna` and `flora` datasets, plus `staging` with the cleaned
sources and quarantined rows. Every output is fully overwritten, so a failed job can simply be rerun.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from taxaledger.functions.logic import first_match
from taxaledger.operators.frames import union_tables, union_with_source
from taxaledger.operators.joins import skew_aware_join
from taxaledger.plans import ingest, national, regional
from taxaledger.plans.cleaning import drop_duplicate_statuses, repair_statuses
from taxaledger.plans.patches import (
    STAGED_PATCHES,
    STANDARD_ROUTES,
    PatchRoute,
    read_cited_patches,
)
from taxaledger.plans.release import QUARANTINE, STAGING
from taxaledger.sinks.bucketed import per_taxon, stage_by_taxon
from taxaledger.sinks.dataset import Dataset
from taxaledger.sinks.european_csv import parse_record_cells
from taxaledger.sources.delivery import STANDARD_LAYOUT, Delivery, Layout
from taxaledger.sources.tables import read_table
from taxaledger.sources.text_files import split_records
from taxaledger.vocabulary import ANIMALS, PLANTS
from taxaledger.workspace import materialize, run_concurrently

TAXONOMY_QUARANTINE = "taxref_quarantine"

_BUCKETED_TABLES = ("taxref", "bdc")


def validate_names(names: DataFrame) -> DataFrame:
    """Add a quarantine `reason` to names whose id is null or duplicates an earlier line's."""
    position = struct("file_name", "line_no")
    by_id = names.dropna(subset="cd_nom").groupBy("cd_nom")
    duplicates = by_id.agg(
        F.min(position).alias("first"), count("*").alias("lines")
    ).filter("lines > 1")
    reasons = {
        "no_name_id": col("cd_nom").isNull(),
        "repeated_name_id": position != col("first"),
    }
    joined = skew_aware_join(
        names, materialize(duplicates, "repeated-names"), "cd_nom", frequency="lines"
    )
    return joined.select(*names.columns, first_match(reasons).alias("reason"))


def stage_cleaned_sources(
    input_dir: str,
    staging: Dataset,
    layout: Layout,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
) -> None:
    """Read a delivery once and stage its cleaned sources in a directory that any job can read.

    Names are deduplicated by id, keeping the first line. The register is then repaired against
    those names and deduplicated.
    """
    spark = staging.spark
    unbucketed = [ingest.TERRITORIES, ingest.BIRD_LISTS]
    patches = [route.patch for route in routes]
    kinds = [
        *_BUCKETED_TABLES,
        *(kind for source in unbucketed for kind in source.kinds),
        *patches,
    ]
    delivery = Delivery.open(spark, input_dir, kinds, layout)
    staging.replace(QUARANTINE, delivery.unsound_lines())

    def stage_source(source: ingest.Source) -> DataFrame:
        return staging.replace(source.table, source.parse(delivery))

    if patches:
        parse_patches = partial(ingest.parse_cited_patches, kinds=patches)
        unbucketed.append(ingest.Source(STAGED_PATCHES, tuple(patches), parse_patches))
    names, register, dep, *_ = run_concurrently(
        spark,
        lambda: materialize(validate_names(ingest.parse_taxonomy(delivery)), "names"),
        partial(ingest.parse_register, delivery),
        *(partial(stage_source, source) for source in unbucketed),
    )
    staging.replace(TAXONOMY_QUARANTINE, names.dropna(subset="reason"))
    taxref = names.filter("reason IS NULL")
    bdc = drop_duplicate_statuses(
        repair_statuses(register, taxref, dep).drop("repaired")
    )
    stage_by_taxon(staging, {"taxref": taxref, "bdc": materialize(bdc, "cleaned")})


def publish_curated_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
) -> DataFrame:
    """Clean a delivery, publish the fauna and flora datasets, and return their CSV records.

    The fauna `Region` layer has one row per region and taxon, with the patch rows merged.
    """
    root = Dataset(spark, output_dir)
    stage_cleaned_sources(input_dir, root / STAGING, layout, routes)
    merged_regions_job = partial(regional.fauna_regional_merged_patches, routes=routes)
    layer_jobs = {
        ("fauna", national.LIST_LAYER): national.fauna_national_list,
        ("fauna", regional.REGION_LAYER): merged_regions_job,
        ("flora", national.LIST_LAYER): national.flora_national_list,
        ("flora", regional.REGION_LAYER): regional.flora_regional_statuses,
    }

    def publish_layer(name: str, layer: str) -> DataFrame:
        dataset = root / name
        table = layer_jobs[name, layer](
            spark, (root / STAGING).folder.path, dataset.folder.path
        )
        cells = {
            column: col("cells")[index] for index, column in enumerate(table.columns)
        }
        records = split_records(spark, dataset.path(f"{layer}.csv")).filter(
            "first_line > 1"
        )
        return records.withColumn("cells", parse_record_cells("record_text")).select(
            lit(name).alias("dataset"),
            lit(layer).alias("layer"),
            cells.get("region", lit(None)).cast("string").alias("region"),
            cells["cd_ref"].cast("bigint").alias("cd_ref"),
            "record_text",
        )

    return union_tables(
        run_concurrently(spark, *(partial(publish_layer, *key) for key in layer_jobs))
    )


def stage_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
) -> DataFrame:
    """Stage a release's source tables, bucketed by taxon, as the input for downstream jobs.

    Returns `rows` and `taxa` counts per `source` and `kingdom`, computed from the staged tables.
    """
    staging = Dataset(spark, output_dir)
    unbucketed = {
        table: read_table(spark, data_dir, table) for table in ("dep", "lrn_birds")
    }
    unbucketed[STAGED_PATCHES] = read_cited_patches(spark, data_dir, routes)
    run_concurrently(
        spark,
        partial(
            stage_by_taxon,
            staging,
            {t: read_table(spark, data_dir, t) for t in _BUCKETED_TABLES},
        ),
        *(partial(staging.replace, *item) for item in unbucketed.items()),
    )

    def count_rows_per_taxon(df: DataFrame) -> DataFrame:
        return df.groupBy("cd_ref", col("regne").alias("kingdom")).count()

    count_staged = partial(per_taxon, count_rows_per_taxon, spark, staging.folder.path)
    counts = {
        table: union_tables(count_staged(k, table) for k in (ANIMALS, PLANTS))
        for table in _BUCKETED_TABLES
    }
    grouped = union_with_source(counts, "source").groupBy("source", "kingdom")
    return grouped.agg(F.sum("count").alias("rows"), count("cd_ref").alias("taxa"))
