"""Release jobs that ingest the delivered text files and publish `Liste` and `Region`.

Both layers are written to one output dataset, as tables and as CSV. Its `staging` directory
contains the typed source tables and quarantined lines. Every output is fully overwritten, so a job
can safely be rerun after a failure at any step.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from taxaledger.operators.frames import union_with_source
from taxaledger.plans.checklists import FAUNA, FLORA
from taxaledger.plans.ingest import (
    BIRD_LISTS,
    REGISTER,
    TAXONOMY,
    TERRITORIES,
    patch_source,
    stage_sources,
)
from taxaledger.plans.national import LIST_LAYER, build_fauna_list, build_flora_list
from taxaledger.plans.patches import STANDARD_ROUTES, PatchRoute, resolve_names
from taxaledger.plans.regional import (
    REGION_LAYER,
    build_fauna_regions,
    build_flora_regions,
    fauna_region_order,
    region_order,
)
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.delivery import STANDARD_LAYOUT, Layout
from taxaledger.sources.text_files import split_records
from taxaledger.workspace import run_concurrently

STAGING = "staging"
QUARANTINE = "quarantine"


def fauna_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    routes: Sequence[PatchRoute] = STANDARD_ROUTES,
    as_written: bool = False,
) -> DataFrame:
    """Build and publish the fauna dataset from a delivery and return the exported records."""
    dataset = Dataset(spark, output_dir)
    sources = [TAXONOMY, REGISTER, TERRITORIES, BIRD_LISTS]
    if routes:
        sources.append(patch_source([route.patch for route in routes]))
    staged = stage_sources(input_dir, sources, dataset / STAGING, QUARANTINE, layout)
    taxref, bdc, dep, lrn_birds, *raw_patches = staged
    patches = resolve_names(raw_patches[0], taxref) if raw_patches else None

    build_national = partial(build_fauna_list, taxref, bdc, lrn_birds)
    build_regional = partial(build_fauna_regions, bdc, dep, patches, routes, as_written)
    layers = {
        LIST_LAYER: (build_national, FAUNA.order()),
        REGION_LAYER: (build_regional, fauna_region_order()),
    }
    return _publish(dataset, layers)


def flora_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    as_written: bool = False,
) -> DataFrame:
    """Build and publish the flora dataset from a delivery and return the exported records."""
    dataset = Dataset(spark, output_dir)
    sources = [TAXONOMY, REGISTER, TERRITORIES]
    taxref, bdc, dep = stage_sources(
        input_dir, sources, dataset / STAGING, QUARANTINE, layout
    )

    build_national = partial(build_flora_list, taxref, bdc)
    build_regional = partial(build_flora_regions, bdc, dep, as_written)
    layers = {
        LIST_LAYER: (build_national, FLORA.order()),
        REGION_LAYER: (build_regional, region_order()),
    }
    return _publish(dataset, layers)


def _publish(
    dataset: Dataset, layers: Mapping[str, tuple[Callable[[], DataFrame], list[Column]]]
) -> DataFrame:
    """Build and publish the layers concurrently and return their CSV records without headers."""

    def publish_layer(name: str) -> DataFrame:
        build_layer, sort_order = layers[name]
        dataset.publish(name, build_layer(), sort_order)
        return split_records(dataset.spark, dataset.path(f"{name}.csv"))

    exports = run_concurrently(
        dataset.spark, *(partial(publish_layer, name) for name in layers)
    )
    records = union_with_source(dict(zip(layers, exports)), "layer")
    return records.filter("first_line > 1").select("layer", "record_text")
