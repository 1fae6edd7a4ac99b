"""Publish all layers of a release atomically, for external readers.

The pointer file `<dataset>/release/CURRENT` names a sibling directory that contains each layer as
Parquet (`Liste`) and CSV (`Liste.csv`). The pointer is updated only after all layers are written,
so readers never see a mix of releases, even if publication is interrupted.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, octet_length, zeroifnull

from taxaledger.operators.frames import union_tables
from taxaledger.plans.checklists import FLORA
from taxaledger.plans.national import LIST_LAYER, build_flora_list
from taxaledger.plans.regional import REGION_LAYER, build_flora_regions, region_order
from taxaledger.sinks import european_csv
from taxaledger.sinks.dataset import POINTER_FILE, Dataset
from taxaledger.sources.tables import read_tables

RELEASE = "release"

# (layer name, DataFrame, CSV sort keys)
Layer = tuple[str, DataFrame, Sequence[Column]]


def flora_layers(taxref: DataFrame, bdc: DataFrame, dep: DataFrame) -> Iterator[Layer]:
    """Yield the national and regional layers of a flora release."""
    yield LIST_LAYER, build_flora_list(taxref, bdc), FLORA.order()
    yield REGION_LAYER, build_flora_regions(bdc, dep), region_order()


def publish_atomically(dataset: Dataset, layers: Iterable[Layer]) -> None:
    """Write every layer as Parquet and CSV, then commit them as a single version."""

    def write_layers(version_path: str) -> None:
        for name, df, sort_keys in layers:
            df.write.parquet(f"{version_path}/{name}")
            stored_df = dataset.spark.read.schema(df.schema).parquet(
                f"{version_path}/{name}"
            )
            european_csv.write(stored_df, sort_keys, f"{version_path}/{name}.csv")

    dataset.write_version(RELEASE, write_layers)


def measure_current_release(dataset: Dataset, layers: Iterable[str]) -> DataFrame:
    """Resolve the pointer as an external reader would and compute metrics per `layer` and `form`.

    `filled_cells` and `text_bytes` exclude `cd_ref`. The Parquet and CSV metrics must match.
    """
    spark = dataset.spark
    release_dir = dataset.folder / RELEASE
    current_dir = (
        release_dir / spark.read.text((release_dir / POINTER_FILE).path).first().value
    )

    def compute_metrics(layer: str, output_format: str, df: DataFrame) -> DataFrame:
        value_columns = df.drop("cd_ref").columns
        return df.agg(
            lit(layer).alias("layer"),
            lit(output_format).alias("form"),
            count("*").alias("row_count"),
            count_distinct("cd_ref").alias("taxa"),
            sum(map(count, value_columns)).alias("filled_cells"),
            sum(zeroifnull(F.sum(octet_length(name))) for name in value_columns).alias(
                "text_bytes"
            ),
        )

    return union_tables(
        compute_metrics(layer, output_format, df)
        for layer in layers
        for output_format, df in (
            ("table", spark.read.parquet((current_dir / layer).path)),
            ("csv", european_csv.read(spark, (current_dir / f"{layer}.csv").path)),
        )
    )


def publish_flora_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both flora layers under one stable path and return the release's metrics."""
    dataset = Dataset(spark, output_dir)
    publish_atomically(
        dataset, flora_layers(*read_tables(spark, data_dir, "taxref", "bdc", "dep"))
    )
    return measure_current_release(dataset, [LIST_LAYER, REGION_LAYER])
