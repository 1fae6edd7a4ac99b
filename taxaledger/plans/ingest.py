"""Validate a delivery of text files and load it into typed staging tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_sort,
    coalesce,
    col,
    count_if,
    struct,
    trim,
)

from taxaledger.functions.logic import first_match
from taxaledger.functions.numbers import (
    parse_double,
    is_digits,
    parse_unsigned_integer,
    parse_whole_number,
)
from taxaledger.operators.frames import union_tables, union_with_source
from taxaledger.operators.numbering import add_global_line_numbers
from taxaledger.plans.patches import STAGED_PATCHES, STANDARD_ROUTES
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.delivery import (
    BAD_QUOTING,
    EMPTY_LINE,
    FILE_KEY,
    STANDARD_LAYOUT,
    WRONG_FIELD_COUNT,
    Delivery,
    Layout,
    values_by_file_kind,
)
from taxaledger.sources.schemas import SCHEMAS, SEASONAL_COLUMNS, YEARLY_COLUMNS
from taxaledger.vocabulary import BREEDING, PASSAGE, WINTERING
from taxaledger.workspace import run_concurrently

_PATCH_KINDS = tuple(route.patch for route in STANDARD_ROUTES)
_NUMERIC_COLUMNS = ("cd_nom", "cd_ref", "cd_sup", "habitat")
_SEASON_OF_KIND = {"lrn_n": BREEDING, "lrn_h": WINTERING, "lrn_p": PASSAGE}


def parse_taxonomy(delivery: Delivery) -> DataFrame:
    """Parse the tab-separated taxonomy files, keeping each record's file name and line number."""
    return _typed_records(delivery, "taxref")


def parse_register(delivery: Delivery) -> DataFrame:
    """Parse the comma-separated status register files, numbering rows in source order."""
    return _number_in_source_order(_typed_records(delivery, "bdc"), "bdc")


def parse_territories(delivery: Delivery) -> DataFrame:
    """Parse the department lookup, numbering rows in source order."""
    return _number_in_source_order(_typed_records(delivery, "dep"), "dep")


def parse_bird_lists(delivery: Delivery) -> DataFrame:
    """Union the three national bird red lists, tagged by season and numbered in source order."""
    lists_by_season = {
        season: _typed_records(delivery, kind)
        for kind, season in _SEASON_OF_KIND.items()
    }
    return _number_in_source_order(
        union_with_source(lists_by_season, "season"), "lrn_birds"
    )


def parse_patches(delivery: Delivery, kinds: Sequence[str] = _PATCH_KINDS) -> DataFrame:
    """Parse the regional patches into one table.

    The files are spreadsheet exports, so ids may use scientific notation such as '1e+05'.
    """
    return parse_cited_patches(delivery, kinds).drop("cited_id")


def parse_cited_patches(delivery: Delivery, kinds: Sequence[str]) -> DataFrame:
    """Parse patches like `parse_patches`, also keeping the raw id string as `cited_id`."""
    value_columns = (*YEARLY_COLUMNS, *SEASONAL_COLUMNS)
    patches = {
        kind: delivery.records(kind, ("cd_nom", *value_columns)) for kind in kinds
    }
    id_columns = parse_whole_number("cd_nom").alias("cd_nom"), col("cd_nom").alias(
        "cited_id"
    )
    return union_with_source(patches, "patch").select(
        "file_name", "line_no", "patch", *id_columns, *value_columns
    )


@dataclass(frozen=True)
class Source:
    """Definition of a staging table: its name, input file kinds and parser."""

    table: str
    kinds: tuple[str, ...]
    parse: Callable[[Delivery], DataFrame]


TAXONOMY = Source("taxref", ("taxref",), parse_taxonomy)
REGISTER = Source("bdc", ("bdc",), parse_register)
TERRITORIES = Source("dep", ("dep",), parse_territories)
BIRD_LISTS = Source("lrn_birds", tuple(_SEASON_OF_KIND), parse_bird_lists)


def patch_source(kinds: Sequence[str] = _PATCH_KINDS) -> Source:
    """Return the staging table definition for the given regional patches."""
    return Source(STAGED_PATCHES, tuple(kinds), partial(parse_patches, kinds=kinds))


def stage_sources(
    input_dir: str,
    sources: Sequence[Source],
    dataset: Dataset,
    quarantine_table: str,
    layout: Layout,
) -> list[DataFrame]:
    """Write each source to a table in `dataset`, and malformed lines to `quarantine_table`."""
    kinds = [kind for source in sources for kind in source.kinds]
    delivery = Delivery.open(dataset.spark, input_dir, kinds, layout)
    malformed_lines = delivery.unsound_lines()

    def write_source(source: Source) -> DataFrame:
        return dataset.replace(source.table, source.parse(delivery))

    *staged, _ = run_concurrently(
        dataset.spark,
        *(partial(write_source, source) for source in sources),
        partial(dataset.replace, quarantine_table, malformed_lines),
    )
    return staged


def ingest_taxonomy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Stage the taxonomy files as the table `taxref`, quarantining malformed lines."""
    return _ingest(TAXONOMY, input_dir, Dataset(spark, output_dir), layout)


def ingest_status_register(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Stage the register files as the table `bdc`, quarantining malformed lines."""
    return _ingest(REGISTER, input_dir, Dataset(spark, output_dir), layout)


def ingest_territories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Stage the department lookup as the table `dep`, quarantining malformed lines."""
    return _ingest(TERRITORIES, input_dir, Dataset(spark, output_dir), layout)


def ingest_seasonal_bird_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Stage the national bird red lists as the table `lrn_birds`, quarantining malformed lines."""
    return _ingest(BIRD_LISTS, input_dir, Dataset(spark, output_dir), layout)


def ingest_regional_patches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Stage the regional red-list patches as the table `patches`, quarantining malformed lines."""
    return _ingest(patch_source(), input_dir, Dataset(spark, output_dir), layout)


def validate_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Report each file's malformed lines and missing columns before a release is built from it."""
    delivery = Delivery.open(spark, input_dir, layout=layout)
    fault = col("fault")
    counts = {
        "data_lines": F.count("line_no"),
        "empty_lines": count_if(fault == EMPTY_LINE),
        "bad_quoting": count_if(fault == BAD_QUOTING),
        "wrong_width": count_if(fault == WRONG_FIELD_COUNT),
        "sound_lines": count_if(fault.isNull() & col("line_no").isNotNull()),
    }
    required_columns = values_by_file_kind(
        layout, lambda kind: kind.required_columns, ()
    )
    missing_columns = array_sort(
        array_except(required_columns, coalesce("names", array()))
    )
    report = (
        # Include headers, which have no line number, so that files without data rows also appear.
        union_tables([delivery.data_lines(), delivery.headers])
        .groupBy(*FILE_KEY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(delivery.headers, list(FILE_KEY), "left")
        .select(*FILE_KEY, *counts, missing_columns.alias("missing_columns"))
    )
    return Dataset(spark, output_dir).replace("validation", report)


def repeated_name_ids(
    spark: SparkSession, input_dir: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Find duplicate name ids in a delivery, which would produce duplicate published rows.

    `variants` counts the distinct records per id; above 1, dropping exact duplicates is not enough.
    """
    names = parse_taxonomy(Delivery.open(spark, input_dir, TAXONOMY.kinds, layout))
    source_location = struct("file_name", "line_no")
    return (
        names.dropna(subset="cd_nom")
        .groupBy(*SCHEMAS["taxref"])
        .agg(F.count("*").alias("lines"), F.min(source_location).alias("first"))
        .groupBy("cd_nom")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("variants"),
            F.min("first").alias("first"),
        )
        .filter(col("lines") > 1)
        .select("cd_nom", "lines", "variants", "first.*")
    )


def audit_delivered_numbers(
    spark: SparkSession, input_dir: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Report ids and habitat codes that are not plain digits and may become null during staging.

    `value` is the parsed number, if any. `outcome` classifies it as a whole number (and therefore
    recoverable), a fraction or not a number.
    """
    valid_lines = Delivery.open(spark, input_dir, layout=layout).parsed.filter(
        "fault IS NULL"
    )
    fields = [trim(name).alias(name) for name in _NUMERIC_COLUMNS]
    text, value = col("field_text"), col("value")
    outcome = first_match(
        {"not_a_number": value.isNull(), "whole": value % 1 == 0}, "fraction"
    )
    return (
        valid_lines.unpivot(
            ["file_name", "line_no", "file_kind"], fields, "column_name", "field_text"
        )
        .filter(~text.isin("", "null") & ~is_digits(text))
        .select("file_name", "line_no", "column_name", "file_kind", text)
        .withColumn("value", parse_double(text))
        .withColumn("outcome", outcome)
    )


def _ingest(
    source: Source, input_dir: str, dataset: Dataset, layout: Layout
) -> DataFrame:
    [staged] = stage_sources(
        input_dir, [source], dataset, f"{source.table}_quarantine", layout
    )
    return staged


def _typed_records(delivery: Delivery, kind: str) -> DataFrame:
    types = delivery.layout[kind].columns
    numeric_columns = {
        name: parse_unsigned_integer(name, types[name])
        for name in types
        if types[name] != "string"
    }
    return delivery.records(kind, types).withColumns(numeric_columns)


def _number_in_source_order(records: DataFrame, table: str) -> DataFrame:
    return add_global_line_numbers(records, "ord").select(*SCHEMAS[table])
