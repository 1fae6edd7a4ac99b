"""Jobs that deduplicate the register and repair errors that have an unambiguous fix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_size, coalesce, col, count, when

from taxaledger.functions.logic import all_matches
from taxaledger.functions.taxa import is_accepted
from taxaledger.operators.graphs import follow_links
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.territories import with_valid_spellings
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_table, read_tables


def drop_duplicate_statuses(bdc: DataFrame) -> DataFrame:
    """Deduplicate on all columns except `ord`, keeping the first row and a count of `copies`."""
    return (
        bdc.groupBy(*bdc.drop("ord").columns)
        .agg(F.min("ord").alias("ord"), count("*").alias("copies"))
        .select(*bdc.columns, "copies")
    )


def deduplicate_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the register without duplicate rows, which would repeat codes in published cells."""
    deduplicated = drop_duplicate_statuses(read_table(spark, data_dir, "bdc"))
    return Dataset(spark, output_dir).replace("cleaned_register", deduplicated)


def repair_statuses(bdc: DataFrame, taxref: DataFrame, dep: DataFrame) -> DataFrame:
    """Resolve synonyms to accepted taxa and fix territory names with exactly one valid spelling.

    No row is dropped or added. `repaired` lists the columns that were changed.
    """
    synonyms = follow_links(taxref, "cd_nom", "cd_ref", is_accepted()).filter(
        col("hops") > 0
    )
    joined = skew_aware_join(
        bdc, synonyms.selectExpr("cd_nom AS cd_ref", "goal"), "cd_ref"
    )
    unique_spelling = when(array_size("spellings") == 1, array_min("spellings"))
    repairs = {
        "cd_ref": coalesce("goal", "cd_ref"),
        "lb_adm_tr": coalesce(unique_spelling, "lb_adm_tr"),
    }
    repaired_cols = all_matches(
        {name: value != col(name) for name, value in repairs.items()}
    )
    return (
        with_valid_spellings(joined, dep)
        .withColumns({**repairs, "repaired": repaired_cols})
        .select(*bdc.columns, "repaired")
    )


def repair_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the repaired register, recovering statuses lost to synonyms or misspellings."""
    repaired = repair_statuses(*read_tables(spark, data_dir, "bdc", "taxref", "dep"))
    return Dataset(spark, output_dir).replace("repaired_register", repaired)
