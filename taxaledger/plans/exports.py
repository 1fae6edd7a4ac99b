"""Export the full register as a spreadsheet CSV or a compact, dictionary-encoded table."""

from pyspark.sql import DataFrame, SparkSession

from taxaledger.operators.encoding import build_dictionaries, encode
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_table
from taxaledger.sources.text_files import read_records

# Maps each categorical column of the register to the column holding its encoded level.
LEVEL_COLUMNS = {
    "lb_type_statut": "type_level",
    "lb_adm_tr": "territory_level",
    "code_statut": "code_level",
    "rq_statut": "remark_level",
}


def export_register_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the register to `register.csv` in source order and return the records read back."""
    bdc = read_table(spark, data_dir, "bdc")
    path = Dataset(spark, output_dir).export("register", bdc, ["ord"])
    return read_records(spark, path).select("record_no", "record_text")


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dictionary-encoded register along with its `dictionaries` table."""
    bdc = read_table(spark, data_dir, "bdc")
    dataset = Dataset(spark, output_dir)
    dictionaries = dataset.replace(
        "dictionaries",
        build_dictionaries(bdc, list(LEVEL_COLUMNS)),
        partition_by=["column"],
    )
    encoded = encode(bdc, dictionaries, LEVEL_COLUMNS)
    return dataset.replace(
        "encoded", encoded.select("ord", "cd_ref", *LEVEL_COLUMNS.values())
    )
