"""Tests for dataset publishing and CSV exports."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from taxaledger.sinks import european_csv
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.text_files import read_records
from taxaledger.workspace import new_temp_path, get_checkpoint_dir
from tests.compare import assert_rows, read_export_text, to_tuples
from tests.tables import make_df


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "jeu (été)"))


def test_export_matches_expected_csv_text(spark, dataset):
    schema = "id bigint, a string, b string, c string, share double, flag boolean"
    rows = [(2**62, "", " x;\n", "é", 2.0, None), (1, 'a"b', None, "NA", 1.5, True)]
    assert read_export_text(
        dataset.export("t", make_df(spark, schema, rows), ["id"])
    ) == (
        '"ID";"A";"B";"C";"SHARE";"FLAG"\n'
        '1;"a""b";NA;"NA";1,5;TRUE\n'
        '4611686018427387904;"";" x;\n";"é";2;NA\n'
    )


def test_empty_export_includes_header(spark, dataset):
    assert read_export_text(dataset.export("t", spark.range(0), ["id"])) == '"ID"\n'


def test_multipart_export_is_globally_sorted_and_round_trips(
    spark, dataset, as_if_large, configure
):
    texts = ["plain", "\n", '"\n1;"x"\r\n', "a\n\n" * 90]
    df = make_df(
        spark, "id bigint, text string", [(n, texts[n % 4]) for n in range(200)]
    )
    records = ['"ID";"TEXT"'] + [
        '{};"{}"'.format(n, texts[n % 4].replace('"', '""')) for n in range(200)
    ]
    path = dataset.export("t", df.repartition(5), ["id"])
    assert len(list(Path(path).glob("part-*"))) > 1
    assert read_export_text(path) == "\n".join(records) + "\n"

    configure({"spark.sql.files.maxPartitionBytes": 1000})
    assert_rows(
        read_records(spark, path).select("record_no", "record_text"),
        enumerate(records, 1),
    )
    assert_rows(
        european_csv.read(spark, path), [(str(n), text) for n, text in to_tuples(df)]
    )


def test_replacing_one_table_keeps_the_others(spark, dataset):
    dataset.replace("kept", spark.range(2))
    dataset.publish("replaced", spark.range(5), ["id"])
    first_version = dataset.path("replaced")
    dataset.publish("replaced", spark.range(7, 8), ["id"])

    assert dataset.names() == ["kept", "replaced", "replaced.csv"]
    assert_rows(dataset.read("kept"), [(0,), (1,)])
    assert_rows(dataset.read("replaced"), [(7,)])
    assert read_export_text(dataset.path("replaced.csv")) == '"ID"\n7\n'
    assert dataset.superseded("replaced") == [first_version]
    assert (
        Path(dataset.folder.path, "replaced.csv", "CURRENT").read_text() == "v000002\n"
    )


def test_failed_write_preserves_previous_version(spark, dataset):
    dataset.replace("t", spark.range(1))
    failing_col = when(col("id") < 90, col("id")).otherwise(
        raise_error("lost executor")
    )
    with pytest.raises(Exception, match="lost executor"):
        dataset.replace("t", spark.range(100).select(failing_col.alias("id")))
    assert_rows(dataset.read("t"), [(0,)])


def test_uncommitted_version_is_not_visible_to_readers(spark, dataset):
    def write_then_crash(path):
        spark.range(100).write.parquet(path)
        raise SystemExit

    with pytest.raises(SystemExit):
        dataset.write_version("t", write_then_crash)
    assert not dataset.has("t")
    with pytest.raises(FileNotFoundError):
        dataset.read("t")

    dataset.replace("t", spark.range(1))
    assert_rows(dataset.read("t"), [(0,)])


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    run_dir = Path(get_checkpoint_dir(spark), f"run-{spark.sparkContext.applicationId}")
    assert Path(new_temp_path(spark, "rows")).parent == run_dir


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
