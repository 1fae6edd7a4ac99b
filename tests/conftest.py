"""Fixtures shared by all tests."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from taxaledger.session import build_session
from tests.conditions import large_table_paths, session_settings
from tests.odd_tables import make_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Several tests use accented file names, which Java can handle only in a UTF-8 locale.
    os.environ["LC_ALL"] = "C.UTF-8"
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # The test tables are tiny, so favour fast JVM warm-up over full JIT optimisation.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small source tables with many edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=7))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths for one test."""
    with large_table_paths(spark):
        yield
