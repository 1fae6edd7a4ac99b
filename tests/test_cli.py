"""Tests for the CLI and its settings files."""

from pathlib import Path

import pytest

from taxaledger.catalog import jobs
from taxaledger.cli import main
from taxaledger.plans.patches import PatchRoute, PatchScope
from taxaledger.settings import load_settings
from taxaledger.sinks.dataset import Dataset


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(jobs())


def test_run_publishes_report_under_job_name(spark, odd_dir, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    output_dir = str(tmp_path / "reports")
    settings_path.write_text("families = 1\nas_written = true\n")
    io_args = ["--input", odd_dir, "--output", output_dir]
    main(["run", "top_threatened_families", *io_args, "--settings", str(settings_path)])

    dataset = Dataset(spark, output_dir)
    assert {
        row.position for row in dataset.read("top_threatened_families").collect()
    } == {1}
    assert dataset.path("top_threatened_families") in capsys.readouterr().out


def test_loads_example_settings():
    settings = load_settings(Path(__file__).parents[1] / "examples" / "release.toml")
    layout = settings["layout"]
    assert settings["routes"][-1] == PatchRoute(
        "lrr_brittany_birds", PatchScope.BIRDS, ("Bretagne",)
    )
    assert "lrr_n" in layout["lrr_brittany_birds"].required_columns
    assert layout["bdc"].multiline and layout["bdc"].dialect.undouble_quotes
    assert layout["lrr_paca_birds"].dialect.delimiter == ","


def test_load_settings_rejects_unknown_file_kind(tmp_path):
    (tmp_path / "settings.toml").write_text('files.taxrf.pattern = "*.txt"')
    with pytest.raises(ValueError, match="taxrf"):
        load_settings(tmp_path / "settings.toml")
