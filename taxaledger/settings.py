"""Reading the settings of a run from a TOML file; `examples/release.toml` shows the format."""

import tomllib
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from taxaledger.plans.patches import PatchRoute, PatchScope
from taxaledger.sources.delivery import STANDARD_LAYOUT, FileKind

# Release-wide settings. Jobs ignore the ones they do not use.
RELEASE_SETTINGS = ("layout", "routes", "as_written")


def load_settings(path: str) -> dict[str, Any]:
    """Parse a settings file into keyword arguments for a job.

    `[[routes]]` replaces the standard patch routes, `[files.<kind>]` overrides options of the
    standard layout, and all other keys are passed through unchanged.
    """
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    layout = dict(STANDARD_LAYOUT)
    if "routes" in settings:
        settings["routes"] = tuple(
            _parse_route(**entry) for entry in settings["routes"]
        )
        for route in settings["routes"]:
            layout.setdefault(route.patch, FileKind(route.scope.schema))
    for kind, overrides in settings.pop("files", {}).items():
        if kind not in layout:
            raise ValueError(
                f"unknown kind of file {kind}; known are {', '.join(layout)}"
            )
        layout[kind] = _apply_overrides(layout[kind], overrides)
    return {**settings, "layout": layout}


def _parse_route(patch: str, scope: str, **regions_by_level: list[str]) -> PatchRoute:
    region_kwargs = {
        level: tuple(regions) for level, regions in regions_by_level.items()
    }
    return PatchRoute(patch, PatchScope[scope.upper()], **region_kwargs)


def _apply_overrides(kind: FileKind, overrides: Mapping[str, Any]) -> FileKind:
    file_options = {
        key: value
        for key, value in overrides.items()
        if key in ("pattern", "multiline")
    }
    dialect_options = {
        key: value for key, value in overrides.items() if key not in file_options
    }
    return replace(
        kind, dialect=replace(kind.dialect, **dialect_options), **file_options
    )
