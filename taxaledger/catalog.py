"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "plans.release",
    "plans.curated_release",
    "plans.ingest",
    "plans.raw_files",
    "plans.typed_delivery",
    "plans.checklists",
    "plans.national",
    "plans.regional",
    "plans.whole_release",
    "plans.republication",
    "plans.long_cells",
    "plans.field_lists",
    "plans.exports",
    "plans.reconciliation",
    "plans.quality",
    "plans.cleaning",
    "plans.patch_audits",
    "plans.profiling",
    "plans.release_changes",
    "plans.notices",
    "plans.territory_reports",
    "plans.threats",
    "plans.names",
    "plans.lineage",
    "plans.indicator_lists",
    "plans.range_clusters",
    "plans.threat_model",
    "plans.trace",
    "streaming.register",
    "streaming.notices",
    "streaming.publication",
)


def jobs() -> dict[str, Job]:
    """Return the public functions in `JOB_MODULES` that take `spark` first, keyed by name."""
    modules = (import_module(f"taxaledger.{name}") for name in JOB_MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and parameters(member)[:1] == ["spark"]
    }


def parameters(job: Job) -> list[str]:
    """Return the job's parameter names."""
    return list(inspect.signature(job).parameters)


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
