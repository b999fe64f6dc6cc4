"""Catalog of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "cleaning",
    "ingest",
    "profiles",
    "post_stats",
    "interactions",
    "recommendations",
    "graph",
    "estimates",
    "models",
    "replays",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules by name, in definition order."""
    modules = (import_module(f"{__package__}.{module_name}") for module_name in AREAS)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
