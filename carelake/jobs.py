"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from carelake.plans import (
    billing,
    build,
    engagement,
    exports,
    graph,
    knowledge,
    loading,
    messages,
    profiles,
    reporting,
    sales,
    scoring,
    service,
)
from carelake.streaming import care, clicks, events, network

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    build,
    loading,
    exports,
    scoring,
    profiles,
    messages,
    knowledge,
    billing,
    sales,
    service,
    engagement,
    reporting,
    graph,
)
_STREAM_MODULES = (events, clicks, care, network)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def jobs() -> dict[str, Job]:
    """Return all jobs by name. Streaming job names are prefixed with ``stream_``."""
    registry = {
        name: job
        for module in _BATCH_MODULES
        for name, job in _discover_jobs(module).items()
    }
    for module in _STREAM_MODULES:
        registry.update(
            (f"stream_{name}", job) for name, job in _discover_jobs(module).items()
        )
    return registry
