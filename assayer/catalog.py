"""Registration and discovery of the built-in jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import TypeVar

from pyspark.sql import DataFrame

from assayer import plans

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job. It must accept a SparkSession and a source directory."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in `assayer.plans`, keyed by name and sorted by module."""
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda entry: entry[1].__module__))


def summary(function: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(function).splitlines()[0]
