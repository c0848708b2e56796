"""The jobs that the command line can run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PACKAGES = ("starmart.plans", "starmart.models")
_job_registry: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """List a function of a session and an input folder that returns a table."""
    if (
        _job_registry.setdefault(function.__name__, function).__module__
        != function.__module__
    ):
        raise ValueError(f"there is already a job named {function.__name__}")
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by its function's name, grouped by module."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items(), key=lambda entry: entry[1].__module__))
