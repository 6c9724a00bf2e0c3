"""Registry of the jobs available from the command line."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("chartmill.plans", "chartmill.streaming")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a job and return it unchanged. A job takes a session plus an input folder, a work schema or both."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all registered jobs, keyed and sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
