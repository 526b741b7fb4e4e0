"""Registry of the functions exposed as CLI jobs."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("rollcall.plans", "rollcall.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name. It must accept a session and an input directory."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package_name).__path__, f"{package_name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
