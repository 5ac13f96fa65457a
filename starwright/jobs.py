"""Discover jobs: public functions whose first two parameters are ``spark`` and ``source_dir``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "quality", "incremental", "reports", "streaming", "learning")


@cache
def all_jobs() -> dict[str, Job]:
    """Return all public ``(spark, source_dir, ...)`` functions, keyed by name, in package order."""
    packages = (import_module(f"starwright.{name}") for name in JOB_PACKAGES)
    modules = (
        import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def get_job_options(job: Job) -> dict[str, object]:
    """Return the job's parameters after ``spark`` and ``source_dir``, with their defaults."""
    parameters = list(inspect.signature(job).parameters.values())
    return {parameter.name: parameter.default for parameter in parameters[2:]}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring as plain text."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
