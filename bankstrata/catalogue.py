"""Discover the library's jobs so they can be listed and run by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "checks", "analytics", "streaming", "learning")


def jobs() -> dict[str, Job]:
    """Every public function that needs just `(spark, data_dir)`, under a name such as 'analytics.loans.funnel'."""
    jobs_by_name = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            import_module(f"bankstrata.{package}").__path__
        ):
            module = import_module(f"bankstrata.{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs_by_name[f"{package}.{module_info.name}.{name}"] = function
    return jobs_by_name


def summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
