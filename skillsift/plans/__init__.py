"""Predefined pipelines over the collector's dataset: ``plan(spark, data_dir) -> DataFrame``.

A plan only connects the dataset's tables to the library. Any output is written to a new directory
under ``spark.checkpoint.dir``, so plans can run on any dataset without modifying existing data.
Scheduled workloads call :mod:`skillsift.jobs` or :mod:`skillsift.streaming` with their own paths
instead.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "build",
    "collection",
    "quality",
    "maintenance",
    "search",
    "skills",
    "market",
    "discovery",
    "live",
    "steps",
)


def get_all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions keyed by name and ordered by area."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
