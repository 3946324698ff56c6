"""Discovery of built-in jobs: functions that take ``(spark, data_dir)`` and return a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from deskspark import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate):
        return False
    signature = inspect.signature(candidate)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: job
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for name, job in inspect.getmembers(import_module(module.name), _is_job)
    }
