"""Discover the library's jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source"] and not function.__name__.startswith("_")


def discover_jobs() -> dict[str, Job]:
    """Map names to the public functions in ``plans`` and ``streaming`` that require only ``spark`` and ``source``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _is_job(member)
                ):
                    jobs[name] = member
    return jobs
