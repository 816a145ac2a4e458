"""Registry of the queries that run on a snapshot directory, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "maintenance",
    "audits",
    "reports",
    "spatial",
    "streaming",
    "models",
    "steps",
)


def snapshot_queries(*subpackages: str) -> dict[str, Query]:
    """Collect public functions from the ``queries`` module of each subpackage (default: all)."""
    queries = {}
    for subpackage in subpackages or AREAS:
        queries |= public_functions(
            importlib.import_module(f"starload.{subpackage}.queries")
        )
    return queries


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module``, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
