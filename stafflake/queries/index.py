"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stafflake.queries import (
    audits,
    careers,
    layers,
    models,
    serving,
    steps,
    streams,
    upkeep,
    workforce,
)
from stafflake.queries.dataset import DataDir

Query = Callable[[SparkSession, DataDir], DataFrame]

_QUERY_MODULES = (
    layers,
    serving,
    upkeep,
    audits,
    workforce,
    careers,
    streams,
    models,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and "data_dir" in inspect.signature(member).parameters
    }
