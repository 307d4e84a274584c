"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    audits,
    banks,
    close,
    estimates,
    intake,
    live,
    network,
    reports,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (
            intake,
            banks,
            close,
            upkeep,
            reports,
            audits,
            live,
            network,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
