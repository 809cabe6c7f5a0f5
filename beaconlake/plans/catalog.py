"""Catalog of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from beaconlake.plans import (
    analytics,
    collection,
    exports,
    gateway,
    maintenance,
    operations,
    performance,
    streams,
    tenancy,
)

MODULES = (
    collection,
    tenancy,
    exports,
    maintenance,
    operations,
    gateway,
    analytics,
    performance,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
