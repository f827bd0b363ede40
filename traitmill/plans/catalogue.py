"""Registry of runnable plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from traitmill.plans import (
    audiences,
    exports,
    feature_frames,
    feature_runs,
    models,
    quality,
    stores,
    streams,
    workflows,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    workflows,
    feature_runs,
    stores,
    feature_frames,
    quality,
    exports,
    audiences,
    models,
    streams,
)


def discover_plans() -> dict[str, Plan]:
    """Return the functions in the plan modules whose parameters are exactly ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
