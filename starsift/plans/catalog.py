"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    audits,
    classifier,
    deception,
    features,
    inputs,
    ratings,
    sketches,
    storage,
    streams,
    words,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    inputs,
    storage,
    audits,
    features,
    classifier,
    words,
    ratings,
    deception,
    streams,
    sketches,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
