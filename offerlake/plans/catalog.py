"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerlake.plans import analytics, dataflow, features, streams, training, validation

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return the plan modules' public functions that take ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: func
        for module in (dataflow, features, training, validation, analytics, streams)
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_query(func)
    }


def _is_query(func: Callable) -> bool:
    param_names = list(inspect.signature(func).parameters)
    return not func.__name__.startswith("_") and param_names[:2] == [
        "spark",
        "data_dir",
    ]
