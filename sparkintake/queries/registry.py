"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkintake.queries import (
    cell_rules,
    control,
    files,
    history,
    jobs,
    preparation,
    profiling,
    reporting,
    streams,
)

_LOAD_MODULES = jobs, preparation, streams
_CHECK_MODULES = files, cell_rules, reporting, control, history, profiling

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (*_LOAD_MODULES, *_CHECK_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
