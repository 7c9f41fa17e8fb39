"""Predefined analyses of the warehouse tables, each called as ``plan(spark, data_dir)``.

Plans that write models or reports also take ``output``, the output directory for their runs.
Scoring plans take ``model``, a table written by a training run, to override the warehouse's
parameters. A plan's ``*_SQL`` constant is the equivalent DuckDB query; tests verify that both
return the same result.
"""

import importlib
import inspect
from collections.abc import Callable, Iterator

PLAN_MODULES = (
    "documents",
    "links",
    "cells",
    "mail",
    "regression",
    "flow",
    "classification",
    "margins",
    "digits",
    "clustering",
    "pictures",
    "readings",
    "films",
)


def all_plans() -> Iterator[Callable]:
    """Yield the public functions defined in each plan module."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"{__name__}.{module_name}")
        for name, member in inspect.getmembers(module, inspect.isfunction):
            if member.__module__ == module.__name__ and not name.startswith("_"):
                yield member
