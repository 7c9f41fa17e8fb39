"""Helpers to avoid repeated evaluation of expensive Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of re-evaluating it.

    Catalyst inlines a projected expression into every predicate it pushes down, which would parse
    a line once per condition. Wrapping the expression in a generator blocks predicate pushdown.
    """
    return F.explode(F.array(expr))
