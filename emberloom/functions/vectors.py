"""Expressions over numeric array columns.

Expressions on short vectors are unrolled so they benefit from whole-stage code generation. Long
vectors fall back to higher-order functions, which Spark interprets. Vector columns are passed by
name.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

UNROLLED_WIDTH = 64
_SQUARED_DIFF_SQL = "pow(double({0}) - {1}, 2)"


def _sql_literal(value: float | Sequence) -> str:
    """Format a number or a nested sequence of numbers as an exact SQL literal."""
    if np.ndim(value):
        return f"array({', '.join(map(_sql_literal, value))})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def _sum_over_positions(
    template: str, width: int, *vectors: str | Sequence[float]
) -> str:
    """Build SQL summing ``template`` over all indices, with vector elements as ``{0}``, etc."""
    if width > UNROLLED_WIDTH:
        arrays = [
            f"`{vector}`" if isinstance(vector, str) else _sql_literal(vector)
            for vector in vectors
        ]
        summand = template.format(*(f"{array}[_at]" for array in arrays))
        return (
            f"aggregate(sequence(0, {width - 1}), 0D, (_sum, _at) -> _sum + {summand})"
        )

    def format_element(vector: str | Sequence[float], index: int) -> str:
        return (
            f"`{vector}`[{index}]"
            if isinstance(vector, str)
            else _sql_literal(vector[index])
        )

    terms = (
        template.format(*(format_element(vector, i) for vector in vectors))
        for i in range(width)
    )
    return " + ".join(terms)


def constant(value: float | Sequence) -> Column:
    """Create a literal column from a number, vector or matrix."""
    return F.expr(_sql_literal(value))


def elementwise(template: str, width: int) -> Column:
    """Build an array column by substituting each index for ``{0}`` in the SQL ``template``."""
    return F.expr(f"array({', '.join(map(template.format, range(width)))})")


def is_finite(value: Column) -> Column:
    """Check that a number is neither NaN nor infinite; Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def has_no_nulls(array_col: str) -> Column:
    """Check that an integer array contains no nulls. The result is never null.

    Searching for an absent value returns null only if the array contains a null. Unlike ``forall``,
    this supports code generation, which matters with thousands of values per row.
    """
    return F.expr(f"array_contains(array_remove(`{array_col}`, -1Y), -1Y) IS NOT NULL")


def is_finite_vector(vector: str, width: int) -> Column:
    """Check that an array has exactly ``width`` values, all finite. The result is never null."""
    if width > UNROLLED_WIDTH:
        all_finite = f"forall(`{vector}`, _value -> abs(_value) < double('inf'))"
    else:
        all_finite = " AND ".join(
            f"abs(get(`{vector}`, {i})) < double('inf')" for i in range(width)
        )
    return F.expr(f"coalesce(size(`{vector}`) = {width} AND {all_finite}, false)")


def finite_length(vector: str) -> Column:
    """Return the array's length if it is non-empty and all values are finite, otherwise null."""
    all_finite = f"forall(`{vector}`, _value -> abs(_value) < double('inf'))"
    return F.expr(f"if({all_finite}, nullif(size(`{vector}`), 0), NULL)")


def if_finite(vector: str, width: int, result: Column) -> Column:
    """Return ``result`` if the vector has exactly ``width`` values, all finite, otherwise null."""
    return F.when(is_finite_vector(vector, width), result)


def dot(left: str, right: str, width: int) -> Column:
    """Compute the dot product of two vector columns."""
    return F.expr(_sum_over_positions("double({0}) * {1}", width, left, right))


def linear_score(vector: str, theta: Sequence[float]) -> Column:
    """Compute the intercept ``theta[0]`` plus the dot product of the vector and ``theta[1:]``."""
    weighted_sum = _sum_over_positions("{0} * {1}", len(theta) - 1, vector, theta[1:])
    return F.expr(f"{_sql_literal(theta[0])} + {weighted_sum}")


def centred_score(
    vector: str, centre: Sequence[float], theta: Sequence[float]
) -> Column:
    """Compute the :func:`linear_score` of ``vector - centre``."""
    weighted_sum = _sum_over_positions(
        "({0} - {1}) * {2}", len(centre), vector, centre, theta[1:]
    )
    return F.expr(f"{_sql_literal(theta[0])} + {weighted_sum}")


def linear_map(vector: str, matrix: np.ndarray) -> Column:
    """Compute ``matrix @ vector`` for a small matrix."""
    products = (
        _sum_over_positions("{0} * {1}", len(row), vector, row) for row in matrix
    )
    return F.expr(f"array({', '.join(products)})")


def squared_distance(vector: str, other: str | Sequence[float], width: int) -> Column:
    """Compute the squared Euclidean distance to another vector column or to a fixed point."""
    return F.expr(_sum_over_positions(_SQUARED_DIFF_SQL, width, vector, other))


def nearest_point(vector: str, points: np.ndarray) -> Column:
    """Return the 1-based index of the nearest of a few fixed points; ties use the lowest index."""
    exprs = (
        _sum_over_positions(_SQUARED_DIFF_SQL, len(point), vector, point)
        for point in points
    )
    distances = f"array({', '.join(exprs)})"
    return F.expr(f"int(array_position({distances}, array_min({distances})))")


def scaled_squared_distance(
    vector: str, centre: Sequence[float], variances: Sequence[float]
) -> Column:
    """The squared distance to ``centre`` with every position measured in its own deviation."""
    template = "pow({0} - {1}, 2) / {2}"
    return F.expr(_sum_over_positions(template, len(centre), vector, centre, variances))


def mahalanobis(vector: str, centre: Sequence[float], whitener: np.ndarray) -> Column:
    """Compute the squared Mahalanobis distance, ``||whitener @ (vector - centre)||^2``."""
    template = "({0} - {1}) * {2}"
    components = (
        _sum_over_positions(template, len(centre), vector, centre, row)
        for row in whitener
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def rescale(vector: str, offsets: Sequence[float], scales: Sequence[float]) -> Column:
    """Subtract a shift from every position of a short vector, then multiply it by a factor."""
    terms = (
        (
            f"(`{vector}`[{i}] - {_sql_literal(offset)}) * {_sql_literal(scale)}"
            if scale
            else "0D"
        )
        for i, (offset, scale) in enumerate(zip(offsets, scales))
    )
    return F.expr(f"array({', '.join(terms)})")


def sigmoid(logit: Column) -> Column:
    """Compute the logistic function; extreme inputs saturate at 0 or 1 instead of failing."""
    return 1.0 / (1.0 + F.exp(-logit))


def cross_entropy(logit: Column, label: Column) -> Column:
    """Compute the log loss of ``sigmoid(logit)`` against a 0/1 label; finite for finite logits."""
    return F.greatest(logit, F.lit(0.0)) - label * logit + F.log1p(F.exp(-F.abs(logit)))


def polynomial_features(value: Column, degree: int) -> Column:
    """Return an array of ``value`` raised to the powers 1 to ``degree``."""
    return F.array(*(F.pow(value, power) for power in range(1, degree + 1)))


def cross_features(vector: str, degree: int = 6, lowest: int = 0) -> Column:
    """Expand a vector ``[a, b]`` into all monomials a^p * b^q with ``lowest <= p + q <= degree``.

    Terms are ordered by total degree, then by ascending power of b: 1, a, b, a^2, ab, b^2, ...
    Models in this package fit their own intercept, so use ``lowest=1`` for their input.
    """
    monomials = (
        " * ".join(
            ["1D"]
            + [f"`{vector}`[0]"] * (total_degree - power)
            + [f"`{vector}`[1]"] * power
        )
        for total_degree in range(lowest, degree + 1)
        for power in range(total_degree + 1)
    )
    return F.expr(f"array({', '.join(monomials)})")
