"""Parameter tables ``(matrix, i, j, weight)``, the storage format for all models.

The row index ``i`` is 1-based. Column ``j = 0`` is the bias and column ``j`` holds the weight of
input ``j``; matrices without a bias start at column 1.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.sources.tables import SCHEMAS, collect_model, create_df_from_arrays

PARAMETER_SCHEMA = SCHEMAS["model_weights"]


def read_parameters(spark: SparkSession, path: str) -> DataFrame:
    """Read a parameter table from Parquet."""
    return spark.read.schema(PARAMETER_SCHEMA).parquet(path)


def create_parameter_table(
    spark: SparkSession, matrices: Mapping[str, np.ndarray], first_column: int = 0
) -> DataFrame:
    """Flatten named matrices into a parameter table, treating vectors as single-row matrices."""
    parts = []
    for name, values in matrices.items():
        matrix = np.atleast_2d(values).astype(float)
        rows, columns = np.indices(matrix.shape).reshape(2, -1)
        parts.append(
            (
                np.full(matrix.size, name),
                rows + 1,
                columns + first_column,
                matrix.ravel(),
            )
        )
    return create_df_from_arrays(
        spark, PARAMETER_SCHEMA, *map(np.concatenate, zip(*parts))
    )


def load_matrices(
    parameters: DataFrame,
    shapes: Mapping[str, tuple[int | None, int | None]],
    first_column: int = 0,
) -> list[np.ndarray]:
    """Collect matrices and validate that each is complete, finite and of the expected shape.

    ``None`` in a shape matches any number of rows or columns.
    """
    table = collect_model(
        parameters.filter(F.col("matrix").isin(list(shapes))), "parameters"
    )
    matrices = []
    for name, expected_shape in shapes.items():
        entries = table.filter(pc.equal(table["matrix"], name))
        if not entries.num_rows:
            raise ValueError(f"There is no matrix {name!r}.")
        entries = entries.sort_by([("i", "ascending"), ("j", "ascending")])
        indices = np.stack(
            [entries["i"].to_numpy() - 1, entries["j"].to_numpy() - first_column]
        )
        shape = tuple(int(size) for size in indices.max(axis=1) + 1)
        if any(
            expected not in (None, actual)
            for expected, actual in zip(expected_shape, shape)
        ):
            raise ValueError(
                f"Matrix {name!r} has the shape {shape}; expected {expected_shape}."
            )
        weights = entries["weight"].to_numpy()
        is_complete = shape[0] * shape[1] == len(weights) and np.array_equal(
            indices, np.indices(shape).reshape(2, -1)
        )
        if not is_complete or not np.isfinite(weights).all():
            raise ValueError(
                f"Matrix {name!r} needs exactly one finite weight at every position."
            )
        matrices.append(weights.reshape(shape))
    return matrices


def load_theta(
    parameters: DataFrame, name: str, n_inputs: int | None = None
) -> np.ndarray:
    """Load a linear model's coefficients: the intercept, followed by one weight per input."""
    (matrix,) = load_matrices(
        parameters, {name: (1, None if n_inputs is None else n_inputs + 1)}
    )
    return matrix[0]
