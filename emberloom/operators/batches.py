"""Vectorized operations on Arrow batches, for matrix algebra that column expressions lack."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberloom.functions.matrices import finite_rows, to_column, to_matrix


def repartition_for_parallelism(df: DataFrame, waves: int = 1) -> DataFrame:
    """Repartition evenly across all cores if there are fewer than ``waves`` partitions per core.

    Other inputs are returned unchanged. Use several waves when the computation costs far more than
    a shuffle: after a filter, a few partitions may hold all the rows.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not waves or df.isStreaming or df.rdd.getNumPartitions() >= waves * num_cores:
        return df
    return df.repartition(num_cores)


def derive_columns(
    df: DataFrame,
    source_col: str,
    compute_fn: Callable[[pa.Array], Iterable],
    schema: str,
    keep_source: bool = False,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute_fn`` to batches of ``source_col``.

    All other columns are also serialized to Python, so select only those that are needed.
    """
    derived_schema = StructType.fromDDL(schema)
    dropped_cols = (
        set(derived_schema.names)
        if keep_source
        else {source_col, *derived_schema.names}
    )
    passthrough_schema = StructType(
        [field for field in df.schema if field.name not in dropped_cols]
    )
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(derived_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = zip(
                compute_fn(batch[source_col]), arrow_schema.types, strict=True
            )
            columns = [batch[name] for name in passthrough_cols]
            columns += [to_column(values).cast(dtype) for values, dtype in results]
            yield pa.record_batch(columns, names=passthrough_cols + arrow_schema.names)

    return df.mapInArrow(
        append_columns, StructType(passthrough_schema.fields + derived_schema.fields)
    )


def map_features(
    points: DataFrame,
    compute_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
    schema: str,
    divisor: float = 1.0,
) -> DataFrame:
    """Apply ``compute_fn`` to the matrix ``features / divisor`` via :func:`derive_columns`.

    Dividing inside the task allows pixel values to be transferred as small integers.
    """
    return derive_columns(
        points,
        "features",
        lambda vectors: compute_fn(np.divide(to_matrix(vectors), divisor, dtype=float)),
        schema,
    )


def map_finite_vectors(
    df: DataFrame,
    source_col: str,
    num_features: int,
    compute_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
    schema: str,
    keep_source: bool = False,
) -> DataFrame:
    """Apply ``compute_fn`` to the matrix of valid vectors via :func:`derive_columns`.

    Invalid vectors produce nulls, as in :func:`if_finite`.
    """

    def compute_or_null(vectors: pa.Array) -> list[pa.Array]:
        rows, is_valid = finite_rows(vectors, num_features)
        indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return [
            to_column(values).take(indices) for values in compute_fn(rows.astype(float))
        ]

    return derive_columns(df, source_col, compute_or_null, schema, keep_source)
