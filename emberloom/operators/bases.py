"""PCA on ``features``, grouped by ``dataset``, for any number of datasets.

Models are stored in a DataFrame with one basis per row, and are fitted and applied without being
collected to the driver. ``loadings`` holds a basis's components concatenated into a flat array.
"""

import functools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.functions.evaluation import once
from emberloom.functions.matrices import to_matrix
from emberloom.functions.vectors import finite_length
from emberloom.operators.joins import join_dimension
from emberloom.operators.pca import components_from_moments
from emberloom.operators.scaling import Moments
from emberloom.session import checkpoint

BASIS_SCHEMA = (
    "dataset string, examples bigint, mean array<double>, std array<double>, "
    "eigenvalues array<double>, loadings array<double>"
)
_MOMENTS_SCHEMA = (
    "dataset string, examples bigint, mean array<double>, scatter array<double>"
)

# A task flushes its buffered moments once they exceed this many values.
_HELD_VALUES = 2**18
# Each dataset's moments are pre-aggregated in this many salt buckets before the final merge.
_MERGE_PARTITIONS = 256


def _moments_batch(dataset_moments: dict[str, Moments]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "dataset": list(dataset_moments),
            "examples": [moments.count for moments in dataset_moments.values()],
            "mean": [moments.mean for moments in dataset_moments.values()],
            "scatter": [
                moments.scatter.ravel() for moments in dataset_moments.values()
            ],
        }
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: dict[str, Moments] = {}
    for batch in filter(len, batches):
        sorted_batch, start = batch.sort_by("dataset"), 0
        for group in sorted_batch["dataset"].value_counts().to_pylist():
            dataset = group["values"]
            moments = Moments.of_batch(sorted_batch.slice(start, group["counts"]))
            buffer[dataset] = (
                buffer[dataset] + moments if dataset in buffer else moments
            )
            start += group["counts"]
        if (
            len(buffer) > 1
            and sum(entry.scatter.size for entry in buffer.values()) > _HELD_VALUES
        ):
            yield _moments_batch(buffer)
            buffer = {}
    if buffer:
        yield _moments_batch(buffer)


def _merge_moments(parts: pa.Table) -> Moments:
    means, scatters = (
        to_matrix(parts[name].combine_chunks()) for name in ("mean", "scatter")
    )
    scatter_matrices = scatters.reshape(len(means), means.shape[1], -1)
    partial_moments = map(
        Moments, parts["examples"].to_pylist(), means, scatter_matrices
    )
    return functools.reduce(operator.add, partial_moments)


def _merge_moments_group(parts: pa.Table) -> pa.Table:
    return pa.table(
        _moments_batch({parts["dataset"][0].as_py(): _merge_moments(parts)})
    )


def fit_bases(points: DataFrame, k: int) -> DataFrame:
    """Fit a PCA basis for each dataset that has a finite vector, returning ``BASIS_SCHEMA`` rows.

    A dataset's dimension is the most common length of its finite vectors, with ties going to the
    smallest; other rows are ignored. Each basis keeps ``k`` components, capped at the dimension
    minus one, and always at least one.
    """
    if k < 1:
        raise ValueError("A basis needs at least one component.")

    def fit_basis(parts: pa.Table) -> pa.Table:
        moments = _merge_moments(parts)
        components = components_from_moments(
            moments, int(np.clip(len(moments.mean) - 1, 1, k))
        )
        return pa.table(
            {
                "dataset": parts["dataset"][:1],
                "examples": [moments.count],
                "mean": [components.scaling.mean],
                "std": [components.scaling.deviation],
                "eigenvalues": [components.eigenvalues],
                "loadings": [components.directions.ravel()],
            }
        )

    with_length = points.select(
        "dataset", "features", finite_length("features").alias("length")
    )
    widths = checkpoint(
        with_length.groupBy("dataset").agg(F.mode("length", True).alias("width"))
    )
    valid_df = join_dimension(with_length, widths, "dataset").filter(
        F.col("length") == F.col("width")
    )
    weighted = valid_df.select("dataset", "features", F.lit(1).alias("_weight"))
    task_moments = weighted.mapInArrow(_partition_moments, _MOMENTS_SCHEMA)
    salted = task_moments.withColumn(
        "part", F.pmod(F.xxhash64("mean"), _MERGE_PARTITIONS)
    )
    bucket_moments = salted.groupBy("dataset", "part").applyInArrow(
        _merge_moments_group, _MOMENTS_SCHEMA
    )
    return bucket_moments.groupBy("dataset").applyInArrow(fit_basis, BASIS_SCHEMA)


def apply_bases(
    points: DataFrame, bases: DataFrame, dataset: str, features: str
) -> DataFrame:
    """Add the projection ``z`` and its reconstruction in standardized space, ``recovered``.

    Both are null unless the row's dataset has a basis and its vector is finite and matches that
    basis's dimension.
    """
    model_cols = ("mean", "std", "eigenvalues", "loadings")
    aliased_cols = (F.col(name).alias(f"_{name}") for name in model_cols)
    models = bases.select(F.col("dataset").alias(dataset), *aliased_cols)
    joined = join_dimension(points, models, dataset, "left")
    sum_template = "aggregate({}, 0D, (_sum, _term) -> _sum + _term)"
    loading_sql = "_loadings[_axis * size(_mean) + _at]"
    standardize_sql = "if(_std[_at] > 0, (_x - _mean[_at]) / _std[_at], 0D)"
    project_sql = sum_template.format(
        f"transform(_scaled, (_x, _at) -> _x * {loading_sql})"
    )
    reconstruct_sql = sum_template.format(
        f"transform(z, (_x, _axis) -> _x * {loading_sql})"
    )
    scaled = F.when(
        finite_length(features) == F.size("_mean"),
        F.expr(f"transform(`{features}`, (_x, _at) -> {standardize_sql})"),
    )
    projected = (
        joined.withColumn("_scaled", once(scaled))
        .withColumn(
            "_eigenvalues", F.when(F.isnotnull("_scaled"), F.col("_eigenvalues"))
        )
        .withColumn(
            "z", once(F.expr(f"transform(_eigenvalues, (_e, _axis) -> {project_sql})"))
        )
        .withColumn(
            "recovered", F.expr(f"transform(_scaled, (_s, _at) -> {reconstruct_sql})")
        )
    )
    return projected.drop("_scaled", *(f"_{name}" for name in model_cols))
