"""Summary statistics and standardization (zero mean, unit variance) of the ``features`` column."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.matrices import to_matrix
from emberloom.functions.vectors import UNROLLED_WIDTH, if_finite, rescale
from emberloom.operators.batches import map_finite_vectors
from emberloom.operators.summaries import summarize
from emberloom.sources.parameters import load_matrices, create_parameter_table
from emberloom.sources.tables import collect_model, create_df_from_arrays


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and sample standard deviation, which is 0 for a constant feature."""

    mean: np.ndarray
    deviation: np.ndarray

    @property
    def factors(self) -> np.ndarray:
        """The scale factors applied to centred features; 0 for constant features."""
        non_constant = self.deviation > 0
        return np.divide(
            1.0, self.deviation, out=np.zeros(len(non_constant)), where=non_constant
        )

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Standardize a vector or the rows of a matrix."""
        return (features - self.mean) * self.factors + 0.0

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as ``(dim, mean, std)`` rows, where ``dim`` is one-based."""
        dims = np.arange(1, len(self.mean) + 1)
        schema = "dim int, mean double, std double"
        return create_df_from_arrays(spark, schema, dims, self.mean, self.deviation)

    @classmethod
    def from_table(cls, statistics: DataFrame) -> Self | None:
        """Load a scaling from :meth:`to_table` output, or return ``None`` if it is empty."""
        table = collect_model(
            statistics.select("dim", "mean", "std"), "statistics"
        ).sort_by("dim")
        return (
            cls(table["mean"].to_numpy(), table["std"].to_numpy())
            if table.num_rows
            else None
        )

    def to_parameters(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as rows of a model parameter table."""
        return create_parameter_table(spark, vars(self), first_column=1)

    @classmethod
    def from_parameters(cls, parameters: DataFrame, width: int) -> Self:
        """Load a scaling for ``width`` features from :meth:`to_parameters` output."""
        shapes = dict.fromkeys(["mean", "deviation"], (1, width))
        mean, std = load_matrices(parameters, shapes, first_column=1)
        return cls(mean[0], std[0])


def feature_statistics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``(*by, dim, examples, mean, variance, std)`` for groups of low-dimensional vectors.

    ``variance`` is the population variance and ``std`` is the sample standard deviation. For a
    constant feature, both are exactly 0 and the mean is exactly the feature's value.
    """
    exploded = df.select(*by, F.posexplode("features").alias("position", "value"))
    value = F.col("value")
    non_constant = F.min(value) != F.max(value)
    return exploded.groupBy(*by, (F.col("position") + 1).alias("dim")).agg(
        F.count("*").alias("examples"),
        F.when(non_constant, F.avg(value)).otherwise(F.min(value)).alias("mean"),
        F.when(non_constant, F.var_pop(value)).otherwise(0.0).alias("variance"),
        F.when(non_constant, F.stddev_samp(value)).otherwise(0.0).alias("std"),
    )


def fit_scaling(df: DataFrame, unit: float = 1.0) -> Scaling | None:
    """Fit a scaling that standardizes ``features / unit``, or return ``None`` for empty input.

    Vectors must have equal length and no missing values. They are aggregated without exploding.
    """
    vector = array_to_vector(F.col("features").cast("array<double>"))
    summary = (
        Summarizer.metrics("mean", "std", "min", "max").summary(vector).alias("summary")
    )
    by_length = df.filter(F.col("features").isNotNull()).groupBy(F.size("features"))
    summaries = by_length.agg(summary).take(2)
    if len(summaries) > 1:
        raise ValueError("Vectors must be equally long.")
    if not summaries:
        return None
    mean, std, mins, maxs = (
        values.toArray() / unit for values in summaries[0]["summary"]
    )
    return Scaling(np.where(mins == maxs, mins, mean), np.where(mins == maxs, 0.0, std))


def apply_scaling(df: DataFrame, scaling: Scaling, unit: float = 1.0) -> DataFrame:
    """Standardize ``features`` using a scaling that may have been fitted on other data.

    Vectors with the wrong length, or with a null or non-finite value, become null.
    """
    width = len(scaling.mean)
    if width > UNROLLED_WIDTH:

        def scale_batch(rows: np.ndarray) -> list[np.ndarray]:
            return [scaling.apply(rows / unit)]

        return map_finite_vectors(
            df, "features", width, scale_batch, "features array<double>"
        )
    scaled = rescale("features", scaling.mean * unit, scaling.factors / unit)
    return df.withColumn("features", if_finite("features", width, scaled))


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> Self:
        """Summarize one batch, shifting by its first row to keep constant features exact."""
        rows = to_matrix(batch["features"])
        weights = batch["_weight"].to_numpy()
        deviations = np.subtract(rows, rows[0], dtype=float)
        mean_offset = weights @ deviations / weights.sum()
        deviations -= mean_offset
        deviations *= np.sqrt(weights)[:, None]
        return cls(int(weights.sum()), rows[0] + mean_offset, deviations.T @ deviations)

    def __add__(self, other: Self) -> Self:
        """Merge moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = np.outer(delta, delta * (self.count * other.count / count))
        scatter += self.scatter
        scatter += other.scatter
        return type(self)(count, self.mean + delta * (other.count / count), scatter)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / self.count

    @property
    def scaling(self) -> Scaling:
        """The scaling that standardizes the vectors."""
        return Scaling(
            self.mean, np.sqrt(np.diag(self.scatter) / max(self.count - 1, 1))
        )


def moments_by(
    df: DataFrame, width: int, by: str | None, weight_col: str | None = None
) -> dict[object, Moments]:
    """Compute the moments of each group of the low-cardinality column ``by``.

    Vectors have at most ``width`` elements. ``weight_col`` holds optional frequency weights.
    """
    columns = [
        "features",
        (F.col(weight_col) if weight_col else F.lit(1)).alias("_weight"),
    ]
    return summarize(
        df.select(columns + [by] if by else columns), Moments.of_batch, width**2, by
    )


def moments(df: DataFrame, width: int, weight_col: str | None = None) -> Moments | None:
    """Compute the moments of all vectors, or return ``None`` for empty input."""
    return moments_by(df, width, None, weight_col).get(None)
