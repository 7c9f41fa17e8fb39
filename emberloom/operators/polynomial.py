"""Polynomial regression of ``target`` on the single value in ``features``."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.vectors import polynomial_features
from emberloom.operators.regression import least_squares, linear_predict
from emberloom.operators.scaling import Scaling, apply_scaling
from emberloom.sources.parameters import load_theta, create_parameter_table


@dataclass(frozen=True)
class PolynomialModel:
    """A linear model on standardized polynomial features, with the scaling used in training."""

    theta: np.ndarray
    scaling: Scaling

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model and its scaling to one parameter table."""
        scaling_df = self.scaling.to_parameters(spark)
        return create_parameter_table(spark, {"theta": self.theta}).union(scaling_df)

    @classmethod
    def from_table(cls, parameters: DataFrame) -> Self:
        """Load a model serialized by :meth:`to_table`."""
        theta = load_theta(parameters, "theta")
        return cls(theta, Scaling.from_parameters(parameters, len(theta) - 1))


def with_powers(df: DataFrame, degree: int) -> DataFrame:
    """Replace the single feature with its powers from 1 to ``degree``."""
    return df.withColumn("features", polynomial_features(F.col("features")[0], degree))


def polynomial_fit(
    df: DataFrame, degree: int, lam: float = 0.0
) -> PolynomialModel | None:
    """Fit the scaling and the model in one pass; return ``None`` if the input is empty."""
    summary = least_squares(with_powers(df, degree), degree)
    if summary is None:
        return None
    scaling = summary.scaling()
    return PolynomialModel(summary.scaled(scaling).fit(lam), scaling)


def polynomial_predict(df: DataFrame, model: PolynomialModel) -> DataFrame:
    """Replace ``features`` with the model's ``prediction``."""
    scaled = apply_scaling(with_powers(df, len(model.theta) - 1), model.scaling)
    return linear_predict(scaled, model.theta).drop("features")
