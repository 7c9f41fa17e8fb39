"""Classification accuracy metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(
    predictions: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*group_cols, examples, correct, accuracy_pct, error_rate)`` for labelled rows."""
    counts = (
        predictions.filter(F.col(label_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("examples"),
            F.count_if(F.col("prediction") == F.col(label_col)).alias("correct"),
        )
    )
    correct_rate = F.try_divide("correct", "examples")
    return counts.withColumns(
        {"accuracy_pct": 100 * correct_rate, "error_rate": 1 - correct_rate}
    )


def accuracy_pct(predictions: DataFrame, label_col: str) -> float | None:
    """Return the percentage of labelled rows predicted correctly, or ``None`` without labels."""
    return accuracy(predictions, label_col).first()["accuracy_pct"]
