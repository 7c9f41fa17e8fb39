"""Loaders and validity filters for the warehouse tables, with their SQL equivalents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.vectors import has_no_nulls, is_finite_vector
from emberloom.sources.parameters import read_parameters
from emberloom.sources.points import parse_labeled_points
from emberloom.sources.tables import load_table


def load_side_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the ``line`` column of the named side input."""
    return (
        load_table(spark, data_dir, "side_lists")
        .filter(F.col("list_name") == name)
        .select("line")
    )


def load_csv_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the raw lines of one CSV file as ``(line_id, line)`` rows."""
    lines = load_table(spark, data_dir, "csv_lines")
    return lines.filter(F.col("file_name") == name).drop("file_name")


def load_csv_points(
    spark: SparkSession, data_dir: str, name: str, fields: Sequence[str]
) -> DataFrame:
    """Parse the valid lines of one CSV file into ``(line_id, features, target)`` rows."""
    parsed = parse_labeled_points(load_csv_lines(spark, data_dir, name), fields)
    return parsed.filter(F.col("status") == "ok").select(
        "line_id", "features", "target"
    )


def _load_dataset_points(
    spark: SparkSession, data_dir: str, *datasets: str
) -> DataFrame:
    return load_table(spark, data_dir, "sample_points").filter(
        F.col("dataset").isin(*datasets)
    )


def sample_points(
    spark: SparkSession, data_dir: str, **feature_counts: int
) -> DataFrame:
    """Load points from the named datasets whose features are finite and of the expected length."""
    is_valid = F.lit(False)
    for dataset, num_features in feature_counts.items():
        is_valid |= (F.col("dataset") == dataset) & is_finite_vector(
            "features", num_features
        )
    return _load_dataset_points(spark, data_dir, *feature_counts).filter(is_valid)


def unusable_points(
    spark: SparkSession, data_dir: str, valid_df: DataFrame, *datasets: str
) -> int:
    """Count the points in the given datasets that were filtered out of ``valid_df``."""
    input_df = _load_dataset_points(spark, data_dir, *datasets)
    signed_counts = input_df.select(F.lit(1).alias("sign")).union(
        valid_df.select(F.lit(-1))
    )
    return signed_counts.agg(F.sum("sign")).first()[0] or 0


def in_split(*names: str) -> Column:
    """Check whether a row belongs to one of the named splits."""
    return F.col("split").isin(*names)


def album(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load all images in the named album."""
    return load_table(spark, data_dir, "pictures").filter(F.col("album") == name)


def has_pixel_values(count: Column | int) -> Column:
    """Check whether ``pixels`` has exactly ``count`` values and no nulls."""
    return (F.size("pixels") == count) & has_no_nulls("pixels")


def load_weights(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Load a training run's parameter table from ``model``, defaulting to ``model_weights``."""
    return (
        read_parameters(spark, model)
        if model
        else load_table(spark, data_dir, "model_weights")
    )


def csv_numbers_sql(table: str = "csv_lines") -> str:
    """Build SQL that parses each ``line`` into a list ``v``, with null for non-numeric fields."""
    return rf"""
        SELECT *, list_transform(string_split(line, ','), lambda field: CASE
            WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(trim(field) AS DOUBLE))
            THEN TRY_CAST(trim(field) AS DOUBLE) END) AS v
        FROM {table}
    """


def csv_points_sql(name: str, num_fields: int) -> str:
    """Build SQL that parses the valid lines of one CSV file into ``(line_id, v)`` rows."""
    return f"""
        SELECT line_id, v FROM ({csv_numbers_sql()})
        WHERE file_name = '{name}' AND len(v) = {num_fields} AND list_count(v) = {num_fields}
    """


def finite_vector_sql(vector: str, size: int) -> str:
    """Build a SQL predicate checking that a list consists of exactly ``size`` finite numbers."""
    finite_values = f"list_filter({vector}, lambda x: isfinite(x))"
    return f"(len({vector}) = {size} AND len({finite_values}) = {size})"


def sample_points_sql(**feature_counts: int) -> str:
    """Build the SQL equivalent of :func:`sample_points`."""
    predicate = " OR ".join(
        f"(dataset = '{dataset}' AND {finite_vector_sql('features', num_features)})"
        for dataset, num_features in feature_counts.items()
    )
    return f"SELECT * FROM sample_points WHERE {predicate}"


def theta_sql(matrix: str) -> str:
    """Build SQL that returns each row of a stored matrix as index ``i`` and list ``theta``."""
    return f"""
        SELECT i, list(weight ORDER BY j) AS theta
        FROM model_weights WHERE matrix = '{matrix}' GROUP BY i
    """
