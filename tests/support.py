"""Shared test helpers."""

import math
import os
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from emberloom.session import create_session
from emberloom.sources.runs import Run, RunLog
from emberloom.sources.tables import create_df_from_arrays


@cache
def local_session() -> SparkSession:
    """Return the shared test SparkSession. Failed tasks are retried, as on a cluster."""
    options = {
        "spark.master": "local[*, 2]",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="emberloom-tests-"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn300m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    spark = create_session("tests", options)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they reset to their defaults, not prior values."""
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


def get_data_dir(scale: str) -> str:
    """Return the directory of the warehouse tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run SQL in an in-process DuckDB with the warehouse tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    tuples = (tuple(record.values()) for record in records(df))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def columns(df: DataFrame, *sort_cols: str) -> dict[str, np.ndarray]:
    """Collect each column as an array, with rows sorted by ``sort_cols``."""
    table = df.toArrow().sort_by([(name, "ascending") for name in sort_cols])
    return {name: np.array(table[name].to_pylist()) for name in table.column_names}


def fetch_sql_columns(sql: str, data_dir: str) -> list[np.ndarray]:
    """Return the columns of a non-empty SQL result as arrays, sorted by the first column."""
    result = run_sql(f"FROM ({sql}) ORDER BY 1", data_dir)
    return [np.array(column) for column in zip(*(record.values() for record in result))]


def create_points_df(
    spark: SparkSession, features: object, targets: object = None
) -> DataFrame:
    """Create an ``(id, features, target)`` DataFrame with three partitions."""
    features = np.array(features, dtype=float)
    targets = (
        np.zeros(len(features)) if targets is None else np.array(targets, dtype=float)
    )
    schema = "id bigint, features array<double>, target double"
    return create_df_from_arrays(
        spark, schema, np.arange(len(features)), features, targets
    ).repartition(3)


def write_file(path: Path, *lines: str) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_latest_run(spark: SparkSession, output_dir: str) -> Run:
    """Return the latest completed run in an output directory."""
    return RunLog(spark, output_dir).latest()


def read_output_lines(run: Run, name: str) -> list[str]:
    """Read the lines of a run's named text output in part-file order."""
    files = sorted(Path(run.path(name)).glob("part-*"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value: object) -> tuple:
    """Build a sort key that orders by exact values and uses floats only to break ties."""
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        keys = [_sort_key(item) for item in value]
        return [key[0] for key in keys], [key[1] for key in keys]
    if isinstance(value, datetime):
        value = value.replace(tzinfo=None)
    return ([], [f"{value:.6e}"]) if isinstance(value, float) else ([repr(value)], [])


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        same_keys = list(actual) == list(expected)
        return same_keys and _is_close(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(actual, datetime) and isinstance(expected, datetime):
        return actual.replace(tzinfo=None) == expected.replace(tzinfo=None)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-10
) -> None:
    """Assert that ``df`` matches the SQL result within float tolerance, ignoring row order."""

    def sort_records(table: Iterable[dict]) -> list[dict]:
        return sorted(table, key=lambda record: repr(_sort_key(record)))

    actual = sort_records(records(df))
    expected = sort_records(run_sql(sql, data_dir))
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert _is_close(
            row, expected_row, tolerance
        ), f"{row} differs from {expected_row}"
