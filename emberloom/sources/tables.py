"""Warehouse table schemas and helpers for moving small tables between Spark and the driver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberloom.functions.matrices import to_column

SCHEMAS = {
    "text_lines": "line_id bigint, corpus string, line string",
    "link_lines": "line_id bigint, line string",
    "side_lists": "list_name string, line_no int, line string",
    "mail_messages": "message_id bigint, split string, is_spam int, body string",
    "cell_puts": (
        "row_key string, col_family string, qualifier string, cell_value string, "
        "put_at timestamp, batch_no int"
    ),
    "csv_lines": "line_id bigint, file_name string, line string",
    "sample_points": (
        "point_id bigint, dataset string, split string, features array<double>, target double"
    ),
    "pictures": (
        "picture_id bigint, album string, height int, width int, pixels array<smallint>, digit int"
    ),
    "model_weights": "matrix string, i int, j int, weight double",
    "films": "film_id bigint, title string, factors array<double>",
    "viewers": "user_id bigint, factors array<double>",
    "film_ratings": "user_id bigint, film_id bigint, rating double, is_new boolean",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
}

MAX_MODEL_ROWS = 2_000_000


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def create_small_df(
    spark: SparkSession, schema: str, rows: list[tuple] | None = None
) -> DataFrame:
    """Create a small, possibly empty, single-partition DataFrame that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows or []]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def create_df_from_arrays(
    spark: SparkSession, schema: str, *columns: np.ndarray
) -> DataFrame:
    """Like :func:`create_small_df`, but from one NumPy array per column."""
    struct = StructType.fromDDL(schema)
    table = pa.table(
        [to_column(np.asarray(column)) for column in columns], names=struct.names
    )
    return spark.createDataFrame(table, struct).coalesce(1)


def collect_model(
    df: DataFrame, description: str, max_rows: int = MAX_MODEL_ROWS
) -> pa.Table:
    """Collect model parameters as an Arrow table, raising an error if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} rows of {description}.")
    return table
