"""Load, upsert and scan the column-family table of game characters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.jobs.cells import load_puts, scan_cell_table
from emberloom.operators.cells import CELL_KEY, latest_cells, scan_rows, to_cells
from emberloom.session import make_unique_path
from emberloom.sources.cell_table import CHARACTER_COLUMN_FAMILIES, CellTable
from emberloom.sources.tables import load_table

CUSTOMER_FAMILIES = {
    "c_name": "personal",
    "c_nationkey": "personal",
    "c_mktsegment": "professional",
}

LATEST_PUTS_SQL = """
    SELECT
        row_key, col_family, qualifier, coalesce(cell_value, '') AS cell_value,
        put_at AT TIME ZONE 'UTC' AS put_at, batch_no, min(batch_no) OVER cell AS first_batch
    FROM cell_puts
    WHERE col_family IN ('personal', 'professional')
    WINDOW cell AS (PARTITION BY row_key, col_family, qualifier)
    QUALIFY 1 = row_number() OVER (
        cell ORDER BY put_at DESC, batch_no DESC, coalesce(cell_value, '') DESC
    )
"""


def _create_cell_table(spark: SparkSession, location: str | None) -> CellTable:
    return CellTable.create(
        spark, location or make_unique_path(spark, "cells"), CHARACTER_COLUMN_FAMILIES
    )


HERO_CELLS_SQL = f"""
    SELECT row_key, cell_value, put_at FROM ({LATEST_PUTS_SQL})
    WHERE col_family = 'personal' AND qualifier = 'hero'
"""


def cell_table_load_and_scan(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    output: str | None = None,
    columns: Sequence[str] = ("personal:hero",),
) -> DataFrame:
    """Load all puts into a table at ``location`` and write the scan results sorted by row key.

    The family and qualifier columns are dropped from the result when scanning a single column.
    """
    location = location or make_unique_path(spark, "cells")
    load_puts(load_table(spark, data_dir, "cell_puts"), location)
    scan = scan_cell_table(spark, location, output, columns)
    is_single_column = len(columns) == 1 and ":" in columns[0]
    return scan.drop("col_family", "qualifier") if is_single_column else scan


CUSTOMER_CELLS_SQL = """
    SELECT c_custkey::VARCHAR AS row_key, col_family, qualifier, cell_value
    FROM customer, LATERAL (VALUES
        ('personal', 'c_name', c_name),
        ('personal', 'c_nationkey', c_nationkey::VARCHAR),
        ('professional', 'c_mktsegment', c_mktsegment)
    ) AS cells(col_family, qualifier, cell_value)
    WHERE cell_value IS NOT NULL
"""


def rows_to_cells(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Bulk-load the customers into a cell table, one cell per value, and return its cells."""
    table = _create_cell_table(spark, location)
    customers = load_table(spark, data_dir, "customer")
    table.load(to_cells(customers, "c_custkey", CUSTOMER_FAMILIES, table.families))
    return table.cells().select(*CELL_KEY, "cell_value")


UPSERT_OUTCOMES_SQL = f"""
    SELECT row_key, col_family, qualifier, cell_value, put_at, CASE last_batch
        WHEN first_batch THEN 'inserted' WHEN batch_no THEN 'updated' ELSE 'kept' END AS outcome
    FROM ({LATEST_PUTS_SQL}), (SELECT max(batch_no) AS last_batch FROM cell_puts)
"""


def cell_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all earlier batches of puts, upsert the last batch, and return each cell's outcome."""
    puts = load_table(spark, data_dir, "cell_puts")
    last_batch_no = puts.agg(F.max("batch_no")).first()[0] or 0
    table = _create_cell_table(spark, location)
    table.put(puts.filter(F.col("batch_no") < last_batch_no))
    return table.merge(puts.filter(F.col("batch_no") == last_batch_no)).drop("batch_no")


CELL_ROWS_SQL = f"""
    SELECT
        row_key,
        coalesce(list(cell ORDER BY cell) FILTER (col_family = 'personal'), []) AS personal,
        coalesce(list(cell ORDER BY cell) FILTER (col_family = 'professional'), []) AS professional
    FROM (SELECT *, struct_pack(qualifier, cell_value) AS cell FROM ({LATEST_PUTS_SQL}))
    GROUP BY row_key
"""


def cell_scan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cells grouped by row key, with one array per column family."""
    puts = load_table(spark, data_dir, "cell_puts")
    valid_puts = puts.filter(F.col("col_family").isin(*CHARACTER_COLUMN_FAMILIES))
    return scan_rows(latest_cells(valid_puts), CHARACTER_COLUMN_FAMILIES)
