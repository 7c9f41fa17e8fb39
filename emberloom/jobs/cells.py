"""Jobs that load, compact and scan a column-family table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberloom.jobs.arguments import Table
from emberloom.operators.cells import CELL_KEY
from emberloom.sources.cell_table import CHARACTER_COLUMN_FAMILIES, CellTable
from emberloom.sources.runs import start_run


def load_puts(
    puts: Table, location: str, families: Sequence[str] = CHARACTER_COLUMN_FAMILIES
) -> DataFrame:
    """Apply puts to the table at ``location``, creating it if needed, and return its cells.

    Puts to undeclared column families are quarantined and their count is reported.
    """
    table = CellTable.create(puts.sparkSession, location, families)
    table.put(puts)
    return table.cells()


def compact_cell_table(spark: SparkSession, location: str) -> DataFrame:
    """Compact a table's per-batch layers into one. Not safe with concurrent writers."""
    return CellTable(spark, location).compact()


def scan_cell_table(
    spark: SparkSession, location: str, output: str | None, columns: Sequence[str]
) -> DataFrame:
    """Scan the given ``family:qualifier`` columns and write their cells in row-key byte order."""
    cells = CellTable(spark, location).scan(columns).drop("batch_no")
    with start_run(spark, output) as run:
        return run.write_table("scan", cells.orderBy(*CELL_KEY))
