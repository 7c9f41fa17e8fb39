"""Column-family data as a table of cells ``(row_key, col_family, qualifier, cell_value)``.

A put is a cell write, versioned by its timestamp ``put_at`` and its ingestion batch ``batch_no``.
"""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.operators.joins import fits_broadcast

CELL_KEY = ("row_key", "col_family", "qualifier")
PUT_COLUMNS = (*CELL_KEY, "cell_value", "put_at", "batch_no")


def validate_column_families(used: Sequence[str], declared: Sequence[str]) -> None:
    """Raise ``ValueError`` if any used column family is not declared by the table."""
    if undeclared := sorted(set(used) - set(declared)):
        raise ValueError(
            f"Undeclared column families {undeclared}; declared: {list(declared)}."
        )


def to_cells(
    df: DataFrame,
    key_col: str,
    family_by_column: Mapping[str, str],
    families: Sequence[str],
) -> DataFrame:
    """Unpivot the columns in ``family_by_column`` into one cell per non-null value."""
    validate_column_families(list(family_by_column.values()), families)
    cells = (
        F.struct(
            F.lit(family).alias("col_family"),
            F.lit(column).alias("qualifier"),
            F.col(column).cast("string").alias("cell_value"),
        )
        for column, family in family_by_column.items()
    )
    unpivoted = df.select(
        F.col(key_col).cast("string").alias("row_key"), F.inline(F.array(*cells))
    )
    return unpivoted.filter(F.col("cell_value").isNotNull())


def _latest_put(*extra_cols: str) -> Column:
    """Select a group's latest put, breaking ties by highest batch number, then greatest value."""
    value = F.coalesce("cell_value", F.lit("")).alias("cell_value")
    return F.max(F.struct("put_at", "batch_no", value, *extra_cols)).alias("winner")


def latest_cells(puts: DataFrame) -> DataFrame:
    """Deduplicate puts, keeping the latest for each cell. Null values become empty strings.

    Map-side partial aggregation means that a hot key is shuffled only once per task.
    """
    latest_puts = puts.groupBy(*CELL_KEY).agg(_latest_put())
    return latest_puts.select(*CELL_KEY, "winner.*").select(*PUT_COLUMNS)


def upsert_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert puts into the stored cells, resolving conflicts with :func:`latest_cells`.

    If the puts' keys are small enough to broadcast, only the matching cells are shuffled.
    """
    put_keys = puts.select(*(F.col(name).alias(f"put_{name}") for name in CELL_KEY))
    if not fits_broadcast(put_keys):
        return latest_cells(cells.union(puts))
    join_condition = [F.col(name).eqNullSafe(F.col(f"put_{name}")) for name in CELL_KEY]
    matched, unmatched = (
        cells.join(F.broadcast(put_keys), join_condition, how)
        for how in ("semi", "anti")
    )
    return unmatched.union(latest_cells(matched.union(puts)))


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts to stored cells and set each cell's ``outcome`` to inserted, updated or kept."""
    stored = cells.select(*PUT_COLUMNS, F.lit(True).alias("stored"))
    incoming = puts.select(*PUT_COLUMNS, F.lit(False).alias("stored"))
    merged = (
        stored.union(incoming)
        .groupBy(*CELL_KEY)
        .agg(_latest_put("stored"), F.bool_or("stored").alias("existed"))
        .select(*CELL_KEY, "winner.*", "existed")
    )
    outcome = (
        F.when(F.col("stored"), "kept")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    return merged.select(*PUT_COLUMNS, outcome.alias("outcome"))


def scan_columns(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter cells to the given columns, each a ``family:qualifier`` or a whole ``family``."""

    def matches_column(column: str) -> Column:
        family, colon, qualifier = column.partition(":")
        in_family = F.col("col_family") == family
        return in_family & (F.col("qualifier") == qualifier) if colon else in_family

    return cells.filter(
        functools.reduce(operator.or_, map(matches_column, columns), F.lit(False))
    )


def scan_rows(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """Return one record per row key, with a list of ``(qualifier, cell_value)`` for each family.

    A record holds one value per qualifier, however often it was written. Rows that are too wide
    for one record can be read as cells with :func:`scan_columns`.
    """
    entry = F.struct("qualifier", "cell_value")
    family_aggs = (
        F.sort_array(
            F.collect_list(F.when(F.col("col_family") == family, entry))
        ).alias(family)
        for family in families
    )
    return cells.groupBy("row_key").agg(*family_aggs)
