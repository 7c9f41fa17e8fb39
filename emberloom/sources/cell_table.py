"""A column-family table stored as Parquet and partitioned by column family."""

import functools
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.operators.cells import (
    PUT_COLUMNS,
    latest_cells,
    upsert_cells,
    put_cells,
    validate_column_families,
    scan_columns,
)
from emberloom.sources.runs import Run, RunLog
from emberloom.sources.tables import SCHEMAS, create_small_df

# Column families of the game character table, also the default for new tables.
CHARACTER_COLUMN_FAMILIES = ("personal", "professional")

_PUT_SCHEMA = SCHEMAS["cell_puts"]


class CellTable:
    """A table that commits each write atomically as one run, so interrupted writes have no effect.

    :meth:`put` appends a batch as a delta layer, at a cost that depends only on the batch.
    :meth:`compact` and :meth:`merge` rewrite the table as a single base layer; run one of them
    periodically, because every additional layer slows down reads.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._runs = RunLog(spark, location)
        latest_run = self._runs.latest()
        if latest_run is None or "families" not in latest_run.figures:
            raise FileNotFoundError(f"No cell table at {location}.")
        self.families: list[str] = latest_run.figures["families"]

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, families: Sequence[str]
    ) -> Self:
        """Create a table with the given column families, or open it if it already exists."""
        run_log = RunLog(spark, location)
        if run_log.latest() is None:
            with run_log.start() as run:
                run.figures.update(families=list(families), base=1, delivery=None)
        table = cls(spark, location)
        if set(table.families) != set(families):
            raise ValueError(
                f"The table at {location} has the families {table.families}."
            )
        return table

    def cells(self) -> DataFrame:
        """Return the latest version of each cell."""
        return self._cells_of(self._runs.latest())

    def scan(self, columns: Sequence[str]) -> DataFrame:
        """Return the cells in the given ``family:qualifier`` columns, pruning other families."""
        validate_column_families(
            [column.partition(":")[0] for column in columns], self.families
        )
        return scan_columns(self.cells(), columns)

    def rejected(self) -> DataFrame:
        """Return all puts quarantined for having an undeclared column family."""
        return self._runs.read_all("rejected_puts", _PUT_SCHEMA)

    def superseded(self) -> list[str]:
        """Return the paths of layers superseded by a merge, for use in retention cleanup."""
        runs = map(self._runs.finished, range(self._runs.latest().figures["base"]))
        return [run.path("cells") for run in runs if "cells" in run.rows]

    def load(self, cells: DataFrame) -> None:
        """Bulk-load already deduplicated cells without a shuffle, versioned by load timestamp."""
        puts = cells.withColumns(
            {"put_at": F.current_timestamp(), "batch_no": F.lit(0)}
        )
        self._add_layer(self._runs.latest(), puts, lambda valid_puts: valid_puts)

    def put(self, puts: DataFrame, delivery: str | None = None) -> None:
        """Apply a batch of puts. Replaying the most recent ``delivery`` ID is a no-op."""
        latest_run = self._runs.latest()
        if delivery is None or delivery != latest_run.figures["delivery"]:
            self._add_layer(latest_run, puts, latest_cells, delivery)

    def merge(self, puts: DataFrame) -> DataFrame:
        """Upsert a batch of puts and return all cells with the ``outcome`` for each."""
        latest_run = self._runs.latest()
        apply_puts = functools.partial(put_cells, self._cells_of(latest_run))
        return self._add_layer(latest_run, puts, apply_puts, replaces_all=True)

    def compact(self) -> DataFrame:
        """Compact all layers into one and return the cells."""
        return self.merge(create_small_df(self._runs.spark, _PUT_SCHEMA)).drop(
            "outcome"
        )

    def _cells_of(self, run: Run) -> DataFrame:
        layers = [
            self._runs.finished(run_number)
            .read_table("cells", _PUT_SCHEMA)
            .select(*PUT_COLUMNS)
            for run_number in range(run.figures["base"], run.number + 1)
        ]
        if len(layers) > 1:
            return upsert_cells(
                layers[0], functools.reduce(DataFrame.union, layers[1:])
            )
        return layers[0] if layers else create_small_df(run.spark, _PUT_SCHEMA)

    def _add_layer(
        self,
        latest_run: Run,
        puts: DataFrame,
        build_cells: Callable[[DataFrame], DataFrame],
        delivery: str | None = None,
        replaces_all: bool = False,
    ) -> DataFrame:
        puts = puts.select(*PUT_COLUMNS)
        is_declared = F.col("col_family").isin(self.families)
        with self._runs.start(latest_run.number + 1) as run:
            run.set_aside(
                "rejected_puts",
                puts.filter(~is_declared | F.col("col_family").isNull()),
            )
            # The sort order lets scans skip the row groups of other qualifiers.
            cells = build_cells(puts.filter(is_declared))
            sorted_cells = cells.sortWithinPartitions(
                "col_family", "qualifier", "row_key"
            )
            stored_cells = run.write_table(
                "cells", sorted_cells, partition_by=["col_family"]
            )
            run.figures.update(
                families=self.families,
                base=run.number if replaces_all else latest_run.figures["base"],
                delivery=delivery or latest_run.figures["delivery"],
            )
        return stored_cells
