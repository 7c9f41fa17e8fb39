"""Tests for the persisted column-family table."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from emberloom.jobs.cells import compact_cell_table
from emberloom.operators.cells import to_cells
from emberloom.plans.cells import cell_table_load_and_scan
from emberloom.sources.cell_table import CellTable
from emberloom.sources.files import HadoopDirectory
from emberloom.sources.tables import SCHEMAS, create_small_df
from tests.support import get_latest_run, get_physical_plan, rows


def _create_puts_df(spark, *puts):
    versioned_puts = [
        (*cell, datetime(2025, 3, day, tzinfo=UTC), 1) for *cell, day in puts
    ]
    return create_small_df(spark, SCHEMAS["cell_puts"], versioned_puts)


def _collect_cell_values(cells_df):
    return rows(cells_df.select("row_key", "qualifier", "cell_value"))


@pytest.fixture
def table(spark, output):
    table = CellTable.create(spark, output, ["a", "b"])
    table.put(
        _create_puts_df(
            spark,
            ("r", "a", "x", "1", 5),
            ("r", "b", "y", "2", 5),
            ("r", "c", "z", "3", 5),
        )
    )
    return table


def test_put_rejects_undeclared_column_families(table):
    assert _collect_cell_values(table.cells()) == [("r", "x", "1"), ("r", "y", "2")]
    assert _collect_cell_values(table.rejected()) == [("r", "z", "3")]


def test_scan_prunes_partitions_by_column_family(table):
    scan_df = table.scan(["a:x", "a:absent"])
    assert _collect_cell_values(scan_df) == [("r", "x", "1")]
    assert "PartitionFilters: [isnotnull(col_family" in get_physical_plan(scan_df)
    assert _collect_cell_values(table.scan(["b"])) == [("r", "y", "2")]
    with pytest.raises(ValueError, match="Undeclared"):
        table.scan(["c:z"])


def test_merge_is_idempotent(spark, table):
    batch_df = _create_puts_df(
        spark,
        ("r", "a", "x", "late", 4),
        ("r", "b", "y", None, 6),
        ("s", "a", "x", "9", 1),
    )
    assert rows(table.merge(batch_df).select("cell_value", "outcome")) == [
        ("", "updated"),
        ("1", "kept"),
        ("9", "inserted"),
    ]
    rows_before = rows(table.cells())
    assert rows(table.merge(batch_df).select("outcome").distinct()) == [("kept",)]
    assert rows(table.cells()) == rows_before


def test_failed_merge_leaves_table_readable(spark, table):
    rows_before = rows(table.cells())
    batch_df = _create_puts_df(spark, ("r", "a", "x", "new", 6)).repartition(2)
    with pytest.raises(PySparkException):
        table.merge(
            batch_df.withColumn(
                "cell_value", F.raise_error("cell_value").cast("string")
            )
        )
    assert rows(table.cells()) == rows_before
    table.merge(batch_df)
    assert _collect_cell_values(table.scan(["a"])) == [("r", "x", "new")]


def test_batches_are_appended_until_compaction(
    spark, table, output, monkeypatch, either_way
):
    with monkeypatch.context() as patch:
        patch.delattr(HadoopDirectory, "last_name")
        for day in 7, 6:
            table.put(
                _create_puts_df(spark, ("r", "a", "x", str(day), day)),
                delivery=str(day),
            )
    assert get_latest_run(spark, output).rows["cells"] == 1
    expected = [("r", "x", "7"), ("r", "y", "2")]
    assert (
        _collect_cell_values(table.cells())
        == _collect_cell_values(compact_cell_table(spark, output))
        == expected
    )
    table.put(_create_puts_df(spark, ("r", "a", "x", "replayed", 8)), delivery="6")
    assert _collect_cell_values(
        table.cells()
    ) == expected and "Exchange" not in get_physical_plan(table.cells())
    input_files = " ".join(table.cells().inputFiles())
    assert [directory in input_files for directory in table.superseded()] == [False] * 3


def test_column_families_are_persisted_and_enforced(spark, table, output):
    assert CellTable(spark, output).families == ["a", "b"]
    with pytest.raises(ValueError, match="families"):
        CellTable.create(spark, output, ["a"])
    with pytest.raises(ValueError, match="Undeclared"):
        to_cells(spark.range(1), "id", {"id": "c"}, table.families)


def test_scan_output_is_sorted_by_row_key(spark, supplied, output):
    cell_table_load_and_scan(spark, supplied, output=output)
    scan_df = get_latest_run(spark, output).read_table("scan")
    rows_in_file_order = rows(
        scan_df.select("_metadata.file_name", "_metadata.row_index", "row_key")
    )
    row_keys = [row_key.encode() for *_, row_key in rows_in_file_order]
    assert row_keys == sorted(row_keys)
