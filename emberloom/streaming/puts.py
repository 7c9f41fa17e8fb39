"""Streaming upserts into a column-family table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberloom.sources.cell_table import CHARACTER_COLUMN_FAMILIES, CellTable
from emberloom.streaming.queries import (
    FILES_PER_BATCH,
    read_table_stream,
    for_each_batch,
)


def upsert_cell_stream(
    spark: SparkSession,
    inbox: str,
    state: str,
    location: str,
    families: Sequence[str] = CHARACTER_COLUMN_FAMILIES,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert puts from incoming Parquet files into the cell table at ``location``.

    Conflicts are resolved by version, not arrival order, so there is no watermark and late data is
    never dropped. Micro-batches are only appended; use ``compact_cell_table`` to compact them.
    """
    table = CellTable.create(spark, location, families)

    def upsert_batch(puts: DataFrame, batch_id: int, query_id: str) -> None:
        table.put(puts, delivery=f"{query_id}/{batch_id}")

    puts = read_table_stream(spark, inbox, "cell_puts", files_per_batch)
    return for_each_batch(puts, state, interval, upsert_batch)
