"""Streaming ingestion of text lines into a Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberloom.streaming.queries import (
    FILES_PER_BATCH,
    append_to_table,
    read_line_stream,
)


def ingest_lines(
    spark: SparkSession,
    inbox: str,
    state: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each line of incoming text files to a table, unchanged and exactly once."""
    return append_to_table(
        read_line_stream(spark, inbox, files_per_batch), state, table, interval
    )


def read_line_counts(spark: SparkSession, table: str) -> DataFrame:
    """Return ``(line, n)`` counts of the ingested lines, for reconciliation with the source."""
    lines = spark.read.schema("line string").parquet(table)
    return lines.groupBy("line").agg(F.count("*").alias("n"))
