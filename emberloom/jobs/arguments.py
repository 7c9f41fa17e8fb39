"""DataFrame argument types for jobs, annotated with the reader the CLI uses to load each path."""

from typing import Annotated

from pyspark.sql import DataFrame

from emberloom.sources.text import read_numbered_lines

Lines = Annotated[DataFrame, read_numbered_lines]
"""``(line_id, line)`` rows read from a text file or directory."""

Table = Annotated[DataFrame, lambda spark, path: spark.read.parquet(path)]
"""A Parquet table."""
