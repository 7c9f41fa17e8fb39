"""Top-N lists, ranks and running totals that never sort a whole table in one task."""

import bisect
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberloom.operators.joins import join_dimension
from emberloom.session import checkpoint, checkpoint_with_metrics
from emberloom.sources.tables import create_small_df

_RANGES_PER_PARTITION = 4


def top_rows(df: DataFrame, n: int, *sort_cols: Column | str) -> DataFrame:
    """Return the first ``n`` rows in sort order, with a leading 1-based ``place`` column.

    Each partition keeps only its local top ``n`` rows, and only the global top ``n`` are numbered.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}.")
    top_df = (
        df.orderBy(*sort_cols).limit(n).coalesce(1).sortWithinPartitions(*sort_cols)
    )
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def rank_by_count(counts: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, the number of rows with a strictly smaller value in ``count_col``.

    Ranks are computed from a histogram of the counts. Counts that sum to T have fewer than sqrt(2T)
    distinct values, so the unpartitioned window over the histogram stays small.
    """
    counts = checkpoint(counts)
    window = Window.orderBy(count_col).rowsBetween(Window.unboundedPreceding, -1)
    histogram = counts.groupBy(count_col).agg(F.count("*").alias("_rows"))
    rank = F.coalesce(F.sum("_rows").over(window), F.lit(0)).alias(rank_col)
    ranks, metrics = checkpoint_with_metrics(
        histogram.select(count_col, rank), rows=F.count("*")
    )
    return join_dimension(counts, ranks, count_col, rows=metrics["rows"]).select(
        *counts.columns, rank_col
    )


def _with_key_range(df: DataFrame, key: str) -> DataFrame:
    """Add ``_range``, the approximate quantile bucket of a numeric key."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = num_partitions * _RANGES_PER_PARTITION
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    splits = sorted(set(df.approxQuantile(key, probabilities, 0.5 / num_ranges))) or [
        0.0
    ]
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=key, outputCol="_range"
    )
    return bucketizer.transform(df).withColumn("_range", F.col("_range").cast("int"))


def _range_offsets(bucketed: DataFrame, columns: Sequence[str]) -> pa.Table:
    """Return, for each ``_range``, the sums of ``columns`` over all preceding ranges.

    The collected result is small: a few ranges per shuffle partition, regardless of table size.
    """
    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns)
    totals = bucketed.groupBy("_range").agg(*sums).toArrow().sort_by("_range")
    offsets = {
        name: np.cumsum(np.r_[0, totals[name].to_numpy()])[:-1] for name in columns
    }
    return pa.table({"_range": totals["_range"], **offsets})


def running_totals(df: DataFrame, key: str, **values: Column) -> DataFrame:
    """Add an inclusive cumulative sum of each named value, ordered by a unique key.

    Key ranges are summed in parallel, then offset by the totals of the preceding ranges.
    """
    bucketed = _with_key_range(df, key).withColumns(values)
    offsets = df.sparkSession.createDataFrame(_range_offsets(bucketed, list(values)))
    offsets = offsets.select("_range", F.struct(*values).alias("_start"))
    window = (
        Window.partitionBy("_range")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = bucketed.withColumns(
        {name: F.sum(name).over(window) for name in values}
    )
    global_sums = {name: F.col(name) + F.col("_start")[name] for name in values}
    return (
        local_sums.join(F.broadcast(offsets), "_range")
        .withColumns(global_sums)
        .drop("_range", "_start")
    )


def keys_at_positions(df: DataFrame, key: str, positions: Sequence[int]) -> list:
    """Return the values of a unique key at a few 1-based positions in its sort order.

    Only the key ranges that contain a requested position are sorted.
    """
    bucketed = _with_key_range(df.select(key, F.lit(1).alias("_rows")), key)
    range_ids, offsets = _range_offsets(bucketed, ["_rows"]).to_pydict().values()
    locations = (
        (bisect.bisect_left(offsets, position) - 1, position) for position in positions
    )
    targets = [
        (range_ids[i], position - offsets[i]) for i, position in locations if i >= 0
    ]
    targets_df = F.broadcast(
        create_small_df(df.sparkSession, "_range int, _place bigint", targets)
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    ranked = bucketed.join(targets_df, "_range", "left_semi").withColumn(
        "_place", row_number
    )
    matched = ranked.join(targets_df, ["_range", "_place"], "left_semi")
    return sorted(matched.toArrow()[key].to_pylist())
