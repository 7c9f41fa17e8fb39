"""Ways to hand work to tasks in portions of bounded size."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.functions.matrices import to_column, to_matrix
from emberloom.functions.vectors import elementwise
from emberloom.llm.arrays import lengths_to_offsets, batch_by_bytes
from emberloom.sources.tables import create_df_from_arrays

_BLOCK_WIDTH = 32


def map_texts(
    texts: Column, compute: Callable[[pa.Array], pa.Array], returns: str
) -> Column:
    """Derive a column from portions of a string or binary one. No other column leaves the JVM."""

    def by_portion(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(portion) for portion in batch_by_bytes(batch)])

    return F.arrow_udf(by_portion, returns)(texts)


def sum_over_tasks(
    frame: DataFrame,
    vector_of: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Add up the vectors of ``size`` numbers that the partitions with rows yield.

    The vectors are summed in blocks by a grouped aggregation, so only the total is collected.
    """
    blocks = -(-size // _BLOCK_WIDTH)

    def task_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = filter(len, batches)
        if (first := next(filled, None)) is not None:
            values = np.zeros((blocks, _BLOCK_WIDTH))
            values.ravel()[:size] = vector_of(itertools.chain([first], filled)).ravel()
            used = np.flatnonzero(values.any(axis=1))
            yield pa.record_batch({"block": used, "numbers": to_column(values[used])})

    parts = frame.mapInArrow(task_blocks, "block bigint, numbers array<double>")
    summed = elementwise("sum(numbers[{0}])", _BLOCK_WIDTH).alias("numbers")
    total = np.zeros((blocks, _BLOCK_WIDTH))
    for batch in filter(len, parts.groupBy("block").agg(summed).toArrow().to_batches()):
        total[batch["block"].to_numpy()] = to_matrix(batch["numbers"])
    return total.ravel()[:size]


def with_shards(
    frame: DataFrame, sizes: np.ndarray, capacity: int, salt: Column
) -> DataFrame:
    """Add a ``shard`` to rows with a ``bucket``, so that shards hold about ``capacity`` each.

    ``sizes`` has the total size of each of a fixed number of buckets. The buckets are laid end to
    end and cut at multiples of the capacity: small ones share a shard, and the rows of a large one
    are dealt over several by the hash ``salt``.
    """
    used = np.flatnonzero(sizes)
    schema = "bucket int, bucket_start bigint, bucket_size bigint"
    layout = create_df_from_arrays(
        frame.sparkSession, schema, used, lengths_to_offsets(sizes)[used], sizes[used]
    )
    placed = frame.join(F.broadcast(layout), "bucket")
    placed = placed.withColumn(
        "shard", F.col("bucket_start") + F.pmod(salt, "bucket_size")
    )
    return placed.select(*frame.columns, F.expr(f"shard DIV {capacity}").alias("shard"))
