"""Training data cached as array blocks for the repeated passes of a training loop."""

import functools
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberloom.functions.matrices import to_column, to_matrix
from emberloom.operators.batches import repartition_for_parallelism
from emberloom.operators.summaries import merge_tree, task_summaries
from emberloom.session import checkpoint

# Keep blocks small enough for their intermediate results to fit in the CPU cache.
_BLOCK_ROWS = 1024
_BLOCK_VALUES = 2**17

# Returning this many values costs a task about as much as processing one row, so a small table
# with large aggregates is coalesced into fewer tasks than it has partitions.
_VALUES_PER_ROW = 100

# Approximate maximum bytes per task when blocks are repartitioned into full waves of tasks.
_TASK_BYTES = 2**28

# Every pass transfers all blocks to Python, which costs far more per byte than decompression.
_CODEC = "lz4"


def _add_tuples(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right, strict=True))


def _serialize_block(block: tuple) -> pa.RecordBatch:
    pickled = pickle.dumps(block)
    compressed = pa.compress(pickled, _CODEC, asbytes=True)
    return pa.record_batch(
        {"block": [compressed], "rows": [len(block[0])], "bytes": [len(pickled)]}
    )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for block, size in zip(batch["block"], batch["bytes"].to_pylist()):
            yield pickle.loads(pa.decompress(block.as_buffer(), size, _CODEC))


class Blocks:
    """A cached DataFrame of blocks: tuples of arrays, the first with one entry per input row.

    Blocks are compressed and distributed evenly across cores, even if only a few input partitions
    hold rows; pass ``waves=0`` if a shuffle has already balanced the input. The cache preserves
    lineage, so blocks are recomputed after executor loss. Use as a context manager to unpersist
    the cache on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        pack_fn: Callable[[pa.RecordBatch], Iterable[tuple]],
        waves: int = 4,
    ) -> None:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from map(_serialize_block, pack_fn(batch))

        packed = df.mapInArrow(pack_batches, "block binary, rows bigint, bytes bigint")
        cached = repartition_for_parallelism(packed, waves).persist()
        num_rows, total_bytes = cached.agg(F.sum("rows"), F.sum("bytes")).first()
        self._blocks = cached
        if waves and num_rows and cached is packed:
            num_cores = df.sparkSession.sparkContext.defaultParallelism
            num_tasks = num_cores * math.ceil(total_bytes / num_cores / _TASK_BYTES)
            self._blocks = cached.repartition(num_tasks).persist()
            self._blocks.count()
            cached.unpersist()
        self._partitions = self._blocks.rdd.getNumPartitions()
        self.rows: int = num_rows or 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._blocks.unpersist()

    def total_by_task(
        self,
        partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
        *start: float | np.ndarray
    ) -> tuple:
        """Apply ``partition_fn`` to each task's blocks and add the yielded tuples to ``start``."""
        num_values = sum(map(np.size, start))
        num_tasks = min(self._partitions, 1 + self.rows * _VALUES_PER_ROW // num_values)
        blocks = (
            self._blocks.coalesce(num_tasks)
            if num_tasks < self._partitions
            else self._blocks
        )
        partial_sums = task_summaries(
            blocks,
            lambda batches: partition_fn(_deserialize_blocks(batches)),
            _add_tuples,
        )
        totals = merge_tree(partial_sums, num_tasks, num_values, _add_tuples)
        return _add_tuples(start, totals) if totals else start

    def total(
        self, block_fn: Callable[..., tuple], *start: float | np.ndarray
    ) -> tuple:
        """Add each block's ``block_fn(*block)`` scalars or arrays to ``start``, in one pass."""
        return self.total_by_task(
            functools.partial(itertools.starmap, block_fn), *start
        )

    def mean(self, block_fn: Callable[..., tuple], *start: float | np.ndarray) -> tuple:
        """Return :meth:`total` divided by the row count, or undivided if there are no rows."""
        return tuple(
            total / max(self.rows, 1) for total in self.total(block_fn, *start)
        )

    def to_rows(
        self, unpack_fn: Callable[..., Iterable[np.ndarray]], schema: str
    ) -> DataFrame:
        """Return a DataFrame of ``unpack_fn(*block)`` columns, checkpointed to outlive the cache."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                yield pa.record_batch(
                    list(map(to_column, unpack_fn(*block))), schema=arrow_schema
                )

        return checkpoint(self._blocks.mapInArrow(unpack_batches, schema))


def labelled_blocks(points: DataFrame, label_col: Column | str = "target") -> Blocks:
    """Pack rows into blocks of a ``features`` matrix and its label vector."""

    def pack(batch: pa.RecordBatch) -> Iterator[tuple]:
        features = to_matrix(batch[0])
        labels = batch[1].to_numpy()
        block_size = min(_BLOCK_ROWS, math.ceil(_BLOCK_VALUES / features.shape[1]))
        for start in range(0, len(labels), block_size):
            yield features[start : start + block_size], labels[
                start : start + block_size
            ]

    return Blocks(points.select("features", label_col), pack)
