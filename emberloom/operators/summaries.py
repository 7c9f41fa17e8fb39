"""Tree aggregation of matrix-valued summaries computed per partition."""

import functools
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from emberloom.session import checkpoint

Summary = TypeVar("Summary")
Merge = Callable[[Summary, Summary], Summary]

# Approximate per-process limits on the number of summaries and total numeric values to merge.
MAX_FAN_IN = 256
_MAX_MERGE_VALUES = 2**24
# Above this many values in total, summaries are merged on executors before being collected.
_MAX_COLLECT_VALUES = 2**19


def unpickled(batches: Iterable[pa.RecordBatch], column: str = "summary") -> Iterator:
    """Lazily deserialize the pickled objects in a binary column."""
    return (
        pickle.loads(value.as_buffer()) for batch in batches for value in batch[column]
    )


def _merge_summaries(summaries: Iterable[Summary], merge: Merge) -> Summary | None:
    iterator = iter(summaries)
    return functools.reduce(merge, iterator, next(iterator, None))


def _fan_in(values: int) -> int:
    return max(4, min(MAX_FAN_IN, _MAX_MERGE_VALUES // max(values, 1)))


def _tasks_must_merge(tasks: int, values: int) -> bool:
    return tasks > max(1, min(_fan_in(values), _MAX_COLLECT_VALUES // max(values, 1)))


def task_summaries(
    df: DataFrame,
    summarize_batches: Callable[[Iterator[pa.RecordBatch]], Iterable[Summary]],
    merge: Merge,
) -> DataFrame:
    """Return one ``(part, summary)`` row per non-empty partition."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nonempty = filter(len, batches)
        if (first := next(nonempty, None)) is not None:
            summary = _merge_summaries(
                summarize_batches(itertools.chain([first], nonempty)), merge
            )
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {"part": partition_id, "summary": [cloudpickle.dumps(summary)]}
            )

    return df.mapInArrow(summarize_partition, "part int, summary binary")


def merge_tree(
    summaries: DataFrame, tasks: int, values: int, merge: Merge
) -> Summary | None:
    """Tree-reduce the output of :func:`task_summaries`.

    ``tasks`` is the partition count and ``values`` is the approximate number of values per summary.
    """
    while _tasks_must_merge(tasks, values):
        tasks = math.ceil(tasks / _fan_in(values))
        # Merge in a fixed order so that floating-point rounding is reproducible across runs.
        repartitioned = summaries.repartition(tasks, "part").sortWithinPartitions(
            "part"
        )
        summaries = task_summaries(repartitioned, unpickled, merge)
    return _merge_summaries(unpickled(summaries.toArrow().to_batches()), merge)


def _merge_groups(left: dict, right: dict) -> dict:
    return left | right | {key: left[key] + right[key] for key in left.keys() & right}


def summarize(
    df: DataFrame,
    summary_fn: Callable[[pa.RecordBatch], Summary],
    values: int,
    by: str | None = None,
) -> dict[object, Summary]:
    """Aggregate ``df`` in one pass into summaries of about ``values`` numbers, merged with ``+``.

    Returns one summary per value of the column ``by``, which must have low cardinality, or a single
    summary keyed by ``None`` if ``by`` is omitted. Empty input returns an empty dict.
    """

    def summarize_groups(batch: pa.RecordBatch) -> dict:
        if by is None:
            return {None: summary_fn(batch)}
        keys = batch[by].unique().drop_null()
        return {
            key.as_py(): summary_fn(batch.filter(pc.equal(batch[by], key)))
            for key in keys
        }

    summaries = task_summaries(
        df, functools.partial(map, summarize_groups), _merge_groups
    )
    num_partitions = summaries.rdd.getNumPartitions()
    if _tasks_must_merge(num_partitions, values):
        # Getting the partition count already ran any upstream shuffles. Checkpoint so that a new
        # query plan does not repeat them.
        summaries = checkpoint(summaries)
    return merge_tree(summaries, num_partitions, values, _merge_groups) or {}
