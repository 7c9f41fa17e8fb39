"""Shared helpers for graph algorithms that process links in bounded-size chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_LINKS = 2_000_000
# Slice size that limits memory use in operations that make several copies of their ids.
_IDS_PER_SLICE = 2**16
_ENDPOINT_COLUMNS = ("src", "dst")


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _IDS_PER_SLICE)
        for start in range(0, len(batch), _IDS_PER_SLICE)
    )


def map_chunks(
    links: DataFrame,
    solve: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    chunk_links: int,
) -> DataFrame:
    """Apply ``solve`` to each partition in chunks to bound task memory."""

    def solve_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += len(batch)
            if num_rows >= chunk_links:
                yield from _slice_batch(solve(pa.Table.from_batches(chunk)))
                chunk, num_rows = [], 0
        if num_rows:
            yield from _slice_batch(solve(pa.Table.from_batches(chunk)))

    return links.mapInArrow(solve_chunks, schema)


def _distinct_vertices(chunk: pa.Table) -> np.ndarray:
    endpoints = np.concatenate(
        [
            part.to_numpy()
            for column in _ENDPOINT_COLUMNS
            for part in chunk[column].chunks
        ]
    )
    endpoints.sort()
    is_first = np.ones(len(endpoints), bool)
    np.not_equal(endpoints[1:], endpoints[:-1], out=is_first[1:])
    return endpoints[is_first]


def index_vertices(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted vertices and each link's ``src`` and ``dst`` indices into them."""
    vertices = _distinct_vertices(chunk)
    indices = np.empty((2, len(chunk)), np.int32 if len(vertices) < 2**31 else np.int64)
    for column, endpoint_indices in zip(_ENDPOINT_COLUMNS, indices):
        for start in range(0, len(chunk), _IDS_PER_SLICE):
            ids = chunk[column].slice(start, _IDS_PER_SLICE).to_numpy()
            order = np.argsort(ids)
            endpoint_indices[start + order] = np.searchsorted(vertices, ids[order])
    return vertices, *indices
