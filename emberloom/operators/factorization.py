"""Matrix factorization of user-film ratings by alternating least squares (Koren et al., 2009).

Every factor vector has the same regularization strength. MLlib's ALS scales it by the vector's
rating count, which is a different model.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.functions.matrices import to_matrix
from emberloom.functions.symmetric import packed_size, solve_ridge_batch
from emberloom.functions.vectors import elementwise, linear_map
from emberloom.operators.batches import derive_columns
from emberloom.operators.blocks import Blocks
from emberloom.operators.joins import FactTable
from emberloom.operators.minimize import has_converged
from emberloom.operators.ratings import center_ratings
from emberloom.session import (
    get_broadcast_threshold,
    checkpoint,
    checkpoint_with_metrics,
)
from emberloom.sources.tables import create_small_df, create_df_from_arrays

logger = logging.getLogger(__name__)

_RATINGS_PER_BLOCK = 2**16
# Every task returns the normal equations of all films, so large tasks amortize that overhead.
_RATINGS_PER_TASK = 2**22
# Sized so that a batch's normal equations fit in the CPU cache.
_GROUPS_PER_BATCH = 1024
_PATIENCE = 2

# Eigenvalues below this fraction of the largest one are floating-point noise.
_NEGLIGIBLE_SCALE = 1e-14

_FACTORS_SCHEMA = "factors array<double>"


class FactorModel(NamedTuple):
    """Tables ``(user_id, factors)`` and ``(film_id, film_mean, factors)``, and the cost history."""

    users: DataFrame
    films: DataFrame
    costs: list[float]


def solve_factors(
    ratings: FactTable, fixed_factors: DataFrame, key: str, rank: int, lam: float
) -> DataFrame:
    """Fit ``(key, factors, gain)`` rows to the ``centred`` ratings, holding the other side fixed.

    The normal equations are sums that are partially aggregated before the shuffle, so the ratings
    of a popular film are never collected in a single task.
    """
    joined = ratings.join(fixed_factors.select(ratings.key, "factors"))
    terms = [*(f"factors[{i}]" for i in range(rank)), "centred"]
    sum_exprs = (f"sum({terms[i]} * {term})" for i in range(rank) for term in terms[i:])
    equations = joined.groupBy(key).agg(
        F.expr(f"array({', '.join(sum_exprs)})").alias("equations")
    )
    return derive_columns(
        equations,
        "equations",
        lambda packed: solve_ridge_batch(to_matrix(packed), rank, lam),
        "factors array<double>, gain double",
    )


def _random_factors(key: str, rank: int, seed: int) -> Column:
    """Generate standard normal factors determined by the seed and id (Box and Muller, 1958)."""
    radius, angle = (
        f"((shiftrightunsigned(xxhash64({int(seed)}, {key}, {{0}}, {draw}), 11) + 1) / {2**53}D)"
        for draw in range(2)
    )
    return elementwise(f"sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})", rank)


def _balancing_transform(user_gram: np.ndarray, film_gram: np.ndarray) -> np.ndarray:
    """Return the film factor transform that allows the same predictions at the minimum penalty.

    Plain ALS needs many passes to balance the scales of the user and film factors.
    """
    user_eigenvalues, user_eigenvectors = np.linalg.eigh(user_gram)
    gram_root = user_eigenvectors * np.sqrt(np.maximum(user_eigenvalues, 0))
    eigenvalues, rotation = np.linalg.eigh(gram_root.T @ film_gram @ gram_root)
    is_significant = eigenvalues > eigenvalues[-1] * _NEGLIGIBLE_SCALE
    return (
        gram_root
        @ rotation
        * np.power(
            eigenvalues, -0.25, out=np.zeros(len(is_significant)), where=is_significant
        )
    )


@dataclass
class _ConvergenceTracker:
    """Records the cost after each iteration and checks the stopping criteria."""

    cost_of_zeros: float
    max_iter: int
    tolerance: float
    costs: list[float] = field(default_factory=list)

    def finished_after(self, user_penalty: float, film_gains: float) -> bool:
        self.costs.append(float(self.cost_of_zeros + user_penalty - film_gains))
        logger.info("iteration %d: cost %.6g", len(self.costs), self.costs[-1])
        reached_max_iter = len(self.costs) >= self.max_iter
        return reached_max_iter or has_converged(self.costs, self.tolerance, _PATIENCE)


class _RatingGroups(NamedTuple):
    """Ratings stored in contiguous groups, one per user or one per film.

    Groups are padded to a few distinct lengths, so each ``(group count, padded length)`` batch in
    ``stacks`` takes one matrix multiplication. ``partners`` holds 1-based indices into the other
    side's factors; padding has index 0 and rating 0.
    """

    partners: np.ndarray
    ratings: np.ndarray
    stacks: list[tuple[int, int]]

    def equations(self, fixed_factors: np.ndarray) -> np.ndarray:
        """Return the packed normal equations of each group."""
        rank = fixed_factors.shape[1]
        lookup = np.pad(fixed_factors, ((1, 0), (0, 1)))
        upper_indices = np.flatnonzero(~np.tri(rank, rank + 1, -1, bool))
        packed = np.empty(
            (sum(num_groups for num_groups, _ in self.stacks), len(upper_indices))
        )
        offset = end = 0
        for num_groups, length in self.stacks:
            start, end = end, end + num_groups * length
            values = lookup.take(self.partners[start:end], axis=0)
            values[:, -1] = self.ratings[start:end]
            values = values.reshape(num_groups, length, -1)
            products = (values[..., :-1].mT @ values).reshape(num_groups, -1)
            products.take(
                upper_indices,
                axis=1,
                out=packed[offset : offset + num_groups],
                mode="clip",
            )
            offset += num_groups
        return packed


def _build_padded_layout(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys sorted by padded length, those lengths, and each rating's position."""
    key_order = np.argsort(keys, kind="stable")
    unique_keys, first_indices, counts = np.unique(
        keys[key_order], return_index=True, return_counts=True
    )
    # Rounding up to three significant bits adds less than 25% padding.
    alignment = 2 ** np.maximum(np.frexp(counts)[1] - 3, 0)
    lengths = -(-counts // alignment) * alignment
    length_order = np.argsort(lengths, kind="stable")
    offsets = np.empty_like(length_order)
    positions = np.empty_like(key_order)
    offsets[length_order] = np.cumsum(lengths[length_order]) - lengths[length_order]
    positions[key_order] = np.arange(len(keys)) + np.repeat(
        offsets - first_indices, counts
    )
    return unique_keys[length_order], lengths[length_order], positions


def _pad_ratings(
    factor_indices: np.ndarray,
    ratings: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
) -> tuple:
    """Build the :class:`_RatingGroups` fields using a layout from :func:`_build_padded_layout`."""
    padded_indices = np.zeros(
        lengths.sum(), np.min_scalar_type(factor_indices.max() + 1)
    )
    padded_ratings = np.zeros(len(padded_indices))
    padded_indices[positions], padded_ratings[positions] = factor_indices + 1, ratings
    batch_shapes = [
        (min(_GROUPS_PER_BATCH, num_groups - offset), length)
        for length, num_groups in np.column_stack(
            np.unique(lengths, return_counts=True)
        ).tolist()
        for offset in range(0, num_groups, _GROUPS_PER_BATCH)
    ]
    return padded_indices, padded_ratings, batch_shapes


def _pack_users(film_ids: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield ``(user ids, user groups, film indices, film groups)`` blocks; no user is split."""
    end_offsets = np.cumsum(batch["rated"].value_lengths().to_numpy())
    num_blocks = math.ceil(end_offsets[-1] / _RATINGS_PER_BLOCK)
    block_ids = (end_offsets - 1) * num_blocks // end_offsets[-1]
    _, first_indices, counts = np.unique(
        block_ids, return_index=True, return_counts=True
    )
    for block in map(batch.slice, first_indices, counts):
        ids, values = (
            column.to_numpy() for column in block["rated"].flatten().flatten()
        )
        users = block["rated"].value_parent_indices().to_numpy()
        films = film_ids.searchsorted(ids)
        (user_indices, *user_layout), (film_indices, *film_layout) = (
            _build_padded_layout(users),
            _build_padded_layout(films),
        )
        by_film = _pad_ratings(np.argsort(user_indices)[users], values, *film_layout)
        yield block["user_id"].to_numpy()[user_indices], _pad_ratings(
            films, values, *user_layout
        ), film_indices, by_film


def _solve_users(
    traits: np.ndarray, lam: float, ids: np.ndarray, by_user: tuple, *_: object
) -> tuple:
    split_indices = range(_GROUPS_PER_BATCH, len(ids), _GROUPS_PER_BATCH)
    batches = np.split(_RatingGroups(*by_user).equations(traits), split_indices)
    return ids, np.vstack(
        [solve_ridge_batch(batch, traits.shape[1], lam)[0] for batch in batches]
    )


def _film_equations(
    traits: np.ndarray, lam: float, blocks: Iterator[tuple]
) -> Iterator[tuple]:
    """Solve a task's user factors; yield their Gram matrix and each film's partial equations."""
    num_films, rank = traits.shape
    user_gram = np.zeros((rank, rank))
    equations = np.zeros((num_films, packed_size(rank)))
    for ids, by_user, film_indices, by_film in blocks:
        _, user_factors = _solve_users(traits, lam, ids, by_user)
        user_gram += user_factors.T @ user_factors
        equations[film_indices] += _RatingGroups(*by_film).equations(user_factors)
    yield user_gram, equations


def _train_by_broadcast(
    count: int,
    ratings: DataFrame,
    films: DataFrame,
    rank: int,
    lam: float,
    progress: _ConvergenceTracker,
) -> tuple[DataFrame, DataFrame]:
    """Train with one shuffle-free pass per iteration when the film equations fit in a broadcast.

    The ``count`` ratings are grouped by user once. A user has at most one rating per film, so group
    size is bounded by the film count, which the caller has checked. Each task solves its user
    factors and adds them to the film equations in the same pass.
    """
    spark = ratings.sparkSession
    film_table = films.toArrow().sort_by("film_id")
    film_ids = film_table["film_id"].to_numpy()
    film_factors = to_matrix(film_table["factors"].combine_chunks())
    zeros = np.zeros((rank, rank)), np.zeros((len(film_ids), packed_size(rank)))
    # An explicit partition count stops AQE from coalescing this compute-bound stage.
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(count / cores / _RATINGS_PER_TASK)
    num_partitions = min(tasks_per_core * cores, math.ceil(count / _RATINGS_PER_BLOCK))
    grouped = ratings.repartition(num_partitions, "user_id").groupBy("user_id")
    user_ratings = grouped.agg(
        F.collect_list(F.struct("film_id", "centred")).alias("rated")
    )
    with Blocks(user_ratings, partial(_pack_users, film_ids), waves=0) as blocks:
        finished = False
        while not finished:
            compute_equations = partial(_film_equations, film_factors, lam)
            user_gram, equations = blocks.total_by_task(compute_equations, *zeros)
            film_factors, gains = solve_ridge_batch(equations, rank, lam)
            film_factors = film_factors @ _balancing_transform(
                user_gram, film_factors.T @ film_factors
            )
            finished = progress.finished_after(
                lam / 2 * np.trace(user_gram), gains.sum()
            )
        users = blocks.to_rows(
            partial(_solve_users, film_factors, lam),
            f"user_id bigint, {_FACTORS_SCHEMA}",
        )
    return users, create_df_from_arrays(
        spark, f"film_id bigint, {_FACTORS_SCHEMA}", film_ids, film_factors
    )


def _train_by_joins(
    ratings: DataFrame,
    films: DataFrame,
    rank: int,
    lam: float,
    progress: _ConvergenceTracker,
) -> tuple[DataFrame, DataFrame]:
    """Train with both sets of factors kept as DataFrames, which scales to any number of films."""
    gram = F.array(
        *(elementwise(f"sum(factors[{i}] * factors[{{0}}])", rank) for i in range(rank))
    )
    by_film = FactTable(ratings, "film_id")
    by_user = FactTable(ratings, "user_id")
    finished = False
    while not finished:
        users = solve_factors(by_film, films, "user_id", rank, lam)
        users, user_metrics = checkpoint_with_metrics(users, gram=gram)
        films = solve_factors(by_user, users, "film_id", rank, lam)
        films, film_metrics = checkpoint_with_metrics(
            films, gram=gram, gains=F.sum("gain")
        )
        transform = _balancing_transform(
            np.array(user_metrics["gram"]), np.array(film_metrics["gram"])
        )
        balanced_factors = linear_map("factors", transform.T).alias("factors")
        films = checkpoint(films.select("film_id", balanced_factors))
        finished = progress.finished_after(
            lam / 2 * np.trace(user_metrics["gram"]), film_metrics["gains"]
        )
    return solve_factors(by_film, films, "user_id", rank, lam).drop("gain"), films


def factorize(
    ratings: DataFrame,
    rank: int = 10,
    lam: float = 10.0,
    max_iter: int = 100,
    tolerance: float = 5e-4,
    seed: int = 0,
) -> FactorModel:
    """Learn factors whose dot products predict a rating's deviation from its film's mean.

    ``ratings`` must have at most one row per user and film. It is read more than once, so it should
    be a stored table or a checkpoint.
    """
    if lam <= 0:
        raise ValueError("Factorization needs a positive penalty.")
    spark = ratings.sparkSession
    film_stats = ratings.groupBy("film_id").agg(
        F.avg("rating").alias("film_mean"),
        (F.var_pop("rating") * F.count("*")).alias("squares"),
        F.count("*").alias("n"),
    )
    means, metrics = checkpoint_with_metrics(
        film_stats, films=F.count("*"), squares=F.sum("squares"), ratings=F.sum("n")
    )
    means = means.drop("squares", "n")
    films = means.select(
        "film_id", _random_factors("film_id", rank, seed).alias("factors")
    )
    users = create_small_df(spark, f"user_id bigint, {_FACTORS_SCHEMA}")
    progress = _ConvergenceTracker((metrics["squares"] or 0) / 2, max_iter, tolerance)
    if metrics["films"]:
        centred = center_ratings(ratings, means).select("user_id", "film_id", "centred")
        can_broadcast = metrics["films"] * packed_size(
            rank
        ) * 8 <= get_broadcast_threshold(spark)
        train = (
            partial(_train_by_broadcast, metrics["ratings"])
            if can_broadcast
            else _train_by_joins
        )
        users, films = train(centred, films, rank, lam, progress)
    return FactorModel(users, means.join(films, "film_id"), progress.costs)
