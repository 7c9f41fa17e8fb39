"""Operations on ratings ``(user_id, film_id, rating)`` and the matrix factorization objective.

Factor tables are ``(user_id, factors)`` and ``(film_id, factors)``. The cost is half the sum of
squared errors plus an L2 penalty of ``lam / 2`` times the sum of squared factors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.functions.vectors import dot, elementwise
from emberloom.operators.joins import fits_broadcast, join_dimension
from emberloom.session import checkpoint_with_metrics

LOWEST_RATING, HIGHEST_RATING = 1, 5
RATING_KEY = ["user_id", "film_id"]


def observed_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return the distinct rows with a valid rating; zeros and nulls mean unrated."""
    return raw_ratings.filter(
        F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    ).distinct()


def find_new_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the valid ``incoming`` ratings whose ``(user_id, film_id)`` is not in ``existing``.

    For a small batch, a broadcast semi-join filters the existing table first to avoid shuffling it.
    """
    keys = incoming.select(RATING_KEY)
    if fits_broadcast(keys):
        existing = existing.join(F.broadcast(keys), RATING_KEY, "left_semi")
    return observed_ratings(incoming).join(existing, RATING_KEY, "left_anti")


def film_means(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean of each rated film as ``(film_id, n, film_mean)``."""
    return ratings.groupBy("film_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("film_mean")
    )


def center_ratings(ratings: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``film_mean`` and ``centred``, the rating minus that mean."""
    means, metrics = checkpoint_with_metrics(
        means.select("film_id", "film_mean"), rows=F.count("*")
    )
    joined = join_dimension(ratings, means, "film_id", rows=metrics["rows"])
    return joined.withColumn("centred", F.col("rating") - F.col("film_mean"))


def union_factors(users: DataFrame, films: DataFrame) -> DataFrame:
    """Union the user and film factor tables into ``(side, id, factors)``."""
    user_factors = users.select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "factors"
    )
    return user_factors.union(films.select(F.lit("film"), "film_id", "factors"))


def _with_errors(
    ratings: DataFrame, users: DataFrame, films: DataFrame, rank: int
) -> DataFrame:
    """Inner-join ratings to their user and film factors and add the prediction ``error``."""
    user_factors = users.selectExpr("user_id", "factors AS tastes")
    film_factors = films.selectExpr("film_id", "factors AS traits")
    if fits_broadcast(film_factors):
        # A user rates each of these few films at most once, so no user can be a hot key.
        filtered = ratings.join(F.broadcast(film_factors), "film_id", "left_semi")
        joined = filtered.join(user_factors, "user_id").join(
            F.broadcast(film_factors), "film_id"
        )
    else:
        joined = join_dimension(ratings, user_factors, "user_id", costly=True)
        joined = join_dimension(joined, film_factors, "film_id", costly=True)
    return joined.withColumn("error", dot("tastes", "traits", rank) - F.col("rating"))


def factor_cost(
    ratings: DataFrame, users: DataFrame, films: DataFrame, rank: int, lam: float
) -> DataFrame:
    """Return one row ``(pairs, plain_cost, cost)``; ``plain_cost`` excludes the L2 penalty."""
    errors = _with_errors(ratings, users, films, rank).select("error")
    squared_norms = union_factors(users, films).select(
        dot("factors", "factors", rank).alias("size")
    )
    loss = F.coalesce(F.sum(F.pow("error", 2)), F.lit(0.0)) / 2
    return errors.unionByName(squared_norms, allowMissingColumns=True).agg(
        F.count("error").alias("pairs"),
        loss.alias("plain_cost"),
        (loss + lam / 2 * F.coalesce(F.sum("size"), F.lit(0.0))).alias("cost"),
    )


def factor_gradient(
    ratings: DataFrame, users: DataFrame, films: DataFrame, rank: int, lam: float
) -> DataFrame:
    """Return ``(side, id, gradient)`` for every factor vector, including those without ratings.

    Each rating emits both its user and film gradient terms, and the L2 penalty is one more term of
    the same sum, so only one aggregation is needed.
    """
    rating_terms = _with_errors(ratings, users, films, rank).selectExpr(
        "stack(2, 'user', user_id, traits, 'film', film_id, tastes) AS (side, id, factors)",
        "error",
    )
    terms = rating_terms.union(
        union_factors(users, films).withColumn("error", F.lit(float(lam)))
    )
    gradient = elementwise("sum(error * factors[{0}])", rank)
    return terms.groupBy("side", "id").agg(gradient.alias("gradient"))
