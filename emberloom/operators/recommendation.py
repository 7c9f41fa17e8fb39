"""Recommendations from users ``(user_id, factors)`` and films ``(film_id, film_mean, factors)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.functions.vectors import dot
from emberloom.operators.factorization import solve_factors
from emberloom.operators.joins import FactTable, join_dimension
from emberloom.operators.matching import DOT_PRODUCT, find_top_matches
from emberloom.operators.ratings import center_ratings


def recommend(users: DataFrame, films: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` films per user as ``(user_id, place, film_id, score)``.

    The score is the film's mean plus the dot product of the factors. Ties are broken by ascending
    film ID. Films that the user has already rated are not excluded.
    """
    queries = users.selectExpr("user_id AS id", "factors AS features")
    candidates = films.selectExpr(
        "film_id AS match", "factors AS vector", "film_mean AS offset"
    )
    return find_top_matches(queries, candidates, n, DOT_PRODUCT).toDF(
        "user_id", "place", "film_id", "score"
    )


def with_titles(recommendations: DataFrame, titles: DataFrame) -> DataFrame:
    """Add each film's trimmed ``title`` (null if missing) before the ``score`` column."""
    trimmed = titles.select("film_id", F.trim("title").alias("title"))
    joined = join_dimension(recommendations, trimmed, "film_id", "left", costly=True)
    return joined.select("user_id", "place", "film_id", "title", "score")


def with_factors(
    recommendations: DataFrame, users: DataFrame, films: DataFrame
) -> DataFrame:
    """Add the ``film_mean``, ``user_factors`` and ``film_factors`` used to compute each score."""
    with_users = recommendations.join(
        users.withColumnRenamed("factors", "user_factors"), "user_id"
    )
    film_factors = films.withColumnRenamed("factors", "film_factors")
    joined = join_dimension(with_users, film_factors, "film_id", costly=True)
    return joined.select(
        *recommendations.columns, "film_mean", "user_factors", "film_factors"
    )


def predict_ratings(
    pairs: DataFrame, users: DataFrame, films: DataFrame, rank: int
) -> DataFrame:
    """Add ``baseline`` (the film's mean) and ``prediction`` to ``(user_id, film_id)`` rows.

    Predictions for unknown users fall back to the baseline. Both are null for unknown films.
    """
    user_factors = users.selectExpr("user_id", "factors AS tastes")
    film_factors = films.selectExpr(
        "film_id", "film_mean AS baseline", "factors AS traits"
    )
    joined = join_dimension(pairs, user_factors, "user_id", "left")
    joined = join_dimension(joined, film_factors, "film_id", "left", costly=True)
    prediction = F.col("baseline") + F.coalesce(
        dot("tastes", "traits", rank), F.lit(0.0)
    )
    return joined.select(*pairs.columns, "baseline", prediction.alias("prediction"))


def fold_in(
    ratings: DataFrame, films: DataFrame, rank: int, lam: float = 10.0
) -> DataFrame:
    """Solve for the factors of the users in ``ratings``, holding film factors and means fixed."""
    centred = FactTable(center_ratings(ratings, films), "film_id", costly=True)
    return solve_factors(centred, films, "user_id", rank, lam).drop("gain")
