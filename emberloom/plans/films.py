"""Ratings and recommendations from the ``film_ratings``, ``films`` and ``viewers`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.vectors import is_finite_vector
from emberloom.jobs.films import (
    cross_validate_ratings,
    recommend_with_model,
    store_factors,
    store_ratings,
)
from emberloom.operators import ratings
from emberloom.operators.batches import repartition_for_parallelism
from emberloom.operators.factorization import factorize
from emberloom.operators.recommendation import fold_in, recommend, with_titles
from emberloom.plans.inputs import finite_vector_sql
from emberloom.session import checkpoint, make_unique_path
from emberloom.sources.runs import RunLog, start_run
from emberloom.sources.tables import load_table

RANK = 10

RATINGS_SQL = "SELECT DISTINCT * FROM film_ratings WHERE rating BETWEEN 1 AND 5"

_FACTORS_SQL = f"""
    ratings AS ({RATINGS_SQL}),
    tastes AS MATERIALIZED (SELECT * FROM viewers WHERE {finite_vector_sql("factors", RANK)}),
    traits AS MATERIALIZED (SELECT * FROM films WHERE {finite_vector_sql("factors", RANK)}),
    sides AS (
        SELECT 'user' AS side, user_id AS id, factors FROM tastes
        UNION ALL SELECT 'film', film_id, factors FROM traits
    ),
    errors AS (
        SELECT user_id, film_id, tastes.factors AS of_user, traits.factors AS of_film,
            list_dot_product(of_user, of_film) - rating AS error
        FROM ratings JOIN tastes USING (user_id) JOIN traits USING (film_id)
    )
"""


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.observed_ratings(load_table(spark, data_dir, "film_ratings"))


def _load_factors(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load_table(spark, data_dir, table).filter(is_finite_vector("factors", RANK))


def _load_candidate_films(
    spark: SparkSession, data_dir: str, model: str | None
) -> DataFrame:
    """Load the films from ``model`` if given, otherwise the rated films with valid factors."""
    if model:
        return spark.read.parquet(f"{model}/films")
    films = _load_factors(spark, data_dir, "films")
    rated_films = ratings.film_means(_load_ratings(spark, data_dir)).join(
        films, "film_id"
    )
    return rated_films.select("film_id", "film_mean", "factors")


def append_new_ratings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write existing ratings to ``location``, append new users' ratings, and return the table."""
    raw_ratings = load_table(spark, data_dir, "film_ratings")
    return store_ratings(raw_ratings, location or make_unique_path(spark, "ratings"))


FILM_MEANS_SQL = f"""
    SELECT film_id, trim(title, ' ') AS title, count(rating) AS n, avg(rating) AS mean
    FROM films FULL JOIN ({RATINGS_SQL}) USING (film_id) GROUP BY ALL
"""


def film_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, rating count and mean rating of every listed or rated film."""
    means = ratings.film_means(_load_ratings(spark, data_dir))
    all_films = load_table(spark, data_dir, "films").join(means, "film_id", "full")
    return all_films.selectExpr(
        "film_id", "trim(title) AS title", "coalesce(n, 0) AS n", "film_mean AS mean"
    )


CENTRED_RATINGS_SQL = f"""
    SELECT user_id, film_id,
        avg(rating) OVER (PARTITION BY film_id) AS film_mean, rating - film_mean AS centred
    FROM ({RATINGS_SQL})
"""


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each film's mean from its ratings."""
    observed = checkpoint(_load_ratings(spark, data_dir).drop("is_new"))
    centred = ratings.center_ratings(observed, ratings.film_means(observed))
    return centred.select("user_id", "film_id", "film_mean", "centred")


FACTOR_COST_SQL = f"""
    WITH {_FACTORS_SQL}
    SELECT pairs, plain_cost, plain_cost + 1.5 / 2 * squares AS cost
    FROM
        (SELECT count(*) AS pairs, coalesce(sum(error * error), 0) / 2 AS plain_cost FROM errors),
        (SELECT coalesce(sum(list_dot_product(factors, factors)), 0) AS squares FROM sides)
"""


def factor_cost(spark: SparkSession, data_dir: str, lam: float = 1.5) -> DataFrame:
    """Compute the regularized squared error of the saved factors on all ratings."""
    users, films = (
        _load_factors(spark, data_dir, table) for table in ("viewers", "films")
    )
    return ratings.factor_cost(_load_ratings(spark, data_dir), users, films, RANK, lam)


FACTOR_GRADIENT_SQL = f"""
    WITH {_FACTORS_SQL},
    terms AS (
        SELECT side, id, factors, 1.5::DOUBLE AS weight FROM sides
        UNION ALL SELECT 'user', user_id, of_film, error FROM errors
        UNION ALL SELECT 'film', film_id, of_user, error FROM errors
    )
    SELECT side, id, list(total ORDER BY dim) AS gradient
    FROM (
        SELECT side, id, dim, sum(weight * factors[dim]) AS total
        FROM terms, range(1, 11) AS dims(dim) GROUP BY ALL
    )
    GROUP BY side, id
"""


def factor_gradient(spark: SparkSession, data_dir: str, lam: float = 1.5) -> DataFrame:
    """Compute the gradient of the regularized squared error for the saved user and film factors."""
    users, films = (
        _load_factors(spark, data_dir, table) for table in ("viewers", "films")
    )
    return ratings.factor_gradient(
        _load_ratings(spark, data_dir), users, films, RANK, lam
    )


def factorize_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rank: int = RANK,
    lam: float = 10.0,
) -> DataFrame:
    """Fit and save user and film latent factors, and return ``(side, id, factors)`` rows."""
    with start_run(spark, output) as run:
        observed = checkpoint(_load_ratings(spark, data_dir).drop("is_new"))
        model = store_factors(run, factorize(observed, rank, lam))
    return ratings.union_factors(model.users, model.films)


RECOMMENDATIONS_SQL = f"""
    WITH {_FACTORS_SQL}
    SELECT user_id,
        (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, film_id))::INTEGER AS place,
        film_id, title, score
    FROM (
        SELECT user_id, film_id, trim(title, ' ') AS title,
            list_dot_product(tastes.factors, traits.factors) + mean AS score
        FROM tastes, traits
        JOIN (SELECT film_id, avg(rating) AS mean FROM ratings GROUP BY film_id) USING (film_id)
    )
    QUALIFY place <= 10
"""


def recommend_from_factors(
    spark: SparkSession, data_dir: str, n: int = 10, model: str | None = None
) -> DataFrame:
    """Return the top ``n`` films per user, with titles, using saved latent factors.

    ``model`` is the directory of a :func:`factorize_ratings` run. If omitted, the factors are
    read from the input tables.
    """
    if model:
        users = spark.read.parquet(f"{model}/users")
    else:
        users = _load_factors(spark, data_dir, "viewers")
    top_films = recommend(
        repartition_for_parallelism(users),
        _load_candidate_films(spark, data_dir, model),
        n,
    )
    return with_titles(top_films, load_table(spark, data_dir, "films"))


def trained_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n: int = 10,
    lam: float = 10.0,
) -> DataFrame:
    """Fit and save latent factors, then recommend ``n`` films to every user with ratings."""
    output = output or make_unique_path(spark, "results")
    factorize_ratings(spark, data_dir, output, lam=lam)
    return recommend_from_factors(
        spark, data_dir, n, RunLog(spark, output).latest().location
    )


def new_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    lam: float = 10.0,
    model: str | None = None,
    rank: int = RANK,
) -> DataFrame:
    """Recommend ``n`` films to each new user from their initial ratings, without retraining.

    ``model`` is the directory of a :func:`factorize_ratings` run trained with the same ``rank``.
    """
    candidates = checkpoint(_load_candidate_films(spark, data_dir, model))
    new_users = fold_in(
        _load_ratings(spark, data_dir).filter(F.col("is_new")), candidates, rank, lam
    )
    return with_titles(
        recommend(new_users, candidates, n), load_table(spark, data_dir, "films")
    )


def recommend_from_trained_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    n: int = 10,
    lam: float = 10.0,
) -> DataFrame:
    """Return the top ``n`` films, with titles, for a saved model's users and for new users.

    ``model`` is the directory of a :func:`factorize_ratings` run. If omitted, a model is first
    trained on the ratings not flagged ``is_new`` and saved.
    """
    raw_ratings, titles = (
        load_table(spark, data_dir, name) for name in ("film_ratings", "films")
    )
    if model is None:
        with start_run(spark, output) as run:
            train = ratings.observed_ratings(
                raw_ratings.filter(~F.col("is_new")).drop("is_new")
            )
            store_factors(run, factorize(checkpoint(train), RANK, lam))
        model = run.location
    return recommend_with_model(model, raw_ratings, titles, output, n, lam)


def rating_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folds: int = 3,
    rank: int = RANK,
    lam: float = 10.0,
) -> DataFrame:
    """Cross-validate the matrix factorization model against a per-film mean baseline."""
    raw_ratings = load_table(spark, data_dir, "film_ratings")
    return cross_validate_ratings(raw_ratings, output, folds, rank, lam)
