"""Recommender training, inference and evaluation on ``(user_id, film_id, rating, is_new)`` rows."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.jobs.arguments import Table
from emberloom.operators.batches import repartition_for_parallelism
from emberloom.operators.factorization import FactorModel, factorize
from emberloom.operators.ratings import observed_ratings
from emberloom.operators.recommendation import (
    fold_in,
    predict_ratings,
    recommend,
    with_factors,
    with_titles,
)
from emberloom.session import checkpoint
from emberloom.sources.rating_table import RatingTable
from emberloom.sources.runs import Run, start_run
from emberloom.sources.text import read_dictionary


def store_ratings(entries: DataFrame, location: str) -> DataFrame:
    """Write existing ratings to a table, append new users' ratings, and return all ratings."""
    table = RatingTable(entries.sparkSession, location)
    table.append(entries.filter(~F.col("is_new")))
    table.append(entries.filter(F.col("is_new")))
    return table.ratings()


def store_factors(run: Run, model: FactorModel) -> FactorModel:
    """Write the user factors, film factors and film means, and report the training costs."""
    run.report(costs=model.costs)
    users = run.write_table("users", model.users)
    films = run.write_table("films", model.films)
    return FactorModel(users, films, model.costs)


def recommend_to_newcomers(
    entries: Table,
    titles: str,
    output: str | None,
    n: int = 10,
    rank: int = 10,
    lam: float = 10.0,
) -> DataFrame:
    """Append new users' ratings, train on all ratings, and recommend ``n`` films per new user.

    ``titles`` is a file with an id and a title on each line. Each recommendation includes the
    mean and the latent factors used to compute its score.
    """
    spark = entries.sparkSession
    with start_run(spark, output) as run:
        ratings = store_ratings(entries, run.path("ratings"))
        users, films, _ = store_factors(run, factorize(ratings, rank, lam))
        new_user_ids = ratings.filter(F.col("is_new")).select("user_id").distinct()
        new_users = users.join(new_user_ids, "user_id")
        film_titles = read_dictionary(spark, titles).toDF("film_id", "title")
        recommendations = with_titles(recommend(new_users, films, n), film_titles)
        return run.write_table(
            "recommendations", with_factors(recommendations, new_users, films)
        )


def recommend_with_model(
    model: str,
    entries: Table,
    titles: Table,
    output: str | None,
    n: int = 10,
    lam: float = 10.0,
) -> DataFrame:
    """Recommend ``n`` films to existing and new users from a saved model, without retraining.

    ``model`` is a training run's directory, and ``titles`` has ``(film_id, title)`` rows. Unseen
    users are folded in by fitting their factors to their new ratings of the model's films.
    """
    spark = entries.sparkSession
    known_users, films = (
        spark.read.parquet(f"{model}/{table}") for table in ("users", "films")
    )
    (rank,) = films.select(F.size("factors")).first() or (1,)
    new_ratings = observed_ratings(
        entries.filter(F.col("is_new")).select("user_id", "film_id", "rating")
    )
    new_users = fold_in(new_ratings, films, rank, lam).join(
        known_users, "user_id", "left_anti"
    )
    with start_run(spark, output) as run:
        users = known_users.unionByName(run.write_table("newcomers", new_users))
        recommendations = with_titles(
            recommend(repartition_for_parallelism(users), films, n), titles
        )
        return run.write_table(
            "recommendations", with_factors(recommendations, users, films)
        )


def cross_validate_ratings(
    entries: Table,
    output: str | None,
    folds: int = 3,
    rank: int = 10,
    lam: float = 10.0,
) -> DataFrame:
    """Compute out-of-fold rating predictions, with each film's training mean as a baseline.

    A rating's fold is ``(user_id + film_id) mod folds``. Reports model and baseline RMSE, per fold
    and overall, and the number of ratings whose film is absent from the training folds.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    # Take each id modulo the fold count before adding to avoid integer overflow.
    fold_expr = (
        F.pmod("user_id", F.lit(folds)) + F.pmod("film_id", F.lit(folds))
    ) % folds
    with_folds = entries.select(
        "user_id", "film_id", fold_expr.cast("int").alias("fold"), "rating"
    )
    ratings = checkpoint(observed_ratings(with_folds))
    fold_predictions = []
    with start_run(entries.sparkSession, output) as run:
        for fold in range(folds):
            is_held_out = F.col("fold") == fold
            users, films, _ = factorize(ratings.filter(~is_held_out), rank, lam)
            users, films = checkpoint(users), checkpoint(films)
            fold_predictions.append(
                predict_ratings(ratings.filter(is_held_out), users, films, rank)
            )
        predictions = run.write_table(
            "predictions", functools.reduce(DataFrame.union, fold_predictions)
        )
        _report_errors(run, predictions)
    return predictions


def _report_errors(run: Run, predictions: DataFrame) -> None:
    prediction_cols = ("prediction", "baseline")
    rmse_exprs = (
        F.sqrt(F.avg((F.col(name) - F.col("rating")) ** 2)).alias(name)
        for name in prediction_cols
    )
    missing_count = F.count_if(F.isnull("prediction")).alias("missing")
    metrics = predictions.rollup("fold").agg(missing_count, *rmse_exprs).collect()
    by_fold = {"all" if row.fold is None else str(row.fold): row for row in metrics}
    for name in prediction_cols:
        run.report(
            **{f"{name}_rmse": {fold: by_fold[fold][name] for fold in sorted(by_fold)}}
        )
    run.report(unpredicted_ratings=by_fold["all"].missing if metrics else 0)
