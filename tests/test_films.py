"""Tests for matrix factorization and recommendations against a full-table NumPy reference."""

import numpy as np
import pytest

from emberloom.jobs.films import recommend_to_newcomers
from emberloom.operators import blocks
from emberloom.operators.factorization import factorize
from emberloom.plans import films
from emberloom.plans.inputs import finite_vector_sql
from emberloom.sources.rating_table import RatingTable
from emberloom.sources.tables import (
    SCHEMAS,
    load_table,
    create_small_df,
    create_df_from_arrays,
)
from emberloom.sources.text import write_dictionary
from tests.support import (
    columns,
    get_latest_run,
    records,
    rows,
    run_sql,
    fetch_sql_columns,
)


class Ratings:
    """NumPy ALS reference over all warehouse ratings, with users and films indexed in ID order."""

    def __init__(self, data_dir):
        user_ids, film_ids, values, self.is_new = fetch_sql_columns(
            films.RATINGS_SQL, data_dir
        )
        self.user_ids, self.users = np.unique(user_ids, return_inverse=True)
        self.film_ids, self.films = np.unique(film_ids, return_inverse=True)
        self.means = np.bincount(self.films, values) / np.bincount(self.films)
        self.centred = values - self.means[self.films]
        film_rows = run_sql(
            "SELECT film_id, trim(title, ' ') AS title FROM films", data_dir
        )
        self.titles = {film["film_id"]: film["title"] for film in film_rows}

    def cost(self, user_factors, film_factors):
        errors = (user_factors[self.users] * film_factors[self.films]).sum(
            axis=1
        ) - self.centred
        return errors @ errors / 2 + 5 * (
            np.sum(user_factors**2) + np.sum(film_factors**2)
        )

    def ridge(self, rating_selector, fixed_factors):
        return np.linalg.solve(
            fixed_factors.T @ fixed_factors + 10 * np.eye(10),
            self.centred[rating_selector] @ fixed_factors,
        )

    def best(self, target_indices, fixed_indices, fixed_factors):
        groups = np.split(
            np.argsort(target_indices), np.cumsum(np.bincount(target_indices))[:-1]
        )
        return np.array(
            [self.ridge(group, fixed_factors[fixed_indices[group]]) for group in groups]
        )

    def least_cost(self):
        film_factors = np.random.default_rng(0).normal(size=(len(self.film_ids), 10))
        for _ in range(30):
            user_factors = self.best(self.users, self.films, film_factors)
            film_factors = self.best(self.films, self.users, user_factors)
        return self.cost(user_factors, film_factors)


def test_factorization_cost_is_near_optimal(spark, data_dir, output, either_way):
    ratings = Ratings(data_dir)
    result = columns(films.factorize_ratings(spark, data_dir, output), "side", "id")
    assert result["id"].tolist() == [*ratings.film_ids, *ratings.user_ids]
    user_factors, film_factors = (
        result["factors"][result["side"] == side] for side in ("user", "film")
    )
    cost = ratings.cost(user_factors, film_factors)
    assert cost <= 1.01 * ratings.least_cost()
    assert (
        ratings.cost(
            ratings.best(ratings.users, ratings.films, film_factors), film_factors
        )
        > 0.998 * cost
    )
    assert (
        ratings.cost(
            user_factors, ratings.best(ratings.films, ratings.users, user_factors)
        )
        > 0.998 * cost
    )
    cost_history = get_latest_run(spark, output).figures["costs"]
    assert cost_history == sorted(cost_history, reverse=True)
    assert cost_history[-1] == pytest.approx(cost, 0.002)


def test_training_task_count_depends_on_data_size_not_shuffle_partitions(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    task_counts = []
    original_merge_tree = blocks.merge_tree
    ratings_per_user = np.r_[np.full(1500, 3), rng.integers(1, 300, 500)]
    user_ids = np.repeat(np.arange(len(ratings_per_user)), ratings_per_user)
    film_ids = np.concatenate(
        [rng.choice(300, count, replace=False) for count in ratings_per_user]
    )
    values = rng.integers(1, 6, len(film_ids)) / 1.0

    def spy_merge_tree(partial_sums, num_tasks, *args):
        task_counts.append(num_tasks)
        return original_merge_tree(partial_sums, num_tasks, *args)

    monkeypatch.setattr(blocks, "merge_tree", spy_merge_tree)
    schema = "user_id bigint, film_id bigint, rating double"
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        model = factorize(
            create_df_from_arrays(spark, schema, user_ids, film_ids, values), max_iter=2
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert max(task_counts) <= 2

    user_factors = columns(model.users, "user_id")["factors"]
    film_params = columns(model.films, "film_id")
    centred = values - film_params["film_mean"][film_ids]
    split_indices = np.cumsum(ratings_per_user)[:-1]
    per_user_data = zip(
        np.split(film_params["factors"][film_ids], split_indices),
        np.split(centred, split_indices),
    )
    expected = [
        np.linalg.solve(x.T @ x + 10 * np.eye(10), y @ x) for x, y in per_user_data
    ]
    assert user_factors == pytest.approx(np.array(expected), abs=1e-10)


def test_recommends_top_scoring_films_to_new_users(spark, data_dir, tmp_path, output):
    ratings = Ratings(data_dir)
    titles_path = str(tmp_path / "titles")
    write_dictionary(
        load_table(spark, data_dir, "films"), titles_path, "film_id", "title"
    )
    result_df = recommend_to_newcomers(
        load_table(spark, data_dir, "film_ratings"), titles_path, output
    )
    user_factors = columns(
        get_latest_run(spark, output).read_table("users"), "user_id"
    )["factors"]
    film_factors = columns(
        get_latest_run(spark, output).read_table("films"), "film_id"
    )["factors"]
    expected = []
    for user in np.unique(ratings.users[ratings.is_new]):
        scores = (film_factors * user_factors[user]).sum(axis=1) + ratings.means
        for rank, film in enumerate(np.argsort(-scores, kind="stable")[:10], 1):
            id_and_title = ratings.film_ids[film], ratings.titles.get(
                ratings.film_ids[film]
            )
            score_and_mean = pytest.approx(scores[film]), ratings.means[film]
            factor_vectors = user_factors[user].tolist(), film_factors[film].tolist()
            expected.append(
                (
                    ratings.user_ids[user],
                    rank,
                    *id_and_title,
                    *score_and_mean,
                    *factor_vectors,
                )
            )
    assert rows(result_df) == expected


def test_new_user_fold_in_uses_stored_film_factors(spark, data_dir, either_way):
    ratings = Ratings(data_dir)
    film_rows = run_sql(
        f"FROM films WHERE {finite_vector_sql('factors', 10)}", data_dir
    )
    factors_by_id = {film["film_id"]: film["factors"] for film in film_rows}
    has_factors = np.isin(ratings.film_ids, list(factors_by_id))
    film_factors = np.array(
        [factors_by_id.get(film_id, np.zeros(10)) for film_id in ratings.film_ids]
    )
    eligible_mask = ratings.is_new & has_factors[ratings.films]
    expected = []
    for user in np.unique(ratings.users[eligible_mask]):
        user_mask = eligible_mask & (ratings.users == user)
        scores = (
            film_factors
            @ ratings.ridge(user_mask, film_factors[ratings.films[user_mask]])
            + ratings.means
        )
        ranked_films = np.argsort(np.where(has_factors, -scores, np.inf), kind="stable")
        for rank, film in enumerate(ranked_films[:10], 1):
            id_and_title = (
                ratings.film_ids[film],
                ratings.titles[ratings.film_ids[film]],
            )
            expected.append(
                (
                    ratings.user_ids[user],
                    rank,
                    *id_and_title,
                    pytest.approx(scores[film], 1e-9),
                )
            )
    assert rows(films.new_user_recommendations(spark, data_dir)) == expected


def test_append_is_idempotent_and_preserves_existing_ratings(spark, output):
    table = RatingTable(spark, output)
    rating_rows = [
        (1, 7, 4.0, True),
        (1, 7, 4.0, True),
        (1, 8, 0.0, True),
        (2, 7, None, True),
    ]
    assert (
        table.append(create_small_df(spark, SCHEMAS["film_ratings"], rating_rows)) == 1
    )
    assert (
        table.append(create_small_df(spark, SCHEMAS["film_ratings"], rating_rows)) == 0
    )
    assert (
        table.append(
            create_small_df(spark, SCHEMAS["film_ratings"], [(1, 7, 1.0, True)])
        )
        == 0
    )
    assert records(table.ratings()) == [
        {"user_id": 1, "film_id": 7, "rating": 4.0, "is_new": True}
    ]
