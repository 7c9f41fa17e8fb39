"""Check each plan that has a SQL equivalent against DuckDB's result for that query."""

import pytest

from emberloom.plans import (
    all_plans,
    cells,
    classification,
    clustering,
    digits,
    documents,
    films,
    flow,
    links,
    mail,
    margins,
    pictures,
    readings,
    regression,
)
from tests.support import assert_matches_sql
from tests.warehouse import side_lists, make_model_weights, write_warehouse

SQL_BY_PLAN = {
    documents.document_tokens: documents.DOCUMENT_TOKENS_SQL,
    documents.document_word_report: documents.DOCUMENT_WORD_REPORT_SQL,
    documents.feed_words: documents.FEED_WORDS_SQL,
    documents.key_value_files: documents.KEY_VALUE_COUNTS_SQL,
    links.page_popularity_ranks: links.PAGE_POPULARITY_RANKS_SQL,
    links.component_summary: links.COMPONENT_SUMMARY_SQL,
    cells.cell_table_load_and_scan: cells.HERO_CELLS_SQL,
    cells.rows_to_cells: cells.CUSTOMER_CELLS_SQL,
    cells.cell_upsert: cells.UPSERT_OUTCOMES_SQL,
    cells.cell_scan_rows: cells.CELL_ROWS_SQL,
    mail.mail_normalized_text: mail.NORMALIZED_MAIL_SQL,
    mail.mail_stems: mail.MAIL_STEMS_SQL,
    mail.mail_term_positions: mail.TERM_POSITIONS_SQL,
    mail.mail_vocabulary: mail.VOCABULARY_SQL,
    mail.spam_scoring: mail.SPAM_SCORES_SQL,
    regression.labeled_points_load: regression.LABELED_POINTS_SQL,
    regression.house_price_scoring: regression.HOUSE_PRICE_SCORES_SQL,
    regression.profit_cost_surface: regression.PROFIT_COST_SURFACE_SQL,
    flow.ridge_cost_gradient: flow.RIDGE_COST_GRADIENT_SQL,
    flow.flow_learning_curve: flow.LINE_LEARNING_CURVE_SQL,
    flow.scale_held_out_powers: flow.SCALED_HELD_OUT_POWERS_SQL,
    classification.admission_scoring: classification.ADMISSION_SCORES_SQL,
    classification.chip_cross_features: classification.CHIP_CROSS_FEATURES_SQL,
    classification.chip_scoring: classification.CHIP_SCORES_SQL,
    classification.logistic_cost_gradient: classification.LOGISTIC_COST_GRADIENT_SQL,
    margins.landmark_kernels: margins.LANDMARK_KERNELS_SQL,
    margins.gaussian_svm_scoring: margins.KERNEL_MACHINE_SCORES_SQL,
    digits.standardize_features: digits.STANDARDIZED_DIGITS_SQL,
    digits.digit_one_vs_rest_scoring: digits.ONE_VS_REST_SCORES_SQL,
    digits.digit_network_scoring: digits.NETWORK_SCORES_SQL,
    digits.digit_network_cost: digits.NETWORK_COST_SQL,
    digits.digit_network_gradient: digits.NETWORK_GRADIENT_SQL,
    digits.digit_model_accuracy: digits.MODEL_ACCURACY_SQL,
    clustering.kmeans_from_centroids: clustering.BLOB_CLUSTERS_SQL,
    clustering.named_points_load: clustering.NAMED_POINTS_SQL,
    clustering.label_centroids: clustering.LABEL_CENTROIDS_SQL,
    clustering.nearest_centroid_assignment: clustering.NEAREST_CENTROIDS_SQL,
    pictures.palette_quantize: pictures.QUANTIZED_PIXELS_SQL,
    readings.gaussian_fit: readings.GAUSSIAN_FIT_SQL,
    readings.select_threshold: readings.BEST_THRESHOLDS_SQL,
    readings.anomaly_detectors: readings.ANOMALY_DETECTORS_SQL,
    readings.detect_anomalies: readings.TRAINING_OUTLIERS_SQL,
    films.append_new_ratings: films.RATINGS_SQL,
    films.film_means: films.FILM_MEANS_SQL,
    films.center_ratings: films.CENTRED_RATINGS_SQL,
    films.factor_cost: films.FACTOR_COST_SQL,
    films.factor_gradient: films.FACTOR_GRADIENT_SQL,
    films.recommend_from_factors: films.RECOMMENDATIONS_SQL,
}

BROADCAST_PLANS = [
    links.page_popularity_ranks,
    clustering.nearest_centroid_assignment,
    films.append_new_ratings,
    films.center_ratings,
    films.factor_gradient,
    films.recommend_from_factors,
]

# Plans that return one row per hyperparameter setting, or one aggregate row, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    films.factor_cost: 1,
    margins.svm_grid_search: 64,
    mail.spam_top_terms: 9,
}


def _name(plan) -> str:
    return plan.__name__


@pytest.fixture(scope="module")
def bare(spark, tmp_path_factory) -> str:
    """Create a warehouse that is empty except for ``side_lists`` and ``model_weights``."""
    tables = {"side_lists": side_lists(), "model_weights": make_model_weights()}
    return write_warehouse(tmp_path_factory.mktemp("bare"), tables)


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=_name)
def test_plan_matches_reference_sql(spark, data_dir, plan):
    assert_matches_sql(plan(spark, data_dir), SQL_BY_PLAN[plan], data_dir)


@pytest.mark.parametrize("plan", BROADCAST_PLANS, ids=_name)
def test_plan_matches_reference_sql_without_broadcast(
    spark, awkward, no_broadcast, plan
):
    assert_matches_sql(plan(spark, awkward), SQL_BY_PLAN[plan], awkward)


@pytest.mark.parametrize("plan", list(all_plans()), ids=_name)
def test_plan_handles_empty_tables(spark, bare, plan):
    assert plan(spark, bare).count() == EMPTY_INPUT_ROW_COUNTS.get(plan, 0)
