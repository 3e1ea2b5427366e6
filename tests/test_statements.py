"""Test every job with an exact result against its reference SQL statement in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from rare_events.cli import get_jobs
from tests import support

STREAM_STATEMENTS = {
    "stream_linked_rollups": "linked_rollups",
    "stream_corrected_daily_fatality": "corrected_daily_counts",
    "stream_csv_ingest": "load_ledger",
    "stream_lasso_scoring": "update_scores",
    "stream_score_monitor": "weekly_score_counts",
}
EXACT_JOBS = """
    casualty_rollup vehicle_rollup time_features model_table dataset_shape balanced_weights
    feature_roles standardize_numeric encoded_feature_names linear_design_matrix tree_design_matrix
    fold_preprocessing_state unseen_level_report evaluate_scored_runs predictions_export
    classification_report roc_curve average_precision threshold_sweep threshold_for_recall
    calibration_bins risk_deciles metrics_by_year_and_force model_disagreement top_risk_per_force
    recall_by_road_user odds_ratio_table influence_by_variable importance_top_variables
    coefficient_stability candidate_ranking stored_lasso_scoring score_contributions
    fatality_by_time_band fatality_by_level fatality_by_light_speed_pedestrian fatality_by_driver
    missing_value_profile link_integrity_audit csv_ingest csv_folder_validation csv_type_inference
    csv_linked_rollups collision_upsert model_table_refresh variable_redundancy variable_drift
    prior_corrected_scores outcome_leak_screen csv_category_levels
""".split() + list(STREAM_STATEMENTS)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark) -> SimpleNamespace:
    """Run all jobs on one dataset, using a thread pool because each mostly waits on Spark."""
    data_dir = request.getfixturevalue(request.param)
    spark_conf = support.CLUSTER_LIKE_CONFIG if request.param == "awkward_dir" else {}

    def run_job(name: str):
        return get_jobs()[name](spark, data_dir).toArrow()

    with support.settings(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_job, name) for name in EXACT_JOBS}
    return SimpleNamespace(
        data_dir=data_dir, results=futures, empty=request.param == "empty_dir"
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(outcomes, name):
    expected = support.run_reference_sql(
        outcomes.data_dir, STREAM_STATEMENTS.get(name, name)
    )
    assert outcomes.empty or expected.num_rows > 0
    support.assert_same_rows(outcomes.results[name].result(), expected)
