"""Test model selection: the paired AUC test and comparison of retrained and archived models."""

from statistics import NormalDist

import pytest

from rare_events.plans import retraining, scores
from rare_events.plans.collisions import KEY
from tests import support
from tests.brute_force import DesignMatrix, collision_entries


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_paired_auc_test_matches_pairwise_reference(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    actual = scores.paired_auc_test(spark, data_dir).toArrow()
    expected = support.run_reference_sql(data_dir, "paired_auc_differences")
    support.assert_same_rows(actual.drop_columns("p_value"), expected)
    for z_score, p_value in zip(
        actual["z_score"].to_pylist(), actual["p_value"].to_pylist()
    ):
        expected_p = (
            None
            if z_score is None
            else pytest.approx(2 * NormalDist().cdf(-abs(z_score)))
        )
        assert p_value == expected_p


@pytest.mark.parametrize("archive", ["flags_all", "none"])
def test_publishes_model_with_higher_recall(spark, small_dir, tmp_path, archive):
    runs = support.read(small_dir, "analysis_run")
    runs = support.with_column(runs, "intercept", [9.0] * len(runs))
    runs = runs[:0] if archive == "none" else runs
    output_dir = str(tmp_path)
    data_dir = support.copy_data_with_overrides(
        small_dir, tmp_path / "in", analysis_run=runs
    )
    result = (
        retraining.retrain_and_publish(spark, data_dir, output_dir)
        .toPandas()
        .set_index(KEY)
    )

    columns = support.read(small_dir, "collision").column_names
    merged = support.run_reference_sql(data_dir, "corrected_collisions").select(columns)
    merged_dir = support.copy_data_with_overrides(
        data_dir, tmp_path / "merged", collision=merged
    )
    entries = collision_entries(merged_dir)
    assert set(result.index) == set(entries[KEY][entries.held_out])
    expected_proba = DesignMatrix(
        entries, set(entries[KEY][~entries.held_out])
    ).probabilities(0.01)
    assert list(result.retrained_proba) == pytest.approx(
        list(expected_proba[result.index]), abs=1e-3
    )
    stored_scores = (
        support.run_reference_sql(merged_dir, "stored_lasso_scoring")
        .to_pandas()
        .set_index(KEY)
    )
    archived_proba = stored_scores.predicted_proba_fatal.reindex(result.index)
    assert list(result.archived_proba) == pytest.approx(
        list(archived_proba), nan_ok=True
    )

    assert set(result.promoted) == {archive == "none"}
    selected_proba = (
        result.retrained_proba if archive == "none" else result.archived_proba
    )
    published_proba = dict(
        retraining.score_with_published_lasso(spark, data_dir, output_dir).collect()
    )
    assert [published_proba[key] for key in result.index] == list(selected_proba)
    for row in support.read_csv_rows(tmp_path / "held_out_metrics"):
        predicted_fatal = result[f"{row['model']}_proba"] > 0.5
        assert float(row["recall_fatal"]) == pytest.approx(
            predicted_fatal[result.actual == 1].mean()
        )


def test_publishes_nothing_when_no_model_is_available(spark, empty_dir, tmp_path):
    assert (
        retraining.retrain_and_publish(spark, empty_dir, str(tmp_path)).collect() == []
    )
    assert spark.read.parquet(str(tmp_path / "published_model")).collect() == []
