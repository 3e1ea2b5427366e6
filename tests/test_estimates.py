"""Test that approximate and bootstrap estimates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from rare_events.operators import curves
from rare_events.operators.bootstrap import bootstrap_intervals
from rare_events.plans import quality, scores
from tests import support

ALL_DATASETS = pytest.mark.parametrize(
    "tables", ["medium_dir", "awkward_dir", "empty_dir"]
)


def load_scores_by_model(data_dir: str) -> dict:
    scored_pdf = support.run_reference_sql(data_dir, "scored_outcomes").to_pandas()
    return dict(list(scored_pdf.groupby(["run_id", "model"])))


@ALL_DATASETS
def test_approximate_auc_of_archived_models(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    scores_by_model = load_scores_by_model(data_dir)
    rows = scores.approx_roc_auc(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(scores_by_model)
    for row in rows:
        pdf = scores_by_model[row[:2]]
        exact = (
            support.pairwise_auc(pdf.actual, pdf.score)
            if pdf.actual.nunique() == 2
            else None
        )
        assert row[2:] == (len(pdf), pdf.actual.sum(), pytest.approx(exact, abs=0.0025))


def test_approximate_auc_handles_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(30_000) < 0.02).astype(int)
    signal = rng.normal(labels)
    distributions = {
        "crowded": 0.015 + signal * 1e-12,
        "tied": np.clip(np.round(signal) / 4 + 0.5, 0, 1),
        "flat": np.full(len(labels), 0.5),
    }
    pdf = pd.concat(
        pd.DataFrame({"shape": name, "actual": labels, "score": distributions[name]})
        for name in distributions
    )
    rows = curves.approx_roc_auc(
        spark.createDataFrame(pdf).repartition(8), ["shape"]
    ).collect()
    exact = {
        name: support.pairwise_auc(labels, values)
        for name, values in distributions.items()
    }
    assert {row["shape"]: row.roc_auc for row in rows} == pytest.approx(
        exact, abs=0.0025
    )


@ALL_DATASETS
def test_distinct_counts(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    rows = quality.approx_distinct_levels(spark, data_dir).collect()
    inputs = {
        name: support.read(data_dir, name)
        for name in ("collision", "casualty", "vehicle")
    }
    assert len(rows) == sum(table.num_columns for table in inputs.values())
    for row in rows:
        column = inputs[row.table_name][row.column_name]
        assert row.n_values == pc.count(column).as_py()
        assert row.n_distinct == pytest.approx(
            pc.count_distinct(column).as_py(), rel=0.03
        )


@ALL_DATASETS
def test_quantiles(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    entries = (
        support.run_reference_sql(data_dir, "collision_entries")
        .to_pandas()
        .dropna(subset="value")
    )
    groups = dict(list(entries.groupby(["variable", "target_fatal"]).value))
    rows = quality.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * len(groups)
    for row in rows:
        values = groups[row.variable, row.target_fatal]
        rank = len(values) * row.quantile_percent / 100
        tolerance = len(values) / 1000 + 1
        assert row.n_values == len(values) and (values == row.value).any()
        assert (
            (values < row.value).sum() + 1 - tolerance
            <= rank
            <= (values <= row.value).sum() + tolerance
        )


@ALL_DATASETS
def test_archived_model_intervals_contain_exact_estimates(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    scores_by_model = load_scores_by_model(data_dir)
    scores_by_model = {
        key: pdf for key, pdf in scores_by_model.items() if pdf.actual.nunique() == 2
    }
    rows = sorted(scores.bootstrap_metric_intervals(spark, data_dir).collect())
    assert len(rows) == 2 * len(scores_by_model)
    for row in rows:
        pdf = scores_by_model[row[:2]]
        exact = {
            "recall_fatal": (pdf.score[pdf.actual == 1] > 0.5).mean(),
            "roc_auc": support.pairwise_auc(pdf.actual, pdf.score),
        }
        assert row.estimate == pytest.approx(exact[row.metric])
        assert 0 <= row.interval_low <= row.estimate <= row.interval_high <= 1
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            sorted(scores.bootstrap_metric_intervals(spark, data_dir).collect()) == rows
        )


@pytest.mark.parametrize("steps_per_task", [7, 5000])
def test_intervals_match_row_level_bootstrap(spark, steps_per_task):
    rng = np.random.default_rng(4)
    labels = (np.arange(900) < 80).astype(int)
    score = np.round(1 / (1 + np.exp(0.7 - rng.normal(labels))), 2)
    scored_df = spark.createDataFrame(pd.DataFrame({"actual": labels, "score": score}))
    rows = bootstrap_intervals(scored_df, [], 2000, 69, steps_per_task).collect()

    resample_indices = [rng.integers(0, len(labels), len(labels)) for _ in range(2000)]
    replicates = {
        "recall": [
            (score[idx][labels[idx] == 1] > 0.5).mean() for idx in resample_indices
        ],
        "roc_auc": [
            support.pairwise_auc(labels[idx], score[idx]) for idx in resample_indices
        ],
    }
    assert len(rows) == 2
    for row in rows:
        expected = np.percentile(replicates[row.metric], [2.5, 97.5])
        std_error = np.std(replicates[row.metric])
        assert [row.interval_low, row.interval_high] == pytest.approx(
            expected, abs=0.3 * std_error
        )
