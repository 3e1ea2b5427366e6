"""Test splits, folds, permutations and random baselines for exact sizes, bias and determinism."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import desc, expr, lit, nullif

from rare_events.frames import create_local_dataframe
from rare_events.operators import sampling
from rare_events.plans import preparation
from tests import support


def make_labelled_df(spark, *class_sizes: int):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return create_local_dataframe(spark, enumerate(labels), "key long, label int")


def is_within_sampling_tolerance(count: int, n_trials: int, prob: float) -> bool:
    return abs(count - n_trials * prob) <= 5 * math.sqrt(n_trials * prob * (1 - prob))


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((93, 10), [19, 2]),
        ((5, 0), [1, 0]),
        ((1, 1), [1, 0]),
        ((0, 1), [0, 1]),
        ((0, 0), [0, 0]),
    ],
)
def test_split_sizes(spark, sizes, expected):
    rows = sampling.stratified_train_test_split(
        make_labelled_df(spark, *sizes), "key", "label", 0.2, 69
    ).collect()
    test_counts = Counter(row.label for row in rows if row.split == "test")
    assert (len(rows), [test_counts[0], test_counts[1]]) == (sum(sizes), expected)


@pytest.mark.parametrize("sizes", [(12, 6), (3, 1), (4, 2), (0, 7), (2000, 31, 9)])
def test_fold_sizes_match_round_robin_assignment(spark, sizes):
    rows = sampling.stratified_folds(
        make_labelled_df(spark, *sizes), "key", "label", 5, 69
    ).collect()
    expected = Counter((row.label, row.key % 5) for row in rows)
    assert (
        len(rows) == sum(sizes)
        and Counter((row.label, row.fold) for row in rows) == expected
    )


@settings(database=None)
@given(strategies.lists(strategies.integers(1, 10**12), min_size=1, max_size=4))
def test_allocated_counts_sum_to_test_size_and_are_proportional(sizes):
    test_counts = sampling.allocate_test_counts(dict(enumerate(sizes)), 0.2)
    expected_total = (sum(sizes) + 4) // 5
    assert sum(test_counts.values()) == expected_total
    for count, size in zip(test_counts.values(), sizes):
        assert abs(count * sum(sizes) - expected_total * size) < sum(sizes)


def test_folds_depend_on_seed_not_partitioning_or_row_order(spark, as_on_a_cluster):
    def collect_folds(df, seed):
        return sorted(sampling.stratified_folds(df, "key", "label", 5, seed).collect())

    df = make_labelled_df(spark, 500, 20)
    assert collect_folds(df, 69) == collect_folds(
        df.repartition(7).orderBy(desc("key")), 69
    )
    assert collect_folds(df, 69) != collect_folds(df, 70)


def test_rows_with_same_key_are_assigned_to_same_split(spark):
    df = make_labelled_df(spark, 300, 30).withColumn(
        "key", nullif(expr("key div 3"), lit(0))
    )
    split_pdf = sampling.stratified_train_test_split(
        df, "key", "label", 0.2, 69
    ).toPandas()
    assert (
        len(split_pdf) == 330
        and (split_pdf.groupby("key", dropna=False).split.nunique() == 1).all()
    )


def test_permutes_one_variable_at_a_time(spark):
    df = spark.range(400).selectExpr("id", "id * 2 AS a", "string(id) AS b")
    permuted_pdf = (
        sampling.permute_variables(df, "id", ["a", "b"], 2, 69)
        .toPandas()
        .sort_values("id")
    )
    original_pdf = df.toPandas()
    assert len(permuted_pdf.drop_duplicates(["id", "a", "b"])) > 1500
    for (variable, _), group in permuted_pdf.groupby(["variable", "repeat"]):
        (other_variable,) = {"a", "b"} - {variable}
        assert list(group[other_variable]) == list(original_pdf[other_variable])
        assert sorted(group[variable]) == sorted(original_pdf[variable])
        assert abs(group[variable].astype(int).corr(group.id)) < 0.2


@pytest.mark.parametrize(
    ("job", "column", "sides"),
    [
        (preparation.prepare_train_test, "split", ["test"]),
        (preparation.stratified_folds, "fold", range(5)),
    ],
)
def test_assignments_are_independent_of_year_and_police_force(
    spark, medium_dir, job, column, sides
):
    collision = support.read(medium_dir, "collision").to_pandas()
    pdf = job(spark, medium_dir).toPandas().merge(collision)
    assert len(pdf) == 10_000 and list(pdf.target_fatal) == list(
        pdf.collision_severity == 1
    )
    for subset in sides:
        assert (pdf[column] == subset).sum() == 2_000
        for attribute in ("collision_year", "police_force"):
            for _, group in pdf.groupby(attribute):
                assert is_within_sampling_tolerance(
                    (group[column] == subset).sum(), len(group), 0.2
                )


def test_random_baseline_samples_from_training_years_prior(
    spark, medium_dir, empty_dir
):
    collision = support.read(medium_dir, "collision").to_pandas()
    is_train = collision.collision_year < 2024
    prior = (collision.collision_severity[is_train] == 1).mean()
    predictions = preparation.stratified_baseline(spark, medium_dir).toPandas()
    assert set(predictions.collision_index) == set(collision.collision_index[~is_train])
    assert set(predictions.prior) == {prior}
    assert list(predictions.predicted_class) == list(predictions.predicted_proba_fatal)
    assert is_within_sampling_tolerance(
        predictions.predicted_class.sum(), len(predictions), prior
    )
    assert preparation.stratified_baseline(spark, empty_dir).collect() == []
