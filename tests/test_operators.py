"""Test generic operators on small tables with hand-computed results."""

import statistics

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from rare_events.frames import collect_bounded, create_local_dataframe
from rare_events.models.training import TrainingData
from rare_events.models.vectors import assemble_feature_vectors
from rare_events.operators import columns, metrics, ordering, preprocess, rollup
from rare_events.operators.columns import VariableRoles


def test_rollups_preserve_null_semantics(spark):
    child_rows = [("A", 3, -1), ("A", 3, 5), ("A", None, None), ("B", 1, None)]
    child_rows += [("orphan", 3, 9), (None, 3, 1)]
    measures = [
        rollup.count_where("walking", "kind", 3),
        rollup.share_where("share", "kind", 3),
        rollup.mean_of("mean", "band"),
        rollup.max_of("highest", "band"),
    ]
    rollups = rollup.roll_up(
        ["key"],
        (
            create_local_dataframe(spark, child_rows, "key string, kind int, band int"),
            measures,
        ),
        (
            create_local_dataframe(spark, [("C", 4)], "key string, age int"),
            [rollup.mean_of("age", "age")],
        ),
    )
    parent_df = create_local_dataframe(
        spark, [("A",), ("A",), ("B",), ("C",), (None,)], "key string"
    )
    assert rollup.attach_rollups(parent_df, rollups, ["key"]).orderBy(
        "key"
    ).collect() == [
        (None, None, None, None, None, None),
        ("A", 2, 2 / 3, 2.0, 5, None),
        ("A", 2, 2 / 3, 2.0, 5, None),
        ("B", 0, 0.0, None, None, None),
        ("C", None, None, None, None, 4.0),
    ]


def test_drop_columns_raises_on_missing_column(spark):
    with pytest.raises(columns.MissingColumnsError, match="gone"):
        columns.drop_columns(spark.range(1), ["id", "gone"])


def test_collect_bounded_raises_above_row_limit(spark):
    assert collect_bounded(spark.range(3), 3, "things").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_imputation_and_scaling(spark):
    schema = "x double, flat double, none double"
    train_df = create_local_dataframe(
        spark, [(1.0, 0.1, None), (3.0, 0.1, None), (None, 0.1, None)], schema
    )
    test_df = create_local_dataframe(
        spark, [(5.0, 1.1, 2.0), (None, 0.1, None)], schema
    )
    scaled = preprocess.standardize(test_df, train_df, ["x", "flat", "none"]).collect()
    assert scaled == [
        (pytest.approx(3.674235), pytest.approx(1.0), None),
        (0.0, 0.0, None),
    ]


def test_design_matrix_and_feature_vectors_use_same_encoding(spark):
    roles = VariableRoles(("n",), ("x",))
    schema = "key int, n int, x int"
    train_df = create_local_dataframe(
        spark, [(1, 1, 2), (2, 3, 10), (3, None, None)], schema
    )
    test_df = create_local_dataframe(
        spark, [(4, 5, 2), (5, None, 7), (6, 0, None)], schema
    )
    expected = [[5, 0, 1, 0], [2, 0, 0, 0], [0, 0, 0, 1]]

    features_df = preprocess.assign_slots(
        preprocess.fit_features(train_df, roles), roles
    )
    feature_names = [row.feature for row in features_df.orderBy("slot").collect()]
    assert feature_names == ["n", "x_10", "x_2", "x_missing"]
    dense = np.zeros((3, 4))
    for entry in preprocess.build_design_matrix(
        test_df, features_df, roles, ["key"], scaled=False
    ).collect():
        dense[entry.key - 4, entry.slot] = entry.value
    assert dense.tolist() == expected

    encoding = (
        TrainingData(train_df.withColumn("y", lit(0)), roles, "key", "y")
        .subset()
        .encoding
    )
    assert [feature.name for feature in encoding.features()] == feature_names
    vectors = (
        assemble_feature_vectors(test_df, encoding, ["key"], scaled=False)
        .orderBy("key")
        .collect()
    )
    assert [list(row.features.toArray()) for row in vectors] == expected


def test_metrics_match_hand_computed_values(spark):
    rows = [(1, score) for score in (0.9, 0.8, 0.5)] + [
        (0, score) for score in (0.8, 0.6, 0.5, 0.2, 0.1)
    ]
    scored_df = create_local_dataframe(spark, rows, "actual int, score double")
    metrics_row = metrics.binary_metrics(scored_df, []).first()
    assert tuple(metrics_row) == pytest.approx((8, 3, 0.625, 2 / 3, 0.8))
    report = {
        row[0]: row[1:]
        for row in metrics.classification_report(scored_df, []).collect()
    }
    assert report["0"] == pytest.approx((0.75, 0.6, 2 / 3, 5))
    assert report["1"] == pytest.approx((0.5, 2 / 3, 4 / 7, 3))
    assert report["accuracy"] == (None, None, 0.625, 8)
    assert report["macro avg"][2] == pytest.approx(0.619048)
    assert report["weighted avg"][2] == pytest.approx(0.630952)


def test_ordering_across_many_range_partitions(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    groups = ["hot"] * 3000 + [None] * 501 + ["pair"] * 2 + ["single"]
    rows = [
        (key, group, float(rng.integers(0, 400))) for key, group in enumerate(groups)
    ]
    df = create_local_dataframe(spark, rows, "key int, grp string, value double")
    order_by = [desc("value"), "key"]
    totals = sorted(
        ordering.with_running_totals(df, ["grp"], order_by, ["key"]).collect()
    )
    ranks = sorted(ordering.with_row_number(df, ["grp"], order_by, "place").collect())
    medians = dict(ordering.exact_median(df, ["grp"], "value", "median").collect())

    for group in set(groups):
        group_rows = sorted(
            (row for row in rows if row[1] == group), key=lambda row: (-row[2], row[0])
        )
        keys = [row[0] for row in group_rows]
        assert [totals[key].running_key for key in keys] == list(np.cumsum(keys))
        assert {totals[key].total_key for key in keys} == {sum(keys)}
        assert [ranks[key].place for key in keys] == list(range(1, len(keys) + 1))
        assert medians[group] == statistics.median(row[2] for row in group_rows)
