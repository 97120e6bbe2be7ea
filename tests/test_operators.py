"""Tests for rank, quantile, histogram and evaluation operators against pandas and NumPy on synthetic data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, rows
from tilevitals.operators import (
    evaluation,
    filters,
    histograms,
    joins,
    ordering,
    profiles,
    quantiles,
)

# On inputs this small, AQE would coalesce all range partitions into one, leaving the cross-partition logic untested.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_indexed_df(spark, values, data_type="double"):
    return frame(spark, f"id int, x {data_type}", list(enumerate(values))).repartition(
        5
    )


@pytest.mark.parametrize("q", [2, 3, 5])
@pytest.mark.parametrize("n", [8, 98, 2999])
def test_quantile_bins_match_pandas(spark, configured, n, q):
    values = np.random.default_rng(n).normal(22, 3, n).round(1)
    with configured(NO_COALESCE_CONF):
        df = make_indexed_df(spark, [*values, None, math.nan])
        edges = quantiles.quantile_edges(df, ["x"], q)["x"]
        labels = [
            label
            for _, _, label in sorted(
                rows(quantiles.add_quantile_bins(df, {"label": "x"}, q))
            )
        ]
    np.testing.assert_allclose(edges, np.quantile(values, np.linspace(0, 1, q + 1)))
    assert labels == [*pd.qcut(values, q, labels=False), None, None]


def test_value_on_bin_edge_falls_in_lower_bin(spark):
    binned_df = quantiles.add_quantile_bins(
        make_indexed_df(spark, [18.0, 19.9, 20.0, 24.9, 25.0, 40.0]), {"label": "x"}
    )
    assert [row[2] for row in sorted(rows(binned_df))] == [0, 0, 1, 2, 3, 4]


def test_binning_rejects_duplicate_edges_but_accepts_all_null_input(spark):
    with pytest.raises(ValueError, match="not distinct"):
        quantiles.add_quantile_bins(
            make_indexed_df(spark, [0.0, 0.0, 0.0, 0.0, 1.0, 2.0]), {"label": "x"}
        )
    assert rows(
        quantiles.add_quantile_bins(make_indexed_df(spark, [None]), {"label": "x"})
    ) == [(0, None, None)]


def test_positions_are_contiguous_when_value_spans_partitions(spark, configured):
    values = [
        None if i % 50 == 1 else 0.0 if i % 2 else i * 37 % 101 - 50.0
        for i in range(900)
    ]
    with configured(NO_COALESCE_CONF):
        actual_df = ordering.with_position(make_indexed_df(spark, values), ["x", "id"])
    expected_order = sorted(
        range(900), key=lambda i: (values[i] is None, values[i] or 0, i)
    )
    assert_rows_equal(actual_df.select("position", "id"), enumerate(expected_order))
    assert (
        actual_df.where("x = 0").select(F.spark_partition_id()).distinct().count() > 2
    )


def test_align_by_rank_pads_shorter_side_with_nulls(spark):
    left_df = frame(spark, "a int", [(2,), (None,), (1,)])
    right_df = frame(spark, "b string", [("y",), ("x",)])
    assert_rows_equal(
        joins.align_by_rank(left_df, right_df, ["a"], ["b"]),
        [(0, 1, "x"), (1, 2, "y"), (2, None, None)],
    )
    assert_rows_equal(
        joins.align_by_rank(left_df.limit(0), right_df, ["a"], ["b"]),
        [(0, None, "x"), (1, None, "y")],
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize(
    ("combine", "plain"), [(F.sum, sum), (F.max, max), (F.min, min)]
)
def test_running_aggregates_carry_across_blocks(spark, combine, plain, inclusive):
    series = {
        step: None if step % 5 == 0 else step * 7 % 23 for step in range(-9, 60, 2)
    }
    data = [(group, step, x) for group in ("a", None) for step, x in series.items()]
    df = frame(spark, "g string, step int, x bigint", data)
    expected = []
    for group, step, x in data:
        window_values = [
            value
            for other_step, value in series.items()
            if other_step < step + inclusive and value is not None
        ]
        expected.append(
            (group, step, x, plain(window_values) if window_values else None)
        )
    assert_rows_equal(
        ordering.with_running_aggregates(
            df, ["g"], "step", combine, {"so_far": "x"}, inclusive, block=7
        ),
        expected,
    )


def test_joins_use_last_label_and_first_feature_vector_per_key(spark):
    files_df = frame(spark, "dhsid string", [("a",), ("b",), (None,)])
    survey_df = frame(
        spark,
        "row_id bigint, dhsid string, bmi double",
        [(2, "a", None), (1, "a", 20.0), (3, None, 1.0)],
    )
    features_df = frame(
        spark, "location_features", [(2, "a", [2.0]), (1, "a", [1.0]), (0, None, [0.0])]
    )
    assert_rows_equal(
        joins.attach_labels(files_df, survey_df, ["bmi"], "drop"), [("a", None)]
    )
    assert_rows_equal(
        joins.attach_features(files_df, features_df),
        [("a", 1, [1.0]), ("b", None, None), (None, None, None)],
    )
    with pytest.raises(Exception, match="No bmi for b"):
        joins.attach_labels(files_df.dropna(), survey_df, ["bmi"], "error").count()


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, configured
):
    with configured({joins.BROADCAST_SETTING: "200"}):
        candidate_keys = {
            key
            for (key,) in rows(
                joins.bloom_prefilter(spark.range(10_000), spark.range(1000), ["id"])
            )
        }
    assert candidate_keys > set(range(1000)) and len(candidate_keys) < 1300


def test_vocabulary_enforces_max_size(spark):
    df = make_indexed_df(spark, ["b", "Ø", "B", None, "b"], "string")
    assert joins.vocabulary(df, "x") == ("B", "b", "Ø")
    with pytest.raises(ValueError, match="more than 2"):
        joins.vocabulary(df, "x", max_size=2)


def test_drop_zero_rows_keeps_nulls(spark):
    df = frame(spark, "a int, b double", [(1, 0.0), (1, None), (1, 2.0), (0, 2.0)])
    assert_rows_equal(filters.drop_zero_rows(df, ["a", "b"]), [(1, None), (1, 2.0)])


def test_class_weights(spark):
    weights_df = profiles.class_weights(
        make_indexed_df(spark, [0, 0, 0, 1, None], "int"), "x"
    )
    assert_rows_equal(weights_df, [(0, 3, 2, 1 / 4, 2 / 3), (1, 1, 2, 3 / 4, 2.0)])


@pytest.mark.parametrize(
    "values", [[], [3.0, 3.0], np.random.default_rng(0).gamma(2, 9, 500).tolist()]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 20)
    heights = counts / counts.max() if values else [None] * 20
    actual_df = histograms.histogram(
        make_indexed_df(spark, [*values, None, math.inf]), "x", 20
    )
    assert_rows_equal(actual_df, zip(range(20), edges, counts, heights))


def test_approx_distinct_is_within_tolerance_and_ignores_duplicates_and_order(spark):
    ids_df = spark.range(300_000).select(
        F.when(F.col("id") < 50, "XB").otherwise("XA").alias("country"), "id"
    )
    estimates = dict(rows(profiles.approx_distinct_by_scope(ids_df, "id", "country")))
    assert estimates == pytest.approx(
        {"XA": 299_950, "XB": 50, "all": 300_000}, rel=0.03
    )
    assert (
        dict(
            rows(
                profiles.approx_distinct_by_scope(
                    ids_df.union(ids_df).repartition(3), "id", "country"
                )
            )
        )
        == estimates
    )


# Recorded validation confusion matrices with their accuracy, balanced accuracy and per-class true-negative rates.
@pytest.mark.parametrize(
    ("matrix", "accuracy", "balanced", "tnr"),
    [
        ("57 41 2; 110 468 148; 12 83 163", 0.634686, 0.615470, [0.88, 0.65, 0.82]),
        ("88 20 4; 147 336 250; 12 46 181", 0.558118, 0.667142, [0.84, 0.81, 0.70]),
        (
            "178 34 22 10 15; 75 47 39 11 29; 37 40 51 23 57; 25 21 43 41 88; 7 10 24 21 136",
            0.417897,
            0.408245,
            [0.83, 0.88, 0.85, 0.92, 0.79],
        ),
        (
            "111 29 33 18 26; 88 38 28 21 40; 59 35 44 16 59; 34 31 37 23 106; 19 10 23 21 135",
            0.323801,
            0.328689,
            [0.77, 0.88, 0.86, 0.91, 0.74],
        ),
        ("333 163 57; 141 194 76; 11 57 52", 0.534133, 0.502508, [0.71, 0.67, 0.86]),
    ],
)
def test_metrics_for_known_confusion_matrices(spark, matrix, accuracy, balanced, tnr):
    counts = np.array([row.split() for row in matrix.split(";")], int)
    pairs = [cell for cell, n in np.ndenumerate(counts) for _ in range(n)]
    confusion_df = evaluation.confusion_matrix(
        frame(spark, "label int, prediction int", pairs)
    )
    metrics = evaluation.with_accuracy(confusion_df).first()
    assert (metrics.matrix, metrics.n) == (counts.tolist(), 1084)
    assert (metrics.accuracy, metrics.balanced_accuracy) == pytest.approx(
        (accuracy, balanced), abs=5e-7
    )
    rates = sorted(evaluation.class_rates(confusion_df).collect())
    assert [round(row.tnr, 2) for row in rates] == tnr
    assert [row.tpr for row in rates] == (
        counts.diagonal() / counts.sum(axis=1)
    ).tolist()


def test_balanced_accuracy_is_null_when_class_has_no_rows(spark):
    predictions_df = frame(
        spark, "label int, prediction int", [(0, 0), (1, 2), (7, 0), (None, 0)]
    )
    metrics = evaluation.with_accuracy(
        evaluation.confusion_matrix(predictions_df, 3)
    ).first()
    assert (metrics.n, metrics.accuracy, metrics.balanced_accuracy) == (2, 0.5, None)


def test_tie_with_best_score_is_not_an_improvement(spark):
    values = enumerate([0.4, 0.6, None, 0.6, 0.3])
    scores_df = frame(
        spark, "run string, eval_no int, x double", [("run", *pair) for pair in values]
    )
    assert_rows_equal(
        evaluation.best_evaluation(scores_df, "x", ["run"]), [("run", 4, 0.6, 1)]
    )
    max_improvements_df = evaluation.filter_improvements(scores_df, "x", ["run"])
    assert_rows_equal(
        max_improvements_df, [("run", 0, 0.4, 0.0, False), ("run", 1, 0.6, 0.4, True)]
    )
    min_improvements_df = evaluation.filter_improvements(
        scores_df, "x", ["run"], mode="min"
    )
    assert_rows_equal(
        min_improvements_df, [("run", 0, 0.4, None, False), ("run", 4, 0.3, 0.4, True)]
    )
