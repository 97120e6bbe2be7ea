"""Tests for experiments and baselines: samples, splits, reports and holdout accuracy."""

import json
import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.support import brute_force as plain
from tests.support.compare import assert_rows_equal, rows
from tilevitals.models.checkpoints import load_model, load_model_metadata
from tilevitals.models.schedule import TrainingConfig
from tilevitals.models.scoring import score
from tilevitals.plans import baselines
from tilevitals.queries import features, survey, training
from tilevitals.queries.tables import EMBEDDING_WIDTH, N_FEATURES, table
from tilevitals.sources.store import read_table

SHORT_TRAINING = TrainingConfig(epochs=2)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def inputs(spark, awkward_dir):
    return table(spark, awkward_dir, "image_files"), table(
        spark, awkward_dir, "survey_clusters"
    )


def held_out(results: list) -> list:
    validation = [row for row in results if row.split == "validation"]
    assert len(validation) == len(results) * 15 // 100
    assert sum(row.split == "train" for row in results) == len(results) - len(
        validation
    )
    return validation


def check_balanced_accuracy(results: list, n_classes: int = 3) -> float:
    """Return the validation balanced accuracy, asserting that every row reports that value."""
    accuracy = plain.balanced_accuracy(
        [(row.label, row.prediction) for row in held_out(results)], n_classes
    )
    assert [*{row.balanced_accuracy for row in results}] == [pytest.approx(accuracy)]
    return accuracy


def test_baselines_share_split_and_best_model_is_selected(spark, large_dir):
    results = training.compare_feature_baselines(spark, large_dir).collect()
    rows_by_fit = {
        name: [row for row in results if row.fit == name]
        for name in baselines.BASELINES
    }
    labels = {
        row.dhsid: row
        for row in survey.outcome_class_labels(spark, large_dir).collect()
    }
    valid_features = plain.load_valid_features(large_dir)
    sample_ids = sorted(
        key for key in valid_features.keys() & labels if None not in tuple(labels[key])
    )
    scores = {}
    for name, (label, n_classes, _) in baselines.BASELINES.items():
        assert sorted((row.dhsid, row.label) for row in rows_by_fit[name]) == [
            (key, labels[key][label]) for key in sample_ids
        ]
        scores[name] = check_balanced_accuracy(rows_by_fit[name], n_classes)
        assert scores[name] >= (0.55 if n_classes == 3 else 0.33)
    assert len({(row.dhsid, row.split) for row in results}) == len(sample_ids)

    best, runner_up = sorted(
        baselines.MORTALITY_BASELINES, key=lambda name: -scores[name]
    )
    predictions = {
        row.dhsid: row for row in training.select_best_model(spark, large_dir).collect()
    }
    assert predictions.keys() == valid_features.keys()
    assert [*{row[3:] for row in predictions.values()}] == [
        pytest.approx((best, scores[best], scores[runner_up]))
    ]
    assert all(
        predictions[row.dhsid][1:3] == (row.label, row.prediction)
        for row in rows_by_fit[best]
    )


def test_convergence_report_is_consistent_with_coefficients(spark, data_root, out):
    data_dir = str(data_root / "sf0.01")
    tables = table(spark, data_dir, "survey_clusters"), table(
        spark, data_dir, "location_features"
    )
    reports = baselines.report_convergence(
        *tables, out, n_features=N_FEATURES
    ).collect()
    train_set = survey.outcome_class_labels(spark, data_dir).join(
        read_table(spark, f"{out}/split"), "dhsid"
    )
    train_set, valid_features = train_set.where(
        "split = 'train'"
    ).collect(), plain.load_valid_features(data_dir)
    design_matrix = np.array([[*valid_features[row.dhsid], 1] for row in train_set])
    assert {report.fit for report in reports} == baselines.BASELINES.keys()
    for report in reports:
        label, n_classes, config = baselines.BASELINES[report.fit]
        y_true = np.eye(n_classes)[[row[label] for row in train_set]]
        weights = config.c * y_true @ (len(y_true) / (n_classes * y_true.sum(axis=0)))
        theta = np.reshape(report.coefficients, (n_classes, -1))
        probs = plain.softmax(design_matrix @ theta.T)
        penalised_theta = theta * ([1] * N_FEATURES + [0])
        objective = (
            weights @ -np.log((probs * y_true).sum(axis=1))
            + (penalised_theta**2).sum() / 2
        )
        gradient = np.abs(
            (probs - y_true).T * weights @ design_matrix + penalised_theta
        ).max() / (config.c * len(y_true))
        assert (report.objective, report.gradient) == pytest.approx(
            (objective, gradient)
        )
        assert report.converged and report[1:4] == (
            len(y_true),
            config.max_iter,
            config.tol,
        )
        assert (
            load_model_metadata(spark, f"{out}/models/{report.fit}")["iterations"]
            == report.iterations
        )


def test_feature_export_baseline_meets_holdout_accuracy_threshold(spark, large_dir):
    results = training.feature_holdout_baseline(spark, large_dir).collect()
    valid_df = features.key_feature_exports(spark, large_dir).where(
        "same_place AND label IS NOT NULL"
    )
    assert_rows_equal(valid_df.select("dhsid", "label"), [row[:2] for row in results])
    is_correct = [row.prediction == row.label for row in results if row.split == "test"]
    assert len(is_correct) == math.ceil(len(results) / 4) and np.mean(is_correct) >= 0.7
    assert [*{row.accuracy for row in results}] == [pytest.approx(np.mean(is_correct))]


def test_baseline_metadata_records_objective(spark, inputs, awkward_dir, out):
    features_df = table(spark, awkward_dir, "location_features")
    results = baselines.fit_feature_classifier(
        inputs[1], features_df, out, n_features=N_FEATURES
    ).collect()
    class_counts = Counter(row.label for row in results)
    loss = sum(
        -math.log(row[f"p_{row.label}"]) * len(results) / (3 * class_counts[row.label])
        for row in results
    )
    penalty = (load_model(spark, f"{out}/model").weights["fc.weight"] ** 2).sum() / 2
    metadata = load_model_metadata(spark, f"{out}/model")
    assert metadata["converged"] and metadata["objective"] == pytest.approx(
        loss + penalty
    )
