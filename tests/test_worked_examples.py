"""Test queries against hand-computed results for a small synthetic dataset with ties, duplicates and NaNs."""

from datetime import datetime
from math import inf, log, nan, sqrt

import pytest

from tests.support.builders import day, frame
from tests.support.compare import assert_rows_equal
from tilevitals.queries import datasets, explanations, logs, runs, streams, survey

# Row ID, key, year, latitude, longitude, urban/rural setting, mean and median BMI, mortality.
SURVEY_ROWS = [
    (1, "XA20161", 2016, 5.0, 5.0, "R", 19.9, None, 16.6),
    (2, "XA20161", 2016, -0.1, 0.5, "U", 40.0, None, 40.0),
    (3, "XA20102", 2010, -0.5, 0.9, "u", 24.9, None, nan),
    (4, "XA20103", 2010, 91.0, 0.0, "R", 21.0, nan, 35.0),
    (5, None, None, nan, 0.0, "R", nan, 3.0, 4.0),
]
# ID, run, evaluation, batch, key, label, target, logits. Logits 0 and ln 3 give probabilities 1/4 and 3/4.
SKEWED_LOGITS = [0.0, log(3)]
PREDICTION_ROWS = [
    (1, "c", 0, 0, "XA20161", 0, None, [2.0, 2.0]),
    (1, "c", 0, 0, "XA20161", 0, None, [2.0, 2.0]),
    (2, "c", 0, 0, "XA20102", 1, None, [1000.0, 0.0]),
    (3, "c", 0, 1, "XA20102", 1, None, SKEWED_LOGITS),
    (4, "c", 0, 1, "XA20102", 1, None, [nan, 0.0]),
    (5, "c", 0, 1, "XA20102", 2, None, SKEWED_LOGITS),
    (6, "c", 1, 0, "XA20161", 1, None, SKEWED_LOGITS),
    (7, "c", 1, 0, "XA20102", 1, None, [0.0, 0.0]),
    (8, "c", 2, 0, "XA20161", None, None, SKEWED_LOGITS),
    (9, "one", 0, 0, None, 0, None, SKEWED_LOGITS),
    (10, "r", 0, 0, "XA20161", None, 1.0, [2.0]),
    (11, "r", 0, 0, "XA20161", None, 5.0, [2.0]),
    (12, "r", 1, 1, "XA20161", None, 1.0, [1.0]),
    (12, "r", 1, 1, "XA20161", None, 1.0, [1.0]),
    (13, "r", 1, 0, "XA20102", None, 2.0, [4.0]),
    (14, "r", 1, 0, "XA20103", None, 3.0, [4.0]),
    (15, "r", 2, 0, "XA20161", None, nan, [1.0]),
    (16, "r", 2, 0, "XA20161", None, 1.0, [inf]),
]
# Run, epoch, step, loss, correct, batch size.
TRAIN_STEP_ROWS = [
    ("c", 0, 0, 3.0, 1, 4),
    ("c", 0, 7, nan, 2, 4),
    ("c", 0, 7, nan, 2, 4),
    ("c", 0, 200, 1.0, None, 4),
    ("c", 0, 201, 5.0, 4, 4),
    ("c", 1, 200, None, 0, 0),
]
ACCURACY = "*** Accuracy on the Validation set:"
MATRIX = "*** Confusion matrix:"
CLASSIFICATION_LOG = f"""{ACCURACY} 0
Epoch: 0, Step: 200\r
{ACCURACY} 5e-1\r
0.1{MATRIX}
[[1. 3.]
 [0. 1.5e+03]]
{ACCURACY} nan
{MATRIX} [[9. 0.] [0. 0.]]
Epoch: 1, Step: 0
{ACCURACY} 0.50
{MATRIX} [[3. 1.] [1. 1.]]
{MATRIX} [[9. 0.] [0."""
REGRESSION_LOG = "\n".join(
    f"*** Average batch loss on the Validation set: {x}"
    for x in ("nan", 4, 4.0, 5, 2.5)
)
LOG_FILES = [
    ("results/vit/a.txt", CLASSIFICATION_LOG),
    ("results/cnn/b.log", f"{ACCURACY} 0.9\n{REGRESSION_LOG}"),
]
GRADIENT_ROWS = [
    ("a", 0, 0, 0, -2.0),
    ("a", 0, 0, 0, -2.0),
    ("a", 1, 0, 0, nan),
    ("a", 2, 0, 0, 1.5),
    ("a", 0, 0, 1, nan),
]

A, HOUR = LOG_FILES[0][0], datetime(2024, 1, 1)
NONEMPTY_BINS = {("R", 1), ("R", 4), ("R", 8), ("U", 9)}
EXPECTED = {
    # One of run c's five valid rows has label 0, so the class weights are 0.8 for label 0 and 0.2 for label 1.
    runs.weighted_cross_entropy: [
        (
            "c",
            0,
            3,
            (0.8 * log(2) + 200 + 0.2 * log(4 / 3)) / 1.2,
            0.8 * log(2) + 200 + log(4 / 3),
        ),
        ("c", 1, 2, log(8 / 3) / 2, log(8 / 3) / 2),
        ("one", 0, 1, None, None),
    ],
    runs.run_accuracy: [
        ("c", 0, 3, 2, 2 / 3, 200 / 3, 0.75),
        ("c", 1, 2, 1, 0.5, 50.0, None),
        ("one", 0, 1, 0, 0.0, 0.0, None),
    ],
    runs.run_class_rates: [
        *[("c", 0, 0, 1, 1.0, 0.5, 0.5), ("c", 0, 1, 2, 0.5, 0.0, 1.0)],
        *[("c", 1, 0, 0, None, 0.5, 0.5), ("c", 1, 1, 2, 0.5, None, None)],
        *[("one", 0, 0, 1, 0.0, None, None), ("one", 0, 1, 0, None, 1.0, 0.0)],
    ],
    runs.run_confusion_matrices: [
        *[
            ("c", 0, 0, 0, 1, 1.0),
            ("c", 0, 0, 1, 0, 0.0),
            ("c", 0, 1, 0, 1, 0.5),
            ("c", 0, 1, 1, 1, 0.5),
        ],
        *[
            ("c", 1, 0, 0, 0, None),
            ("c", 1, 0, 1, 0, None),
            ("c", 1, 1, 0, 1, 0.5),
            ("c", 1, 1, 1, 1, 0.5),
        ],
        *[
            ("one", 0, 0, 0, 0, 0.0),
            ("one", 0, 0, 1, 1, 1.0),
            ("one", 0, 1, 0, 0, None),
            ("one", 0, 1, 1, 0, None),
        ],
    ],
    runs.checkpoint_improvements: [("c", 0, 0.75, 0.0, True)],
    runs.accuracy_by_country_setting: [
        ("c", "XA", "U", 1, 1, 1.0),
        ("c", "XA", "unknown", 1, 1, 0.0),
    ],
    runs.regression_metrics: [("r", 0, 2, 5.0, None), ("r", 1, 3, 5 / 3, sqrt(3) / 2)],
    runs.regression_error_map: [("r", 1, -1, 2, 2.5, 1.5, 2.0)],
    runs.last_five_predictions: [
        ("r", 0, 1, 11, "XA20161", 2.0, 5.0),
        ("r", 0, 2, 10, "XA20161", 2.0, 1.0),
        ("r", 1, 1, 12, "XA20161", 1.0, 1.0),
        ("r", 1, 2, 14, "XA20103", 4.0, 3.0),
        ("r", 1, 3, 13, "XA20102", 4.0, 2.0),
    ],
    runs.latest_cluster_outputs: [
        ("c", "XA20161", 2, 8, None, None, SKEWED_LOGITS),
        ("c", "XA20102", 1, 7, 1, None, [0.0, 0.0]),
        ("r", "XA20161", 2, 15, None, nan, [1.0]),
        ("r", "XA20102", 1, 13, None, 2.0, [4.0]),
        ("r", "XA20103", 1, 14, None, 3.0, [4.0]),
    ],
    streams.stream_confusion_counts: [
        *[("c", 0, 0, 0, 1), ("c", 0, 1, 0, 1), ("c", 0, 1, 1, 1)],
        *[("c", 1, 1, 0, 1), ("c", 1, 1, 1, 1), ("one", 0, 0, 1, 1)],
    ],
    runs.running_train_metrics: [
        ("c", 0, 0, 1, 3.0, 0.25),
        ("c", 0, 200, 3, 2.0, 0.375),
        ("c", 1, 200, 1, None, None),
    ],
    streams.stream_epoch_metrics: [
        ("c", 0, 4, 201, 1, 3.0, 7 / 12),
        ("c", 1, 1, 200, 1, None, None),
    ],
    streams.stream_hourly_accuracy: [("c", HOUR, 8, 5, 0.6), ("one", HOUR, 1, 1, 0.0)],
    logs.accuracy_leaderboard: [(A, "vit", 4, 1, 0.5)],
    logs.logged_accuracy_curves: [
        (A, 0, None, None, 0.0, False),
        (A, 1, 0, 200, 0.5, True),
        (A, 2, 0, 200, None, False),
        (A, 3, 1, 0, 0.5, False),
    ],
    logs.balanced_accuracy_leaderboard: [(A, "vit", 2, 0, 0.625)],
    logs.regression_log_checkpoints: [
        (LOG_FILES[1][0], 1, "cnn", 4.0, False),
        (LOG_FILES[1][0], 4, "cnn", 2.5, True),
    ],
    survey.outcome_map_grid: [(10, 10, 1, 16.6, 19.9), (1, -1, 2, 40.0, 29.95)],
    survey.outcome_map_points: [
        (1, "XA20161", 5.0, 5.0, 16.6, 19.9),
        (2, "XA20161", 0.5, -0.1, 40.0, 35.0),
        (3, "XA20102", 0.9, -0.5, None, 24.9),
        (4, "XA20103", 0.0, 91.0, 35.0, 21.0),
    ],
    survey.high_mortality_clusters: [(2, "XA20161", "U", -0.1, 0.5, 40.0)],
    survey.survey_year_counts: [
        ("XA", "2010", 2, 2, 2, True),
        ("XA", "2016", 2, 1, 2, False),
    ],
    survey.mortality_class_profile: [("XA", 2, 2010, 1, 1.0)],
    survey.index_countries: [
        *[
            (row, "XA", "XA", "2016" if row < 3 else "2010", 8865, 0)
            for row in (1, 2, 3, 4)
        ],
        (5, None, None, None, None, None),
    ],
    survey.outcome_ranges: [
        *[("all", "mean_bmi", 4, 1, 19.9, 40.0), ("XA", "mean_bmi", 4, 0, 19.9, 40.0)],
        *[
            ("all", "median_bmi", 1, 4, 3.0, 3.0),
            ("XA", "median_bmi", 0, 4, None, None),
        ],
        *[
            ("all", "under5_mortality_rate", 4, 1, 4.0, 40.0),
            ("XA", "under5_mortality_rate", 3, 1, 16.6, 40.0),
        ],
        *[
            (scope, "fully_vaccinated_children_rate", 0, n, None, None)
            for scope, n in [("all", 5), ("XA", 4)]
        ],
    ],
    survey.urban_rural_histogram: [
        (s, b, 4.0 * b, int((s, b) in NONEMPTY_BINS)) for s in "RU" for b in range(10)
    ],
    datasets.class_weights: [
        *[
            ("bmi", 0, 1, 3, 0.75, 4 / 3),
            ("bmi", 1, 2, 3, 0.5, 2 / 3),
            ("bmi", 2, 1, 3, 0.75, 4 / 3),
        ],
        *[("mortality", 0, 2, 2, 0.5, 1.0), ("mortality", 2, 2, 2, 0.5, 1.0)],
    ],
    explanations.gradient_saliency: [("a", 0, 0, 2.0), ("a", 0, 1, None)],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("examples")
    tables = {
        "survey_clusters": SURVEY_ROWS,
        "run_predictions": [(*row, day(1)) for row in PREDICTION_ROWS],
        "train_steps": [(*row, day(1)) for row in TRAIN_STEP_ROWS],
        "run_logs": [(path, day(1), content) for path, content in LOG_FILES],
        "pixel_gradients": GRADIENT_ROWS,
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, query):
    assert_rows_equal(query(spark, example_dir), EXPECTED[query])
