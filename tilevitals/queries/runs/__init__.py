"""Metrics for tracked runs, computed from `run_predictions` and `train_steps`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.operators.evaluation import class_rates, confusion_cells, with_accuracy
from tilevitals.plans import run_metrics
from tilevitals.queries.tables import N_BUCKETS, table
from tilevitals.sources.scratch import new_scratch_path


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "run_predictions")


def run_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation's confusion matrix cells, with raw and row-normalised counts."""
    cells = confusion_cells(
        run_metrics.compute_confusion_matrices(_load_predictions(spark, data_dir))
    )
    return cells.select("run", "eval_no", "label", "prediction", "n", "row_share")


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and balanced accuracy for each evaluation."""
    metrics = with_accuracy(
        run_metrics.compute_confusion_matrices(_load_predictions(spark, data_dir))
    )
    accuracy_pct = (100 * F.col("accuracy")).alias("accuracy_pct")
    return metrics.select(
        "run",
        "eval_no",
        "n",
        "n_correct",
        "accuracy",
        accuracy_pct,
        "balanced_accuracy",
    )


def run_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class true-positive, false-positive and true-negative rates for each evaluation."""
    rates = class_rates(
        run_metrics.compute_confusion_matrices(_load_predictions(spark, data_dir))
    )
    return rates.select(
        "run",
        "eval_no",
        F.col("label").alias("class_no"),
        "support",
        "tpr",
        "fpr",
        "tnr",
    )


def weighted_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class-weighted cross-entropy loss for each evaluation."""
    return run_metrics.compute_evaluation_losses(_load_predictions(spark, data_dir))


def checkpoint_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluations at which a classification run saves a checkpoint."""
    return run_metrics.get_checkpoint_history(_load_predictions(spark, data_dir))


def accuracy_by_country_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's latest accuracy by country and by rural or urban setting."""
    return run_metrics.compute_accuracy_by_location(
        _load_predictions(spark, data_dir), table(spark, data_dir, "survey_clusters")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute squared error and correlation for each regression evaluation."""
    return run_metrics.compute_regression_metrics(_load_predictions(spark, data_dir))


def last_five_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five predictions of each regression evaluation as a spot check."""
    predictions = run_metrics.get_last_estimates(_load_predictions(spark, data_dir))
    return predictions.select(
        "run", "eval_no", "from_end", "prediction_id", "dhsid", "estimate", "target"
    )


def regression_error_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each regression run's errors per half-degree grid cell."""
    return run_metrics.compute_error_grid(
        _load_predictions(spark, data_dir), table(spark, data_dir, "survey_clusters")
    )


def approx_scored_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of validation clusters per model family."""
    return run_metrics.approx_count_scored_clusters(_load_predictions(spark, data_dir))


def running_train_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running training loss and accuracy every 200 steps of each epoch."""
    return run_metrics.compute_running_metrics(table(spark, data_dir, "train_steps"))


def latest_cluster_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest output per run and cluster from a bucketed table upserted in monthly batches."""
    path = new_scratch_path(spark, "latest-outputs")
    return run_metrics.upsert_latest_outputs(
        _load_predictions(spark, data_dir), path, N_BUCKETS
    ).read()
