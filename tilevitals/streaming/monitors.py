"""Streaming jobs that maintain labels and metrics for running experiments.

Late rows must be counted and late duplicates dropped, so these jobs set no watermark and keep every ID in state.
The state is partitioned evenly by ID and stored off-heap in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.defaults import BMI_COLUMN, BMI_THRESHOLDS
from tilevitals.functions.numeric import bin_by_thresholds, nan_to_null
from tilevitals.functions.vectors import array_argmax
from tilevitals.operators.evaluation import step_metrics, step_aggregates
from tilevitals.plans.log_reports import get_best_accuracies
from tilevitals.plans.run_metrics import (
    EVALUATION_KEY,
    STEP_KEY,
    get_classification_outputs,
    is_valid_classification,
)
from tilevitals.streaming.live import (
    AVAILABLE_NOW_TRIGGER,
    LiveTable,
    Trigger,
    start_upsert_stream,
)


def track_labels(
    survey: DataFrame, out: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Maintain `labels` from each cluster's latest row by `row_id`, so a correction can also set a label to null."""
    clusters_df = (
        survey.where(F.col("dhsid").isNotNull())
        .groupBy("dhsid")
        .agg(
            F.max("row_id").alias("row_id"),
            F.max_by(nan_to_null(BMI_COLUMN), "row_id").alias(BMI_COLUMN),
            F.count("*").alias("n_versions"),
        )
    )
    labels_df = clusters_df.select(
        "dhsid",
        "row_id",
        BMI_COLUMN,
        bin_by_thresholds(BMI_COLUMN, BMI_THRESHOLDS).alias("label"),
        "n_versions",
    )
    return start_upsert_stream(labels_df, ["dhsid"], out, "labels", trigger)


def track_confusion_counts(
    predictions: DataFrame, out: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Maintain the non-zero cells of each evaluation's confusion matrix in `confusion_counts`."""
    cell_key = [*EVALUATION_KEY, "label", "prediction"]
    deduplicated_df = (
        get_classification_outputs(predictions)
        .select("prediction_id", *cell_key)
        .dropDuplicates(["prediction_id"])
    )
    return start_upsert_stream(
        deduplicated_df.groupBy(*cell_key).agg(F.count("*").alias("n")),
        cell_key,
        out,
        "confusion_counts",
        trigger,
    )


def track_hourly_accuracy(
    predictions: DataFrame, out: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Maintain total and valid row counts and accuracy per run and hourly `scored_at` window in `hourly_accuracy`."""
    hour_start = F.window("scored_at", "1 hour")["start"]
    is_correct = F.when(
        is_valid_classification(), array_argmax("logits") == F.col("label")
    )
    hourly_df = (
        predictions.where(F.size("logits") >= 2)
        .select(
            "prediction_id",
            "run",
            hour_start.alias("hour_start"),
            is_correct.alias("correct"),
        )
        .dropDuplicates(["prediction_id"])
        .groupBy("run", "hour_start")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("correct").alias("n_valid"),
            F.try_divide(F.count_if("correct"), F.count("correct")).alias("accuracy"),
        )
    )
    return start_upsert_stream(
        hourly_df, ["run", "hour_start"], out, "hourly_accuracy", trigger
    )


def track_epoch_metrics(
    steps: DataFrame, out: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Maintain each epoch's progress, loss and accuracy in `epoch_metrics`."""
    deduplicated_df = steps.select(*STEP_KEY, "loss", "correct", "n").dropDuplicates(
        list(STEP_KEY)
    )
    totals_df = deduplicated_df.groupBy("run", "epoch").agg(
        F.max("step").alias("last_step"), *step_aggregates()
    )
    n_bad_losses = (F.col("n_steps") - F.col("n_losses")).alias("n_bad_losses")
    epochs_df = totals_df.select(
        "run", "epoch", "n_steps", "last_step", n_bad_losses, *step_metrics()
    )
    return start_upsert_stream(
        epochs_df, ["run", "epoch"], out, "epoch_metrics", trigger
    )


def track_leaderboard(
    logs: DataFrame, out: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Maintain each model family's most accurate completed run in `leaderboard`, breaking ties by smallest log path."""
    run = F.struct(F.col("path").alias("best_path"), "best_eval_no", "best_accuracy")
    best_run = F.min_by(run, F.struct(-F.col("best_accuracy"), "path")).alias("leader")
    leaderboard_df = (
        get_best_accuracies(logs.sparkSession, logs)
        .groupBy("model")
        .agg(F.count("*").alias("n_runs"), best_run)
    )
    return start_upsert_stream(
        leaderboard_df.select("model", "n_runs", "leader.*"),
        ["model"],
        out,
        "leaderboard",
        trigger,
    )
