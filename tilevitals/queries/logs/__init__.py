"""Reports built by parsing `run_logs`."""

from pyspark.sql import DataFrame, SparkSession

from tilevitals.plans import log_reports
from tilevitals.queries.tables import table
from tilevitals.sources.scratch import new_scratch_path


def _load_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "run_logs")


def accuracy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best logged accuracy."""
    return log_reports.get_best_accuracies(spark, _load_run_logs(spark, data_dir))


def balanced_accuracy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best balanced accuracy, computed from its logged confusion matrices."""
    return log_reports.get_best_balanced_accuracies(
        spark, _load_run_logs(spark, data_dir), new_scratch_path(spark, "leaderboard")
    )


def combined_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the accuracy and balanced accuracy leaderboards to show where they select different checkpoints."""
    return log_reports.leaderboard(
        spark, _load_run_logs(spark, data_dir), new_scratch_path(spark, "leaderboard")
    )


def confusion_heatmap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap cells of every logged confusion matrix."""
    return log_reports.build_heatmap_cells(spark, _load_run_logs(spark, data_dir))


def logged_accuracy_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation accuracy by epoch and step, flagging each new best."""
    return log_reports.accuracy_curves(
        spark, _load_run_logs(spark, data_dir), new_scratch_path(spark, "curves")
    )


def regression_log_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluations at which a regression run's logged loss improved."""
    return log_reports.get_loss_checkpoints(spark, _load_run_logs(spark, data_dir))
