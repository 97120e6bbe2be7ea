"""Streaming queries. Each processes all available data in its source table and returns its sink table."""

from pyspark.sql import DataFrame, SparkSession

from tilevitals.functions.images import pixels_hex
from tilevitals.functions.vectors import expand_logits
from tilevitals.queries.tables import (
    LINEAR,
    TILE_SIDE,
    load_stored_model,
    read_table_stream,
)
from tilevitals.sources.scratch import new_scratch_path
from tilevitals.streaming import arrivals, monitors


def stream_convert_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming tiles and return the latest image per cluster."""
    files = read_table_stream(spark, data_dir, "tile_files")
    job = arrivals.convert_tile_stream(
        files, new_scratch_path(spark, "live-images"), TILE_SIDE
    )
    return job.result().select("dhsid", "path", pixels_hex())


def stream_score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming images with the linear pixel model and return their logits and predicted classes."""
    files = read_table_stream(spark, data_dir, "image_files")
    model = load_stored_model(spark, data_dir, LINEAR)
    job = arrivals.score_image_stream(
        files, model, new_scratch_path(spark, "live-scores")
    )
    return job.result().select(
        "file_name", "dhsid", *expand_logits(LINEAR.n_outputs), "prediction"
    )


def stream_survey_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each cluster's current BMI label as survey rows and corrections arrive."""
    survey = read_table_stream(spark, data_dir, "survey_clusters")
    return monitors.track_labels(
        survey, new_scratch_path(spark, "live-labels")
    ).result()


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track confusion matrix counts from a prediction stream that contains duplicates."""
    predictions = read_table_stream(spark, data_dir, "run_predictions")
    return monitors.track_confusion_counts(
        predictions, new_scratch_path(spark, "live-confusion")
    ).result()


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's accuracy and valid outputs per hour, including late-arriving rows."""
    predictions = read_table_stream(spark, data_dir, "run_predictions")
    return monitors.track_hourly_accuracy(
        predictions, new_scratch_path(spark, "live-hours")
    ).result()


def stream_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track training loss and accuracy per epoch."""
    steps = read_table_stream(spark, data_dir, "train_steps")
    return monitors.track_epoch_metrics(
        steps, new_scratch_path(spark, "live-epochs")
    ).result()


def stream_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the best run per model family as completed logs arrive."""
    logs = read_table_stream(spark, data_dir, "run_logs")
    return monitors.track_leaderboard(
        logs, new_scratch_path(spark, "live-leaderboard")
    ).result()
