"""Dataset preparation queries: labels, features, splits, batches and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.defaults import (
    BMI_COLUMN,
    BMI_THRESHOLDS,
    MORTALITY_COLUMN,
    MORTALITY_THRESHOLDS,
    SEED,
)
from tilevitals.functions.numeric import bin_by_thresholds
from tilevitals.operators import profiles
from tilevitals.plans import datasets
from tilevitals.queries.tables import EMBEDDING_WIDTH, N_FEATURES, table
from tilevitals.sources.scratch import new_scratch_path

FIRST_RUN_DATE = "2024-03-01"


def _load_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "image_files")


def label_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image file's BMI and class, or the reason it is unlabelled."""
    return datasets.label_images(
        table(spark, data_dir, "survey_clusters"), _load_image_files(spark, data_dir)
    )


def attach_location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's location features, or the reason they are missing."""
    return datasets.join_image_features(
        _load_image_files(spark, data_dir),
        table(spark, data_dir, "location_features"),
        N_FEATURES,
    )


def assemble_fusion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input vectors for both fusion models."""
    inputs = [
        table(spark, data_dir, name)
        for name in ("image_embeddings", "survey_clusters", "location_features")
    ]
    return datasets.build_fusion_inputs(*inputs, EMBEDDING_WIDTH, N_FEATURES)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 15% of the images at random."""
    return datasets.split_images(spark, _load_image_files(spark, data_dir))


def reuse_saved_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a split of the files modified before `FIRST_RUN_DATE`, then rerun on all files with a different seed."""
    files = _load_image_files(spark, data_dir)
    split_path = new_scratch_path(spark, "saved-split")
    initial_files = files.where(
        F.col("modified_at") < F.lit(FIRST_RUN_DATE).cast("timestamp_ntz")
    )
    first_split = datasets.get_or_create_split(
        spark, initial_files, split_path
    ).withColumnRenamed("split", "first_split")
    second_split = datasets.get_or_create_split(spark, files, split_path, seed=SEED + 1)
    is_new = F.col("first_split").isNull().alias("is_new")
    return second_split.join(first_split, "file_name", "left").select(
        "file_name", is_new, "first_split", "split"
    )


def split_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BMI class distribution of the training and holdout sets used by the image experiments."""
    return datasets.compute_split_distribution(
        table(spark, data_dir, "survey_clusters"), _load_image_files(spark, data_dir)
    )


def baseline_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row to the same split as its cluster's image."""
    keys = table(spark, data_dir, "location_features").drop("features")
    return datasets.split_features_by_image_split(
        keys, _load_image_files(spark, data_dir)
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each image a batch and a position within that batch for each of ten epochs."""
    return datasets.plan_epoch_batches(spark, _load_image_files(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BMI and child mortality class weights over all survey rows, using both weighting schemes."""
    labels = table(spark, data_dir, "survey_clusters").select(
        bin_by_thresholds(BMI_COLUMN, BMI_THRESHOLDS).alias("bmi"),
        bin_by_thresholds(MORTALITY_COLUMN, MORTALITY_THRESHOLDS).alias("mortality"),
    )
    return profiles.class_weights(
        labels.unpivot([], labels.columns, "outcome", "label"), "label", by=["outcome"]
    )
