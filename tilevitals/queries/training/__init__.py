"""Training queries: experiments and baselines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.defaults import BMI_COLUMN, MORTALITY_COLUMN
from tilevitals.functions.keys import raw_country_from_key
from tilevitals.functions.vectors import expand_logits
from tilevitals.models.backbones import Backbone
from tilevitals.models.network import Model
from tilevitals.models.schedule import TrainingConfig
from tilevitals.plans import baselines, comparisons
from tilevitals.plans.datasets import TargetSpec
from tilevitals.plans.study import run_study
from tilevitals.queries.tables import (
    CNN,
    CENTER_CROP_PREPROCESS,
    EMBEDDING_WIDTH,
    N_FEATURES,
    RESIZE_PREPROCESS,
    TILE_SIDE,
    load_csv_files,
    load_stored_model,
    table,
)
from tilevitals.sources.scratch import new_scratch_path

TRACKED_TRAINING = TrainingConfig(
    batch_size=64, learning_rate=4e-3, validate_every=200, reshuffle=True
)
CLASSIFICATION_COLUMNS = ("label", "split", "prediction", "balanced_accuracy")


def _select_regression_columns(results: DataFrame) -> DataFrame:
    return results.select(
        "file_name",
        F.col("label").alias("target"),
        "split",
        "prediction",
        "mse",
        "correlation",
    )


def _load_survey_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "survey_clusters"), table(
        spark, data_dir, "location_features"
    )


def cross_validate_pixel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold mean BMI predictions per image, using five folds for each of three ridge penalties."""
    files = table(spark, data_dir, "image_files")
    survey = table(spark, data_dir, "survey_clusters")
    results = comparisons.cross_validate_pixels(
        files,
        survey,
        new_scratch_path(spark, "cross-validation"),
        BMI_COLUMN,
        RESIZE_PREPROCESS,
    )
    target = F.col("label").alias("target")
    return results.select(
        "ridge",
        "file_name",
        "fold",
        target,
        "prediction",
        "mse",
        "correlation",
        "is_best",
    )


def fit_feature_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression to convergence on all location features and return BMI class probabilities."""
    output_dir = new_scratch_path(spark, "feature-classifier")
    return baselines.fit_feature_classifier(
        *_load_survey_and_features(spark, data_dir), output_dir, n_features=N_FEATURES
    )


def fit_embedding_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression on frozen embeddings and return the fitted mean BMI."""
    embeddings = table(spark, data_dir, "image_embeddings")
    survey = table(spark, data_dir, "survey_clusters")
    return baselines.fit_embedding_regressor(
        embeddings, survey, new_scratch_path(spark, "regressor"), width=EMBEDDING_WIDTH
    )


def compare_feature_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five logistic regression baselines on the same split."""
    output_dir = new_scratch_path(spark, "baselines")
    return baselines.compare_baselines(
        *_load_survey_and_features(spark, data_dir), output_dir, n_features=N_FEATURES
    )


def baseline_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stopping criteria, final gradients and coefficients of the five logistic regression baselines."""
    output_dir = new_scratch_path(spark, "baseline-convergence")
    return baselines.report_convergence(
        *_load_survey_and_features(spark, data_dir), output_dir, n_features=N_FEATURES
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cluster's mortality quintile with the better of two baselines."""
    output_dir = new_scratch_path(spark, "best-baseline")
    return baselines.select_best_baseline(
        *_load_survey_and_features(spark, data_dir), output_dir, n_features=N_FEATURES
    )


def feature_holdout_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cluster keys to the feature exports and evaluate a BMI classifier on a 25% holdout set."""
    exports = load_csv_files(spark, data_dir, "features")
    output_dir = new_scratch_path(spark, "export-baseline")
    return baselines.evaluate_feature_exports(
        *_load_survey_and_features(spark, data_dir), exports, output_dir, N_FEATURES
    )
