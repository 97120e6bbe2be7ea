"""Attention masks and saliency maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.images import pixels_hex
from tilevitals.models.backbones import Backbone
from tilevitals.models.network import Network
from tilevitals.operators.explanations import saliency
from tilevitals.operators.tensors import explode_grid
from tilevitals.plans import explanations
from tilevitals.queries.tables import (
    CNN,
    INPUT_SIDE,
    LINEAR,
    RESIZE_PREPROCESS,
    load_stored_model,
    table,
)
from tilevitals.sources.scratch import new_scratch_path


def attention_rollout_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's class-token attention rollout mask, with one row per patch."""
    masks = explanations.write_attention_masks(
        table(spark, data_dir, "attention_maps"), new_scratch_path(spark, "masks")
    )
    return explode_grid(masks, "mask", F.col("grid_side"), "mask").drop("grid_side")


def attention_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay each image with its attention mask."""
    attention = table(spark, data_dir, "attention_maps")
    files = table(spark, data_dir, "image_files")
    overlays = explanations.overlay_attention(
        attention, files, new_scratch_path(spark, "overlays")
    )
    return overlays.select("file_name", "image.height", "image.width", pixels_hex())


def explain_backbone_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pretrained transformer's predicted class and attention overlay for every readable image."""
    files = table(spark, data_dir, "image_files")
    backbone_files = table(spark, data_dir, "backbone_files")
    overlays = explanations.explain_backbone(
        spark,
        files,
        Backbone(backbone_files, RESIZE_PREPROCESS),
        new_scratch_path(spark, "explained"),
    )
    return overlays.select(
        "file_name", "prediction", "image.height", "image.width", pixels_hex()
    )


def mean_attention_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transformer's mean attention map per BMI class."""
    attention = table(spark, data_dir, "attention_maps")
    survey = table(spark, data_dir, "survey_clusters")
    return explanations.compute_mean_attention(attention, survey)


def gradient_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-pixel saliency from precomputed gradients."""
    return saliency(table(spark, data_dir, "pixel_gradients"))


def _compute_saliency_pixels(
    spark: SparkSession, data_dir: str, network: Network
) -> DataFrame:
    files = table(spark, data_dir, "image_files")
    model = load_stored_model(spark, data_dir, network)
    saliency_maps = explanations.compute_saliency_maps(
        spark, files, model, new_scratch_path(spark, "saliency")
    )
    return explode_grid(saliency_maps, "saliency", INPUT_SIDE, "saliency").select(
        "file_name", "y", "x", "prediction", "saliency"
    )


def cnn_saliency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-pixel saliency for the CNN's top logit."""
    return _compute_saliency_pixels(spark, data_dir, CNN)


def linear_saliency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline saliency maps with the linear pixel model. Each map depends only on the predicted class."""
    return _compute_saliency_pixels(spark, data_dir, LINEAR)
