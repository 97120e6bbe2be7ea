"""Batch jobs that explain image predictions with attention masks and saliency maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.defaults import BMI_COLUMN, BMI_THRESHOLDS
from tilevitals.functions.keys import key_from_image_name
from tilevitals.functions.numeric import bin_by_thresholds
from tilevitals.functions.vectors import array_argmax
from tilevitals.models.backbones import Backbone, run_backbone
from tilevitals.models.network import Model
from tilevitals.models.scoring import input_saliency
from tilevitals.operators.explanations import (
    apply_masks,
    attention_rollout,
    dim_images,
    with_rollout_mask,
)
from tilevitals.operators.joins import attach_labels, anti_join
from tilevitals.operators.tensors import explode_grid
from tilevitals.session import with_small_batches
from tilevitals.sources.files import Source
from tilevitals.sources.images import open_images
from tilevitals.sources.store import read_table, write_with_quarantine, write_table


def write_attention_masks(attention: DataFrame, out: str) -> DataFrame:
    """Write each image's attention rollout mask to `masks`, and quarantine images without one in `left_out`."""
    columns = ["file_name", "grid_side", "mask"]
    return write_with_quarantine(
        attention_rollout(attention),
        f"{out}/masks",
        columns,
        f"{out}/left_out",
        ["file_name"],
    )


def overlay_attention(attention: DataFrame, images: Source, out: str) -> DataFrame:
    """Write the attention masks, then write the images to `overlays` with low-attention regions dimmed.

    File names that have a mask but no readable image are written to `without_image`.
    """
    masks = write_attention_masks(attention, out)
    dimmed = apply_masks(open_images(attention.sparkSession, images), masks)
    overlays = write_table(
        dimmed.where(F.col("reason").isNull()).select("file_name", "image"),
        f"{out}/overlays",
    )
    write_table(
        anti_join(masks.select("file_name"), overlays, ["file_name"]),
        f"{out}/without_image",
    )
    return overlays


def explain_backbone(
    spark: SparkSession, images: Source, backbone: Backbone, out: str
) -> DataFrame:
    """Write a transformer's `prediction` and attention overlay (`image`) for each image to `overlays`.

    Attention tensors are much larger than the images, so rollout runs in the task that computes them. They are never
    persisted or shuffled, and images are processed in small batches. Files without an overlay are written to
    `quarantine`.
    """
    outputs = run_backbone(
        with_small_batches(open_images(spark, images)).withColumn(
            "original", F.col("image")
        ),
        backbone,
    )
    scored = outputs.select(
        "file_name",
        array_argmax("logits").alias("prediction"),
        "attention",
        "original",
        "reason",
    )
    overlays = dim_images(
        with_rollout_mask(scored).withColumnRenamed("original", "image")
    )
    columns = ["file_name", "prediction", "image"]
    write_with_quarantine(
        overlays, f"{out}/overlays", columns, f"{out}/quarantine", ["file_name"]
    )
    return read_table(spark, f"{out}/overlays")


def compute_mean_attention(
    attention: DataFrame,
    survey: DataFrame,
    outcome: str = BMI_COLUMN,
    thresholds: Sequence[float] = BMI_THRESHOLDS,
) -> DataFrame:
    """Compute the mean attention mask per class and grid cell. Each grid size is aggregated separately."""
    masks = attention_rollout(attention).where(F.col("reason").isNull())
    keyed = masks.select(
        key_from_image_name("file_name").alias("dhsid"), "grid_side", "mask"
    )
    labelled = attach_labels(keyed, survey, [outcome], "drop").withColumn(
        "label", bin_by_thresholds(outcome, thresholds)
    )
    cells = explode_grid(
        labelled.where(F.col("label").isNotNull()), "mask", F.col("grid_side"), "mask"
    )
    return cells.groupBy("label", "grid_side", "y", "x").agg(
        F.count("*").alias("n_images"), F.avg("mask").alias("mean_mask")
    )


def compute_saliency_maps(
    spark: SparkSession, images: Source, model: Model, out: str
) -> DataFrame:
    """Write each image's `prediction` and `saliency` map to `saliency`, and unreadable files to `quarantine`."""
    saliency_maps = input_saliency(open_images(spark, images), model)
    columns = ["file_name", "prediction", "saliency"]
    return write_with_quarantine(
        saliency_maps, f"{out}/saliency", columns, f"{out}/quarantine", ["file_name"]
    )
