"""Image queries: ingestion, refresh, export and preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from tilevitals.functions.images import pixels_hex
from tilevitals.operators.tensors import (
    PreprocessConfig,
    augment_images,
    explode_tensor_pixels,
)
from tilevitals.plans import images
from tilevitals.queries.tables import (
    CENTER_CROP_PREPROCESS,
    INPUT_SIDE,
    RESIZE_PREPROCESS,
    TILE_SIDE,
    table,
)
from tilevitals.sources.images import open_images, filter_readable
from tilevitals.sources.scratch import new_scratch_path


def _load_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "image_files")


def load_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the image folder and return every readable image with its cluster key."""
    ingested_df = images.ingest_images(
        spark, _load_image_files(spark, data_dir), new_scratch_path(spark, "images")
    )
    return ingested_df.select(
        "file_name", "dhsid", "image.height", "image.width", pixels_hex()
    )


def refresh_image_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the image store from the image folder, then upsert the cohort's converted tiles."""
    output_dir = new_scratch_path(spark, "image-store")
    store = images.init_image_store(
        spark, _load_image_files(spark, data_dir), f"{output_dir}/store"
    )
    survey = table(spark, data_dir, "survey_clusters")
    tiles = table(spark, data_dir, "tile_files")
    refreshed_df = images.upsert_tile_images(
        store, survey, tiles, output_dir, TILE_SIDE
    )
    return refreshed_df.select(
        "file_name", "action", "image.height", "image.width", pixels_hex()
    )


def export_images_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled images to one folder per BMI class and return a file manifest."""
    survey = table(spark, data_dir, "survey_clusters")
    return images.export_by_class(
        survey,
        _load_image_files(spark, data_dir),
        new_scratch_path(spark, "images-by-class"),
    )


def _prepare_tensor_pixels(
    spark: SparkSession, data_dir: str, config: PreprocessConfig
) -> DataFrame:
    tensors = images.prepare_tensors(
        spark,
        _load_image_files(spark, data_dir),
        new_scratch_path(spark, "tensors"),
        config,
    )
    return explode_tensor_pixels(tensors.drop("dhsid"), config.side)


def model_input_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each image to the model's square input, scale it to [-1, 1] and return one row per pixel."""
    return _prepare_tensor_pixels(spark, data_dir, RESIZE_PREPROCESS)


def center_crop_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre-crop each image, apply ImageNet normalisation and return one row per pixel."""
    return _prepare_tensor_pixels(spark, data_dir, CENTER_CROP_PREPROCESS)


def augment_training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible random crops and flips for ten epochs."""
    return augment_images(
        filter_readable(open_images(spark, _load_image_files(spark, data_dir))).drop(
            "dhsid"
        ),
        "file_name",
        INPUT_SIDE,
    )


def tensor_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the model's input tensors back to images for preview."""
    return images.preview_tensors(
        spark, _load_image_files(spark, data_dir), INPUT_SIDE
    ).select("file_name", pixels_hex())
