"""Conversions between images and tensors. All transformations are narrow, so pixel data is never shuffled.

A tensor is a flat array of 3 * side * side normalised values in channel, row, column (CHW) order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.defaults import EPOCHS, INPUT_SIZE, SEED, TILE_SIZE
from tilevitals.functions.images import (
    IMAGE_TYPE,
    centre_crop_view,
    random_crop_view,
    resize_view,
)
from tilevitals.kernels.arrays import to_image_column, to_lists, to_matrix
from tilevitals.kernels.pixels import compose_rgb, sample_views, scale_to_uint8
from tilevitals.operators.batches import map_column, rows_per_call
from tilevitals.operators.filters import filter_valid_tiles

# Per-channel (mean, std) for scaling to [-1, 1] and for ImageNet normalisation.
SYMMETRIC_MEAN_STD = ((0.5, 0.5, 0.5), (0.5, 0.5, 0.5))
IMAGENET_MEAN_STD = ((0.485, 0.456, 0.406), (0.229, 0.224, 0.225))


@dataclass(frozen=True)
class PreprocessConfig:
    """Settings for converting an image to a tensor.

    By default the image is resized to a square and scaled to [-1, 1], as vision transformers expect.
    If `cropped` is set, it is cropped (random crop for training, centre crop otherwise) and normalised
    as convolutional networks pretrained on ImageNet expect.
    """

    side: int = INPUT_SIZE
    cropped: bool = False

    @property
    def width(self) -> int:
        return 3 * self.side * self.side

    def source(self, crop_seed: Column | None = None) -> Column:
        """Pack `image` and its view into the struct that `tensors` expects. `crop_seed` seeds a training crop."""
        height = F.col("image.height")
        width = F.col("image.width")
        if not self.cropped:
            view = resize_view(height, width, self.side)
        elif crop_seed is None:
            view = centre_crop_view(height, width, self.side)
        else:
            view = random_crop_view(height, width, self.side, crop_seed)
        return _pack_image_views(F.array(view))

    def tensors(self, image_views: pa.StructArray) -> np.ndarray:
        """Return one normalised tensor per view of each image."""
        pixels = sample_views(
            image_views.field("image"), image_views.field("views"), self.side
        )
        mean, std = np.array(IMAGENET_MEAN_STD if self.cropped else SYMMETRIC_MEAN_STD)[
            :, :, None, None
        ]
        return ((pixels / 255 - mean) / std).reshape(-1, self.width)


def _pack_image_views(views: Column) -> Column:
    return F.when(F.col("image").isNotNull(), F.struct("image", views.alias("views")))


def tiles_to_images(tiles: DataFrame, side: int = TILE_SIZE) -> DataFrame:
    """Replace a stored tile table's `red`, `green` and `blue` bands with an `image`, dropping incomplete tiles."""
    bands = ["red", "green", "blue"]

    def convert_batch(batch: pa.StructArray) -> list[pa.Array]:
        bands_by_tile = zip(*map(to_matrix, batch.flatten()))
        return [
            to_image_column(
                [scale_to_uint8(compose_rgb(tile, side)) for tile in bands_by_tile]
            )
        ]

    valid_tiles = filter_valid_tiles(tiles, bands, side)
    max_rows = rows_per_call(3 * side * side)
    return map_column(
        valid_tiles,
        F.struct(*bands),
        convert_batch,
        f"image {IMAGE_TYPE}",
        max_rows,
        drop=bands,
    )


def to_tensors(images: DataFrame, config: PreprocessConfig) -> DataFrame:
    """Replace `image` with its resized and normalised `tensor`."""

    def preprocess_batch(batch: pa.StructArray) -> list[pa.Array]:
        return [to_lists(config.tensors(batch))]

    max_rows = rows_per_call(config.width)
    return map_column(
        images,
        config.source(),
        preprocess_batch,
        "tensor array<double>",
        max_rows,
        drop=["image"],
    )


def augmentation_seed(key: str, epoch: Column | int, seed: int) -> Column:
    """Derive the seed for all random augmentations of a row in a given epoch."""
    return F.xxhash64(F.lit(seed), F.lit(epoch), key)


def augment_images(
    images: DataFrame,
    key: str,
    side: int = INPUT_SIZE,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Generate a random crop box, a flip flag and the resulting float32 `tensor` for each image and `epoch`.

    Each image is sent to the Python worker only once, along with its views for all epochs.
    """
    config = PreprocessConfig(side, cropped=True)
    with_dimensions = images.withColumns(
        {"_height": F.col("image.height"), "_width": F.col("image.width")}
    )

    def build_view(epoch: Column) -> Column:
        return random_crop_view(
            F.col("_height"), F.col("_width"), side, augmentation_seed(key, epoch, seed)
        )

    def augment_batch(batch: pa.StructArray) -> list[pa.Array]:
        return [
            to_lists(
                config.tensors(batch).astype(np.float32).reshape(len(batch), epochs, -1)
            )
        ]

    with_views = with_dimensions.withColumn(
        "views", F.transform(F.sequence(F.lit(0), F.lit(epochs - 1)), build_view)
    )
    max_rows = rows_per_call(config.width * epochs)
    schema = "tensors array<array<float>>"
    drop_cols = ["image", "_height", "_width"]
    augmented = map_column(
        with_views,
        _pack_image_views(F.col("views")),
        augment_batch,
        schema,
        max_rows,
        drop=drop_cols,
    )
    epoch_view = F.col("views")[F.col("epoch")]
    return augmented.select(
        "*", F.posexplode("tensors").alias("epoch", "tensor")
    ).select(
        *images.drop("image").columns,
        "epoch",
        epoch_view["rows"]["start"].alias("crop_top"),
        epoch_view["columns"]["start"].alias("crop_left"),
        epoch_view["rows"]["length"].alias("crop_height"),
        epoch_view["columns"]["length"].alias("crop_width"),
        epoch_view["flipped"].alias("flipped"),
        "tensor",
    )


def tensors_to_images(tensors: DataFrame, side: int = INPUT_SIZE) -> DataFrame:
    """Replace `tensor` with an `image`, scaling by 255 and clipping to [0, 255] so negative values are black."""

    def convert_batch(batch: pa.Array) -> list[pa.Array]:
        pixels = np.clip(255 * to_matrix(batch), 0, 255).astype(np.uint8)
        return [
            to_image_column(pixels.reshape(-1, 3, side, side).transpose(0, 2, 3, 1))
        ]

    max_rows = rows_per_call(3 * side * side)
    return map_column(
        tensors,
        F.col("tensor"),
        convert_batch,
        f"image {IMAGE_TYPE}",
        max_rows,
        drop=["tensor"],
    )


def explode_grid(
    df: DataFrame, grid_col: str, side: Column | int, value_col: str
) -> DataFrame:
    """Explode square, row-major grids into one row per cell with `y`, `x` and the value in `value_col`."""
    cells = df.select("*", F.posexplode(grid_col).alias("_cell", "_value")).drop(
        grid_col
    )
    cell_cols = {
        "y": (F.col("_cell") / side).cast("int"),
        "x": F.col("_cell") % side,
        value_col: F.col("_value"),
    }
    return cells.withColumns(cell_cols).drop("_cell", "_value")


def explode_tensor_pixels(tensors: DataFrame, side: int = INPUT_SIZE) -> DataFrame:
    """Explode each `tensor` into one row per pixel with `y`, `x`, `red`, `green` and `blue`."""
    n_pixels = side * side
    channel_names = ("red", "green", "blue")
    channels = [
        F.slice("tensor", 1 + i * n_pixels, n_pixels).alias(name)
        for i, name in enumerate(channel_names)
    ]
    pixels = explode_grid(
        tensors.withColumn("tensor", F.arrays_zip(*channels)), "tensor", side, "_pixel"
    )
    return pixels.select("*", "_pixel.*").drop("_pixel")
