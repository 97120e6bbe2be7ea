"""Column expressions for image structs and their crop, resize and flip parameters.

An image is a struct of `height`, `width` and `pixels` (row-major, interleaved RGB, unsigned bytes).
A view defines a model's square input: crop the image, resize the crop, take a window of the result
and optionally flip it. Views are ordinary columns; `operators.tensors` samples the pixels.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilevitals.functions.columns import ColumnOrName, as_column, let

IMAGE_TYPE = "struct<height:int, width:int, pixels:binary>"

# Random crop settings: area fraction range, maximum aspect ratio, and sampling attempts per crop.
CROP_AREA_RANGE = (0.08, 1.0)
MAX_CROP_ASPECT_RATIO = 4 / 3
MAX_CROP_ATTEMPTS = 10


def make_image(height: Column, width: Column, pixels: Column) -> Column:
    return F.struct(
        height.alias("height"), width.alias("width"), pixels.alias("pixels")
    )


def pixels_hex(image: ColumnOrName = "image") -> Column:
    """Return the pixel bytes as a lowercase hex string, aliased to `pixels_hex`."""
    return F.lower(F.hex(as_column(image)["pixels"])).alias("pixels_hex")


def _make_axis_spec(
    start: Column | int,
    length: Column,
    resized_length: Column | int,
    offset: Column | int = 0,
) -> Column:
    """Build the spec for one axis: crop `length` pixels from `start`, resize, then skip `offset` pixels."""
    fields = {
        "start": start,
        "length": length,
        "resized": resized_length,
        "skip": offset,
    }
    return F.struct(
        *[F.lit(value).cast("int").alias(name) for name, value in fields.items()]
    )


def _make_view(
    row_spec: Column, column_spec: Column, flipped: Column | bool = False
) -> Column:
    return F.struct(
        row_spec.alias("rows"),
        column_spec.alias("columns"),
        F.lit(flipped).alias("flipped"),
    )


def resize_view(height: Column, width: Column, size: int) -> Column:
    """Build a view that resizes the whole image to `size` x `size`, ignoring its aspect ratio."""
    return _make_view(_make_axis_spec(0, height, size), _make_axis_spec(0, width, size))


def centre_crop_view(height: Column, width: Column, size: int) -> Column:
    """Build a view that resizes the shorter side to `size` and takes a square centre crop."""

    def make_centred_axis(length: Column) -> Column:
        resized_length = F.floor(length.cast("bigint") * size / F.least(height, width))
        return _make_axis_spec(
            0, length, resized_length, F.rint((resized_length - size) / 2)
        )

    return _make_view(make_centred_axis(height), make_centred_axis(width))


def random_crop_view(height: Column, width: Column, size: int, seed: Column) -> Column:
    """Build a random crop view, flipped with probability 0.5. Sampling hashes `seed`, so retries are deterministic.

    If no sampled crop fits the image, fall back to the largest centre crop within the allowed aspect ratios.
    """

    def sample_uniform(*salts: Column | str) -> Column:
        hash_bits = F.xxhash64(seed, *[F.lit(salt) for salt in salts])
        return F.shiftrightunsigned(hash_bits, 11) / float(2**53)

    def make_crop_view(
        top: Column, left: Column, crop_height: Column, crop_width: Column
    ) -> Column:
        return _make_view(
            _make_axis_spec(top, crop_height, size),
            _make_axis_spec(left, crop_width, size),
            sample_uniform("flip") < 0.5,
        )

    def position_crop(crop_shape: Column) -> Column:
        crop_height = crop_shape[0]
        crop_width = crop_shape[1]
        top = sample_uniform("top") * (height - crop_height + 1)
        left = sample_uniform("left") * (width - crop_width + 1)
        return F.when(
            crop_height.between(1, height) & crop_width.between(1, width),
            make_crop_view(top, left, crop_height, crop_width),
        )

    def sample_crop(attempt: Column) -> Column:
        min_scale, max_scale = CROP_AREA_RANGE
        area = (
            (min_scale + (max_scale - min_scale) * sample_uniform("area", attempt))
            * height
            * width
        )
        aspect_ratio = F.exp(
            (2 * sample_uniform("ratio", attempt) - 1) * math.log(MAX_CROP_ASPECT_RATIO)
        )
        return let(
            F.array(
                F.rint(F.sqrt(area / aspect_ratio)), F.rint(F.sqrt(area * aspect_ratio))
            ),
            position_crop,
        )

    crop_height = F.least(height, F.rint(width * MAX_CROP_ASPECT_RATIO))
    crop_width = F.least(width, F.rint(height * MAX_CROP_ASPECT_RATIO))
    fallback_view = make_crop_view(
        (height - crop_height) / 2, (width - crop_width) / 2, crop_height, crop_width
    )
    attempts = F.sequence(F.lit(1), F.lit(MAX_CROP_ATTEMPTS))
    null_view = F.when(F.lit(False), fallback_view)
    return F.coalesce(
        F.aggregate(
            attempts,
            null_view,
            lambda acc, attempt: F.coalesce(acc, sample_crop(attempt)),
        ),
        fallback_view,
    )
