"""Image processing kernels, computed in double precision."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tilevitals.kernels.arrays import is_column_major


def _interpolation_neighbours(
    index: np.ndarray, src_size, dst_size
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower and upper source indices around each output pixel's centre, and the upper one's weight."""
    position = np.clip((index + 0.5) * src_size / dst_size - 0.5, 0, src_size - 1)
    lower = position.astype(np.int64)
    return lower, np.minimum(lower + 1, src_size - 1), position - lower


def _lerp(start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return start + np.subtract(end, start, dtype=np.float64) * weight


def sample_views(images: pa.StructArray, views: pa.ListArray, side: int) -> np.ndarray:
    """Bilinearly sample each image's views into an array of shape (views, channels, side, side).

    Pixels are gathered directly from the Arrow buffer, so images of different sizes are processed in one pass.
    """
    pixels = images.field("pixels").cast(pa.large_binary())
    _, offsets, data = pixels.buffers()
    data = np.frombuffer(data, np.uint8)
    image_idx = np.repeat(np.arange(len(images)), views.value_lengths().to_numpy())
    base_offsets = np.frombuffer(offsets, np.int64)[pixels.offset + image_idx, None]
    height, width = (
        images.field(name).to_numpy().astype(np.int64) for name in ("height", "width")
    )
    row_major = np.broadcast_arrays(3 * width, 3, 1)
    col_major = np.broadcast_arrays(1, height, height * width)
    row_stride, col_stride, channel_stride = np.where(
        is_column_major(images), col_major, row_major
    )[:, image_idx, None]
    views = views.flatten()

    def get_axis_neighbours(
        axis: str, index: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start, src_size, dst_size, crop_offset = (
            field.to_numpy()[:, None] for field in views.field(axis).flatten()
        )
        lower_idx, upper_idx, weight = _interpolation_neighbours(
            index + crop_offset, src_size, dst_size
        )
        return start + lower_idx, start + upper_idx, weight

    def gather(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        offsets_in_row = (columns * col_stride)[:, None, None, :] + (
            np.arange(3) * channel_stride
        )[:, :, None, None]
        return data.take(
            (base_offsets + rows * row_stride)[:, None, :, None] + offsets_in_row
        )

    output_idx = np.arange(side)
    flipped = views.field("flipped").to_numpy(zero_copy_only=False)[:, None]
    top, bottom, y_weight = get_axis_neighbours("rows", output_idx)
    left, right, x_weight = get_axis_neighbours(
        "columns", np.where(flipped, output_idx[::-1], output_idx)
    )
    x_weight, y_weight = x_weight[:, None, None, :], y_weight[:, None, :, None]
    top_values, bottom_values = (
        _lerp(gather(rows, left), gather(rows, right), x_weight)
        for rows in (top, bottom)
    )
    return _lerp(top_values, bottom_values, y_weight)


def compose_rgb(bands: Sequence[np.ndarray], side: int) -> np.ndarray | None:
    """Stack three flat bands into shape (side, side, 3). Return None unless each has side^2 values, all finite."""
    if all(band.size == side * side and np.isfinite(band).all() for band in bands):
        return np.stack(bands, axis=-1, dtype=np.float64).reshape(side, side, 3)
    return None


def scale_to_uint8(values: np.ndarray) -> np.ndarray:
    """Min-max scale across all channels to [0, 255] and truncate to uint8. Constant input maps to 0."""
    low, high = values.min(), values.max()
    return (255 * (values - low) / ((high - low) or 1)).astype(np.uint8)


def apply_mask(image: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Multiply an image by a mask with values in [0, 1], bilinearly resizing the mask to match."""
    height, width, _ = image.shape
    top, bottom, y_weight = _interpolation_neighbours(
        np.arange(height), mask.shape[0], height
    )
    left, right, x_weight = _interpolation_neighbours(
        np.arange(width), mask.shape[1], width
    )
    mask_rows = _lerp(mask[top], mask[bottom], y_weight[:, None])
    return (
        image * _lerp(mask_rows[:, left], mask_rows[:, right], x_weight)[:, :, None]
    ).astype(np.uint8)
