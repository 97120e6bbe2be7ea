"""Batch conversions between Arrow columns and NumPy arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert an array to an Arrow column, with the first axis as rows and the remaining axes as nested lists."""
    column = pa.array(values.reshape(-1))
    for length in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, length, dtype=np.int32), column
        )
    return column


def to_ragged_lists(rows: Sequence[np.ndarray]) -> pa.Array:
    """Convert variable-length vectors to an Arrow list column."""
    offsets = np.cumsum([0, *(row.size for row in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([row.reshape(-1) for row in rows])
    )


def to_numpy_views(vectors: pa.Array) -> list[np.ndarray]:
    """Return a column's vectors as NumPy views into a shared buffer. Null elements become NaN."""
    end_offsets = np.cumsum(vectors.value_lengths().to_numpy())
    return np.split(vectors.flatten().to_numpy(zero_copy_only=False), end_offsets[:-1])


def is_column_major(images: pa.StructArray) -> np.ndarray:
    """Return a boolean mask of the images stored in column-major (channel, column, row) order."""
    if images.type.get_field_index("column_major") < 0:
        return np.zeros(len(images), bool)
    return images.field("column_major").to_numpy(zero_copy_only=False)


def to_image_arrays(images: pa.StructArray) -> list[np.ndarray]:
    """Convert an image column to row-major arrays of shape (height, width, 3)."""

    def decode_image(
        height: int, width: int, pixels: bytes, column_major: bool = False
    ) -> np.ndarray:
        values = np.frombuffer(pixels, np.uint8)
        shape = (height, width, 3)
        if column_major:
            return np.stack(
                [channel.T for channel in values.reshape(shape[::-1])],
                -1,
                np.empty(shape, np.uint8),
            )
        return values.reshape(shape)

    return [decode_image(**image) for image in images.to_pylist()]


def to_image_column(images: Sequence[np.ndarray | None]) -> pa.StructArray:
    """Convert uint8 arrays of shape (height, width, 3) to an image column."""
    image_type = pa.struct(
        [("height", pa.int32()), ("width", pa.int32()), ("pixels", pa.binary())]
    )
    rows = [
        None if image is None else (*image.shape[:2], image.tobytes())
        for image in images
    ]
    return pa.array(rows, image_type)
