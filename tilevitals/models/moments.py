"""Matrix-free covariance of a design's inputs, accessed through products with a few direction vectors.

The covariance matrix is never materialised, so input vectors can be as wide as a flattened image.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.kernels.arrays import to_lists, to_matrix
from tilevitals.models.design import Design, unpack_blocks

# Principal axes only speed up convergence, so cap both their count and their total number of values.
MAX_AXES = 512
MAX_AXIS_VALUES = 1 << 22
RANK_TOLERANCE = 1e-12


def sum_batch_matrices(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the matrices that `batch_fn` returns for each batch of a non-empty DataFrame.

    The per-partition sums are aggregated by matrix row in a shuffle.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, filter(len, batches)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                [np.arange(len(total)), to_lists(total)], ["row", "total"]
            )

    partial_sums = df.mapInArrow(sum_partition, "row bigint, total array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("total")))).alias(
        "total"
    )
    return to_matrix(
        partial_sums.groupBy("row")
        .agg(total)
        .toArrow()
        .sort_by("row")["total"]
        .combine_chunks()
    )


class Moments(NamedTuple):
    mean: np.ndarray
    variance: np.ndarray
    products: np.ndarray


class Covariance:
    """Covariance operator for a non-empty design. If given, the `label` column is appended after the inputs.

    Values are shifted by a reference row, so large offsets cause no loss of precision and constant columns have
    a variance of exactly 0.
    """

    def __init__(self, design: Design, label: str | None = None) -> None:
        width = design.width

        def extract_values(blocks: pa.RecordBatch) -> np.ndarray:
            inputs, rows = unpack_blocks(blocks, width)
            return np.c_[inputs, rows[label].to_numpy()] if label else inputs

        self._rows = design.blocks.select("inputs", "rows")
        self._values = extract_values
        self._origin = extract_values(self._rows.limit(1).toArrow().to_batches()[0])[0]

    def times(self, directions: np.ndarray) -> Moments:
        """Compute column means, variances and the covariance's product with each row of `directions` in one pass."""
        extract_values = self._values
        broadcast = self._rows.sparkSession.sparkContext.broadcast(
            (self._origin, directions)
        )

        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            offsets = extract_values(batch) - broadcast.value[0]
            power_sums = [(offsets**power).sum(axis=0) for power in range(3)]
            return np.vstack([*power_sums, broadcast.value[1] @ offsets.T @ offsets])

        totals = sum_batch_matrices(self._rows, compute_batch_sums)
        broadcast.destroy()
        (shift, mean_square), products = totals[1:3] / totals[0], totals[3:] / totals[0]
        return Moments(
            self._origin + shift,
            mean_square - shift**2,
            products - np.outer(directions @ shift, shift),
        )


def random_orthonormal_directions(width: int) -> np.ndarray:
    """Generate random orthonormal directions with a fixed seed, for estimating a covariance's principal axes."""
    count = max(1, min(width, MAX_AXES, MAX_AXIS_VALUES // width))
    return np.linalg.qr(np.random.default_rng(0).standard_normal((width, count))).Q.T


def principal_axes(
    directions: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the top principal axes (orthonormal rows) and their variances (descending) by the Nystrom method."""
    eigvals, eigvecs = np.linalg.eigh(products @ directions.T)
    mask = eigvals > RANK_TOLERANCE * eigvals[-1]
    _, singular_values, axes = np.linalg.svd(
        (eigvecs[:, mask] / np.sqrt(eigvals[mask])).T @ products, full_matrices=False
    )
    return axes, singular_values**2


class Rotation:
    """An orthogonal transform mapping the given axes to the leading coordinates, stored implicitly as reflections.

    MLlib scales every coordinate to unit variance, which would inflate the penalty on those with near-zero variance.
    The last axis is therefore spread evenly over all remaining coordinates to put a lower bound on their variance.
    """

    def __init__(self, axes: np.ndarray) -> None:
        (self._n_axes, width), tail_start = axes.shape, max(0, len(axes) - 1)
        u, cosines, vh = np.linalg.svd(axes[:, : self._n_axes])
        self._align = -(u @ vh).T
        normals = u.T @ axes + np.pad(vh, ((0, 0), (0, width - self._n_axes)))
        self._gather = normals / np.sqrt(1 + cosines)[:, None]
        self._spread = np.zeros((1, width))
        self._spread[0, tail_start:] = (width - tail_start) ** -0.5
        self._spread[0, tail_start] += 1
        self._spread *= math.sqrt(2) / np.linalg.norm(self._spread)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self._reflect_twice(vectors, self._gather, self._align, self._spread)

    def undo(self, vectors: np.ndarray) -> np.ndarray:
        return self._reflect_twice(vectors, self._spread, self._align.T, self._gather)

    def _reflect_twice(
        self,
        vectors: np.ndarray,
        first: np.ndarray,
        rotation: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        vectors = vectors - vectors @ first.T @ first
        vectors[:, : self._n_axes] @= rotation
        return vectors - vectors @ last.T @ last
