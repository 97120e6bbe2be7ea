"""PCA whitening of embeddings using an incremental eigendecomposition of their covariance.

Each partition computes the spectrum of its vectors with centred rank-one updates. The spectra are merged in a tree
reduction using the same updates. Rayleigh-Ritz passes over all rows then remove rounding and truncation error.

A vector is valid if it has the fitted width and only finite entries. Invalid and null vectors are excluded from the fit
and whitened to null. Duplicate rows count once per occurrence. Zero-variance directions cannot be whitened and are
dropped, so a table with fewer than two distinct vectors has no components.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.vectors import all_finite
from tilevitals.llm.arrays import lengths_to_offsets
from tilevitals.llm.documents import share
from tilevitals.llm.spectra import Spectrum
from tilevitals.models.moments import sum_batch_matrices
from tilevitals.sources.scratch import stage_temporarily
from tilevitals.sources.store import get_current_version, create_version

SPECTRUM_SCHEMA = "part int, n bigint, mean array<double>, values array<double>, vectors array<double>"
MODEL_FILE = "whitening.npz"
VALUES_PER_BLOCK = 1 << 22
SPECTRA_PER_MERGE = 8
# In the worst case, refinement holds a square matrix of this width in memory (128 MB).
MAX_WIDTH = 4096
# Tolerances for eigenpair convergence and for treating a variance as zero, both relative to the largest eigenvalue.
RESIDUAL_TOLERANCE = 1e-13
ZERO_VARIANCE_TOLERANCE = 1e-11
PERTURBATION_SCALE = 1e-3


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on `n` vectors.

    The rows of `components` are unit eigenvectors of the covariance, in descending order of `variances`. Each
    component's largest-magnitude entry is positive. For tied variances, any orthonormal basis is valid.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components.T / np.sqrt(self.variances))


def infer_vector_width(df: DataFrame, column: str = "embedding") -> int:
    """Return the most common length of the finite, non-empty vectors (the largest on ties), or 0 if there are none."""
    widths = (
        df.where(all_finite(column))
        .select(F.size(column).alias("width"))
        .where("width > 0")
    )
    most_common = (
        widths.groupBy("width")
        .count()
        .orderBy(F.desc("count"), F.desc("width"))
        .first()
    )
    return most_common.width if most_common else 0


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    n_components: int = 32,
    width: int | None = None,
) -> Whitening:
    """Fit on all valid vectors of length `width`, which is inferred by default. Only spectra and sums are shuffled.

    Spectra are truncated to `2 * n_components` eigenpairs. If none are dropped, one refinement pass is enough;
    otherwise refinement repeats until it converges to double precision.
    """
    width = infer_vector_width(df, column) if width is None else width
    if n_components < 1 or width > MAX_WIDTH:
        raise ValueError(
            f"Whitening needs at least one component and takes at most {MAX_WIDTH} dimensions"
        )
    rows = df.select(_as_double_vector(column))
    spectrum = (
        _compute_spectrum(rows, width, 2 * n_components) if width else Spectrum.empty(0)
    )
    if not len(spectrum.values):
        return Whitening(
            spectrum.n, spectrum.mean, spectrum.vectors, spectrum.values, 0.0
        )
    return _refine_eigenpairs(rows, spectrum, n_components)


def whiten(
    df: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened"
) -> DataFrame:
    """Add a column with each vector projected onto the components and scaled to unit variance. Needs no shuffle."""
    broadcast_model = share(df.sparkSession, model)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _filter_valid_vectors(
            vectors, len(broadcast_model.value.mean)
        )
        whitened = broadcast_model.value.apply(matrix)
        offsets = lengths_to_offsets(is_valid * whitened.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, whitened.reshape(-1), mask=pa.array(~is_valid)
        )

    return df.withColumn(
        name,
        F.arrow_udf(project, "array<double>").asNondeterministic()(
            _as_double_vector(column)
        ),
    )


def identity_error(df: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    The error is near 0 on the training rows and measures drift on new data. It is 0 if the model has no components.
    """
    if not len(model.variances):
        return 0.0
    broadcast_model = share(df.sparkSession, model)

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        whitened = broadcast_model.value.apply(
            _filter_valid_vectors(batch["vector"], len(broadcast_model.value.mean))[1]
        )
        augmented = np.c_[np.ones(len(whitened)), whitened]
        return augmented.T @ augmented

    rows = df.select(_as_double_vector(column))
    totals = (
        sum_batch_matrices(rows, compute_batch_sums)
        if rows.take(1)
        else np.zeros((2, 2))
    )
    moments = totals / max(1.0, totals[0, 0])
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Save the model as NumPy arrays so later embeddings map to the same space. Replaces any model at `path`."""
    buffer = io.BytesIO()
    np.savez(
        buffer, mean=model.mean, components=model.components, variances=model.variances
    )
    with create_version(
        spark, path, {"n": model.n, "total_variance": model.total_variance}
    ) as version_dir:
        (version_dir / MODEL_FILE).create(buffer.getvalue())


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    version = get_current_version(spark, path)
    return Whitening(
        **version.details(),
        **np.load(io.BytesIO((version.folder / MODEL_FILE).read_bytes())),
    )


def _as_double_vector(column: str) -> Column:
    return F.col(column).cast("array<double>").alias("vector")


def _filter_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of the valid vectors."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == width
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(np.count_nonzero(is_valid), width)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid.copy()] = is_finite
    return is_valid, matrix[is_finite]


def _iter_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Yield a partition's valid vectors as matrices of about `VALUES_PER_BLOCK` values."""
    buffer = []
    for batch in batches:
        buffer.append(_filter_valid_vectors(batch["vector"], width)[1])
        if sum(matrix.size for matrix in buffer) >= VALUES_PER_BLOCK:
            yield np.concatenate(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield np.concatenate(buffer)


def _compute_spectrum(rows: DataFrame, width: int, rank: int) -> Spectrum:
    """Compute a spectrum per partition and merge them with a tree reduction.

    Each task, and the driver, receives at most `SPECTRA_PER_MERGE` spectra.
    """

    def to_record_batch(spectrum: Spectrum, partition_id: int) -> pa.RecordBatch:
        arrays = {
            name: pa.array([getattr(spectrum, name).ravel()])
            for name in ("mean", "values", "vectors")
        }
        return pa.record_batch(
            {"part": pa.array([partition_id], pa.int32()), "n": [spectrum.n], **arrays}
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for block in _iter_blocks(batches, width):
            spectrum = spectrum.with_rows(block, rank)
        if spectrum.n:
            yield to_record_batch(spectrum, 0)

    def merge_spectra(spectra: pa.Table) -> Spectrum:
        total = Spectrum.empty(width)
        for row in spectra.sort_by("part").to_pylist():
            mean, values, vectors = (
                np.array(row[name], float) for name in ("mean", "values", "vectors")
            )
            total = total.merged(
                Spectrum(row["n"], mean, values, vectors.reshape(-1, width)), rank
            )
        return total

    def merge_group(key: tuple[pa.Scalar, ...], spectra: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(merge_spectra(spectra), key[0].as_py()))

    with stage_temporarily(
        rows.mapInArrow(fit_partition, SPECTRUM_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
    ) as spectra:
        max_part = spectra.agg(F.max("part")).first()[0] or 0
        while max_part >= SPECTRA_PER_MERGE:
            groups = spectra.withColumn(
                "group", (F.col("part") / SPECTRA_PER_MERGE).cast("int")
            ).groupBy("group")
            spectra, max_part = (
                groups.applyInArrow(merge_group, SPECTRUM_SCHEMA),
                max_part // SPECTRA_PER_MERGE,
            )
        return merge_spectra(spectra.toArrow())


def _compute_covariance_products(
    rows: DataFrame, spectrum: Spectrum, directions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the exact mean, per-dimension variances and the covariance's product with each direction in one pass."""
    broadcast_params = rows.sparkSession.sparkContext.broadcast(
        (spectrum.mean, directions)
    )

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        mean, directions = broadcast_params.value
        centred = _filter_valid_vectors(batch["vector"], len(mean))[1] - mean
        return np.vstack(
            [
                centred.sum(axis=0),
                (centred**2).sum(axis=0),
                directions @ centred.T @ centred,
            ]
        )

    moments = sum_batch_matrices(rows, compute_batch_sums) / spectrum.n
    broadcast_params.destroy()
    shift = moments[0]
    return (
        spectrum.mean + shift,
        moments[1] - shift**2,
        moments[2:] - np.outer(directions @ shift, shift),
    )


def _refine_eigenpairs(
    rows: DataFrame, spectrum: Spectrum, n_components: int
) -> Whitening:
    """Refine the spectrum's eigenpairs by Rayleigh-Ritz, extending the subspace with their residuals until convergence.

    Truncation can drop a direction entirely if its variance is low in each partition but high overall. Truncated
    spectra are therefore perturbed with a little noise, so that the residuals recover that direction.
    """
    basis = products = np.zeros((0, len(spectrum.mean)))
    directions = spectrum.vectors
    if len(directions) == 2 * n_components < len(spectrum.mean):
        directions = directions + PERTURBATION_SCALE * np.random.default_rng(
            0
        ).standard_normal(directions.shape)
    while len(directions) and len(basis) < len(spectrum.mean):
        directions = np.linalg.qr(np.vstack([basis, directions]).T).Q.T[len(basis) :]
        mean, dim_variances, new_products = _compute_covariance_products(
            rows, spectrum, directions
        )
        basis = np.vstack([basis, directions])
        products = np.vstack([products, new_products])
        variances, rotation = np.linalg.eigh(products @ basis.T)
        variances = variances[::-1][: len(spectrum.values)]
        rotation = rotation.T[::-1][: len(spectrum.values)]
        components = rotation @ basis
        residuals = rotation @ products - variances[:, None] * components
        is_unconverged = (
            np.linalg.norm(residuals, axis=1) > RESIDUAL_TOLERANCE * variances[0]
        )
        directions = residuals[is_unconverged & is_unconverged[:n_components].any()]
    selected = np.flatnonzero(
        variances[:n_components] > ZERO_VARIANCE_TOLERANCE * variances[0]
    )
    signs = np.sign(components[selected, np.abs(components[selected]).argmax(axis=1)])
    return Whitening(
        spectrum.n,
        mean,
        signs[:, None] * components[selected],
        variances[selected],
        float(dim_variances.sum()),
    )
