"""Check rank-one updates and whitening against a dense eigendecomposition of the same data."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, records
from tilevitals.llm import queries, whitening
from tilevitals.llm.spectra import Spectrum, rank_one_update, secular_roots
from tilevitals.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
    [1.0] * 5_000,
]


def vectors(spark, rows: list, element_type: str = "double"):
    return frame(
        spark, f"vec_id bigint, embedding array<{element_type}>", list(enumerate(rows))
    )


def dense(matrix: np.ndarray, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened rows and the explained variance ratio of each component."""
    centred = matrix - matrix.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    top_eigenvalues, eigenvectors = (
        eigenvalues[::-1][:n_components],
        eigenvectors.T[::-1][:n_components],
    )
    eigenvectors = np.array(
        [vector * np.sign(max(vector, key=abs)) for vector in eigenvectors]
    )
    return (
        centred @ eigenvectors.T / np.sqrt(top_eigenvalues),
        top_eigenvalues / eigenvalues.sum(),
    )


def test_secular_roots_match_hand_computed_example():
    """diag(0, 3) plus the outer product of (√2, √2) is [[2, 2], [2, 5]], which has eigenvalues 1 and 6."""
    roots, gaps = secular_roots(np.array([0.0, 3.0]), np.array([2.0, 2.0]))
    np.testing.assert_allclose(roots, [1, 6], rtol=1e-15)
    np.testing.assert_allclose(gaps, [[-1, 2], [-6, -3]], rtol=1e-15)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 12),
    st.sampled_from([0, 1e-16, 1e-14, 1e-8, 1]),
    st.integers(-20, 8),
)
def test_rank_one_update_handles_repeated_eigenvalues_and_near_zero_entries(
    seed, dim, jitter, exponent
):
    rng = np.random.default_rng(seed)
    rank = rng.integers(0, dim + 1)
    eigenvalues = np.sort(rng.integers(0, 3, rank) + jitter * rng.random(rank))
    basis = np.linalg.qr(rng.normal(size=(dim, dim))).Q
    update = rng.normal(size=dim) * rng.choice([0, 10.0**exponent, 1], dim) @ basis
    expected = basis[:rank].T * eigenvalues @ basis[:rank] + np.outer(update, update)
    new_eigenvalues, eigenvectors = rank_one_update(eigenvalues, basis[:rank], update)
    assert (np.diff(new_eigenvalues) >= 0).all()
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvectors)), atol=1e-13
    )
    np.testing.assert_allclose(
        eigenvectors.T * new_eigenvalues @ eigenvectors,
        expected,
        atol=1e-13 * np.abs(expected).max(),
    )


def test_incremental_batch_and_merged_spectra_match():
    rows = 1e6 + np.random.default_rng(0).integers(-40, 40, (200, 9))
    empty = incremental = Spectrum.empty(9)
    for row in rows:
        incremental = incremental.with_rows(row[None], 9)
    merged = empty.with_rows(rows[:5], 9).merged(empty.with_rows(rows[5:], 9), 9)
    for spectrum in (incremental, empty.with_rows(rows, 9), merged):
        np.testing.assert_allclose(
            spectrum.values,
            np.linalg.eigvalsh(200 * np.cov(rows.T, bias=True)),
            rtol=1e-9,
        )
        np.testing.assert_allclose(spectrum.mean, rows.mean(axis=0), rtol=1e-14)


def test_query_matches_dense_eigendecomposition(spark, corpus_dir):
    input_rows = sorted(
        (row["vec_id"], row["embedding"]) for row in records(corpus_dir, "embeddings")
    )
    x = (
        np.floor(64 * np.array([vector for _, vector in input_rows])).astype(np.int64)
        + 1_000_000
    )
    result_df = queries.whitened_embeddings(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(len(x), 32) for name in result_df.columns
    }
    whitened, explained = dense(x - 1e6, 32)
    assert actual["vec_id"][:, 0].tolist() == [vec_id for vec_id, _ in input_rows]
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(actual["whitened"], whitened, atol=1e-9)
    np.testing.assert_allclose(
        actual["explained"], np.tile(explained, (len(x), 1)), rtol=1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_truncated_partition_spectra_are_refined_to_full_precision(
    spark, monkeypatch, configured
):
    monkeypatch.setattr(whitening, "SPECTRA_PER_MERGE", 3)
    monkeypatch.setattr(whitening, "VALUES_PER_BLOCK", 400)
    matrix = 5e5 + np.random.default_rng(1).normal(size=(600, 20))
    matrix[::3] = matrix[0]
    df = vectors(spark, matrix.tolist()).repartition(11)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        model = fit_whitening(df, n_components=3)
    whitened, explained = dense(matrix - 5e5, 3)
    np.testing.assert_allclose(
        [row.whitened for row in sorted(whiten(df, model).collect())],
        whitened,
        atol=1e-8,
    )
    np.testing.assert_allclose(model.explained, explained, rtol=1e-10)


def test_recovers_component_truncated_in_every_partition(spark):
    """Each of the three partitions has two unique axes of length 5, and all share a seventh axis of length 4."""
    axes = np.diag([5.0] * 6 + [4.0])
    blocks = [
        np.r_[axes[[first, first + 1, 6]], -axes[[first, first + 1, 6]]]
        for first in (0, 2, 4)
    ]
    partition_block = F.array([F.lit(block.tolist()) for block in blocks])[
        F.col("id").cast("int")
    ]
    model = fit_whitening(
        spark.range(3, numPartitions=3).select(
            F.explode(partition_block).alias("embedding")
        ),
        n_components=1,
    )
    np.testing.assert_allclose(
        [*model.components[0], *model.variances],
        [*np.eye(7)[6], 6 * 16 / 18],
        atol=1e-12,
    )


def test_returns_null_for_invalid_vectors_and_drops_zero_variance_components(
    spark, out
):
    valid_vectors = [
        [1.0, 7.0, 0.0],
        [1.0, 7.0, 0.0],
        [-3.0, 7.0, 1.0],
        [0.5, 7.0, 6.0],
        [2.0, 7.0, -1.0],
    ]
    extra_columns = {
        name: F.lit("extra")
        for name in (
            *plain.CONFLICTING_COLUMN_NAMES,
            "vector",
            "whitened",
            "part",
            "width",
        )
    }
    df = vectors(spark, [*valid_vectors, *INVALID_VECTORS]).withColumns(extra_columns)
    save_whitening(spark, fit_whitening(df), out)
    model = load_whitening(spark, out)
    actual = [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]
    assert (
        model.n == 5
        and actual[5:] == [None] * len(INVALID_VECTORS)
        and whiten(df, model).columns == df.columns
    )
    np.testing.assert_allclose(
        actual[:5], dense(np.array(valid_vectors), 2)[0], atol=1e-12
    )
    assert identity_error(df, model) < 1e-12
    assert identity_error(
        vectors(spark, (2 * np.array(valid_vectors)).tolist()), model
    ) == pytest.approx(3)


def test_whitens_components_with_equal_variances(spark):
    df = vectors(spark, [*np.eye(6).tolist(), *(-np.eye(6)).tolist()])
    model = fit_whitening(df, n_components=2)
    np.testing.assert_allclose(model.explained, [1 / 6, 1 / 6])
    assert identity_error(df, model) < 1e-12


@pytest.mark.parametrize(
    ("given_rows", "expected"),
    [
        ([], []),
        (INVALID_VECTORS[:5], []),
        ([[0.1, 0.2, 0.3]] * 3, []),
        (
            [[0.0, 1.0, 1.0], [1.0, 1.0, 1.0], *INVALID_VECTORS, [1e30] * 3],
            [(0, 1, 2, 64**2, -1, 1), (1, 1, 2, 64**2, 1, 1)],
        ),
    ],
)
def test_query_handles_degenerate_input(spark, tmp_path, given_rows, expected):
    vectors(spark, given_rows, "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(
        queries.whitened_embeddings(spark, str(tmp_path))
        .drop("identity_error")
        .collect()
    )
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def test_query_keeps_rows_with_null_or_duplicate_ids(spark, tmp_path):
    df = frame(
        spark,
        "vec_id bigint, embedding array<float>, x int",
        [(None, [0.0]), (1, [0.0]), *[(1, [1.0])] * 2],
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.whitened_embeddings(spark, str(tmp_path)).select(
        "vec_id", "n", "whitened"
    )
    assert_rows_equal(
        result_df, [(None, 4, -1.0), (1, 4, -1.0), (1, 4, 1.0), (1, 4, 1.0)]
    )
