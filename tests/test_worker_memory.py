"""Test that Python worker memory stays bounded regardless of task size, even with Spark's default batch sizes."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.builders import day, frame, npy, make_random_image, make_toy_backbone
from tilevitals.models.backbones import Backbone
from tilevitals.operators.tensors import PreprocessConfig
from tilevitals.plans import baselines
from tilevitals.plans.comparisons import cross_validate_pixels
from tilevitals.plans.explanations import explain_backbone
from tilevitals.sources import manifest_source
from tilevitals.sources.manifest import Manifest
from tilevitals.sources.store import get_current_version

N_ROWS, N_FEATURES = 4000, 127
MAX_BATCH_BYTES = 2 << 20
# A memory pool must outlive every buffer allocated from it.
TRACKED_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default batch sizes that processes all rows in a single task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    return session


@pytest.fixture
def largest_batch(monkeypatch, tmp_path):
    """Return a callable that reports the size in bytes of the largest `mapInArrow` input batch."""
    sizes_path = tmp_path / "batches"
    original_map_in_arrow = DataFrame.mapInArrow

    def record_batch_size(batch):
        with sizes_path.open("a") as sizes_file:
            sizes_file.write(f"{batch.nbytes}\n")
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(DataFrame, "mapInArrow", spy_map_in_arrow)
    return lambda: max(map(int, sizes_path.read_text().split()))


@pytest.fixture
def survey(untuned):
    """Return synthetic survey clusters."""
    schema = "row_id bigint, dhsid string, dhsyear int, mean_bmi double, under5_mortality_rate double"
    return frame(
        untuned,
        schema,
        [(n, f"XA2016{n:08d}", 2016, 17.0 + n % 11, n % 47 / 1) for n in range(N_ROWS)],
    )


@pytest.fixture
def features(untuned):
    vectors = np.random.default_rng(0).normal(size=(N_ROWS, N_FEATURES)).tolist()
    return frame(
        untuned,
        "location_features",
        [(n, f"XA2016{n:08d}", vector) for n, vector in enumerate(vectors)],
    )


@pytest.fixture
def images(untuned):
    return frame(
        untuned,
        "image_files",
        [
            (f"XA2016{n:08d}.npy", day(1), npy(make_random_image(n)))
            for n in range(N_ROWS)
        ],
    )


def test_baselines_are_fitted_and_scored_in_small_batches(
    untuned, largest_batch, survey, features, out
):
    selected_baselines = {"bmi_class": baselines.BASELINES["bmi_class"]}
    results_df = baselines.compare_baselines(
        survey, features, out, selected_baselines, N_FEATURES
    )
    assert len(results_df.collect()) == N_ROWS and results_df.sparkSession is untuned
    assert largest_batch() < MAX_BATCH_BYTES


def test_attention_rollout_is_computed_in_small_batches(
    untuned, largest_batch, images, out
):
    backbone = Backbone(
        frame(untuned, "backbone_files", [("toy.onnx", day(1), make_toy_backbone())]),
        PreprocessConfig(5),
    )
    overlays_df = explain_backbone(untuned, images, backbone, out)
    assert overlays_df.count() == N_ROWS and overlays_df.sparkSession is untuned
    assert largest_batch() < MAX_BATCH_BYTES


def test_folds_are_fitted_and_scored_in_small_batches(
    untuned, largest_batch, images, survey, out
):
    results_df = cross_validate_pixels(
        images, survey, out, preparation=PreprocessConfig(8), n_folds=2
    )
    assert results_df.count() == 3 * N_ROWS and results_df.sparkSession is untuned
    assert largest_batch() < MAX_BATCH_BYTES


def test_class_probabilities_are_computed_in_small_batches(
    untuned, largest_batch, survey, features, out
):
    results_df = baselines.fit_feature_classifier(
        survey, features, out, n_features=N_FEATURES
    )
    assert len(results_df.collect()) == N_ROWS and results_df.sparkSession is untuned
    assert largest_batch() < MAX_BATCH_BYTES


def test_task_loads_only_its_own_manifest_entries(spark, tmp_path, out):
    listing_exprs = (
        "md5(string(id)) AS path",
        "timestamp_ntz'2024-01-01' AS modified_at",
        "id % 1000 AS size_bytes",
    )
    Manifest(spark, out, str(tmp_path)).record(
        spark.range(200_000).selectExpr(*listing_exprs)
    )
    partition_dir = get_current_version(spark, out).folder / "shelf=0"
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(TRACKED_MEMORY_POOL)
    try:
        entries = manifest_source._read_entries(
            partition_dir.qualified(), 50, with_removals=False
        )
    finally:
        pa.set_memory_pool(original_pool)
    expected = sorted(
        row.path
        for row in spark.read.parquet(partition_dir.path).where("part = 50").collect()
    )
    assert expected and [entry["path"] for entry in entries] == expected
    assert 0 < TRACKED_MEMORY_POOL.max_memory() < MAX_BATCH_BYTES
