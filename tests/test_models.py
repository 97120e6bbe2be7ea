"""Tests for model training, persistence and scoring on synthetic data."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import brute_force as plain
from tests.support.builders import day, frame, npy, make_random_image, make_toy_backbone
from tests.support.compare import assert_rows_equal, records, rows
from tilevitals.kernels import layers
from tilevitals.models import checkpoints, moments
from tilevitals.models.backbones import Backbone
from tilevitals.models.checkpoints import (
    CheckpointError,
    load_model,
    read_checkpoint,
    save_model,
    to_checkpoint,
)
from tilevitals.models.linear import (
    ConvergenceWarning,
    LeastSquaresConfig,
    LogisticConfig,
    ClassificationProblem,
    fit_classifiers,
    fit_regressors,
)
from tilevitals.models.network import Model, Network
from tilevitals.models.scoring import score, with_inputs
from tilevitals.operators import joins
from tilevitals.operators.explanations import attention_rollout
from tilevitals.operators.tensors import PreprocessConfig
from tilevitals.plans import inference
from tilevitals.queries.inference import capture_backbone_outputs
from tilevitals.queries.tables import (
    CNN,
    load_stored_backbone,
    load_stored_model,
    table,
)
from tilevitals.sources.scratch import get_scratch_root

LINEAR_NETWORK = Network("linear", n_features=4)
HEAD_NETWORK = Network(
    "head", embedding_width=4, countries=("XA", "Ø."), hidden=(16, 16)
)


def labelled(spark, inputs, labels):
    data = list(zip(map(str, range(len(labels))), inputs.tolist(), labels.tolist()))
    label_type = "double" if labels.dtype == float else "int"
    return frame(
        spark, f"file_name string, features array<double>, label {label_type}", data
    )


def train_test_classifiers(
    spark, inputs, labels, *configs: LogisticConfig, class_weight: str | None = None
) -> list:
    network = Network("linear", n_features=inputs.shape[1])
    problems = [
        ClassificationProblem(network, "label", class_weight, config)
        for config in configs
    ]
    return fit_classifiers(
        with_inputs(labelled(spark, inputs, labels), network), problems
    )


def train_test_regressors(
    spark, inputs, targets, config: LeastSquaresConfig = LeastSquaresConfig()
) -> list:
    network = Network("linear", 1, n_features=inputs.shape[1])
    return fit_regressors(
        with_inputs(labelled(spark, inputs, targets), network), network, config
    )


def make_ill_conditioned_data(
    n_rows: int, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return inputs whose component variances span twelve orders of magnitude, and a target that depends on every component."""
    rng = np.random.default_rng(0)
    latent_factors = rng.normal(size=(n_rows, 28))
    return latent_factors * 3 * 0.6 ** np.arange(28) @ rng.normal(
        size=(28, n_features)
    ), latent_factors.sum(axis=1)


def make_untrained_model(network: Network, seed: int = 0) -> Model:
    return Model(network, network.initial_weights(seed))


def assert_same_weights(actual: Model, expected: Model) -> None:
    assert actual.network == expected.network
    np.testing.assert_equal(actual.weights, expected.weights)


@pytest.mark.parametrize(
    ("c", "scheme"), [(1.0, None), (0.1, "balanced"), (3.0, "complement")]
)
def test_classifier_matches_reference_solver(spark, c, scheme):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(300, 4)) * [1, 30, 0.01, 0] + [0, 500, 0, 7]
    labels = np.digitize(inputs[:, 0] + rng.normal(size=300), [-1, 0])
    class_freq = np.bincount(labels)[labels] / 300
    weights = {
        None: np.ones(300),
        "balanced": 1 / (3 * class_freq),
        "complement": 1 - class_freq,
    }[scheme]
    theta, objective = plain.solve_logistic_regression(inputs, labels, c * weights)
    (fit,) = train_test_classifiers(
        spark, inputs, labels, LogisticConfig(c), class_weight=scheme
    )
    assert fit.converged and fit.objective == pytest.approx(objective, rel=1e-6)
    actual = plain.softmax(
        inputs @ fit.model.weights["fc.weight"].T + fit.model.weights["fc.bias"]
    )
    np.testing.assert_allclose(
        actual, plain.softmax(inputs @ theta[:, :-1].T + theta[:, -1]), rtol=0.005
    )


@pytest.mark.parametrize(("n_rows", "width"), [(600, 30), (100, 30), (60, 4200)])
def test_classifier_reaches_optimum_on_ill_conditioned_data(spark, n_rows, width):
    inputs, targets = make_ill_conditioned_data(n_rows, width)
    labels = np.digitize(targets, [-2, 2])
    basis = np.linalg.svd(inputs, full_matrices=False).Vh[:30]
    theta, objective = plain.solve_logistic_regression(
        inputs @ basis.T, labels, np.ones(n_rows)
    )
    (fit,) = train_test_classifiers(spark, inputs, labels, LogisticConfig(tol=1e-6))
    assert fit.converged and fit.objective == pytest.approx(objective, rel=1e-8)
    np.testing.assert_allclose(
        fit.model.weights["fc.weight"], theta[:, :-1] @ basis, atol=1e-3
    )


def test_unconverged_fit_warns_and_reports_true_gradient(spark):
    inputs, targets = make_ill_conditioned_data(200, 30)
    labels = np.digitize(targets, [-2, 2])
    with pytest.warns(ConvergenceWarning):
        capped_fit, loose_fit, tight_fit = train_test_classifiers(
            spark,
            inputs,
            labels,
            LogisticConfig(2, 3),
            LogisticConfig(2, tol=1e-2),
            LogisticConfig(2),
        )
    assert (capped_fit.converged, loose_fit.converged, tight_fit.converged) == (
        False,
        True,
        True,
    )
    assert capped_fit.iterations == 3 < loose_fit.iterations < tight_fit.iterations
    coefficients, intercepts = capped_fit.model.weights.values()
    residuals = plain.softmax(inputs @ coefficients.T + intercepts) - np.eye(3)[labels]
    gradient = np.c_[2 * residuals.T @ inputs + coefficients, 2 * residuals.sum(axis=0)]
    assert capped_fit.gradient == pytest.approx(np.abs(gradient).max() / (2 * 200))


def test_classifier_converges_on_rank_deficient_inputs(spark):
    rng = np.random.default_rng(0)
    inputs = np.tile(rng.normal(size=(25, 127)), (24, 1))
    labels = rng.integers(3, size=600)
    (fit,) = train_test_classifiers(spark, inputs, labels, LogisticConfig())
    assert fit.converged and fit.objective == pytest.approx(
        plain.solve_logistic_regression(inputs, labels, np.ones(600))[1]
    )


@pytest.mark.parametrize("n_axes", [0, 1, 3, 6])
def test_rotation_is_orthogonal_and_puts_given_axes_first(n_axes):
    axes = moments.random_orthonormal_directions(6)[:n_axes]
    rotated = moments.Rotation(axes).apply(np.eye(6))
    np.testing.assert_allclose(
        [rotated @ rotated.T, moments.Rotation(axes).undo(rotated)],
        [np.eye(6)] * 2,
        atol=1e-12,
    )
    np.testing.assert_allclose(rotated.T[: max(0, n_axes - 1)], axes[:-1], atol=1e-12)


@pytest.mark.parametrize("classes", [[0, 2], [1]])
def test_unseen_class_gets_zero_probability(spark, classes):
    labels = np.resize(classes, 12)
    samples_df = labelled(spark, np.outer(labels, np.ones(4)), labels)
    for row in score(
        samples_df,
        fit_classifiers(
            with_inputs(samples_df, LINEAR_NETWORK),
            [ClassificationProblem(LINEAR_NETWORK)],
        )[0].model,
    ).collect():
        assert (
            row.prediction == row.label
            and np.flatnonzero(plain.softmax(np.array(row.logits))).tolist() == classes
        )


@pytest.mark.parametrize("n", [1, 3, 200])
def test_least_squares_handles_constant_and_duplicate_features(spark, n):
    rng = np.random.default_rng(n)
    x, y, targets = rng.normal(size=(3, n))
    inputs = np.c_[x, x, y + 100, np.full(n, 0.1)]
    model = train_test_regressors(spark, inputs, targets)[0].model
    design = np.c_[inputs, np.ones(n)]
    fitted = inputs @ model.weights["fc.weight"][0] + model.weights["fc.bias"]
    np.testing.assert_allclose(
        fitted, design @ np.linalg.lstsq(design, targets)[0], atol=1e-9
    )


@pytest.mark.parametrize(
    ("n_rows", "width", "max_axes"), [(400, 12, 512), (400, 12, 9), (40, 4200, 512)]
)
def test_least_squares_finds_minimum_norm_solution(
    spark, monkeypatch, n_rows, width, max_axes
):
    monkeypatch.setattr(moments, "MAX_AXES", max_axes)
    inputs, targets = make_ill_conditioned_data(n_rows, width)
    inputs += np.random.default_rng(1).normal(0, 0.01, inputs.shape)
    u, singular_values, vh = np.linalg.svd(
        (inputs - inputs.mean(axis=0)) / inputs.std(axis=0), full_matrices=False
    )
    for ridge, fit in zip(
        (0, 1),
        train_test_regressors(spark, inputs, targets, LeastSquaresConfig((0, 1))),
    ):
        ridge_factors = np.where(
            singular_values > 1e-9,
            singular_values / (singular_values**2 + n_rows * ridge),
            0,
        )
        actual = fit.model.weights["fc.weight"][0] * inputs.std(axis=0)
        np.testing.assert_allclose(actual, targets @ u * ridge_factors @ vh, atol=1e-5)
        assert fit.converged


def test_saved_model_preserves_countries_and_survives_failed_overwrite(
    spark, monkeypatch, out
):
    save_model(spark, make_untrained_model(HEAD_NETWORK), out, score=0.5)

    def fail_after_partial_write(directory, _):
        (directory / "part-00000.parquet").create(b"PAR1")
        raise OSError("made-up stop")

    monkeypatch.setattr(checkpoints, "put_parquet", fail_after_partial_write)
    with pytest.raises(Exception, match="made-up stop"):
        save_model(spark, make_untrained_model(HEAD_NETWORK, seed=1), out, score=0.9)
    assert_same_weights(load_model(spark, out), make_untrained_model(HEAD_NETWORK))
    assert checkpoints.load_model_metadata(spark, out) == {"score": 0.5}


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            lambda df: df.where("tensor_name != 'linear.fc.bias'"),
            "lacks the tensors linear.fc.bias",
        ),
        (
            lambda df: df.withColumn("shape", F.reverse("shape")),
            r"linear.fc.weight has the shape \(4, 3\)",
        ),
        (
            lambda df: df.withColumn("weights", F.slice("weights", 1, 3)),
            "does not hold the 12 values",
        ),
        (lambda df: df.union(df), "twice"),
    ],
)
def test_invalid_checkpoint_raises_descriptive_error(spark, damage, message):
    with pytest.raises(CheckpointError, match=message):
        read_checkpoint(
            damage(
                spark.createDataFrame(
                    to_checkpoint(make_untrained_model(LINEAR_NETWORK))
                )
            ),
            LINEAR_NETWORK,
        )


@pytest.fixture(scope="module")
def crossed(spark):
    """Return samples whose label depends on an XOR of embedding and country, so classifying them needs a hidden layer."""
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(1500, 4))
    countries = rng.integers(2, size=1500)
    labels = np.where(embeddings[:, 1] > 1, 2, (embeddings[:, 0] > 0) ^ countries)
    data = zip(
        map(str, range(1500)),
        embeddings.tolist(),
        np.take(HEAD_NETWORK.countries, countries).tolist(),
        labels.tolist(),
    )
    return frame(
        spark,
        "file_name string, embedding array<float>, dhsid string, label int",
        list(data),
    )


def test_training_step_caches_patches_of_small_feature_maps(monkeypatch):
    inputs = np.random.default_rng(0).random((16, 192), np.float32)
    call_shapes = []
    extract_patches = layers._patches
    monkeypatch.setattr(
        layers,
        "_patches",
        lambda feature_maps: call_shapes.append(feature_maps.shape)
        or extract_patches(feature_maps),
    )

    def compute_gradients() -> dict:
        tape = layers.GradientTape(CNN.initial_weights(0), np.random.default_rng(0))
        tape.backward(CNN.forward(inputs, tape))
        return tape.gradients

    gradients_with_cache = compute_gradients()
    assert call_shapes == [(16, 8, 8, 3), (16, 4, 4, 16)]
    monkeypatch.setattr(layers, "MAX_KEPT_VALUES", 0)
    np.testing.assert_equal(compute_gradients(), gradients_with_cache)


def test_embedding_rerun_only_adds_missing_images(spark, awkward_dir, out):
    files_df = table(spark, awkward_dir, "image_files")
    model = load_stored_model(spark, awkward_dir, CNN)
    inference.embed_images(
        spark, files_df.where(F.col("file_name") < "XA201600000020"), model, out
    )
    for _ in range(2):
        names_df = inference.embed_images(spark, files_df, model, out).select(
            "file_name"
        )
        assert_rows_equal(
            names_df, [(name,) for name in plain.load_images(awkward_dir)]
        )
    assert (
        spark.read.parquet(*map(str, Path(out).glob("embeddings/*/*"))).count()
        == names_df.count()
    )


@pytest.mark.parametrize("max_rows", ["1000", "0"], ids=["few names", "too many names"])
def test_embedding_resumes_after_failure_without_reprocessing(
    spark, monkeypatch, configured, awkward_dir, out, max_rows
):
    job_args = (
        spark,
        table(spark, awkward_dir, "image_files"),
        load_stored_model(spark, awkward_dir, CNN),
        out,
        20,
    )
    calls, original_embed = [], inference.embed

    def fail_on_second_call(images_df, model):
        calls.append([] if len(calls) == 1 else rows(images_df.select("file_name")))
        if len(calls) == 2:
            raise RuntimeError("made-up stop")
        return original_embed(images_df, model)

    monkeypatch.setattr(inference, "embed", fail_on_second_call)
    with configured(
        {
            joins.BROADCAST_SETTING: max_rows,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        with pytest.raises(RuntimeError, match="made-up stop"):
            inference.embed_images(*job_args)
        stored_names = rows(inference.embed_images(*job_args).select("file_name"))
    assert calls[0] and sorted(sum(calls, [])) == sorted(stored_names) == sorted(
        zip(plain.load_images(awkward_dir))
    )


def reference_transformer(
    tensor: np.ndarray, weights: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def dense(values: np.ndarray, name: str) -> np.ndarray:
        return values @ weights[f"{name}.weight"].T + weights[f"{name}.bias"]

    def layer_norm(values: np.ndarray, name: str) -> np.ndarray:
        normalized = (values - values.mean(-1, keepdims=True)) / np.sqrt(
            values.var(-1, keepdims=True) + 1e-5
        )
        return normalized * weights[f"{name}.weight"] + weights[f"{name}.bias"]

    patches = tensor.reshape(3, 4, 2, 4, 2).transpose(1, 3, 0, 2, 4).reshape(16, 12)
    tokens, attention = (
        np.vstack([weights["class_token"], dense(patches, "patch")])
        + weights["positions"],
        [],
    )
    for layer in ("layer0", "layer1", "layer2"):
        qkv = [
            dense(layer_norm(tokens, f"{layer}.norm1"), f"{layer}.{projection}")
            for projection in ("query", "key", "value")
        ]
        query, key, value = np.reshape(qkv, (3, 17, 2, 16)).swapaxes(1, 2)
        attention.append(plain.softmax(query @ key.mT / 4))
        tokens = tokens + dense(np.hstack(attention[-1] @ value), f"{layer}.out")
        tokens = tokens + dense(
            np.maximum(dense(layer_norm(tokens, f"{layer}.norm2"), f"{layer}.fc1"), 0),
            f"{layer}.fc2",
        )
    pooled = np.tanh(dense(layer_norm(tokens[0], "norm"), "pooler"))
    return dense(pooled, "head"), pooled, np.reshape(attention, (3, 2, -1))


def test_pretrained_transformer_matches_reference_implementation(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    weight_rows = [
        tuple(tensor.values()) for tensor in records(dataset_dir, "backbone_weights")
    ]
    weights = {
        name.removeprefix("vit."): np.reshape(values, shape)
        for name, shape, values in weight_rows
    }
    tensors = {
        name: plain.to_input_tensor(image)
        for name, image in plain.load_images(dataset_dir).items()
    }
    actual_df = capture_backbone_outputs(spark, dataset_dir).select(
        "file_name", "logits", "embedding", "attention"
    )
    expected = [
        (name, *map(np.ravel, reference_transformer(tensor, weights)))
        for name, tensor in tensors.items()
    ]
    assert_rows_equal(actual_df, expected, tolerance=1e-3)


def test_invalid_backbone_raises_descriptive_error(spark, data_root, out):
    backbone = load_stored_backbone(spark, str(data_root / "sf0.001"))
    files_df = frame(spark, "image_files", [])
    overrides_by_error = {
        "must be one ONNX file": {"source": backbone.source.limit(0)},
        r"lacks the outputs \['pooled'\]": {"embedding": "pooled"},
        r"one batch of \(3, 9, 9\) tensors": {"preparation": PreprocessConfig(9)},
    }
    for message, overrides in overrides_by_error.items():
        with pytest.raises(ValueError, match=message):
            inference.extract_backbone_outputs(
                spark, files_df, replace(backbone, **overrides), out
            )


@pytest.mark.parametrize("with_attention", [True, False])
def test_extracts_backbone_outputs(spark, tmp_path, out, with_attention):
    (tmp_path / "toy.onnx").write_bytes(make_toy_backbone(with_attention))
    images = {f"{seed}.npy": make_random_image(seed, 9, 6 + seed) for seed in range(3)}
    files = [(name, day(1), npy(image)) for name, image in images.items()] + [
        ("cut.npy", day(1), b"")
    ]
    backbone = Backbone(str(tmp_path / "toy.onnx"), PreprocessConfig(5))
    outputs_df = inference.extract_backbone_outputs(
        spark, frame(spark, "image_files", files), backbone, out
    )
    tensors = {name: plain.to_input_tensor(image, 5) for name, image in images.items()}
    expected = [
        (name, tensor.mean(axis=(1, 2)), tensor.reshape(-1))
        for name, tensor in tensors.items()
    ]
    assert_rows_equal(
        outputs_df.select("file_name", "logits", "embedding"), expected, tolerance=1e-3
    )
    expected_attention = [
        (name, 0, head, plain.softmax(tensors[name][head]).reshape(-1))
        for name in tensors
        for head in range(3)
    ]
    assert_rows_equal(
        inference.explode_attention(outputs_df),
        expected_attention * with_attention,
        tolerance=1e-5,
    )
    assert (
        rows(
            attention_rollout(inference.explode_attention(outputs_df)).select(
                "grid_side"
            )
        )
        == [(2,)] * 3 * with_attention
    )
