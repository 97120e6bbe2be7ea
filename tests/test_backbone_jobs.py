"""Tests for jobs that run a pretrained transformer on image files without persisting or shuffling intermediate data."""

import re

import numpy as np

from tests.support import brute_force as plain
from tests.support.builders import day, frame, npy, make_random_image, make_toy_backbone
from tests.support.compare import (
    assert_rows_equal,
    capture_executed_plans,
    records,
    rows,
)
from tests.test_models import reference_transformer
from tilevitals.models.backbones import Backbone
from tilevitals.operators.explanations import attention_rollout, with_rollout_mask
from tilevitals.operators.tensors import PreprocessConfig
from tilevitals.plans.explanations import explain_backbone
from tilevitals.plans.inference import explode_attention
from tilevitals.queries.explanations import explain_backbone_predictions
from tilevitals.sources.store import read_table

PIXEL_SHUFFLE_PATTERN = r"\) Exchange\nInput .*\b(?:image|original|attention)#"


def test_overlays_match_reference_transformer(spark, data_root):
    data_dir, actual = str(data_root / "sf0.01"), []
    plans = capture_executed_plans(
        spark,
        lambda: actual.extend(rows(explain_backbone_predictions(spark, data_dir))),
    )
    assert plans and not any(re.search(PIXEL_SHUFFLE_PATTERN, plan) for plan in plans)

    images = plain.load_images(data_dir)
    weight_rows = [
        tuple(tensor.values()) for tensor in records(data_dir, "backbone_weights")
    ]
    weights = {
        name.removeprefix("vit."): np.reshape(values, shape)
        for name, shape, values in weight_rows
    }
    assert sorted(row[0] for row in actual) == sorted(images)
    for name, prediction, height, width, pixels in actual:
        logits, _, attention = reference_transformer(
            plain.to_input_tensor(images[name]), weights
        )
        layer_attention = (attention.mean(axis=1).reshape(3, 17, 17) + np.eye(17)) / 2
        mask = np.linalg.multi_dot(layer_attention[::-1])[0, 1:].reshape(4, 4)
        expected = (
            images[name] * plain.resize(mask / mask.max(), height, width)[:, :, None]
        )
        residuals = expected.ravel() - np.frombuffer(bytes.fromhex(pixels), np.uint8)
        # Attention is float32, so a value very close to an integer may truncate to either side of it.
        assert (
            prediction == np.argmax(logits)
            and -1e-3 < residuals.min()
            and residuals.max() < 1 + 1e-3
        )


def test_rollout_on_nested_attention_matches_exploded_rows(spark):
    def make_heads(seed: int, n_tokens: int = 5) -> list:
        return np.random.default_rng(seed).random((2, n_tokens**2)).tolist()

    attention_by_case = {
        "sound": [make_heads(0), make_heads(1), make_heads(2)],
        "two sizes": [make_heads(3), make_heads(4, 10)],
        "no grid": [make_heads(5, 4)],
        "not a number": [make_heads(6), [[float("nan")] * 25]],
        "only itself": [[np.eye(5).ravel().tolist()]],
        "one layer": [make_heads(7)],
    }
    schema = "file_name string, attention array<array<array<float>>>, reason string"
    outputs_df = frame(
        spark,
        schema,
        [
            *attention_by_case.items(),
            ("null", None),
            ("empty", []),
            ("cut", None, "cut"),
        ],
    )
    expected = rows(attention_rollout(explode_attention(outputs_df)).drop("grid_side"))
    expected += [
        ("null", None, "no_attention"),
        ("empty", None, "no_attention"),
        ("cut", None, "cut"),
    ]
    assert_rows_equal(
        with_rollout_mask(outputs_df).select("file_name", "mask", "reason"), expected
    )


def test_files_without_an_overlay_are_quarantined(spark, tmp_path, out):
    (tmp_path / "toy.onnx").write_bytes(make_toy_backbone(False))
    files_df = frame(
        spark,
        "image_files",
        [
            ("whole.npy", day(1), npy(make_random_image(0, 9, 6))),
            ("cut.npy", day(1), b""),
        ],
    )
    assert_rows_equal(
        explain_backbone(
            spark,
            files_df,
            Backbone(str(tmp_path / "toy.onnx"), PreprocessConfig(5)),
            out,
        ),
        [],
    )
    reasons = dict(rows(read_table(spark, f"{out}/quarantine")))
    assert reasons["whole.npy"] == "no_attention" != reasons["cut.npy"]
