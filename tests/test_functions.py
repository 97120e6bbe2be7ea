"""Tests for column expressions on edge cases that a naive Spark call would get wrong."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.builders import frame
from tilevitals.functions import images, keys, numeric, vectors

NAN, INF = math.nan, math.inf


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configured):
    """Yield a helper that evaluates an expression over a typed column `x`, with ANSI mode on and off."""

    def evaluate_expression(expression, data_type: str, values: list) -> list:
        df = frame(spark, f"x {data_type}", [(value,) for value in values])
        return [result for (result,) in df.select(expression).collect()]

    with configured({"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_tile_numbers_are_padded_but_never_truncated(evaluate):
    names = [
        "a_b/TD2014_2014_452.tfrecord",
        "TD2014_123456789.tfrecord",
        "TD2014_.x",
        "ab",
        "TD2014_7 (1).a.b",
    ]
    expected = [
        "TD201400000452",
        "TD2014123456789",
        "TD201400000000",
        "ab000000ab",
        "TD20140007 (1)",
    ]
    assert evaluate(keys.key_from_tile_name("x"), "string", names) == expected


def test_missing_key_parts_are_null(evaluate):
    parts = F.array(
        keys.country_from_key("x"),
        keys.alpha_prefix_from_key("x"),
        keys.year_from_key("x"),
    )
    actual = evaluate(
        parts,
        "string",
        ["AL200800000001", "xyz12-20081", " AL2008", "A", "AL٢٠٠٨", None],
    )
    all_null = [None] * 3
    assert actual[:3] == [
        ["AL", "AL", "2008"],
        ["xy", "xyz", "2008"],
        [None, None, "2008"],
    ]
    assert actual[3:] == [[None, "A", None], ["AL", "AL", None], all_null]
    assert evaluate(keys.country_code("x"), "string", ["AL", "xa", None]) == [
        6576,
        12097,
        None,
    ]


def test_threshold_bins_are_right_closed_and_null_for_missing_values(evaluate):
    values = [19.9, 20.0, 24.9, 25.0, -INF, INF, NAN, None]
    assert evaluate(numeric.bin_by_thresholds("x", (19.9, 24.9)), "double", values) == [
        0,
        1,
        1,
        2,
        0,
        2,
        None,
        None,
    ]


def test_round_half_even_matches_numpy(evaluate):
    values = [0.125, 0.285, 2.675, *(np.arange(-2000, 2000) / 200 + 0.005).tolist()]
    assert evaluate(numeric.round_half_even("x", 2), "double", [*values, NAN]) == [
        *np.round(values, 2).tolist(),
        None,
    ]


def test_clip_upper_returns_null_for_missing_values(evaluate):
    assert evaluate(
        numeric.clip_upper("x", 35), "double", [34.0, 36.0, INF, NAN, None]
    ) == [34, 35, 35, None, None]


def test_labels_are_valid_class_indices_or_untruncated_regression_targets(evaluate):
    values = [0.0, 2.0, 1.5, 3.0, -1.0, 1e30, NAN]
    assert evaluate(numeric.as_label("x", 3), "double", values) == [
        0,
        2,
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(numeric.as_label("x", None), "double", [22.9, INF]) == [22.9, None]


def test_parses_only_finite_decimals(evaluate):
    invalid = [
        "",
        ".",
        "1e",
        "e1",
        " 1",
        "1\n",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        "nan",
        "Infinity",
        "1e999",
        "--1",
        "١",
    ]
    assert evaluate(numeric.parse_decimal("x"), "string", ["1.", "-.5", "+2E-1"]) == [
        1,
        -0.5,
        0.2,
    ]
    assert evaluate(numeric.parse_decimal("x"), "string", invalid) == [None] * len(
        invalid
    )
    is_valid_line = vectors.all_finite(numeric.parse_decimals("x", ","))
    assert evaluate(
        is_valid_line, "string", ["1.,-.5", *(f"1,{text}" for text in invalid)]
    ) == [True] + [False] * len(invalid)


def test_last_equal_width_bin_includes_upper_bound(evaluate):
    values = [0.0, 50.0, 51.0, -0.1, NAN]
    assert evaluate(numeric.equal_width_bin("x", 0, 50, 30), "double", values) == [
        0,
        29,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("kind", ["array<float>", "array<double>"])
def test_valid_vector_requires_expected_length_and_finite_values(evaluate, kind):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, NAN],
        [INF, 1.0],
        [-INF, 1.0],
        [None, 1.0],
        [None, None],
    ]
    assert evaluate(
        vectors.is_valid_vector("x", 2), kind, [[-1.0, 3e38], *invalid]
    ) == [True] + [False] * len(invalid)


def test_softmax_handles_ties_and_large_logits(evaluate):
    logits = [[1.0, 3.0, 3.0], [9000.0, -9000.0, 9000.0]]
    assert evaluate(vectors.array_argmax("x"), "array<double>", logits) == [1, 0]
    assert (
        evaluate(vectors.class_probability("x", 2), "array<double>", logits)[1] == 0.5
    )
    assert evaluate(vectors.log_loss("x", F.lit(1)), "array<double>", logits)[
        1
    ] == 18000 + math.log(2)


def test_one_hot_is_null_for_unknown_categories(evaluate):
    actual = evaluate(
        vectors.one_hot("x", ["XA", 'Ø"']), "string", ["XA", 'Ø"', "xa", None]
    )
    assert actual == [[1, 0], [0, 1], None, None]
    assert evaluate(vectors.one_hot("x", []), "string", ["XA"]) == [None]


def test_random_crops_match_expected_distribution(spark):
    size = 500
    view = images.random_crop_view(F.lit(size), F.lit(size), 8, F.col("id")).alias(
        "view"
    )
    columns = [
        "rows.start",
        "columns.start",
        "rows.length",
        "columns.length",
        "flipped",
    ]
    crops = (
        spark.range(20_000)
        .select(view)
        .select(*[f"view.{name}" for name in columns])
        .collect()
    )
    top, left, height, width, flipped = np.array(crops).T

    rng = np.random.default_rng(0)
    area = rng.uniform(0.08, 1, 200_000)
    ratio = (4 / 3) ** rng.uniform(-1, 1, 200_000)
    in_bounds = (area * ratio <= 1) & (area / ratio <= 1)
    deciles = np.linspace(0, 1, 11)
    area_fractions = height * width / size**2
    np.testing.assert_allclose(
        np.quantile(area_fractions, deciles),
        np.quantile(area[in_bounds], deciles),
        atol=0.015,
    )
    np.testing.assert_allclose(
        np.quantile(width / height, deciles),
        np.quantile(ratio[in_bounds], deciles),
        atol=0.015,
    )
    for samples in (
        (top + 0.5) / (size - height + 1),
        (left + 0.5) / (size - width + 1),
        flipped,
    ):
        assert samples.mean() == pytest.approx(0.5, abs=0.015)


def test_random_crop_falls_back_to_centre_crop_when_no_attempt_fits(spark):
    (view,) = (
        spark.range(1)
        .select(images.random_crop_view(F.lit(3), F.lit(400), 8, F.col("id")))
        .first()
    )
    assert (
        view.rows.start,
        view.rows.length,
        view["columns"].start,
        view["columns"].length,
    ) == (0, 3, 198, 4)
