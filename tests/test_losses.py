"""Tests for class-weighted losses of tracked runs: shuffles, duplicate or invalid rows, and skewed batches."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, capture_executed_plans, rows
from tilevitals.operators.ordering import distinct_within
from tilevitals.operators.profiles import is_skewed
from tilevitals.plans.run_metrics import BATCH_KEY, compute_evaluation_losses

# All predictions in this module are synthetic.
SCHEMA = "prediction_id bigint, run string, eval_no int, batch_no int, label bigint, logits array<double>"
LN2, LN4 = math.log(2), math.log(4)


def make_uniform_predictions(spark, n_rows, n_first=0):
    """Build predictions with a loss of ln 2 each. The first `n_first` share a batch; the rest are in batches of ten."""
    row_id = F.col("id")
    return spark.range(0, n_rows, 1, 4).select(
        F.xxhash64(row_id).alias("prediction_id"),
        F.concat(F.lit("vit-"), F.floor(row_id / n_rows)).alias("run"),
        (row_id / n_rows).cast("int").alias("eval_no"),
        F.when(row_id < n_first, 0)
        .otherwise(row_id / 10)
        .cast("int")
        .alias("batch_no"),
        (row_id % 2).alias("label"),
        F.array(F.lit(0.0), F.lit(0.0)).alias("logits"),
    )


def test_loss_plan_has_one_shuffle_and_no_hash_aggregate(spark):
    plans = capture_executed_plans(
        spark,
        lambda: compute_evaluation_losses(
            make_uniform_predictions(spark, 1000)
        ).collect(),
    )
    (plan,) = [plan for plan in plans if "prediction_id" in plan and "Exchange" in plan]
    final_plan = plan.split("== Initial Plan ==")[0]
    assert len(re.findall(r"\bExchange ", final_plan)) == 1
    assert "HashAggregate" not in final_plan


def test_deduplication_drops_only_exact_duplicates_and_keeps_null_keys(spark):
    two_logits, four_logits = [0.0] * 2, [0.0] * 4
    predictions = [
        (1, "a", 0, 0, 0, two_logits),
        (1, "a", 0, 0, 0, four_logits),
        (2, "a", 0, 0, 0, two_logits),
        (None, "a", 0, None, 1, four_logits),
        (1, "b", None, 0, 0, two_logits),
        (3, None, 0, 0, 0, two_logits),
        (4, None, 0, 0, 1, two_logits),
        (5, "c", 0, 0, None, two_logits),
        (6, "c", 0, 0, 0, None),
        (7, "c", 0, 0, 0, []),
        (8, "c", 0, 0, 0, [math.nan, 0.0]),
    ]
    expected = [
        ("a", 0, 4, 5 / 3 * LN2, 4 / 3 * LN2 + LN4),
        ("b", None, 1, None, None),
        (None, 0, 2, None, None),
    ]
    assert_rows_equal(
        compute_evaluation_losses(frame(spark, SCHEMA, predictions * 3).repartition(5)),
        expected,
    )
    assert_rows_equal(compute_evaluation_losses(frame(spark, SCHEMA, [])), [])


@pytest.mark.parametrize("batch_no", [0, None])
@pytest.mark.parametrize("copies", [False, True])
def test_skewed_batch_is_isolated_and_fully_counted(spark, batch_no, copies):
    in_skewed_batch = F.col("batch_no") == 0
    prediction_id = F.when(in_skewed_batch & F.lit(copies), F.col("label")).otherwise(
        F.col("prediction_id")
    )
    overrides = {
        "prediction_id": prediction_id,
        "batch_no": F.when(in_skewed_batch, batch_no).otherwise(F.col("batch_no")),
    }
    predictions_df = make_uniform_predictions(spark, 30_000, n_first=6_000).withColumns(
        overrides
    )
    predictions_df = predictions_df.union(predictions_df)
    non_skewed_df = predictions_df.where(~is_skewed(predictions_df, BATCH_KEY))
    assert (
        non_skewed_df.where(F.col("batch_no").eqNullSafe(batch_no)).isEmpty()
        and non_skewed_df.count() > 45_000
    )
    assert_rows_equal(
        compute_evaluation_losses(predictions_df),
        [("vit-0", 0, 24_002 if copies else 30_000, LN2, 2_401 * LN2)],
    )


def test_losses_use_caller_session_without_changing_its_config(spark):
    original_conf = spark.conf.getAll
    assert (
        compute_evaluation_losses(make_uniform_predictions(spark, 20)).sparkSession
        is spark
    )
    assert spark.conf.getAll == original_conf


def test_distinct_within_matches_distinct(spark):
    values = [
        (key, x) for key in ("a", "", None) for x in (0.0, -0.0, 1.5, math.nan, None)
    ]
    df = frame(spark, "key string, x double", values * 3).repartition(5)
    assert_rows_equal(distinct_within(df, ["key"]), rows(df.distinct()))
