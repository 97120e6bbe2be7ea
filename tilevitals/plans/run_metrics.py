"""Compute metrics for tracked runs from their stored validation outputs and step reports.

The input feed contains duplicates. Each job selects only the columns it needs before deduplicating, which keeps the
shuffle small. Including `prediction_id` in the shuffle key avoids skew from large runs. Losses are summed per
batch, so their shuffle is keyed by batch instead, except for batches that are too large for one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.functions.keys import country_from_key, raw_country_from_key
from tilevitals.functions.numeric import is_finite
from tilevitals.functions.vectors import (
    all_finite,
    array_argmax,
    is_valid_vector,
    log_loss,
)
from tilevitals.operators.evaluation import (
    SCORE_TOLERANCE,
    confusion_matrix,
    cross_entropy,
    filter_improvements,
    regression_scores,
    running_metrics,
    with_accuracy,
)
from tilevitals.operators.histograms import geo_grid
from tilevitals.operators.joins import (
    attach_labels,
    broadcast_if_small,
    semi_join,
    vocabulary,
)
from tilevitals.operators.ordering import dedupe_by_key, distinct_within, last_n
from tilevitals.operators.profiles import approx_distinct_by_scope, is_skewed
from tilevitals.session import create_job_session, bind_to_session
from tilevitals.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable
from tilevitals.sources.scratch import stage_temporarily

EVALUATION_KEY = ("run", "eval_no")
BATCH_KEY = (*EVALUATION_KEY, "batch_no")
STEP_KEY = ("run", "epoch", "step")

# Use sort-based aggregation on already sorted rows, so tasks do not hold hash tables in addition to sort buffers.
SORT_AGG_SETTINGS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


def is_valid_classification() -> Column:
    """Check that a row has at least two logits, all finite, and a label within the class index range."""
    n_classes = F.size("logits")
    return (
        (n_classes >= 2)
        & F.col("label").between(0, n_classes - 1)
        & all_finite("logits")
    )


def get_classification_outputs(predictions: DataFrame) -> DataFrame:
    """Return valid classification outputs with `prediction` and `n_classes` added. Duplicates are kept."""
    return predictions.where(is_valid_classification()).withColumns(
        {
            "label": F.col("label").try_cast("int"),
            "prediction": array_argmax("logits"),
            "n_classes": F.size("logits"),
        }
    )


def get_regression_outputs(predictions: DataFrame) -> DataFrame:
    """Return valid regression outputs with their single logit as `estimate`. Duplicates are kept."""
    return predictions.where(
        is_finite("target") & is_valid_vector("logits", 1)
    ).withColumn("estimate", F.get("logits", 0))


def _deduplicate_predictions(
    df: DataFrame, *columns: str | Column, within: Sequence[str] = ()
) -> DataFrame:
    """Select the key columns and `columns`, then deduplicate. Rows with the same `within` values are co-located."""
    if within:
        return distinct_within(
            df.select(*EVALUATION_KEY, *columns, "prediction_id"), within
        )
    return df.select("prediction_id", *EVALUATION_KEY, *columns).distinct()


def _filter_latest_evaluation(df: DataFrame) -> DataFrame:
    """Keep only the rows from each run's latest evaluation."""
    latest_evals = broadcast_if_small(
        df.groupBy("run").agg(F.max("eval_no").alias("eval_no"))
    )
    return semi_join(df, latest_evals, EVALUATION_KEY)


def compute_confusion_matrices(predictions: DataFrame) -> DataFrame:
    """Compute the confusion `matrix` per classification run and evaluation."""
    deduped = _deduplicate_predictions(
        get_classification_outputs(predictions), "label", "prediction", "n_classes"
    )
    return confusion_matrix(deduped, F.col("n_classes"), by=EVALUATION_KEY)


def get_checkpoint_history(predictions: DataFrame) -> DataFrame:
    """Return the evaluations that improved a run's balanced accuracy, skipping those with a missing class."""
    scores = with_accuracy(compute_confusion_matrices(predictions)).select(
        *EVALUATION_KEY, "balanced_accuracy"
    )
    return filter_improvements(
        scores, "balanced_accuracy", ["run"], tolerance=SCORE_TOLERANCE
    )


def compute_evaluation_losses(predictions: DataFrame) -> DataFrame:
    """Compute class-weighted cross-entropy per evaluation: `mean_loss` over rows and `batch_loss_sum` over batches."""
    spark = predictions.sparkSession
    valid = get_classification_outputs(predictions)
    is_skewed_batch = is_skewed(predictions, BATCH_KEY)
    columns = "batch_no", "label", log_loss("logits", "label").alias("loss")
    deduped = _deduplicate_predictions(
        valid.where(~is_skewed_batch), *columns, within=BATCH_KEY
    ).unionByName(_deduplicate_predictions(valid.where(is_skewed_batch), *columns))
    batch_losses = cross_entropy(
        bind_to_session(create_job_session(spark, defaults=SORT_AGG_SETTINGS), deduped),
        by=BATCH_KEY,
        weigh_by=["run"],
    )
    return (
        bind_to_session(spark, batch_losses)
        .groupBy(*EVALUATION_KEY)
        .agg(
            F.sum("n").alias("n"),
            F.try_divide(F.sum("weighted_loss"), F.sum("weight")).alias("mean_loss"),
            F.sum(F.try_divide("weighted_loss", "weight")).alias("batch_loss_sum"),
        )
    )


def compute_regression_metrics(predictions: DataFrame) -> DataFrame:
    """Compute squared error and correlation per regression run and evaluation."""
    return regression_scores(
        _deduplicate_predictions(
            get_regression_outputs(predictions), "estimate", "target"
        ),
        EVALUATION_KEY,
        prediction="estimate",
    )


def get_last_estimates(predictions: DataFrame, n: int = 5) -> DataFrame:
    """Return the last `n` estimates and targets for each regression evaluation."""
    deduped = _deduplicate_predictions(
        get_regression_outputs(predictions), "batch_no", "dhsid", "estimate", "target"
    )
    return last_n(deduped, ["batch_no", "prediction_id"], n, by=EVALUATION_KEY)


def compute_accuracy_by_location(
    predictions: DataFrame, survey: DataFrame
) -> DataFrame:
    """Compute each run's latest accuracy per `country` and `setting`: `U` (urban), `R` (rural) or `unknown`."""
    is_correct = (F.col("prediction") == F.col("label")).alias("correct")
    deduped = _deduplicate_predictions(
        _filter_latest_evaluation(get_classification_outputs(predictions)),
        "dhsid",
        is_correct,
    )
    setting = F.when(F.col("urban_rura").isin("U", "R"), F.col("urban_rura")).otherwise(
        "unknown"
    )
    return (
        attach_labels(deduped, survey, ["urban_rura"], on_missing="drop")
        .groupBy(
            "run",
            raw_country_from_key("dhsid").alias("country"),
            setting.alias("setting"),
            "eval_no",
        )
        .agg(
            F.count("*").alias("n"),
            (F.count_if("correct") / F.count("*")).alias("accuracy"),
        )
    )


def compute_error_grid(
    predictions: DataFrame, survey: DataFrame, cell_size: float = 0.5
) -> DataFrame:
    """Compute mean estimate, mean target and MSE per grid cell for each regression run's latest evaluation."""
    deduped = _deduplicate_predictions(
        _filter_latest_evaluation(get_regression_outputs(predictions)),
        "dhsid",
        "estimate",
        "target",
    )
    with_coords = attach_labels(
        deduped, survey, ["latnum", "longnum"], on_missing="drop"
    )
    estimate = F.col("estimate")
    target = F.col("target")
    means = {
        "mean_estimate": estimate,
        "mean_target": target,
        "mse": (estimate - target) * (estimate - target),
    }
    return geo_grid(with_coords, "longnum", "latnum", means, cell_size, by=["run"])


def approx_count_scored_clusters(predictions: DataFrame) -> DataFrame:
    """Estimate how many distinct clusters (`n_clusters`) each model family was validated on, per country and overall."""
    model = F.substring_index("run", "-", 1).alias("model")
    country = country_from_key("dhsid").alias("country")
    scored_clusters = predictions.select(model, country, "dhsid").where(
        F.col("country").isNotNull()
    )
    approx_counts = approx_distinct_by_scope(
        scored_clusters, "dhsid", "country", by=["model"]
    )
    return approx_counts.withColumnRenamed("n_distinct", "n_clusters")


def compute_running_metrics(steps: DataFrame, interval: int = 200) -> DataFrame:
    """Deduplicate step reports and compute running loss and accuracy every `interval` steps, resetting each epoch."""
    return running_metrics(
        steps.select(*STEP_KEY, "loss", "correct", "n").distinct(),
        ["run", "epoch"],
        interval,
    )


def upsert_latest_outputs(
    predictions: DataFrame, path: str, n_buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    """Upsert the latest finite output per run and cluster into the keyed table at `path`, and return the table.

    The row with the highest `eval_no` is kept, with ties broken by the highest `prediction_id`, so late and duplicate
    rows are handled correctly, even across calls. Long histories are committed and compacted one month at a time, so
    `KeyedTable.get` reads only a few files to look up a run's output for a cluster.
    """
    key = ["run", "dhsid"]
    order_by = ["eval_no", "prediction_id"]
    month = F.date_format("scored_at", "yyyy_MM")
    outputs = predictions.where(all_finite("logits")).withColumn(
        "month", F.concat_ws("_", F.lit("in"), month)
    )
    outputs = outputs.select(*key, *order_by, "label", "target", "logits", "month")
    table = KeyedTable(
        predictions.sparkSession,
        path,
        outputs.drop("month").schema,
        key,
        order_by,
        n_buckets,
    )
    with stage_temporarily(
        dedupe_by_key(outputs, [*key, "month"], order_by), "month"
    ) as latest:
        for month_partition in vocabulary(latest, "month"):
            table.upsert(latest.where(F.col("month") == month_partition))
            table.compact()
    return table
