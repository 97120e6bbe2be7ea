"""Reports for runs that only have a text log. `results` is the results directory or its file table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions import confusion
from tilevitals.functions.columns import let
from tilevitals.functions.numeric import round_half_even
from tilevitals.functions.vectors import array_argmax
from tilevitals.operators.evaluation import (
    SCORE_TOLERANCE,
    best_evaluation,
    confusion_cells,
    filter_improvements,
    with_improvement,
)
from tilevitals.sources.files import Source, resolve_source
from tilevitals.sources.run_logs import (
    ACCURACY_MARKER,
    parse_logged_accuracy,
    parse_confusion_matrices,
    parse_logged_losses,
    extract_logged_values,
    read_run_logs,
)
from tilevitals.sources.scratch import checkpoint
from tilevitals.sources.store import write_table

LOG_KEY = ["path", "model"]


def get_best_accuracies(spark: SparkSession, results: Source) -> DataFrame:
    """Return each text log's best validation accuracy and the earliest evaluation that reached it.

    Logs are aggregated map-side. A table of logs needs no shuffle, so `results` may also be a streaming DataFrame.
    """

    def summarize_accuracies(accuracies: Column) -> Column:
        summary = F.struct(
            F.size(accuracies).alias("n_evals"),
            (F.col("earlier_accuracies") + array_argmax(accuracies)).alias(
                "best_eval_no"
            ),
            F.array_max(accuracies).alias("best_accuracy"),
        )
        return F.array(summary)

    logs = read_run_logs(spark, results, text_only=True)
    summaries = logs.select(
        *LOG_KEY,
        F.inline_outer(
            let(extract_logged_values(ACCURACY_MARKER), summarize_accuracies)
        ),
    )
    if not isinstance(results, DataFrame):
        earliest_best = F.max_by(
            "best_eval_no", F.struct("best_accuracy", -F.col("best_eval_no"))
        )
        summaries = summaries.groupBy(LOG_KEY).agg(
            F.sum("n_evals").cast("int").alias("n_evals"),
            earliest_best.alias("best_eval_no"),
            F.max("best_accuracy").alias("best_accuracy"),
        )
    return summaries.where(F.col("best_accuracy").isNotNull())


def get_best_balanced_accuracies(
    spark: SparkSession, results: Source, out: str
) -> DataFrame:
    """Return each log's best balanced accuracy, recomputed from its confusion matrices to support older logs.

    Matrices that cannot be parsed are written to `unreadable_matrices`.
    """
    matrices = parse_confusion_matrices(read_run_logs(spark, results))
    scores = checkpoint(
        matrices.withColumn("score", confusion.balanced_accuracy("matrix")).drop(
            "matrix"
        )
    )
    write_table(
        scores.where(F.col("reason").isNotNull()).drop("score"),
        f"{out}/unreadable_matrices",
    )
    best = best_evaluation(scores, "score", LOG_KEY, SCORE_TOLERANCE)
    return best.select(
        *LOG_KEY,
        "n_scored",
        "best_eval_no",
        F.col("best").alias("best_balanced_accuracy"),
    )


def leaderboard(spark: SparkSession, results: Source, out: str) -> DataFrame:
    """Write each log's best accuracy and best balanced accuracy to `leaderboard`.

    The two often diverge when classes are imbalanced.
    """
    results = resolve_source(spark, results)
    accuracies = get_best_accuracies(spark, results).withColumnRenamed(
        "best_eval_no", "accuracy_eval_no"
    )
    balanced_accuracies = get_best_balanced_accuracies(
        spark, results, out
    ).withColumnRenamed("best_eval_no", "balanced_eval_no")
    return write_table(
        accuracies.join(balanced_accuracies, LOG_KEY, "full").drop(
            "n_evals", "n_scored"
        ),
        f"{out}/leaderboard",
    )


def build_heatmap_cells(
    spark: SparkSession, results: Source, digits: int = 2
) -> DataFrame:
    """Return one row per logged confusion matrix cell, with rounded `row_share` and, on the diagonal, `tnr`."""
    cells = confusion_cells(
        parse_confusion_matrices(read_run_logs(spark, results)).select(
            "path", "eval_no", "matrix"
        )
    )
    cells = cells.withColumn(
        "tnr", F.when(F.col("label") == F.col("prediction"), F.col("tnr"))
    )
    rates = [round_half_even(name, digits).alias(name) for name in ("row_share", "tnr")]
    return cells.select("path", "eval_no", "label", "prediction", "n", *rates)


def accuracy_curves(spark: SparkSession, results: Source, out: str) -> DataFrame:
    """Write validation accuracy by epoch and step to `accuracy_curves`; `improved` marks each new best."""
    evaluations = parse_logged_accuracy(
        read_run_logs(spark, results, text_only=True)
    ).drop("model")
    curves = with_improvement(evaluations, "accuracy", ["path"]).drop("previous_best")
    return write_table(curves, f"{out}/accuracy_curves")


def get_loss_checkpoints(spark: SparkSession, results: Source) -> DataFrame:
    """Return the evaluations in regression logs that improved validation `loss`; `is_final` marks the lowest."""
    losses = parse_logged_losses(read_run_logs(spark, results))
    return filter_improvements(losses, "loss", ["path"], mode="min").drop(
        "previous_best"
    )
