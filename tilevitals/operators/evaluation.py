"""Evaluation metrics computed from prediction tables, for any number of runs and evaluations at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.functions import confusion
from tilevitals.functions.numeric import finite_or_null
from tilevitals.operators.joins import lookup_join
from tilevitals.operators.ordering import with_running_aggregates
from tilevitals.operators.profiles import class_weights
from tilevitals.sources.scratch import checkpoint

# Score differences below this threshold are treated as floating-point noise.
SCORE_TOLERANCE = 1e-12


def confusion_matrix(
    df: DataFrame,
    n_classes: int | Column | None = None,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Return a dense `matrix` per group in the `functions.confusion` format, ignoring out-of-range classes.

    `n_classes` is an integer, a column (its maximum per group is used), or None to infer it from the
    data. Rows are pre-aggregated to cell counts, so a group with K classes collects at most K^2 values.
    """
    classes = F.col(label).cast("int"), F.col(prediction).cast("int")
    k = F.greatest(*classes) + 1 if n_classes is None else F.lit(n_classes)
    valid_df = df.where(classes[0].between(0, k - 1) & classes[1].between(0, k - 1))
    cells = valid_df.groupBy(*by, classes[0].alias("row"), classes[1].alias("column"))
    cells = cells.agg(F.count("*").alias("n"), F.max(k).alias("k"))
    counts = F.map_from_entries(F.collect_list(F.struct(F.array("row", "column"), "n")))
    size = F.lit(n_classes) if isinstance(n_classes, int) else F.max("k")
    groups = cells.groupBy(*by).agg(
        counts.alias("counts"), F.sequence(F.lit(0), size - 1).alias("classes")
    )

    def build_row(label: Column) -> Column:
        def get_cell_count(prediction: Column) -> Column:
            return F.coalesce(
                F.try_element_at("counts", F.array(label, prediction)), F.lit(0)
            )

        return F.transform("classes", get_cell_count)

    return groups.select(*by, F.transform("classes", build_row).alias("matrix"))


def with_accuracy(matrices: DataFrame) -> DataFrame:
    """Add each matrix's `n`, `n_correct`, `accuracy` and `balanced_accuracy`."""
    return matrices.withColumns(
        {
            "n": confusion.total_count("matrix").cast("bigint"),
            "n_correct": confusion.correct_count("matrix").cast("bigint"),
            "accuracy": confusion.accuracy("matrix"),
            "balanced_accuracy": confusion.balanced_accuracy("matrix"),
        }
    )


def class_rates(matrices: DataFrame) -> DataFrame:
    """Return one-vs-rest `support`, `tpr`, `fpr` and `tnr` for each matrix and true class `label`.

    `counts` is the class's row of the matrix. A rate is null if its denominator is zero.
    """
    # An outer explode stops Spark from evaluating each matrix two more times just to check that it is non-empty.
    classes = matrices.select(
        "*", F.posexplode_outer("matrix").alias("label", "counts")
    ).dropna(subset=["label"])
    label = F.col("label")
    totals = {
        "support": confusion.support("matrix", label).cast("bigint"),
        "fpr": confusion.false_positive_rate("matrix", label),
    }
    rates = {
        "tpr": F.try_divide(F.get("counts", label), "support"),
        "tnr": 1 - F.col("fpr"),
    }
    return classes.withColumns(totals).withColumns(rates).drop("matrix")


def confusion_cells(matrices: DataFrame) -> DataFrame:
    """Return one row per cell, including zeros, with its label's `class_rates`, `prediction`, `n` and `row_share`."""
    cells = (
        class_rates(matrices)
        .select("*", F.posexplode("counts").alias("prediction", "n"))
        .drop("counts")
    )
    return cells.withColumn("row_share", F.try_divide("n", "support"))


def cross_entropy(
    df: DataFrame, by: Sequence[str], weigh_by: Sequence[str]
) -> DataFrame:
    """Return `n`, `weight` and class-weighted `weighted_loss` per group. The mean is `weighted_loss / weight`.

    A row's weight is 1 minus the share of its `label` within `weigh_by`, a non-empty subset of `by`. Rows
    are pre-aggregated per label, so only the sums are joined to the weights.
    """
    sums = checkpoint(
        df.groupBy(*by, "label").agg(
            F.count("*").alias("n"), F.sum("loss").alias("loss")
        )
    )
    weights = class_weights(sums, "label", weigh_by, count="n").select(
        *weigh_by, "label", "complement_weight"
    )
    weight = F.col("complement_weight")
    return (
        lookup_join(sums, weights, [*weigh_by, "label"])
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.sum(weight * F.col("n")).alias("weight"),
            F.sum(weight * F.col("loss")).alias("weighted_loss"),
        )
    )


def mean_squared_error(target: str, prediction: str) -> Column:
    error = F.col(prediction) - F.col(target)
    return F.avg(error * error)


def correlation(target: str, prediction: str) -> Column:
    """Return Pearson's correlation, or null if either column is constant (`F.corr` would raise or return noise)."""
    has_variance = (F.min(target) < F.max(target)) & (
        F.min(prediction) < F.max(prediction)
    )
    stddev_product = F.stddev_pop(target) * F.stddev_pop(prediction)
    return F.when(
        has_variance, F.try_divide(F.covar_pop(target, prediction), stddev_product)
    )


def regression_scores(
    df: DataFrame,
    by: Sequence[str] = (),
    target: str = "target",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute `n`, `mse` and `correlation` over all rows in each group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        mean_squared_error(target, prediction).alias("mse"),
        correlation(target, prediction).alias("correlation"),
    )


def select_best_name(scores: Mapping[str, float | None]) -> str:
    """Return the first name with the highest score, treating missing scores as 0."""
    best_score = max(value or 0 for value in scores.values())
    return next(
        name
        for name, value in scores.items()
        if best_score - (value or 0) <= SCORE_TOLERANCE
    )


def best_evaluation(
    evaluations: DataFrame, metric: str, by: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Return each group's `n_scored`, `best` value and earliest `best_eval_no` within `tolerance` of it.

    Groups with only null metrics are omitted. `evaluations` is read twice, so materialize it first.
    """
    scored = evaluations.where(F.col(metric).isNotNull())
    groups = scored.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_scored"), F.max(metric).alias("best")
    )
    near_best = lookup_join(scored, groups, by, on_missing="drop").where(
        F.col("best") - F.col(metric) <= tolerance
    )
    return near_best.groupBy(*by, "n_scored", "best").agg(
        F.min("eval_no").alias("best_eval_no")
    )


def with_improvement(
    evaluations: DataFrame,
    metric: str,
    by: Sequence[str],
    mode: str = "max",
    tolerance: float = 0.0,
) -> DataFrame:
    """Add `previous_best` and an `improved` flag for evaluations that beat it by more than `tolerance`.

    In `max` mode the best starts at 0. In `min` mode, used for losses, the first value is always an improvement.
    """
    agg_fn = {"max": F.max, "min": F.min}[mode]
    df = with_running_aggregates(
        checkpoint(evaluations),
        by,
        "eval_no",
        agg_fn,
        {"previous_best": metric},
        inclusive=False,
    )
    value = F.col(metric)
    previous = F.col("previous_best")
    if mode == "max":
        df = df.withColumn("previous_best", F.greatest(previous, F.lit(0.0)))
        is_better = value - previous > tolerance
    else:
        is_better = previous.isNull() | (previous - value > tolerance)
    return df.withColumn("improved", value.isNotNull() & is_better)


def filter_improvements(
    evaluations: DataFrame,
    metric: str,
    by: Sequence[str],
    mode: str = "max",
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the evaluations at which a run improves and saves a model checkpoint. `is_final` marks the last."""
    scored = evaluations.where(F.col(metric).isNotNull())
    improvements = checkpoint(
        with_improvement(scored, metric, by, mode, tolerance)
        .where("improved")
        .drop("improved")
    )
    final_evals = improvements.groupBy(*by).agg(
        F.max("eval_no").alias("eval_no"), F.lit(True).alias("is_final")
    )
    return improvements.join(final_evals, [*by, "eval_no"], "left").fillna(
        False, ["is_final"]
    )


def step_aggregates() -> list[Column]:
    """Return additive aggregates of training steps, which `step_metrics` converts to rates."""
    loss = finite_or_null("loss")
    return [
        F.count("*").alias("n_steps"),
        F.count(loss).alias("n_losses"),
        F.sum(loss).alias("loss_sum"),
        F.sum("correct").alias("n_correct"),
        F.sum(F.when(F.col("correct").isNotNull(), F.col("n"))).alias("n_answers"),
    ]


def step_metrics() -> list[Column]:
    return [
        F.try_divide("loss_sum", "n_losses").alias("mean_loss"),
        F.try_divide("n_correct", "n_answers").alias("accuracy"),
    ]


def running_metrics(steps: DataFrame, by: Sequence[str], every: int = 200) -> DataFrame:
    """Return cumulative `n_steps`, `mean_loss` and `accuracy` at each step that is a multiple of `every`.

    Steps must be unique. They are pre-aggregated per reporting interval before sorting.
    """
    step = F.col("step").cast("bigint")
    interval = ((step + F.pmod(-step, F.lit(every))) / every).cast("bigint")
    is_reported = F.bool_or(step % every == 0).alias("reported")
    intervals = checkpoint(
        steps.groupBy(*by, interval.alias("interval")).agg(
            is_reported, *step_aggregates()
        )
    )
    sum_columns = {
        name: name
        for name in intervals.columns
        if name not in (*by, "interval", "reported")
    }
    cumulative = with_running_aggregates(
        intervals, by, "interval", F.sum, sum_columns
    ).where("reported")
    return cumulative.select(
        *by,
        (F.col("interval") * every).cast("int").alias("step"),
        "n_steps",
        *step_metrics()
    )
