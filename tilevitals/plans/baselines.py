"""Linear baselines on location features and frozen embeddings, used to benchmark the image models."""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.defaults import BMI_COLUMN, EMBEDDING_WIDTH, N_FEATURES, SEED
from tilevitals.functions.columns import first_match
from tilevitals.functions.vectors import class_probability
from tilevitals.models.checkpoints import load_model, save_model
from tilevitals.models.linear import (
    FitResult,
    LogisticConfig,
    ClassificationProblem,
    fit_classifiers,
    fit_regressors,
)
from tilevitals.models.network import Model, Network
from tilevitals.models.scoring import score, score_models, with_inputs
from tilevitals.operators.evaluation import (
    confusion_matrix,
    select_best_name,
    with_accuracy,
)
from tilevitals.operators.joins import (
    attach_features,
    fetch_features,
    first_feature_rows,
)
from tilevitals.operators.splits import TRAIN, VALIDATION, holdout_split, saved_split
from tilevitals.plans.cohort import compute_outcome_labels
from tilevitals.plans.datasets import TargetSpec, label_inputs, validate_embeddings
from tilevitals.plans.features import ingest_features, keyed_vectors
from tilevitals.session import with_small_batches, bind_to_session
from tilevitals.sources.files import Source
from tilevitals.sources.scratch import checkpoint, stage
from tilevitals.sources.store import read_table, write_table


class Baseline(NamedTuple):
    """A label column from `compute_outcome_labels`, its class count, and regularisation and stopping settings."""

    label: str
    n_classes: int
    settings: LogisticConfig = LogisticConfig()


class BaselineComparison(NamedTuple):
    fits: dict[str, FitResult]
    scores: dict[str, float | None]
    predictions: DataFrame


CONVERGENCE_SCHEMA = (
    "fit string, n_train bigint, max_iter int, tol double, iterations int, objective double, gradient double, "
    "converged boolean, coefficients array<double>"
)
BASELINES = {
    "bmi_class": Baseline("bmi_class", 3, LogisticConfig(max_iter=1000, tol=1e-3)),
    "mortality_class": Baseline("mortality_class", 3, LogisticConfig(max_iter=2000)),
    "bmi_quintile": Baseline("bmi_quintile", 5, LogisticConfig(max_iter=4000)),
    "mortality_quintile": Baseline(
        "mortality_quintile", 5, LogisticConfig(max_iter=4000)
    ),
    "mortality_quintile_strong": Baseline(
        "mortality_quintile", 5, LogisticConfig(c=0.1, max_iter=4000)
    ),
}
MORTALITY_BASELINES = {
    name: BASELINES[name]
    for name in ("mortality_quintile", "mortality_quintile_strong")
}


def _build_linear_network(n_classes: int, n_features: int) -> Network:
    return Network("linear", n_classes, n_features=n_features)


def _score_samples(samples: DataFrame, model: Model) -> DataFrame:
    """Score wide rows once in small batches, stage the narrow results and bind them to the caller's session."""
    return bind_to_session(
        samples.sparkSession, stage(score(with_small_batches(samples), model))
    )


def fit_feature_classifier(
    survey: DataFrame,
    features: DataFrame,
    output_dir: str,
    target: TargetSpec = TargetSpec(),
    n_features: int = N_FEATURES,
    settings: LogisticConfig = LogisticConfig(tol=1e-6),
) -> DataFrame:
    """Fit a class-balanced logistic regression on all labelled clusters and return probabilities as `p_<class>`.

    The model is saved as `model`, with its settings, final objective and convergence status as metadata.
    """
    spark = survey.sparkSession
    network = _build_linear_network(target.n_classes, n_features)
    labels = target.labels(survey).select("dhsid", "label").dropna()
    samples = stage(attach_features(labels, features, n_features, on_missing="drop"))
    (fit,) = fit_classifiers(
        with_inputs(samples, network),
        [ClassificationProblem(network, "label", "balanced", settings)],
    )
    save_model(spark, fit.model, f"{output_dir}/model", **fit.report())
    probabilities = [
        class_probability("logits", i).alias(f"p_{i}") for i in range(target.n_classes)
    ]
    return _score_samples(samples, fit.model).select("dhsid", "label", *probabilities)


def fit_embedding_regressor(
    embeddings: DataFrame,
    survey: DataFrame,
    output_dir: str,
    outcome: str = BMI_COLUMN,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Fit a least-squares regressor on all labelled embeddings, save it as `model` and return its predictions."""
    network = Network("linear", 1, embedding_width=width)
    labelled = label_inputs(
        validate_embeddings(embeddings, width), survey, TargetSpec(outcome, None)
    )
    samples = stage(
        labelled.where(F.col("reason").isNull()).select(
            "file_name", "dhsid", "label", "embedding"
        )
    )
    (fit,) = fit_regressors(with_inputs(samples, network), network)
    save_model(survey.sparkSession, fit.model, f"{output_dir}/model", **fit.report())
    return _score_samples(samples, fit.model).select(
        "file_name", "dhsid", F.col("label").alias("target"), "prediction"
    )


def _split_clusters(
    survey: DataFrame, features: DataFrame, n_features: int, split_path: str, seed: int
) -> DataFrame:
    """Left-join labels to all clusters with valid features and assign a `split` to the fully labelled ones."""
    clusters = checkpoint(
        first_feature_rows(features, n_features).join(
            compute_outcome_labels(survey), "dhsid", "left"
        )
    )
    splits = saved_split(
        clusters.dropna().select("dhsid"), "dhsid", split_path, seed=seed
    )
    return stage(fetch_features(clusters.join(splits, "dhsid", "left"), features))


def _fit_baselines(
    clusters: DataFrame,
    output_dir: str,
    baselines: Mapping[str, Baseline],
    n_features: int,
) -> dict[str, FitResult]:
    spark = clusters.sparkSession
    train_df = clusters.where(F.col("split") == TRAIN)
    problems = [
        ClassificationProblem(
            _build_linear_network(n_classes, n_features), label, "balanced", settings
        )
        for label, n_classes, settings in baselines.values()
    ]
    fits = dict(
        zip(
            baselines,
            fit_classifiers(train_df.withColumnRenamed("features", "inputs"), problems),
        )
    )
    reports = []
    for name, fit in fits.items():
        save_model(spark, fit.model, f"{output_dir}/models/{name}", **fit.report())
        if classes := fit.settings["classes"]:
            coefficients = np.c_[
                fit.model.weights["fc.weight"], fit.model.weights["fc.bias"]
            ]
            reports.append(
                fit.report()
                | {"fit": name, "coefficients": coefficients[classes].ravel().tolist()}
            )
    write_table(
        spark.createDataFrame(reports, CONVERGENCE_SCHEMA).repartition(1),
        f"{output_dir}/convergence",
    )
    return fits


def _fit_and_evaluate_baselines(
    clusters: DataFrame,
    output_dir: str,
    baselines: Mapping[str, Baseline],
    n_features: int,
) -> BaselineComparison:
    samples = with_small_batches(clusters.where(F.col("split").isin(TRAIN, VALIDATION)))
    fits = _fit_baselines(clusters, output_dir, baselines, n_features)
    scored = score_models(
        samples, {name: fit.model for name, fit in fits.items()}, "fit"
    )
    label = first_match(
        (F.col("fit") == name, F.col(baseline.label))
        for name, baseline in baselines.items()
    )
    predictions = checkpoint(
        scored.select(
            "fit",
            "dhsid",
            label.alias("label"),
            "split",
            "prediction",
            F.size("logits").alias("n_classes"),
        )
    )
    matrices = confusion_matrix(
        predictions.where(F.col("split") == VALIDATION), F.col("n_classes"), by=["fit"]
    )
    evaluations = write_table(with_accuracy(matrices), f"{output_dir}/evaluations")
    scores = dict.fromkeys(baselines) | dict(
        evaluations.select("fit", "balanced_accuracy").collect()
    )
    return BaselineComparison(
        fits,
        scores,
        bind_to_session(clusters.sparkSession, predictions.drop("n_classes")),
    )


def compare_baselines(
    survey: DataFrame,
    features: DataFrame,
    output_dir: str,
    baselines: Mapping[str, Baseline] = BASELINES,
    n_features: int = N_FEATURES,
    split_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit all baselines on the same stored split of the fully labelled clusters.

    Returns each `fit`'s predictions with its validation `balanced_accuracy`. Confusion matrices are
    written to `evaluations`, and the models and their reports are saved as in `report_convergence`.
    """
    clusters = _split_clusters(
        survey, features, n_features, split_path or f"{output_dir}/split", seed
    )
    comparison = _fit_and_evaluate_baselines(
        clusters, output_dir, baselines, n_features
    )
    balanced_accuracy = first_match(
        (F.col("fit") == name, value) for name, value in comparison.scores.items()
    )
    return comparison.predictions.withColumn(
        "balanced_accuracy", balanced_accuracy.cast("double")
    )


def report_convergence(
    survey: DataFrame,
    features: DataFrame,
    output_dir: str,
    baselines: Mapping[str, Baseline] = BASELINES,
    n_features: int = N_FEATURES,
    split_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit the baselines on the same stored split and report diagnostics to catch fits that did not converge.

    Returns the `convergence` table. For each class with training rows, `coefficients` lists its weights
    followed by its intercept. Models are saved as `models/<fit>` with the same report as metadata.
    """
    clusters = _split_clusters(
        survey, features, n_features, split_path or f"{output_dir}/split", seed
    )
    _fit_baselines(clusters, output_dir, baselines, n_features)
    return read_table(survey.sparkSession, f"{output_dir}/convergence")


def select_best_baseline(
    survey: DataFrame,
    features: DataFrame,
    output_dir: str,
    candidates: Mapping[str, Baseline] = MORTALITY_BASELINES,
    n_features: int = N_FEATURES,
    split_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Save the best candidate as `model`, reload it and score every cluster with features.

    Ties go to the first candidate. `best_fit` and `best_score` give the selected model's name and validation
    balanced accuracy, and `other_score` is the highest score among the remaining candidates.
    """
    spark = survey.sparkSession
    clusters = _split_clusters(
        survey, features, n_features, split_path or f"{output_dir}/split", seed
    )
    fits, scores, _ = _fit_and_evaluate_baselines(
        clusters, output_dir, candidates, n_features
    )
    best = select_best_name(scores)
    runner_up_score = max(
        (value for name, value in scores.items() if name != best and value is not None),
        default=None,
    )
    save_model(
        spark,
        fits[best].model,
        f"{output_dir}/model",
        fit=best,
        balanced_accuracy=scores[best],
        **fits[best].report(),
    )
    samples = clusters.select(
        "dhsid", F.col(candidates[best].label).alias("label"), "features"
    )
    return _score_samples(samples, load_model(spark, f"{output_dir}/model")).select(
        "dhsid",
        "label",
        "prediction",
        F.lit(best).alias("best_fit"),
        F.lit(scores[best]).cast("double").alias("best_score"),
        F.lit(runner_up_score).cast("double").alias("other_score"),
    )


def evaluate_feature_exports(
    survey: DataFrame,
    features: DataFrame,
    exports: Source,
    output_dir: str,
    n_features: int = N_FEATURES,
    test_fraction: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Check whether new feature exports are predictive: attach cluster keys, then fit and test a BMI classifier.

    Returns each sample's `split` and `prediction`, and the `accuracy` on the `test` split.
    """
    network = _build_linear_network(3, n_features)
    ingested = ingest_features(survey.sparkSession, exports, output_dir, n_features)
    labelled = stage(keyed_vectors(survey, features, ingested).dropna(subset=["label"]))
    splits = stage(
        holdout_split(
            labelled, "dhsid", test_fraction, seed, math.ceil, held_out="test"
        ).drop("position")
    )
    samples = labelled.join(splits, "dhsid")
    train_df = with_inputs(samples.where(F.col("split") == TRAIN), network)
    (fit,) = fit_classifiers(train_df, [ClassificationProblem(network)])
    save_model(survey.sparkSession, fit.model, f"{output_dir}/model", **fit.report())
    predictions = write_table(
        _score_samples(samples, fit.model).drop("logits"), f"{output_dir}/predictions"
    )
    test_matrix = confusion_matrix(
        predictions.where(F.col("split") != TRAIN), network.n_outputs
    )
    return predictions.withColumn(
        "accuracy", F.lit(with_accuracy(test_matrix).first().accuracy).cast("double")
    )
