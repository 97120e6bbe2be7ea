"""Model comparison jobs that fit several models concurrently on the same samples so their scores are comparable."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.defaults import BMI_COLUMN, SEED
from tilevitals.functions.columns import first_match, literal_array
from tilevitals.models.checkpoints import load_model_metadata, save_model
from tilevitals.models.design import Design, write_design
from tilevitals.models.linear import (
    FitResult,
    LeastSquaresConfig,
    LogisticConfig,
    fit_regressors,
)
from tilevitals.models.network import Model, Network
from tilevitals.operators.evaluation import correlation, mean_squared_error
from tilevitals.operators.joins import broadcast_if_small, fetch_features, lookup_join
from tilevitals.operators.splits import assign_folds
from tilevitals.operators.tensors import PreprocessConfig
from tilevitals.plans.datasets import TargetSpec, label_inputs, validate_embeddings
from tilevitals.plans.experiments import (
    LINEAR_REGRESSORS,
    Experiment,
    choose_samples,
    train_and_score,
)
from tilevitals.session import with_small_batches, bind_to_session, run_concurrently
from tilevitals.sources.files import Source
from tilevitals.sources.images import open_images
from tilevitals.sources.scratch import checkpoint, compact_partitions, stage_temporarily
from tilevitals.sources.store import read_table, write_table


class ExperimentVariant(NamedTuple):
    """An experiment and the inputs it uses: the embedding, the location features or both."""

    experiment: Experiment
    with_embedding: bool = True
    with_features: bool = False


def build_input_variants(
    base: Experiment = Experiment("head"),
) -> dict[str, ExperimentVariant]:
    """Build linear image-only and location-only variants, plus image + country and image + location using `base`."""
    linear = replace(base, model="linear", with_country=False, training=None)
    location_only = replace(
        linear, training=LogisticConfig(tol=1e-6), class_weight="balanced"
    )
    return {
        "image": ExperimentVariant(linear),
        "image_country": ExperimentVariant(replace(base, with_country=True)),
        "image_location": ExperimentVariant(base, with_features=True),
        "location": ExperimentVariant(
            location_only, with_embedding=False, with_features=True
        ),
    }


def compare_inputs(
    embeddings: DataFrame,
    survey: DataFrame,
    features: DataFrame,
    output_dir: str,
    variants: Mapping[str, ExperimentVariant] = build_input_variants(),
    split_path: str | None = None,
) -> DataFrame:
    """Train classifiers concurrently on a shared split of the samples that have both an embedding and features.

    Returns each `model`'s predictions with its validation `balanced_accuracy`, its `gain` over the first variant
    and its `rank` (ties share a rank). `left_out` and `split` are written once, and each experiment is saved under
    `models`. The confusion matrix and scores of each saved model are written to `comparison`.
    """
    spark = survey.sparkSession
    shared_config = _validate_shared_config(variants)
    inputs = validate_embeddings(embeddings, shared_config.embedding_width)
    sample_index = choose_samples(
        inputs.drop("embedding"),
        survey,
        features,
        output_dir,
        split_path,
        shared_config,
    )

    def run_variant(name: str, samples_with_features: DataFrame) -> DataFrame:
        experiment, with_embedding, with_features = variants[name]
        network = Network(
            experiment.model,
            embedding_width=shared_config.embedding_width * with_embedding,
        )
        variant_inputs = inputs.select("file_name", *["embedding"] * with_embedding)
        samples = samples_with_features if with_features else sample_index
        scored = train_and_score(
            variant_inputs, samples, network, f"{output_dir}/models/{name}", experiment
        )
        return scored.select(
            F.lit(name).alias("model"),
            "file_name",
            "dhsid",
            "label",
            "split",
            "logits",
            "prediction",
        )

    with stage_temporarily(
        fetch_features(sample_index, features)
    ) as samples_with_features:
        predictions = run_concurrently(
            spark,
            [partial(run_variant, name, samples_with_features) for name in variants],
        )

    metadata = {
        name: load_model_metadata(spark, f"{output_dir}/models/{name}/model")
        for name in variants
    }
    scores = [
        F.lit(entry["balanced_accuracy"]).cast("double") for entry in metadata.values()
    ]
    model_score = first_match(
        (F.col("model") == name, score) for name, score in zip(variants, scores)
    )
    ranking_cols = {
        "gain": model_score - scores[0],
        "rank": 1 + sum((score > model_score).cast("int") for score in scores),
    }

    def load_evaluation(name: str) -> DataFrame:
        evaluations = read_table(spark, f"{output_dir}/models/{name}/evaluations").drop(
            "saved"
        )
        return evaluations.where(F.col("eval_no") == metadata[name]["eval_no"]).select(
            F.lit(name).alias("model"), "*"
        )

    evaluations = reduce(DataFrame.union, map(load_evaluation, variants))
    write_table(
        compact_partitions(evaluations.withColumns(ranking_cols)),
        f"{output_dir}/comparison",
    )
    return reduce(DataFrame.union, predictions).withColumns(
        {"balanced_accuracy": model_score, **ranking_cols}
    )


def _validate_shared_config(variants: Mapping[str, ExperimentVariant]) -> Experiment:
    """Check that all variants share a classification target and sample and split settings; return the first experiment."""
    first, *others = (variant.experiment for variant in variants.values())
    for field in (
        "target",
        "embedding_width",
        "n_features",
        "validation_fraction",
        "seed",
    ):
        if any(getattr(other, field) != getattr(first, field) for other in others):
            raise ValueError(f"Models that are compared must have the same {field}")
    if first.target.n_classes is None:
        raise ValueError(
            "Inputs are compared by balanced accuracy, so the target must have classes"
        )
    return first


def cross_validate_pixels(
    images: Source,
    survey: DataFrame,
    output_dir: str,
    outcome: str = BMI_COLUMN,
    preparation: PreprocessConfig = PreprocessConfig(),
    settings: LeastSquaresConfig = LINEAR_REGRESSORS,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Tune the ridge penalty of a linear pixel regressor with `cross_validate`, resizing each image only once.

    Folds are grouped by cluster to prevent target leakage. The preprocessed samples are written to the `design`
    table for reuse with other penalties, and excluded files are listed in `left_out`.
    """
    network = Network("linear", 1, image=preparation)
    inputs = open_images(survey.sparkSession, images)
    files = checkpoint(
        compact_partitions(
            label_inputs(inputs.drop("image"), survey, TargetSpec(outcome, None))
        )
    )
    write_table(
        files.where(F.col("reason").isNotNull()).select("file_name", "reason"),
        f"{output_dir}/left_out",
    )
    valid_files = files.where(F.col("reason").isNull()).select(
        "file_name", "dhsid", "label"
    )
    sample_index = lookup_join(
        valid_files, assign_folds(valid_files, "dhsid", n_folds, seed), "dhsid"
    )
    samples = inputs.select("file_name", "image").join(
        broadcast_if_small(sample_index), "file_name"
    )
    return cross_validate(
        write_design(samples, network, f"{output_dir}/design", "fold"),
        network,
        output_dir,
        settings,
        n_folds,
    )


def cross_validate(
    design: Design,
    network: Network,
    output_dir: str,
    settings: LeastSquaresConfig,
    n_folds: int,
) -> DataFrame:
    """Run k-fold cross-validation on a design matrix with 0-based folds, fitting the folds concurrently.

    Returns each sample's out-of-fold `prediction` for each `ridge`, with that penalty's `mse` and `correlation` over
    all samples. The first penalty with the lowest MSE is flagged `is_best`, and its fit on all samples is saved as
    `model`. Per-fold metrics are written to `evaluations`.
    """
    spark = design.blocks.sparkSession
    ridges = [float(ridge) for ridge in settings.ridges]
    design = Design(with_small_batches(design.blocks))
    train_sets = [*(design.without(fold) for fold in range(n_folds)), design]
    *fold_fits, full_fits = run_concurrently(
        spark, [partial(fit_regressors, data, network, settings) for data in train_sets]
    )

    def score_fold(fold: int, fits: list[FitResult]) -> DataFrame:
        weights = {
            name: np.concatenate([fit.model.weights[name] for fit in fits])
            for name in network.shapes()
        }
        return (
            design.only(fold)
            .score(Model(replace(network, n_outputs=len(fits)), weights))
            .drop("prediction")
        )

    scored = reduce(DataFrame.union, starmap(score_fold, enumerate(fold_fits)))
    ridge_predictions = F.inline(
        F.arrays_zip(literal_array(ridges, "double"), "logits")
    ).alias("ridge", "prediction")
    stored = write_table(
        compact_partitions(scored.select("*", ridge_predictions).drop("logits")),
        f"{output_dir}/predictions",
    )
    predictions = bind_to_session(spark, stored)
    eval_cols = ("label", "prediction")
    metrics = mean_squared_error(*eval_cols).alias("mse"), correlation(
        *eval_cols
    ).alias("correlation")
    write_table(
        predictions.groupBy("ridge", "fold").agg(F.count("*").alias("n"), *metrics),
        f"{output_dir}/evaluations",
    )

    metrics_by_ridge = {
        row.ridge: row for row in predictions.groupBy("ridge").agg(*metrics).collect()
    }
    best_ridge = min(
        ridges, key=lambda ridge: metrics_by_ridge[ridge].mse if metrics_by_ridge else 0
    )
    best_fit = full_fits[ridges.index(best_ridge)]
    save_model(spark, best_fit.model, f"{output_dir}/model", **best_fit.report())
    scores = spark.createDataFrame(
        list(metrics_by_ridge.values()), "ridge double, mse double, correlation double"
    )
    return predictions.join(F.broadcast(scores), "ridge").withColumn(
        "is_best", F.col("ridge") == best_ridge
    )
