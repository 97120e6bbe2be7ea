"""Command-line interface for the main jobs: `python -m tilevitals <command> --help`.

An input can be a raw file or directory, a Parquet table (a path ending in `.parquet`), or a table
or manifest written by an earlier job.
"""

import argparse
import importlib
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tilevitals import defaults
from tilevitals.models.backbones import Backbone
from tilevitals.models.checkpoints import load_model
from tilevitals.operators.profiles import count_by
from tilevitals.operators.tensors import PreprocessConfig
from tilevitals.plans import (
    baselines,
    cohort,
    comparisons,
    experiments,
    explanations,
    features,
    inference,
    log_reports,
    study,
    tiles,
)
from tilevitals.plans.datasets import TargetSpec
from tilevitals.session import build_session
from tilevitals.sources.features import pack_features, read_keyed_features
from tilevitals.sources.files import Source
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.sources.manifest import Manifest
from tilevitals.sources.scratch import stage
from tilevitals.sources.store import (
    get_current_version,
    has_complete_version,
    probe_complete_version,
    read_table,
    list_versions,
    write_table,
)
from tilevitals.sources.survey import ingest_survey

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

# Tables in which jobs report rejected or skipped records.
REPORT_TABLES = (
    "rejected_lines",
    "quarantine",
    "skipped",
    "left_out",
    "unreadable_matrices",
)

TRAINING_OPTIONS = {
    "epochs": {"type": int, "help": "networks: passes over the training samples"},
    "batch-size": {"type": int, "help": "networks: samples per step"},
    "learning-rate": {"type": float, "help": "networks: the rate at the first step"},
    "replicas": {"type": int, "help": "networks: tasks that learn at once"},
    "validate-every": {
        "type": int,
        "help": "networks: steps between validations; by default one per epoch",
    },
    "reshuffle": {
        "action": "store_const",
        "const": True,
        "help": "networks: mix all samples anew in each epoch",
    },
    "c": {
        "type": float,
        "help": "linear classifier: weight of the loss against the penalty",
    },
    "ridges": {
        "type": float,
        "nargs": "+",
        "help": "linear regressor: the penalties to choose from",
    },
    "max-iter": {"type": int, "help": "linear models: limit of iterations"},
    "tol": {
        "type": float,
        "help": "linear models: the gradient that counts as converged",
    },
}
OPTIONS = {
    "out": {"help": "folder for the job's outputs"},
    "folder": {"help": "folder of raw files to list"},
    "survey": {"help": "survey CSV file, folder of deliveries, or table"},
    "tiles": {
        "help": "folder with one subfolder of TFRecord files per survey, or its file table"
    },
    "images": {
        "help": "folder of <dhsid>.npy files, its file table, or a stored image table"
    },
    "embeddings": {
        "help": "table of file_name and embedding, to train on instead of images"
    },
    "captured": {"help": "the table `outputs` of the capture command"},
    "features": {
        "help": "keyed location-feature CSV, a table, or `keyed_features` of the key-features command"
    },
    "exports": {
        "help": "folder of unkeyed location-feature CSV files, or its file table"
    },
    "results": {
        "help": "folder with one subfolder of run logs per model, or its file table"
    },
    "saved-model": {"help": "the `model` folder of an experiment"},
    "experiments": {"nargs": "+", "help": "output folders of experiments"},
    "backbone": {"help": "ONNX file of a pretrained network"},
    "split": {"help": "where a split shared between runs is, or is to be, stored"},
    "tables": {"help": "folder of the <name>.parquet tables"},
    "name": {"help": "a function of tilevitals.queries, such as survey.outcome_ranges"},
    "outcome": {"default": defaults.BMI_COLUMN, "help": "survey column to predict"},
    "classes": {
        "type": int,
        "help": "number of classes: 5 for a cohort or study, else 3; 1 for regression",
    },
    "countries": {"nargs": "+", "help": "two-letter codes; all by default"},
    "model": {"choices": experiments.MODEL_KINDS, "default": "linear"},
    "with-country": {"action": "store_true", "help": "learn a vector per country"},
    "crop": {
        "action": "store_true",
        "help": "crop images, at random in training, instead of stretching them",
    },
    "tile-side": {"type": int, "default": defaults.TILE_SIZE},
    "input-side": {"type": int, "default": defaults.INPUT_SIZE},
    "n-features": {"type": int, "default": defaults.N_FEATURES},
    "embedding-width": {"type": int, "default": defaults.EMBEDDING_WIDTH},
    "folds": {"type": int, "default": 5},
    "seed": {"type": int, "default": defaults.SEED},
    **TRAINING_OPTIONS,
}


def _source(spark: SparkSession, path: str) -> Source:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    if has_complete_version(spark, f"{path}/changes"):
        return KeyedTable.open(spark, path).read()
    if not probe_complete_version(spark, path):
        return path
    is_manifest = "root" in get_current_version(spark, path).details()
    return (
        Manifest.open(spark, path).listing() if is_manifest else read_table(spark, path)
    )


def _load_survey(spark: SparkSession, args: Arguments) -> DataFrame:
    source = _source(spark, args.survey)
    extra_columns = [args.outcome] if "outcome" in args else []
    return (
        source
        if isinstance(source, DataFrame)
        else ingest_survey(spark, source, args.out, extra_columns)
    )


def _load_features(spark: SparkSession, args: Arguments) -> DataFrame:
    source = _source(spark, args.features)
    if not isinstance(source, DataFrame):
        return read_keyed_features(spark, source, args.n_features)
    if "features" in source.columns:
        return source
    return stage(pack_features(source.where("same_place"), "position", args.n_features))


def _run_list(spark: SparkSession, args: Arguments) -> DataFrame:
    """Index a directory into the `files` manifest, which other commands accept in its place; rerun to refresh."""
    manifest = Manifest(spark, f"{args.out}/files", args.folder)
    manifest.refresh()
    return manifest.listing().files


def _run_cohort(spark: SparkSession, args: Arguments) -> DataFrame:
    """Select the year with the best coverage for each country and bin the outcome into classes."""
    return cohort.build_cohort(
        _load_survey(spark, args),
        args.out,
        args.outcome.lower(),
        args.classes or 5,
        args.countries,
    )


def _run_audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report validation errors for each tile file."""
    return write_table(
        tiles.audit_tiles(spark, _source(spark, args.tiles), args.tile_side),
        f"{args.out}/audit",
    )


def _run_convert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert the cohort's tiles to one .npy image per cluster."""
    tile_source = _source(spark, args.tiles)
    return tiles.convert_tiles(
        _load_survey(spark, args),
        tile_source,
        args.out,
        args.tile_side,
        args.outcome.lower(),
    )


def _run_key_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Assign cluster keys to exported location features."""
    exports = _source(spark, args.exports)
    return features.assign_export_keys(
        _load_survey(spark, args),
        _load_features(spark, args),
        exports,
        args.out,
        args.n_features,
    )


def _target(args: Arguments, default_n_classes: int = 3) -> TargetSpec:
    return TargetSpec(
        args.outcome.lower(),
        None if args.classes == 1 else args.classes or default_n_classes,
    )


def _with_training_options(
    experiment: experiments.Experiment, args: Arguments
) -> experiments.Experiment:
    fields = [option.replace("-", "_") for option in TRAINING_OPTIONS]
    overrides = {
        name: getattr(args, name) for name in fields if getattr(args, name) is not None
    }
    if unsupported_flags := [
        f"--{name.replace('_', '-')}"
        for name in overrides
        if not hasattr(experiment.method, name)
    ]:
        raise SystemExit(f"This model has no use for {', '.join(unsupported_flags)}")
    return replace(experiment, training=replace(experiment.method, **overrides))


def _run_experiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and validate a model on images or embeddings; fine-tune a --saved-model or freeze a --backbone."""
    if bool(args.images) == bool(args.embeddings) or bool(args.saved_model) + bool(
        args.backbone
    ) > bool(args.images):
        raise SystemExit(
            "Give either --images, with at most one of --saved-model and --backbone, or --embeddings"
        )
    input_settings = (
        PreprocessConfig(args.input_side, args.crop),
        args.embedding_width,
        args.n_features,
    )
    experiment = experiments.Experiment(
        args.model, _target(args), args.with_country, *input_settings, seed=args.seed
    )
    experiment = _with_training_options(experiment, args)
    common_args = (
        _load_survey(spark, args),
        args.out,
        experiment,
        args.features and _load_features(spark, args),
        args.split,
    )
    if args.embeddings:
        return experiments.run_embedding_experiment(
            _source(spark, args.embeddings), *common_args
        )
    if args.backbone:
        backbone = Backbone(args.backbone, experiment.preparation)
        return experiments.run_backbone_experiment(
            backbone, _source(spark, args.images), *common_args
        )
    pretrained = args.saved_model and load_model(spark, args.saved_model)
    return experiments.run_image_experiment(
        _source(spark, args.images), *common_args, pretrained
    )


def _run_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the end-to-end pipeline: build the cohort, convert its tiles and train a classifier on them."""
    preprocess_config = PreprocessConfig(args.input_side, args.crop)
    experiment = experiments.Experiment(
        args.model, _target(args, 5), preparation=preprocess_config, seed=args.seed
    )
    inputs = _load_survey(spark, args), _source(spark, args.tiles)
    return study.run_study(
        *inputs,
        args.out,
        _with_training_options(experiment, args),
        args.tile_side,
        args.split,
    )


def _run_compare_inputs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure the effect of adding country and location features to image embeddings."""
    input_dims = {
        "embedding_width": args.embedding_width,
        "n_features": args.n_features,
    }
    variants = comparisons.build_input_variants(
        experiments.Experiment("head", _target(args), seed=args.seed, **input_dims)
    )
    inputs = (
        _source(spark, args.embeddings),
        _load_survey(spark, args),
        _load_features(spark, args),
    )
    comparisons.compare_inputs(*inputs, args.out, variants, args.split)
    return read_table(spark, f"{args.out}/comparison")


def _run_cross_validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Select the ridge penalty of a linear regressor on pixels by cross-validation."""
    settings = replace(
        experiments.LINEAR_REGRESSORS,
        ridges=args.ridges or experiments.LINEAR_REGRESSORS.ridges,
    )
    inputs = (
        _source(spark, args.images),
        _load_survey(spark, args),
        args.out,
        args.outcome.lower(),
    )
    return comparisons.cross_validate_pixels(
        *inputs, PreprocessConfig(args.input_side), settings, args.folds, args.seed
    )


def _run_compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the validation metrics of completed experiments."""
    return write_table(
        experiments.compare_experiments(spark, args.experiments),
        f"{args.out}/comparison",
    )


def _run_baselines(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and compare the logistic regression baselines on location features."""
    inputs = _load_survey(spark, args), _load_features(spark, args)
    return baselines.compare_baselines(
        *inputs, args.out, n_features=args.n_features, split_path=args.split
    )


def _run_score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score every image with a saved model."""
    model = load_model(spark, args.saved_model)
    features_df = args.features and _load_features(spark, args)
    return inference.score_images(
        spark, _source(spark, args.images), model, args.out, features_df
    )


def _run_embed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Embed new and changed images with a --saved-model or a --backbone; rerun to resume."""
    if bool(args.saved_model) == bool(args.backbone):
        raise SystemExit("Give either --saved-model or --backbone")
    images = _source(spark, args.images)
    preprocess_config = PreprocessConfig(args.input_side, args.crop)
    if args.backbone:
        return inference.embed_with_backbone(
            spark, images, Backbone(args.backbone, preprocess_config), args.out
        )
    return inference.embed_images(
        spark, images, load_model(spark, args.saved_model), args.out
    )


def _run_saliency(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute a saliency map for every image with a saved model."""
    return explanations.compute_saliency_maps(
        spark,
        _source(spark, args.images),
        load_model(spark, args.saved_model),
        args.out,
    )


def _run_capture(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a pretrained backbone's logits, embeddings and attention for every image."""
    backbone = Backbone(args.backbone, PreprocessConfig(args.input_side, args.crop))
    return inference.extract_backbone_outputs(
        spark, _source(spark, args.images), backbone, args.out
    )


def _run_overlays(spark: SparkSession, args: Arguments) -> DataFrame:
    """Render an attention overlay for every image from its captured attention weights."""
    attention_df = inference.explode_attention(read_table(spark, args.captured))
    return explanations.overlay_attention(
        attention_df, _source(spark, args.images), args.out
    )


def _run_explain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Render attention overlays with a pretrained transformer without storing the attention weights."""
    backbone = Backbone(args.backbone, PreprocessConfig(args.input_side))
    return explanations.explain_backbone(
        spark, _source(spark, args.images), backbone, args.out
    )


def _run_leaderboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find each logged run's best accuracy and balanced accuracy."""
    return log_reports.leaderboard(spark, _source(spark, args.results), args.out)


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a directory of tables and write its result."""
    module_name, _, query_name = args.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"tilevitals.queries.{module_name}"), query_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"There is no query {args.name}") from None
    return write_table(query(spark, args.tables), f"{args.out}/{query_name}")


# Command name -> (handler, required options, optional options).
COMMANDS: dict[str, tuple[Command, str, str]] = {
    "list": (_run_list, "folder", ""),
    "cohort": (_run_cohort, "survey", "outcome classes countries"),
    "audit": (_run_audit, "tiles", "tile-side"),
    "convert": (_run_convert, "survey tiles", "outcome tile-side"),
    "key-features": (_run_key_features, "survey features exports", "n-features"),
    "experiment": (
        _run_experiment,
        "survey",
        "images embeddings features saved-model backbone split outcome classes model with-country crop input-side "
        f"n-features embedding-width seed {' '.join(TRAINING_OPTIONS)}",
    ),
    "study": (
        _run_study,
        "survey tiles",
        f"split outcome classes model crop tile-side input-side seed {' '.join(TRAINING_OPTIONS)}",
    ),
    "compare": (_run_compare, "experiments", ""),
    "compare-inputs": (
        _run_compare_inputs,
        "survey embeddings features",
        "split outcome classes n-features embedding-width seed",
    ),
    "cross-validate": (
        _run_cross_validate,
        "survey images",
        "outcome input-side ridges folds seed",
    ),
    "baselines": (_run_baselines, "survey features", "split n-features"),
    "score": (_run_score, "images saved-model", "features n-features"),
    "embed": (_run_embed, "images", "saved-model backbone input-side crop"),
    "saliency": (_run_saliency, "images saved-model", ""),
    "capture": (_run_capture, "images backbone", "input-side crop"),
    "overlays": (_run_overlays, "images captured", ""),
    "explain": (_run_explain, "images backbone", "input-side"),
    "leaderboard": (_run_leaderboard, "results", ""),
    "query": (_run_query, "name tables", ""),
}


def parse_args(argv: Sequence[str] | None = None) -> Arguments:
    parser = argparse.ArgumentParser("tilevitals", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*required.split(), "out"]:
            subparser.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, preview its result without array or struct columns, and count excluded records by reason."""
    args, spark = parse_args(argv), build_session()
    previous_versions = {
        path: next(list_versions(spark, path), None)
        for path in (f"{args.out}/{name}" for name in REPORT_TABLES)
    }
    result_df = args.run(spark, args)
    result_df.select(
        *[
            name
            for name, dtype in result_df.dtypes
            if not dtype.startswith(("array", "struct"))
        ]
    ).show(10, False)
    for path, version in previous_versions.items():
        if next(list_versions(spark, path), None) != version:
            for reason, count in sorted(
                count_by(read_table(spark, path), ["reason"]).collect()
            ):
                print(f"{path}: {count} {reason}")
