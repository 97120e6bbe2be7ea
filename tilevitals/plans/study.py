"""End-to-end study pipeline, from survey data and raw tiles to a validated classifier."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tilevitals.defaults import BMI_COLUMN, TILE_SIZE
from tilevitals.plans.cohort import build_cohort
from tilevitals.plans.datasets import TargetSpec
from tilevitals.plans.experiments import Experiment, run_image_experiment
from tilevitals.plans.tiles import convert_tiles
from tilevitals.sources.files import Source
from tilevitals.sources.store import read_table


def run_study(
    survey: DataFrame,
    tiles: Source,
    output_dir: str,
    experiment: Experiment = Experiment(target=TargetSpec(BMI_COLUMN, 5)),
    tile_size: int = TILE_SIZE,
    split_path: str | None = None,
) -> DataFrame:
    """Build the cohort, convert its tiles, and run the experiment with image pixels as the only model input.

    The target outcome is binned into equal-frequency classes over the whole cohort, including clusters without
    a tile. Each cluster is labelled with the class of its last cohort row. The outputs of `build_cohort`,
    `convert_tiles` and the experiment are written to `output_dir`. Training uses the converted images directly
    instead of re-reading the written files.

    Returns the experiment results joined with each image's tile `path` and `pixel_sum`.
    """
    outcome = experiment.target.outcome
    n_classes = experiment.target.n_classes
    if n_classes is None or experiment.target.limits:
        raise ValueError(
            "A study cuts its outcome at the cohort's quantiles; give a number of classes and no limits"
        )
    class_target = TargetSpec(f"{outcome}_class", n_classes)
    cohort = build_cohort(
        survey, output_dir, outcome, n_classes, label=class_target.outcome
    )
    images = convert_tiles(survey, tiles, output_dir, tile_size, outcome)
    results = run_image_experiment(
        images,
        cohort,
        output_dir,
        replace(experiment, target=class_target),
        split_path=split_path,
    )
    manifest = read_table(survey.sparkSession, f"{output_dir}/manifest")
    return manifest.select("dhsid", "path", "pixel_sum").join(results, "dhsid")
