"""Cohort selection and class labelling for survey clusters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.defaults import (
    BMI_COLUMN,
    BMI_THRESHOLDS,
    MORTALITY_COLUMN,
    MORTALITY_THRESHOLDS,
)
from tilevitals.functions.keys import country_from_key, year_from_key
from tilevitals.functions.numeric import bin_by_thresholds
from tilevitals.operators.filters import drop_missing, filter_in, with_key_parts
from tilevitals.operators.joins import get_latest_survey_rows, keep_largest_group
from tilevitals.operators.profiles import label_distribution
from tilevitals.operators.quantiles import approx_quantile_edges, add_quantile_bins
from tilevitals.sources.files import Source
from tilevitals.sources.images import list_images
from tilevitals.sources.store import write_table
from tilevitals.sources.tiles import list_tiles


def select_cohort(
    survey: DataFrame, outcome: str = BMI_COLUMN, countries: Sequence[str] | None = None
) -> DataFrame:
    """Select the survey year with the most rows for each country, adding `country` and `year` columns.

    Rows with a missing outcome are dropped before counting, and ties go to the earliest year. Duplicate
    keys are kept and counted.
    """
    valid_rows = with_key_parts(drop_missing(survey, [outcome])).drop("prefix")
    return keep_largest_group(
        filter_in(valid_rows, "country", countries), "year", by=["country"]
    )


def label_cohort(
    survey: DataFrame,
    outcome: str = BMI_COLUMN,
    n_classes: int = 5,
    countries: Sequence[str] | None = None,
    label: str = "label",
) -> DataFrame:
    """Select the cohort and bin its outcome into equal-frequency classes, pooled across its countries."""
    return add_quantile_bins(
        select_cohort(survey, outcome, countries), {label: outcome}, n_classes
    )


def build_cohort(
    survey: DataFrame,
    output_dir: str,
    outcome: str = BMI_COLUMN,
    n_classes: int = 5,
    countries: Sequence[str] | None = None,
    label: str = "label",
) -> DataFrame:
    """Write the labelled cohort, with all survey columns, to the `cohort` CSV table."""
    cohort = label_cohort(survey, outcome, n_classes, countries, label)
    write_table(cohort, f"{output_dir}/cohort", "csv")
    return cohort


def cohort_class_counts(
    survey: DataFrame,
    outcome: str = BMI_COLUMN,
    n_classes: int = 5,
    label: str = "label",
) -> DataFrame:
    """Compute the count `n` and `share` of each pooled class within each country's cohort."""
    return label_distribution(
        label_cohort(survey, outcome, n_classes, label=label),
        label,
        by=["country", "year"],
    )


def approx_label_cohort(
    survey: DataFrame,
    output_dir: str,
    outcome: str = BMI_COLUMN,
    n_classes: int = 5,
    label: str = "label",
) -> DataFrame:
    """Label the cohort using approximate quantiles (one scan, no sort) and write them to the `edges` table."""
    cohort = select_cohort(survey, outcome)
    edges = write_table(
        approx_quantile_edges(cohort, outcome, n_classes), f"{output_dir}/edges"
    )
    return cohort.withColumn(
        label,
        bin_by_thresholds(outcome, sorted(row.edge for row in edges.take(n_classes))),
    )


def compute_outcome_labels(survey: DataFrame) -> DataFrame:
    """Compute three-class and quintile labels for BMI and child mortality from each cluster's latest row."""
    clusters = get_latest_survey_rows(
        survey, [BMI_COLUMN, MORTALITY_COLUMN]
    ).withColumns(
        {
            "bmi_class": bin_by_thresholds(BMI_COLUMN, BMI_THRESHOLDS),
            "mortality_class": bin_by_thresholds(
                MORTALITY_COLUMN, MORTALITY_THRESHOLDS
            ),
        }
    )
    return add_quantile_bins(
        clusters, {"bmi_quintile": BMI_COLUMN, "mortality_quintile": MORTALITY_COLUMN}
    ).drop(BMI_COLUMN, MORTALITY_COLUMN)


def build_label_table(survey: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of `compute_outcome_labels` to the `labels` table."""
    return write_table(compute_outcome_labels(survey), f"{output_dir}/labels")


def compute_input_coverage(
    survey: DataFrame, tiles: Source, images: Source, features: DataFrame
) -> DataFrame:
    """Count the cohort clusters in each country that have a tile, an image and location features.

    Only file names and keys are checked, not contents. The keys of all four inputs are tagged, unioned
    and grouped once to avoid three joins.
    """
    spark = survey.sparkSession
    inputs = {
        "cohort": select_cohort(survey),
        "tile": list_tiles(spark, tiles),
        "image": list_images(spark, images),
        "features": features,
    }
    key_dfs = [
        df.select("dhsid", F.lit(name).alias("input")) for name, df in inputs.items()
    ]
    tagged_keys = reduce(DataFrame.union, key_dfs)
    clusters = tagged_keys.groupBy("dhsid").agg(
        *[F.bool_or(F.col("input") == name).alias(name) for name in inputs]
    )
    has_tile = F.col("tile")
    has_image = F.col("image")
    has_features = F.col("features")
    return (
        clusters.where("cohort")
        .groupBy(
            country_from_key("dhsid").alias("country"),
            year_from_key("dhsid").alias("year"),
        )
        .agg(
            F.count("*").alias("n_clusters"),
            F.count_if(has_tile).alias("with_tile"),
            F.count_if(has_image).alias("with_image"),
            F.count_if(has_features).alias("with_features"),
            F.count_if(has_image & has_features).alias("with_both"),
            F.count_if(~(has_tile | has_image | has_features)).alias("with_nothing"),
        )
    )
