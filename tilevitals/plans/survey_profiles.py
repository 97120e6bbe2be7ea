"""Survey profiling: counts, ranges, distributions and map layers. Rows are not deduplicated by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilevitals.defaults import (
    BMI_COLUMN,
    MORTALITY_COLUMN,
    MORTALITY_THRESHOLDS,
    OUTCOME_COLUMNS,
    VACCINATION_COLUMN,
)
from tilevitals.functions.keys import country_from_key
from tilevitals.functions.numeric import (
    bin_by_thresholds,
    clip_upper,
    is_finite,
    is_present,
    nan_to_null,
)
from tilevitals.operators.filters import (
    drop_missing,
    drop_zero_rows,
    filter_above,
    filter_in,
    select_for_export,
    with_key_parts,
)
from tilevitals.operators.histograms import (
    geo_grid,
    geo_points,
    grouped_histogram,
    histogram,
    joint_histogram,
)
from tilevitals.operators.joins import keep_largest_group
from tilevitals.operators.profiles import (
    label_distribution,
    explode_scopes,
    value_range,
)
from tilevitals.operators.quantiles import approx_quantile_edges

HIGH_MORTALITY_THRESHOLD = 35.0
# Cap BMI on maps so that a few outlier clusters do not dominate the colour scale.
BMI_CAP = 35.0


def compute_survey_sizes(survey: DataFrame, outcome: str = BMI_COLUMN) -> DataFrame:
    """Count rows, clusters and non-missing outcomes per country and year. `is_busiest` flags the cohort's years."""
    counts = (
        drop_missing(with_key_parts(survey), ["country", "year"])
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("dhsid").alias("n_clusters"),
            F.count_if(is_present(outcome)).alias("n_measured"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("n_measured"), "year")
    )
    return counts.withColumn("is_busiest", (rank == 1) & (F.col("n_measured") > 0))


def compute_mortality_profile(
    survey: DataFrame,
    countries: Sequence[str] | None = None,
    thresholds: Sequence[float] = MORTALITY_THRESHOLDS,
) -> DataFrame:
    """Return the count and share of each `mortality_class` in each country's survey year with the most rows."""
    filtered_df = filter_in(
        survey.withColumn("country", country_from_key("dhsid")), "country", countries
    )
    largest_year_df = keep_largest_group(filtered_df, "dhsyear", by=["country"])
    binned_df = largest_year_df.withColumn(
        "mortality_class", bin_by_thresholds(MORTALITY_COLUMN, thresholds)
    )
    return label_distribution(binned_df, "mortality_class", by=["country", "dhsyear"])


def filter_high_mortality(
    survey: DataFrame, threshold: float = HIGH_MORTALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose under-five mortality rate exceeds the threshold."""
    columns = ["row_id", "dhsid", "urban_rura", "latnum", "longnum", MORTALITY_COLUMN]
    return select_for_export(filter_above(survey, MORTALITY_COLUMN, threshold), columns)


def _unpivot_outcomes_by_scope(survey: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    return survey.select(explode_scopes(country_from_key("dhsid")), *outcomes).unpivot(
        "scope", list(outcomes), "outcome", "value"
    )


def outcome_ranges(
    survey: DataFrame, outcomes: Sequence[str] = OUTCOME_COLUMNS
) -> DataFrame:
    """Profile each outcome's range and missing values, per country and for the `all` scope, in a single scan."""
    return value_range(
        _unpivot_outcomes_by_scope(survey, outcomes), "value", by=["scope", "outcome"]
    )


def approx_outcome_edges(
    survey: DataFrame,
    outcomes: Sequence[str] = (BMI_COLUMN, MORTALITY_COLUMN),
    q: int = 5,
) -> DataFrame:
    """Approximate the inner quantile edges of each outcome's finite values, per country and for the `all` scope."""
    return approx_quantile_edges(
        _unpivot_outcomes_by_scope(survey, outcomes).where(is_finite("value")),
        "value",
        q,
        by=["scope", "outcome"],
    )


def mortality_histograms(survey: DataFrame) -> DataFrame:
    """Compute child mortality histograms with 20 bins over the data range and 30 bins from 0 to 50."""
    data_range_hist = histogram(survey, MORTALITY_COLUMN, bins=20).select(
        F.lit("data_range").alias("layout"), "*"
    )
    return data_range_hist.union(
        histogram(survey, MORTALITY_COLUMN, bins=30, bounds=(0.0, 50.0)).select(
            F.lit("fixed_range"), "*"
        )
    )


def mortality_histograms_by_setting(
    survey: DataFrame, bins: int = 10, upper_bound: float = 40.0
) -> DataFrame:
    """Compute child mortality histograms for rural and urban clusters using shared bins."""
    return grouped_histogram(
        survey, MORTALITY_COLUMN, "urban_rura", ["R", "U"], bins, (0.0, upper_bound)
    )


def vaccination_mortality_histogram(survey: DataFrame, bins: int = 20) -> DataFrame:
    """Compute joint and marginal histograms of the vaccination and mortality rates.

    Rows where either rate is zero are excluded because zero is often a placeholder.
    """
    joint_hist = joint_histogram(
        drop_zero_rows(survey, [VACCINATION_COLUMN, MORTALITY_COLUMN]),
        VACCINATION_COLUMN,
        MORTALITY_COLUMN,
        bins,
    )
    return joint_hist.withColumnsRenamed(
        {"x_bin": "vaccination_bin", "y_bin": "mortality_bin"}
    )


def build_map_points(survey: DataFrame, bmi_cap: float = BMI_CAP) -> DataFrame:
    """Return one map point per geolocated row, with its child mortality and capped BMI."""
    outcomes = [
        nan_to_null(MORTALITY_COLUMN).alias(MORTALITY_COLUMN),
        clip_upper(BMI_COLUMN, bmi_cap).alias("bmi_capped"),
    ]
    return geo_points(survey, "longnum", "latnum").select(
        "row_id", "dhsid", "lon", "lat", *outcomes
    )


def build_map_grid(
    survey: DataFrame, cell_size: float = 0.5, bmi_cap: float = BMI_CAP
) -> DataFrame:
    """Average child mortality and capped BMI per grid cell, so the layer's size stays bounded as the survey grows."""
    means = {
        "mean_mortality": nan_to_null(MORTALITY_COLUMN),
        "mean_bmi_capped": clip_upper(BMI_COLUMN, bmi_cap),
    }
    return geo_grid(survey, "longnum", "latnum", means, cell_size)
