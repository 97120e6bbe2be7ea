"""Survey queries: ingestion, cohorts, labels and profiling."""

from pyspark.sql import DataFrame, SparkSession

from tilevitals.plans import cohort, survey, survey_profiles
from tilevitals.queries.tables import load_csv_files, table
from tilevitals.sources.scratch import new_scratch_path
from tilevitals.sources.survey import SURVEY_TYPES

STUDY_REGION = ("XA", "XB", "XD", "XF", "XH", "QM", "QR", "QT")
COHORT_COLUMNS = ("row_id", "dhsid", "country", "year", "mean_bmi", "bmi_quintile")


def _load_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "survey_clusters")


def ingest_survey_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the survey CSV deliveries into typed rows and quarantine invalid lines."""
    deliveries = load_csv_files(spark, data_dir, "surveys")
    return survey.ingest_survey(
        spark, deliveries, new_scratch_path(spark, "survey-lines")
    ).drop("modified_at")


def upsert_survey_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the survey table, upsert the deliveries and return the action taken for each cluster."""
    output_dir = new_scratch_path(spark, "survey-store")
    survey_table = survey.init_survey_table(
        _load_survey(spark, data_dir), f"{output_dir}/survey"
    )
    key_col, *value_cols = SURVEY_TYPES
    return survey.upsert_deliveries(
        survey_table, load_csv_files(spark, data_dir, "surveys"), output_dir
    ).select(key_col, "action", *value_cols)


def export_cluster_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rounded coordinates used to request location features."""
    return survey.export_coordinates(
        _load_survey(spark, data_dir), new_scratch_path(spark, "coordinates")
    )


def index_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cluster keys and encode their countries as numeric indices for modelling."""
    indexed = survey.index_countries(_load_survey(spark, data_dir))
    return indexed.select(
        "row_id", "country", "prefix", "year", "country_code", "country_index"
    )


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort from each country's best-covered year, with BMI quintiles pooled across countries."""
    cohort_df = cohort.build_cohort(
        _load_survey(spark, data_dir),
        new_scratch_path(spark, "cohort"),
        label="bmi_quintile",
    )
    return cohort_df.select(*COHORT_COLUMNS)


def regional_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study region's cohort, with BMI quintiles computed within the region."""
    cohort_df = cohort.label_cohort(
        _load_survey(spark, data_dir), countries=STUDY_REGION, label="bmi_quintile"
    )
    return cohort_df.select(*COHORT_COLUMNS)


def cohort_quintile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each country's cohort across the pooled BMI quintiles."""
    counts = cohort.cohort_class_counts(
        _load_survey(spark, data_dir), label="bmi_quintile"
    )
    return counts.select("country", "bmi_quintile", "year", "n", "share")


def approx_cohort_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign BMI quintiles using approximate quantiles, for cohorts too large to sort."""
    cohort_df = cohort.approx_label_cohort(
        _load_survey(spark, data_dir),
        new_scratch_path(spark, "approx-cohort"),
        label="bmi_quintile",
    )
    return cohort_df.select("row_id", "dhsid", "mean_bmi", "bmi_quintile")


def outcome_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label table: classes and quintiles of BMI and child mortality per cluster."""
    return cohort.build_label_table(
        _load_survey(spark, data_dir), new_scratch_path(spark, "labels")
    )


def cohort_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input coverage of the cohort's clusters by country, as a check before training."""
    inputs = [
        table(spark, data_dir, name)
        for name in ("tile_files", "image_files", "location_features")
    ]
    return cohort.compute_input_coverage(_load_survey(spark, data_dir), *inputs)


def survey_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each survey and flag the largest per country."""
    return survey_profiles.compute_survey_sizes(_load_survey(spark, data_dir))


def mortality_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child mortality class distribution for each country's peak fieldwork year."""
    profile = survey_profiles.compute_mortality_profile(_load_survey(spark, data_dir))
    return profile.select("country", "mortality_class", "dhsyear", "n", "share")


def high_mortality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with under-five mortality above 35."""
    return survey_profiles.filter_high_mortality(_load_survey(spark, data_dir))


def outcome_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range and missing values of each outcome, per country and overall."""
    return survey_profiles.outcome_ranges(_load_survey(spark, data_dir))


def approx_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quintile edges of BMI and child mortality, per country and overall."""
    return survey_profiles.approx_outcome_edges(_load_survey(spark, data_dir))


def mortality_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bins of the two child mortality histograms."""
    return survey_profiles.mortality_histograms(_load_survey(spark, data_dir))


def urban_rural_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute child mortality histograms for rural and urban clusters using shared bins."""
    return survey_profiles.mortality_histograms_by_setting(
        _load_survey(spark, data_dir)
    ).drop("relative_height")


def vaccination_mortality_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bin counts for a pair plot of vaccination against child mortality."""
    return survey_profiles.vaccination_mortality_histogram(
        _load_survey(spark, data_dir)
    )


def outcome_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point layer for the mortality and BMI maps."""
    return survey_profiles.build_map_points(_load_survey(spark, data_dir))


def outcome_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mortality and BMI into half-degree map grid cells."""
    return survey_profiles.build_map_grid(_load_survey(spark, data_dir))
