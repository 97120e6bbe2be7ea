"""Location feature queries: find missing features, ingest exports and backfill the feature table."""

from pyspark.sql import DataFrame, SparkSession

from tilevitals.plans import features
from tilevitals.queries.tables import N_FEATURES, load_csv_files, table
from tilevitals.sources.scratch import new_scratch_path


def _known(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "survey_clusters"), table(
        spark, data_dir, "location_features"
    )


def clusters_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clusters without features, ordered by coordinates."""
    return features.export_missing_clusters(
        *_known(spark, data_dir), new_scratch_path(spark, "missing-features")
    )


def ingest_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the wide CSV exports into a feature vector and quarantine invalid lines."""
    exports = load_csv_files(spark, data_dir, "features")
    return features.ingest_features(
        spark, exports, new_scratch_path(spark, "feature-lines"), N_FEATURES
    )


def key_feature_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign keys to the export lines by matching them to the clusters that lack features."""
    exports = load_csv_files(spark, data_dir, "features")
    return features.assign_export_keys(
        *_known(spark, data_dir),
        exports,
        new_scratch_path(spark, "keyed-features"),
        N_FEATURES
    )


def backfill_location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table with the reliably matched export lines and return the updated table."""
    exports = load_csv_files(spark, data_dir, "features")
    output_dir = new_scratch_path(spark, "feature-store")
    return features.backfill_features(
        *_known(spark, data_dir), exports, output_dir, N_FEATURES
    )
