"""Find clusters with missing location features and backfill them from feature exports.

Exports have coordinates but no join key. Keys are assigned by sorting both sides on coordinates and
pairing rows by position; `same_place` flags the valid pairs, whose coordinates match within tolerance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.defaults import BMI_COLUMN, BMI_THRESHOLDS, N_FEATURES
from tilevitals.functions.numeric import bin_by_thresholds
from tilevitals.operators.filters import select_for_export
from tilevitals.operators.joins import (
    align_by_rank,
    get_latest_survey_rows,
    anti_join,
    fetch_features,
    first_feature_rows,
)
from tilevitals.operators.ordering import with_position
from tilevitals.operators.profiles import distinct_values
from tilevitals.sources.features import read_features, unpack_features
from tilevitals.sources.files import Source
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.sources.scratch import stage
from tilevitals.sources.store import (
    get_current_version,
    write_with_quarantine,
    write_table,
)

CLUSTER_ORDER = ("latnum", "longnum", "dhsid")
LINE_ORDER = ("lat", "lon", "path", "line_no")
LINE_KEY = ["path", "line_no"]
# Coordinates are exported with three decimal places.
COORD_TOLERANCE_DEGREES = 0.001


def ingest_features(
    spark: SparkSession,
    exports: Source,
    out: str,
    n_features: int = N_FEATURES,
    columns: Sequence[int] | None = None,
) -> DataFrame:
    """Write valid export lines to `feature_lines` and rejected lines to `quarantine`."""
    lines = read_features(spark, exports, n_features, columns)
    output_columns = [*LINE_KEY, "lat", "lon", "features"]
    return write_with_quarantine(
        lines,
        f"{out}/feature_lines",
        output_columns,
        f"{out}/quarantine",
        [*LINE_KEY, "line"],
    )


def missing_clusters(survey: DataFrame, features: DataFrame) -> DataFrame:
    """Return the key, coordinates and BMI of surveyed clusters that have no feature row."""
    columns = ["latnum", "longnum", BMI_COLUMN]
    unmatched = anti_join(
        get_latest_survey_rows(survey, columns),
        distinct_values(features, ["dhsid"]),
        ["dhsid"],
    )
    return select_for_export(unmatched, ["dhsid", *columns])


def export_missing_clusters(
    survey: DataFrame, features: DataFrame, out: str
) -> DataFrame:
    """Write clusters without features, numbered in coordinate order, to the CSV table `missing_clusters`."""
    numbered = with_position(missing_clusters(survey, features), CLUSTER_ORDER)
    clusters = numbered.select("dhsid", "position", "latnum", "longnum", BMI_COLUMN)
    write_table(clusters, f"{out}/missing_clusters", "csv")
    return clusters


def pair_clusters_with_lines(
    survey: DataFrame, features: DataFrame, lines: DataFrame
) -> DataFrame:
    """Pair the missing clusters with export lines. Only keys and coordinates are sorted, not the vectors."""
    pairs = align_by_rank(
        missing_clusters(survey, features),
        lines.select(*LINE_ORDER),
        CLUSTER_ORDER,
        LINE_ORDER,
    )
    lat_diff = F.abs(F.col("latnum") - F.col("lat"))
    lon_diff = F.abs(F.col("longnum") - F.col("lon"))
    coords_match = F.when(
        lat_diff.isNotNull() & lon_diff.isNotNull(),
        F.greatest(lat_diff, lon_diff) <= COORD_TOLERANCE_DEGREES,
    )
    label = bin_by_thresholds(BMI_COLUMN, BMI_THRESHOLDS)
    return pairs.select(
        "position",
        "dhsid",
        BMI_COLUMN,
        label.alias("label"),
        *LINE_KEY,
        coords_match.alias("same_place"),
    )


def keyed_vectors(
    survey: DataFrame, features: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return `dhsid`, `label` and `features` for the pairs whose coordinates match."""
    valid_pairs = pair_clusters_with_lines(survey, features, lines).where("same_place")
    return valid_pairs.join(lines, LINE_KEY).select("dhsid", "label", "features")


def assign_export_keys(
    survey: DataFrame,
    features: DataFrame,
    exports: Source,
    out: str,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Write all pairs and their features to the CSV table `keyed_features`, and return the pairs without features.

    `pairing_report` counts the pairs that are null-padded or have missing or mismatched coordinates.
    """
    lines = ingest_features(survey.sparkSession, exports, out, n_features)
    pairs = stage(pair_clusters_with_lines(survey, features, lines))
    # Clusters without an export line all have a null join key, so they bypass the join.
    matched = pairs.join(lines, LINE_KEY)
    unmatched = pairs.where(F.col("path").isNull())
    all_pairs = matched.unionByName(unmatched, allowMissingColumns=True).select(
        *pairs.columns, "features"
    )
    write_table(unpack_features(all_pairs, n_features), f"{out}/keyed_features", "csv")
    is_padded = F.col("dhsid").isNull() | F.col("path").isNull()
    report = pairs.agg(
        F.count("*").alias("n_pairs"),
        F.count_if(is_padded).alias("n_padded"),
        F.count_if(~is_padded & F.col("same_place").isNull()).alias("n_unlocated"),
        F.count_if(~F.col("same_place")).alias("n_elsewhere"),
    )
    write_table(report, f"{out}/pairing_report")
    return pairs


def export_keyed_sheet(
    survey: DataFrame,
    features: DataFrame,
    exports: Source,
    out: str,
    n_features: int = N_FEATURES,
) -> str:
    """Write only the pairs whose coordinates match to the CSV table `keyed_sheet`.

    Returns the data directory to pass to `read_keyed_features`. The format requires one line per cluster, so
    keys that are empty or contain a newline are quarantined in `left_out`.
    """
    spark = survey.sparkSession
    matched = keyed_vectors(
        survey, features, ingest_features(spark, exports, out, n_features)
    )
    validated = matched.withColumn(
        "reason", F.when(F.col("dhsid").rlike(r"\A\z|\n"), "unfit_key")
    )
    vectors = write_with_quarantine(
        validated,
        f"{out}/keyed_vectors",
        ["dhsid", "features"],
        f"{out}/left_out",
        ["dhsid"],
    )
    write_table(
        unpack_features(vectors.withColumnRenamed("dhsid", "DHSID"), n_features),
        f"{out}/keyed_sheet",
        "csv",
    )
    return get_current_version(spark, f"{out}/keyed_sheet").folder.path


def init_feature_table(features: DataFrame, path: str) -> KeyedTable:
    """Initialize a keyed feature table with each cluster's first vector, even if that vector is invalid."""
    first_vectors = fetch_features(first_feature_rows(features), features)
    rows = first_vectors.select("dhsid", F.lit("existing").alias("origin"), "features")
    table = KeyedTable(features.sparkSession, path, rows.schema, ["dhsid"])
    table.insert_missing(rows)
    return table


def backfill_features(
    survey: DataFrame,
    features: DataFrame,
    exports: Source,
    out: str,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Insert vectors with matching coordinates into the keyed table `features`, never overwriting existing ones."""
    table = init_feature_table(features, f"{out}/features")
    lines = ingest_features(survey.sparkSession, exports, out, n_features)
    table.insert_missing(
        keyed_vectors(survey, features, lines).withColumn("origin", F.lit("added"))
    )
    return table.read()
