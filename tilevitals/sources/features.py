"""Location feature CSVs: raw exports with `Lat`, `Lon` and thousands of unnamed columns, or files keyed by `DHSID`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.defaults import N_FEATURES
from tilevitals.functions.columns import first_match, let, literal_array
from tilevitals.functions.csv import parse_header, split_raw_fields, unquote_field
from tilevitals.functions.numeric import parse_decimals
from tilevitals.functions.vectors import all_finite
from tilevitals.sources.files import Source, read_lines, with_row_id
from tilevitals.sources.scratch import stage

# Latitude, longitude and one unnamed column precede the features.
N_LEADING_FIELDS = 3


def read_features(
    spark: SparkSession,
    source: Source,
    n_features: int = N_FEATURES,
    columns: Sequence[int] | None = None,
) -> DataFrame:
    """Parse each export line into `lat`, `lon` and a `features` vector, with a `reason` if it is rejected.

    A valid line has `n_features` + 3 fields, all finite decimal numbers. `columns` selects and orders
    features by zero-based index; the default is all. Lines are parsed directly into arrays because
    thousands of separate columns would disable code generation.
    """
    if columns is not None and not all(0 <= index < n_features for index in columns):
        raise ValueError(f"Feature columns must lie between 0 and {n_features - 1}")
    lines = read_lines(spark, source).withColumn("numbers", parse_decimals("line", ","))
    has_wrong_field_count = F.size("numbers") != N_LEADING_FIELDS + n_features
    reason = first_match(
        [(~all_finite("numbers"), "bad_number"), (has_wrong_field_count, "field_count")]
    )
    if columns is None:
        features = F.slice("numbers", N_LEADING_FIELDS + 1, n_features)
    else:
        features = F.transform(
            literal_array(columns, "int"),
            lambda index: F.get("numbers", N_LEADING_FIELDS + index),
        )
    is_rejected = F.col("reason").isNotNull()
    return lines.withColumn("reason", reason).select(
        "path",
        "line_no",
        F.when(is_rejected, F.col("line")).alias("line"),
        F.get("numbers", 0).alias("lat"),
        F.get("numbers", 1).alias("lon"),
        F.when(~is_rejected, features).alias("features"),
        "reason",
    )


def feature_headers(n_features: int) -> list[str]:
    """Return the feature column names of a keyed CSV: a space, a dot and the one-based index."""
    return [f" .{index}" for index in range(1, n_features + 1)]


def unpack_features(df: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Replace the `features` array with one column per feature, for export as a keyed CSV."""
    feature_exprs = [
        f"features[{index}] AS `{name}`"
        for index, name in enumerate(feature_headers(n_features))
    ]
    return df.selectExpr("* EXCEPT (features)", *feature_exprs)


def pack_features(
    df: DataFrame, order_col: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Convert a table in the keyed CSV layout to a feature table, using the unique `order_col` as `row_id`."""
    vector = F.expr(
        "array(" + ", ".join(f"`{name}`" for name in feature_headers(n_features)) + ")"
    )
    return df.select(
        F.col(order_col).alias("row_id"), "dhsid", vector.alias("features")
    )


def read_keyed_features(
    spark: SparkSession, source: Source, n_features: int = N_FEATURES
) -> DataFrame:
    """Parse keyed CSVs once and stage the feature table that jobs expect: `row_id`, `dhsid`, `features`.

    Each file must have a `DHSID` column (case-insensitive) and the `feature_headers` as consecutive
    columns; otherwise an error is raised. Non-numeric fields become nulls in the vector, and lines with
    the wrong number of fields get a null vector.
    """
    expected_headers = literal_array(feature_headers(n_features), "string")

    def resolve_layout(column_names: Column) -> Column:
        key_pos = F.array_position(F.transform(column_names, F.lower), "dhsid").cast(
            "int"
        )
        first_feature_pos = F.greatest(
            F.array_position(column_names, expected_headers[0]), F.lit(1)
        ).cast("int")
        is_valid = (key_pos > 0) & (
            F.slice(column_names, first_feature_pos, n_features) == expected_headers
        )
        layout = F.struct(
            (key_pos - 1).alias("key"),
            first_feature_pos.alias("first"),
            F.size(column_names).alias("width"),
        )
        return F.when(is_valid, layout).otherwise(
            F.raise_error(f"A sheet lacks DHSID or its {n_features} feature columns")
        )

    lines = read_lines(
        spark, source, lambda header: let(parse_header(header), resolve_layout)
    )
    vector = F.slice("fields", F.col("header.first"), n_features).try_cast(
        "array<double>"
    )
    parsed = lines.withColumn("fields", split_raw_fields("line")).select(
        "path",
        "line_no",
        F.nullif(unquote_field(F.get("fields", F.col("header.key"))), F.lit("")).alias(
            "dhsid"
        ),
        F.when(F.size("fields") == F.col("header.width"), vector).alias("features"),
    )
    return stage(with_row_id(parsed, source).select("row_id", "dhsid", "features"))
