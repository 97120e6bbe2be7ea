"""Ingest survey data: one row per cluster visit, from CSV files with columns in any order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.columns import first_match, let, literal_array
from tilevitals.functions.csv import (
    has_unclosed_quote,
    parse_header,
    split_raw_fields,
    unquote_field,
)
from tilevitals.functions.numeric import parse_decimal
from tilevitals.sources.files import Source, read_lines, with_row_id
from tilevitals.sources.store import write_with_quarantine

# Source header names and their data types. Output columns use the lowercased names.
HEADER_TYPES = {
    "DHSID": "string",
    "DHSYEAR": "int",
    "LATNUM": "double",
    "LONGNUM": "double",
    "URBAN_RURA": "string",
    "Mean_BMI": "double",
    "Median_BMI": "double",
    "Under5_Mortality_Rate": "double",
    "Fully_Vaccinated_Children_Rate": "double",
}
SURVEY_TYPES = {name.lower(): dtype for name, dtype in HEADER_TYPES.items()}
NUMERIC_NULL_VALUES = ("", "NA", "NaN")


def _parse_column(text: Column, dtype: str) -> Column:
    if dtype == "int":
        return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
    return parse_decimal(text) if dtype == "double" else F.nullif(text, F.lit(""))


def read_survey_lines(
    spark: SparkSession, source: Source, extra_numeric_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse every survey line into typed columns. Rejected lines also carry their raw text and a `reason`.

    Each file has its own header. Missing columns are null. Extra columns, such as exported row indices, are
    dropped unless their header names are listed in `extra_numeric_columns`.
    """
    header_types = HEADER_TYPES | {
        name: "double"
        for name in extra_numeric_columns
        if name.lower() not in SURVEY_TYPES
    }
    column_types = {name.lower(): dtype for name, dtype in header_types.items()}

    def build_header_layout(names: Column) -> Column:
        positions = F.transform(
            literal_array(header_types, "string"),
            lambda name: F.array_position(names, name) - 1,
        )
        return F.struct(
            F.size(names).alias("width"), positions.cast("array<int>").alias("places")
        )

    lines_df = read_lines(
        spark, source, lambda header: let(parse_header(header), build_header_layout)
    )
    raw_values = F.transform(
        "header.places", lambda position: unquote_field(F.get("fields", position))
    )
    lines_df = lines_df.withColumn("fields", split_raw_fields("line")).withColumn(
        "texts", raw_values
    )
    raw_columns = {
        name: F.get("texts", index) for index, name in enumerate(column_types)
    }
    lines_df = lines_df.withColumns(
        {
            name: _parse_column(raw_columns[name], dtype)
            for name, dtype in column_types.items()
        }
    )
    rejection_rules = [
        (has_unclosed_quote("line"), "unclosed_quote"),
        (F.size("fields") != F.col("header.width"), "field_count"),
        (F.isnull("dhsid"), "no_key"),
    ]
    rejection_rules += [
        (F.isnull(name) & ~raw_columns[name].isin(*NUMERIC_NULL_VALUES), f"bad_{name}")
        for name, dtype in column_types.items()
        if dtype != "string"
    ]
    rejected_line = F.when(F.isnotnull("reason"), F.col("line")).alias("line")
    validated_df = lines_df.withColumn("reason", first_match(rejection_rules))
    return validated_df.select(
        "path", "modified_at", "line_no", rejected_line, *column_types, "reason"
    )


def ingest_survey(
    spark: SparkSession,
    source: Source,
    out: str,
    extra_numeric_columns: Sequence[str] = (),
) -> DataFrame:
    """Ingest the survey for downstream jobs and return the accepted rows. Later rows get a higher `row_id`.

    The input is parsed once. Accepted rows are written to `survey` and the rest to `rejected_lines`, both under `out`.
    """
    lines_df = with_row_id(
        read_survey_lines(spark, source, extra_numeric_columns), source
    )
    provenance_columns = ["path", "line_no", "line"]
    columns = lines_df.drop("modified_at", *provenance_columns, "reason").columns
    return write_with_quarantine(
        lines_df, f"{out}/survey", columns, f"{out}/rejected_lines", provenance_columns
    )
