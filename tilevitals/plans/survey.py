"""Ingest survey deliveries, upsert them into the survey table and export cluster coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.keys import country_code
from tilevitals.functions.numeric import round_half_even
from tilevitals.operators.filters import select_for_export, with_key_parts
from tilevitals.operators.joins import get_latest_survey_rows, index_category
from tilevitals.sources.files import Source
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.sources.store import write_with_quarantine, write_table
from tilevitals.sources.survey import SURVEY_TYPES, read_survey_lines

DELIVERY_ORDER = {"modified_at": "timestamp_ntz", "path": "string", "line_no": "int"}


def ingest_survey(
    spark: SparkSession, deliveries: Source, output_dir: str
) -> DataFrame:
    """Write valid delivery lines to `survey_lines` and rejected lines to `quarantine`."""
    lines = read_survey_lines(spark, deliveries)
    columns = [*DELIVERY_ORDER, *SURVEY_TYPES]
    lineage_columns = ["path", "line_no", "line"]
    return write_with_quarantine(
        lines,
        f"{output_dir}/survey_lines",
        columns,
        f"{output_dir}/quarantine",
        lineage_columns,
    )


def init_survey_table(survey: DataFrame, path: str) -> KeyedTable:
    """Initialise the survey table with the latest row per cluster, leaving existing clusters unchanged.

    The table tracks each row's source delivery. Seed rows have null delivery metadata, so any delivered
    row supersedes them.
    """
    seed_df = select_for_export(
        get_latest_survey_rows(
            survey, [name for name in SURVEY_TYPES if name != "dhsid"]
        ),
        list(SURVEY_TYPES),
    )
    seed_df = seed_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in DELIVERY_ORDER.items()}
    )
    table = KeyedTable(
        survey.sparkSession, path, seed_df.schema, ["dhsid"], list(DELIVERY_ORDER)
    )
    table.insert_missing(seed_df)
    return table


def upsert_deliveries(
    survey_table: KeyedTable, deliveries: Source, output_dir: str
) -> DataFrame:
    """Ingest deliveries, upsert them atomically and return the survey table with an `action` column.

    Conflicts are resolved by latest modification time, then greatest path, then last line, both within and
    across merges. The selected row overwrites every column, even where its value is null.
    """
    return survey_table.merge(ingest_survey(survey_table.spark, deliveries, output_dir))


def export_coordinates(
    survey: DataFrame, output_dir: str, digits: int = 3
) -> DataFrame:
    """Write the `coordinates` CSV table used to request location features from the provider."""
    rounded_columns = [
        round_half_even(name, digits).alias(name) for name in ("latnum", "longnum")
    ]
    coordinates = survey.select("row_id", *rounded_columns, "dhsid")
    write_table(
        coordinates.drop("row_id").toDF("LATNUM", "LONGNUM", "DHSID"),
        f"{output_dir}/coordinates",
        "csv",
    )
    return coordinates


def index_countries(survey: DataFrame) -> DataFrame:
    """Add the parsed key components, the numeric `country_code` and the dense `country_index`."""
    return index_category(
        with_key_parts(survey).withColumn("country_code", country_code("country")),
        "country",
    )
