"""Versioned outputs with atomic commits.

Each output is a directory of numbered versions, such as `cohort/0000000002-<uuid>/`. A version is committed
once its `_COMPLETE` marker exists, and readers use the latest committed version. A rerun therefore
replaces a table without deleting anything, and an interrupted write leaves the previous version current.
Each output assumes a single writer at a time. For external readers, a CSV table has a `_CURRENT` file that
points to the directory of its current version.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilevitals.sources.filesystem import Location
from tilevitals.sources.scratch import compact_partitions

COMMIT_MARKER = "_COMPLETE"
DETAILS_FILE = "_details.json"
VERSION_POINTER_FILE = "_CURRENT"
VERSION_NAME_PATTERN = re.compile(r"(\d{10})-[0-9a-f]{32}")

# Preserve whitespace, escape quotes by doubling them, and keep empty strings distinct from null.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
READ_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_OPTIONS, "multiLine": True, "nullValue": "\0"},
}


@dataclass(frozen=True)
class TableVersion:
    number: int
    folder: Location

    def details(self) -> dict:
        return json.loads((self.folder / DETAILS_FILE).read_bytes())


def list_versions(spark: SparkSession, path: str) -> Iterator[TableVersion]:
    """Yield the committed versions of an output, newest first."""
    root = Location(spark, path)
    for name in reversed(root.names()):
        match = VERSION_NAME_PATTERN.fullmatch(name)
        if match and (root / name / COMMIT_MARKER).exists():
            yield TableVersion(int(match[1]), root / name)


def version_number_column() -> Column:
    """Extract the version number from each row's source file path."""
    return F.regexp_extract(
        "_metadata.file_path", rf".*/{VERSION_NAME_PATTERN.pattern}/", 1
    ).cast("bigint")


def has_complete_version(spark: SparkSession, path: str) -> bool:
    return any(list_versions(spark, path))


def probe_complete_version(spark: SparkSession, path: str) -> bool:
    """Like `has_complete_version`, but sample the listing first, since the path may hold millions of raw files."""
    return any(
        map(VERSION_NAME_PATTERN.fullmatch, Location(spark, path).some_names(100))
    ) and has_complete_version(spark, path)


def get_current_version(spark: SparkSession, path: str) -> TableVersion:
    for version in list_versions(spark, path):
        return version
    raise FileNotFoundError(f"Nothing complete is stored at {path}")


@contextmanager
def create_version(
    spark: SparkSession, path: str, details: dict, number: int | None = None
) -> Iterator[Location]:
    """Yield a new version directory to write to, and commit it if the context exits without an error."""
    if number is None:
        number = next((version.number + 1 for version in list_versions(spark, path)), 0)
    version_dir = Location(spark, path) / f"{number:010d}-{uuid.uuid4().hex}"
    yield version_dir
    (version_dir / DETAILS_FILE).create(json.dumps(details).encode())
    (version_dir / COMMIT_MARKER).create()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table created by `write_table`, `write_with_quarantine` or `publish_log_table`."""
    version = get_current_version(spark, path)
    details = version.details()
    parts = (
        list_versions(spark, f"{path}/{details['log']}")
        if "log" in details
        else [version]
    )
    data_paths = [(part.folder / details.get("rows", "")).qualified() for part in parts]
    schema = StructType.fromJson(details["schema"])
    return spark.read.load(
        data_paths, details["format"], schema, **READ_OPTIONS[details["format"]]
    )


def publish_log_table(
    spark: SparkSession, path: str, schema: StructType, log_path: str, data_subdir: str
) -> None:
    """Publish an append-only table over the Parquet data in `data_subdir` of every committed log version.

    `log_path` is relative to `path`.
    """
    with create_version(
        spark,
        path,
        {
            "format": "parquet",
            "schema": schema.jsonValue(),
            "log": log_path,
            "rows": data_subdir,
        },
    ):
        pass


def put_parquet(output_dir: Location, table: pa.Table) -> None:
    """Write a small in-memory table as a single Parquet file, without running a Spark job."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    (output_dir / "part-00000.parquet").create(sink.getvalue().to_pybytes())


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a new table version as `parquet` or as `csv` with a header, and return the table read back from storage."""
    details = {"format": file_format, "schema": df.schema.jsonValue()}
    with create_version(df.sparkSession, path, details) as version_dir:
        df.write.save(
            version_dir.path,
            file_format,
            partitionBy=list(partition_by),
            **WRITE_OPTIONS[file_format],
        )
    if file_format == "csv":
        (Location(df.sparkSession, path) / VERSION_POINTER_FILE).create(
            version_dir.path.rpartition("/")[2].encode(), replace=True
        )
    return read_table(df.sparkSession, path)


def write_with_quarantine(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    quarantine_path: str,
    quarantine_columns: Sequence[str],
) -> DataFrame:
    """Write rows with a null `reason` to `path` and the rest to `quarantine_path`. Return the accepted rows.

    The input is computed once: a single partitioned write splits the rows, and only rejected rows are copied.
    """
    spark = df.sparkSession
    details = {
        "format": "parquet",
        "schema": df.select(*columns).schema.jsonValue(),
        "rows": "accepted=true",
    }
    with create_version(spark, path, details) as version_dir:
        df.withColumn("accepted", F.col("reason").isNull()).write.parquet(
            version_dir.path, partitionBy="accepted"
        )
        accepted_dir = version_dir / "accepted=true"
        rejected_dir = version_dir / "accepted=false"
        accepted_dir.make_folder()
        rejected_dir.make_folder()
        rejected_df = spark.read.schema(df.schema).parquet(rejected_dir.path)
        write_table(
            compact_partitions(rejected_df.select(*quarantine_columns, "reason")),
            quarantine_path,
        )
    return read_table(spark, path)
