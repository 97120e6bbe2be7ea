"""Convert raw tile files to tables and 8-bit images.

Raw tiles are never shuffled. Each file is decoded once, in the task that reads it, and deduplication
by cluster then uses only file names and timestamps.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.defaults import BMI_COLUMN, TILE_SIZE
from tilevitals.functions.columns import first_match
from tilevitals.functions.keys import (
    image_name,
    country_from_key,
    year_from_key,
    survey_folder,
)
from tilevitals.functions.vectors import is_valid_vector
from tilevitals.operators.joins import (
    anti_join,
    fits_broadcast,
    semi_join,
    bloom_prefilter,
    lookup_join,
    vocabulary,
)
from tilevitals.operators.ordering import dedupe_by_key
from tilevitals.operators.profiles import distinct_values
from tilevitals.plans.cohort import select_cohort
from tilevitals.sources.files import FILE_MISSING, Source
from tilevitals.sources.images import write_images
from tilevitals.sources.scratch import checkpoint, compact_partitions, stage
from tilevitals.sources.store import write_with_quarantine, write_table
from tilevitals.sources.tiles import (
    RGB_BANDS,
    SCALAR_COLUMNS,
    list_tiles,
    load_tile_files,
    read_tile_images,
    read_tiles,
)

# Deduplication priority for a cluster's usable records: latest file, then greatest path, then last record.
RECORD_ORDER = ("modified_at", "path", "record_no")
# File validation failures, most severe first.
FAULTS_BY_SEVERITY = (
    FILE_MISSING,
    "empty",
    "damaged",
    "unsound",
    "bad_band",
    "key_mismatch",
)


def _get_cohort_folders(keys: DataFrame) -> tuple[str, ...]:
    """Return the cohort's tile folders. A cohort has one survey, and therefore one folder, per country."""
    return vocabulary(
        keys, survey_folder(country_from_key("dhsid"), year_from_key("dhsid"))
    )


def catalog_tiles(survey: DataFrame, tiles: Source) -> DataFrame:
    """List each tile file's path and size, and flag whether its folder and cluster belong to the cohort."""
    keys = checkpoint(distinct_values(select_cohort(survey), ["dhsid"]))
    files = list_tiles(survey.sparkSession, tiles).select(
        "path", "folder", "dhsid", "size_bytes"
    )
    files = files.withColumn(
        "cohort_folder", F.col("folder").isin(list(_get_cohort_folders(keys)))
    )
    return lookup_join(files, keys, "dhsid", found="cohort_key")


def ingest_tiles(
    spark: SparkSession,
    tiles: Source,
    output_dir: str,
    bands: Sequence[str] = RGB_BANDS,
) -> DataFrame:
    """Write valid records to `tiles`, and invalid records and corrupt files to `quarantine`."""
    records = read_tiles(load_tile_files(spark, tiles), bands).withColumnRenamed(
        "dhsid", "file_dhsid"
    )
    columns = [
        "path",
        "record_no",
        "file_dhsid",
        "record_dhsid",
        *SCALAR_COLUMNS,
        *map(str.lower, bands),
    ]
    return write_with_quarantine(
        records,
        f"{output_dir}/tiles",
        columns,
        f"{output_dir}/quarantine",
        ["path", "record_no"],
    )


def summarize_files(records: DataFrame) -> DataFrame:
    """Return each file's `status` (its most severe failure, or `ok`) and its intact and usable record counts."""
    reason = F.col("reason")
    status = first_match(
        [(F.bool_or(reason.eqNullSafe(fault)), fault) for fault in FAULTS_BY_SEVERITY],
        default="ok",
    )
    return records.groupBy("path").agg(
        status.alias("status"),
        F.count("record_no").cast("int").alias("n_intact"),
        F.count_if(reason.isNull() | (reason == "key_mismatch"))
        .cast("int")
        .alias("n_usable"),
    )


def find_unusable_files(records: DataFrame) -> DataFrame:
    """Return the `path` and `reason` of each file with no usable records."""
    return (
        summarize_files(records)
        .where(F.col("n_usable") == 0)
        .select("path", F.col("status").alias("reason"))
    )


def audit_tiles(
    spark: SparkSession, tiles: Source, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Validate every file's checksums, scalars, band sizes and keys."""
    red_valid, green_valid, blue_valid = (
        is_valid_vector(band.lower(), tile_size * tile_size) for band in RGB_BANDS
    )
    reason = first_match(
        [
            (F.col("reason").isNotNull(), F.col("reason")),
            (~(red_valid & green_valid & blue_valid), "bad_band"),
            (F.col("record_dhsid") != F.col("dhsid"), "key_mismatch"),
        ]
    )
    return summarize_files(
        read_tiles(load_tile_files(spark, tiles)).select(
            "path", "record_no", reason.alias("reason")
        )
    )


def get_latest_per_cluster(records: DataFrame, report_path: str) -> DataFrame:
    """Return the latest usable record per cluster, and report each skipped file with a reason.

    `records` should already be materialised. Most clusters have a single record, so the few duplicates are
    removed with an anti join instead of joining the latest records back to the table.
    """
    valid_df = records.where(F.col("reason").isNull()).drop("reason")
    candidates = valid_df.select("dhsid", *RECORD_ORDER)
    join_keys = ["path", "record_no"]
    latest_df = dedupe_by_key(candidates, ["dhsid"], RECORD_ORDER).select(
        "path", F.col("record_no").alias("winner")
    )
    duplicates = lookup_join(candidates, latest_df, "path").where(
        ~F.col("record_no").eqNullSafe(F.col("winner"))
    )
    duplicate_keys = checkpoint(duplicates.select(*join_keys, "winner"))
    superseded_files = (
        duplicate_keys.where(F.col("winner").isNull())
        .select("path", F.lit("superseded"))
        .distinct()
    )
    write_table(find_unusable_files(records).union(superseded_files), report_path)
    return anti_join(
        valid_df,
        (
            F.broadcast(duplicate_keys)
            if fits_broadcast(duplicate_keys)
            else duplicate_keys
        ),
        join_keys,
    )


def cohort_images(
    survey: DataFrame,
    tiles: Source,
    output_dir: str,
    tile_size: int = TILE_SIZE,
    outcome: str = BMI_COLUMN,
) -> DataFrame:
    """Return the `dhsid`, source `path` and `image` of each cohort cluster with a usable tile.

    Only the cohort's folders are listed, and each file's key is parsed from its name. Cohort files that produce
    no image are recorded in `skipped`. If the cohort's keys are too large to broadcast, files are prefiltered with
    a Bloom filter and the exact join is deferred until after conversion, when the data is a quarter of the size.
    """
    keys = checkpoint(distinct_values(select_cohort(survey, outcome), ["dhsid"]))
    load_files = partial(
        load_tile_files, survey.sparkSession, tiles, _get_cohort_folders(keys)
    )
    if fits_broadcast(keys):
        records = read_tile_images(
            load_files(partial(semi_join, keys=F.broadcast(keys), on=["dhsid"])),
            tile_size,
        )
    else:
        candidate_files = load_files(partial(bloom_prefilter, keys=keys, on=["dhsid"]))
        records = semi_join(
            read_tile_images(candidate_files, tile_size), keys, ["dhsid"]
        )
    records = stage(records.select("dhsid", *RECORD_ORDER, "reason", "image"))
    return get_latest_per_cluster(records, f"{output_dir}/skipped").select(
        "dhsid", "path", "image"
    )


def convert_tiles(
    survey: DataFrame,
    tiles: Source,
    output_dir: str,
    tile_size: int = TILE_SIZE,
    outcome: str = BMI_COLUMN,
) -> DataFrame:
    """Write `cohort_images` as `images/<dhsid>.npy`, list the files in `manifest`, and return the images.

    Safe to rerun after an interruption: each file is written atomically, and reruns produce identical bytes.
    """
    images = cohort_images(survey, tiles, output_dir, tile_size, outcome)
    manifest = write_images(
        images.withColumn("out_path", image_name("dhsid")),
        f"{output_dir}/images",
        f"{output_dir}/_staging",
    )
    write_table(compact_partitions(manifest), f"{output_dir}/manifest")
    return images
