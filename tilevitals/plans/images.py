"""Image store jobs: ingestion, upserts, export and tensor conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.defaults import INPUT_SIZE, TILE_SIZE
from tilevitals.functions.keys import image_name
from tilevitals.operators.joins import broadcast_if_small, lookup_join
from tilevitals.operators.tensors import PreprocessConfig, tensors_to_images, to_tensors
from tilevitals.plans.datasets import TargetSpec
from tilevitals.plans.tiles import cohort_images
from tilevitals.sources.files import Source, resolve_source
from tilevitals.sources.images import (
    Decoder,
    list_images,
    open_images,
    read_images,
    filter_readable,
    write_images,
)
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.sources.scratch import checkpoint, compact_partitions
from tilevitals.sources.store import write_with_quarantine, write_table


def ingest_images(
    spark: SparkSession,
    images: Source,
    out: str,
    decoder: Decoder | None = None,
    suffix: str = ".npy",
) -> DataFrame:
    """Write readable files to the `images` table and unreadable files to `quarantine`."""
    decoded = read_images(spark, images, decoder, suffix)
    return write_with_quarantine(
        decoded,
        f"{out}/images",
        ["file_name", "dhsid", "image"],
        f"{out}/quarantine",
        ["file_name"],
    )


def init_image_store(spark: SparkSession, images: Source, path: str) -> KeyedTable:
    """Initialize an image store keyed by file name. Existing images are not overwritten."""
    readable = filter_readable(read_images(spark, images))
    store = KeyedTable(spark, path, readable.schema, ["file_name"])
    store.insert_missing(readable)
    return store


def upsert_tile_images(
    store: KeyedTable, survey: DataFrame, tiles: Source, out: str, side: int = TILE_SIZE
) -> DataFrame:
    """Convert the cohort's tiles to images, upsert them, and return the store's rows with each image's `action`.

    A converted image always replaces an existing image of the same name. Only the converted images are written.
    """
    converted = cohort_images(survey, tiles, out, side).withColumn(
        "file_name", image_name("dhsid")
    )
    return store.merge(converted, matched="replaced")


def export_by_class(
    survey: DataFrame, images: Source, out: str, target: TargetSpec = TargetSpec()
) -> DataFrame:
    """Write each labelled image to `class_<label>/<file_name>` and return the manifest, written to `_manifest`.

    Each image's class is recorded in `_classes` before the image is written. Exported files are never deleted,
    so a rerun that would assign an image to a different class raises a ValueError.
    """
    spark = survey.sparkSession
    images = resolve_source(survey.sparkSession, images)
    joined = lookup_join(list_images(spark, images), target.labels(survey), "dhsid")
    labels = checkpoint(joined.select("file_name", "label").dropna())
    class_table = KeyedTable(spark, f"{out}/_classes", labels.schema, ["file_name"])
    if class_table.last_merge() >= 0:
        previous_labels = (
            class_table.read()
            .withColumnRenamed("label", "earlier")
            .join(labels, "file_name")
        )
        if conflict := previous_labels.where(
            F.col("earlier") != F.col("label")
        ).first():
            raise ValueError(
                f"{conflict.file_name} lies in {out} as class {conflict.earlier}; export to a new folder"
            )
    class_table.insert_missing(labels)
    samples = (
        filter_readable(open_images(spark, images))
        .drop("dhsid")
        .join(broadcast_if_small(labels), "file_name")
    )
    with_paths = samples.withColumn(
        "out_path", F.format_string("class_%d/%s", "label", "file_name")
    )
    return write_table(
        compact_partitions(write_images(with_paths, out, f"{out}/_staging")),
        f"{out}/_manifest",
    )


def prepare_tensors(
    spark: SparkSession,
    images: Source,
    out: str,
    preprocess_config: PreprocessConfig = PreprocessConfig(),
) -> DataFrame:
    """Write one channel-first `tensor` per readable image to the `tensors` table."""
    return write_table(
        to_tensors(filter_readable(open_images(spark, images)), preprocess_config),
        f"{out}/tensors",
    )


def preview_tensors(
    spark: SparkSession, images: Source, side: int = INPUT_SIZE
) -> DataFrame:
    """Preprocess each readable image and convert the tensor back to an `image` to preview the model input."""
    return tensors_to_images(
        to_tensors(filter_readable(open_images(spark, images)), PreprocessConfig(side)),
        side,
    )
