"""Raw tile queries: cataloguing, auditing, ingestion and conversion."""

from pyspark.sql import DataFrame, SparkSession

from tilevitals.functions.images import pixels_hex
from tilevitals.operators.tensors import tiles_to_images
from tilevitals.plans import tiles
from tilevitals.queries.tables import TILE_SIDE, table
from tilevitals.sources.scratch import new_scratch_path


def catalog_tile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tile files and flag those required by the cohort."""
    return tiles.catalog_tiles(
        table(spark, data_dir, "survey_clusters"), table(spark, data_dir, "tile_files")
    )


def audit_tile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tile file and report any errors."""
    return tiles.audit_tiles(spark, table(spark, data_dir, "tile_files"), TILE_SIDE)


def decode_tile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tile table from the scalar fields and colour bands of every valid record."""
    return tiles.ingest_tiles(
        spark, table(spark, data_dir, "tile_files"), new_scratch_path(spark, "tiles")
    )


def render_tile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tiles and render every usable record, without deduplicating, to compare a cluster's exports."""
    images = tiles_to_images(decode_tile_records(spark, data_dir), TILE_SIDE)
    return images.select("path", "record_no", "file_dhsid", pixels_hex())


def convert_cohort_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one RGB image per cohort cluster from its latest usable tile."""
    survey = table(spark, data_dir, "survey_clusters")
    files = table(spark, data_dir, "tile_files")
    images = tiles.convert_tiles(
        survey, files, new_scratch_path(spark, "cohort-images"), TILE_SIDE
    )
    return images.select("dhsid", "path", pixels_hex())
