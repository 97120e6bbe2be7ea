"""Read raw satellite tiles: TFRecord files in one folder per survey, with scalars and bands in each record."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilevitals.defaults import TILE_SIZE
from tilevitals.functions.images import IMAGE_TYPE
from tilevitals.functions.keys import folder_name, key_from_tile_name
from tilevitals.functions.numeric import nan_to_null
from tilevitals.kernels.pixels import compose_rgb, scale_to_uint8
from tilevitals.kernels.tfrecord import (
    MaskedCrc32c,
    parse_example,
    payloads,
    iter_record_splits,
)
from tilevitals.sources.files import (
    FILE_MISSING,
    FileFilter,
    Source,
    list_files,
    read_files,
)
from tilevitals.sources.manifest import Listing
from tilevitals.sources.ranges import map_byte_ranges, get_range_bytes
from tilevitals.sources.scratch import stage

# The features of a tile record: one key, three required measurements and the optional colour bands.
KEY_FEATURE = "DHSID"
SCALAR_FEATURES = ("Mean_BMI", "Median_BMI", "Under5_Mortality_Rate")
RGB_BANDS = ("RED", "GREEN", "BLUE")

SCALAR_COLUMNS = tuple(name.lower() for name in SCALAR_FEATURES)
BATCH_BYTES = 32 << 20


def list_tiles(
    spark: SparkSession, source: Source, folders: Sequence[str] | None = None
) -> DataFrame:
    """List tile files in all or selected survey folders, with `folder` and `dhsid` derived from the path."""
    return _add_path_columns(list_files(spark, source, folders))


def load_tile_files(
    spark: SparkSession,
    source: Source,
    folders: Sequence[str] | None = None,
    choose: FileFilter | None = None,
) -> DataFrame:
    """Load tile files for `read_tiles`, optionally filtering the `list_tiles` listing with `choose`.

    Large files in a directory are read as record-aligned splits, each with its starting index in `first_record`.
    """
    return read_files(
        spark,
        source,
        folders,
        choose and (lambda files_df: choose(_add_path_columns(files_df))),
        _read_file_splits,
    )


def _add_path_columns(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        {"folder": folder_name("path"), "dhsid": key_from_tile_name("path")}
    )


def _read_file_splits(large: Listing) -> DataFrame:
    """Read large files as record-aligned splits, up to and including each file's first corrupt split.

    Records after a corrupt record must be ignored, so all splits are validated in parallel before any is decoded.
    """
    split_bytes = get_range_bytes(large.files.sparkSession)
    checksum = MaskedCrc32c()

    def compute_splits(
        file: pa.NativeFile, _: int, size: int
    ) -> list[tuple[int, int, int]]:
        return list(iter_record_splits(file.read_at, size, split_bytes, checksum))

    def read_range(file: pa.NativeFile, start: int, length: int) -> bytes:
        return file.read_at(length, start)

    def is_corrupt(file: pa.NativeFile, start: int, length: int) -> bool:
        return any(
            payload is None
            for payload in payloads(
                memoryview(read_range(file, start, length)), checksum
            )
        )

    file_ranges_df = large.files.withColumns(
        {"start": F.lit(0), "length": F.col("size_bytes")}
    )
    file_splits_df = map_byte_ranges(
        large.root,
        file_ranges_df,
        compute_splits,
        "runs array<struct<start: bigint, length: bigint, first_record: int>>",
    )
    splits_df = stage(file_splits_df.select("path", "modified_at", F.inline("runs")))
    first_corrupt_offset = F.min(F.when(F.col("damaged"), F.col("start"))).over(
        Window.partitionBy("path")
    )
    validated_df = map_byte_ranges(
        large.root, splits_df, is_corrupt, "damaged boolean"
    ).withColumn("last", first_corrupt_offset)
    readable_df = stage(
        validated_df.where(F.col("start") <= F.coalesce("last", "start")).select(
            splits_df.columns
        )
    )
    return map_byte_ranges(large.root, readable_df, read_range, "content binary").drop(
        "start", "length"
    )


def read_tiles(files_df: DataFrame, bands: Sequence[str] = RGB_BANDS) -> DataFrame:
    """Return one row per intact record with its raw band values. Missing bands are empty arrays.

    `reason` is null for a valid record and `unsound` if it lacks a required scalar or fails to parse.
    A file that is `empty`, `damaged` or `gone` produces an extra row with that reason and a null `record_no`.
    """
    band_columns = [band.lower() for band in bands]
    columns_ddl = ", ".join(f"`{name}` array<float>" for name in band_columns)
    return _read_records(
        files_df,
        bands,
        columns_ddl,
        lambda band_values: dict(zip(band_columns, band_values)),
    )


def read_tile_images(files_df: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Like `read_tiles`, but convert the bands to an 8-bit RGB `image`. Invalid bands get the reason `bad_band`.

    Converting during decoding avoids sending the bands, which are four times the size of the image, to the JVM.
    """

    def convert_to_image(band_values: list[np.ndarray]) -> dict:
        rgb = compose_rgb(band_values, tile_size)
        return (
            {"reason": "bad_band"}
            if rgb is None
            else {"image": (tile_size, tile_size, scale_to_uint8(rgb).tobytes())}
        )

    return _read_records(files_df, RGB_BANDS, f"image {IMAGE_TYPE}", convert_to_image)


def _parse_valid_record(
    payload: memoryview, bands: Sequence[str]
) -> tuple[dict, list[np.ndarray]]:
    """Parse a record into its scalars and bands. Raise ValueError if the record is invalid."""
    features = parse_example(payload)

    def get_scalar(name: str, expected_type: type):
        values = features.get(name)
        if not isinstance(values, expected_type) or len(values) != 1:
            raise ValueError(f"{name} must hold one value")
        return values[0]

    scalars = {
        name.lower(): float(get_scalar(name, np.ndarray)) for name in SCALAR_FEATURES
    }
    band_features = [features.get(band) for band in bands]
    band_values = [
        band if isinstance(band, np.ndarray) else np.empty(0, np.float32)
        for band in band_features
    ]
    return {
        "record_dhsid": get_scalar(KEY_FEATURE, list).decode(),
        **scalars,
    }, band_values


def _read_records(
    files_df: DataFrame,
    bands: Sequence[str],
    columns_ddl: str,
    convert_bands: Callable[[list[np.ndarray]], dict],
) -> DataFrame:
    scalars_ddl = ", ".join(f"{name} float" for name in SCALAR_COLUMNS)
    schema = StructType.fromDDL(
        "path string, modified_at timestamp_ntz, record_no int, reason string, "
        f"record_dhsid string, {scalars_ddl}, {columns_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_file(
        content: pa.Buffer | None, first_record: int, checksum: MaskedCrc32c
    ) -> Iterator[tuple[dict, int]]:
        if content is None or not len(content):
            yield {"reason": FILE_MISSING if content is None else "empty"}, 0
            return
        for record_no, payload in enumerate(
            payloads(memoryview(content).cast("B"), checksum), first_record
        ):
            if payload is None:
                yield {"reason": "damaged"}, 0
                return
            try:
                scalars, band_values = _parse_valid_record(payload, bands)
            except ValueError:
                yield {"record_no": record_no, "reason": "unsound"}, len(payload)
            else:
                yield {
                    "record_no": record_no,
                    **scalars,
                    **convert_bands(band_values),
                }, len(payload)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksum = MaskedCrc32c()
        for batch in batches:
            rows, buffered_bytes = [], 0
            for file_metadata, content in zip(
                batch.drop_columns(["content"]).to_pylist(), batch["content"]
            ):
                first_record = file_metadata.get("first_record") or 0
                for row, payload_size in decode_file(
                    content.as_buffer(), first_record, checksum
                ):
                    rows.append(file_metadata | row)
                    buffered_bytes += payload_size
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    optional_columns = {"first_record"} & {*files_df.columns}
    input_df = files_df.select(
        "path", F.col("modified_at").cast("timestamp_ntz"), *optional_columns, "content"
    )
    cleaned_scalars = {name: nan_to_null(name) for name in SCALAR_COLUMNS}
    return input_df.mapInArrow(decode_batches, schema).withColumns(
        {"dhsid": key_from_tile_name("path"), **cleaned_scalars}
    )
