"""Read and write image directories, where each `<dhsid>.npy` file holds a uint8 array of shape (height, width, 3).

Every reader also accepts a stored image table with `dhsid` and `image` columns in place of a directory.
"""

import hashlib
import io
import posixpath
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.columns import first_match
from tilevitals.functions.images import IMAGE_TYPE, make_image
from tilevitals.functions.keys import image_name, key_from_image_name
from tilevitals.kernels.arrays import to_image_column, to_image_arrays
from tilevitals.operators.batches import map_column
from tilevitals.sources.files import FILE_MISSING, Source, list_files, read_files
from tilevitals.sources.filesystem import Location, open_in_task

Decoder = Callable[[bytes], np.ndarray]

# NPY format 1.0: the magic bytes, and patterns for the fields of the text header that follows.
NPY_MAGIC = b"\x93NUMPY\x01\x00"
UINT8_DTYPE_PATTERN = r"""['"]descr['"]\s*:\s*['"][|<>=]?u1['"]"""
FORTRAN_ORDER_PATTERN = r"""['"]fortran_order['"]\s*:\s*(True|False)"""
RGB_SHAPE_PATTERN = (
    r"""['"]shape['"]\s*:\s*\(\s*(\d+)L?\s*,\s*(\d+)L?\s*,\s*3L?\s*,?\s*\)"""
)

IMAGES_PER_CALL = 64


def _as_image_table(source: Source) -> DataFrame | None:
    """Return the source's rows if it is an image table, else None. A missing `file_name` is derived from `dhsid`."""
    if not isinstance(source, DataFrame) or "image" not in source.columns:
        return None
    file_name = (
        F.col("file_name") if "file_name" in source.columns else image_name("dhsid")
    )
    return source.select(file_name.alias("file_name"), "dhsid", "image")


def list_images(spark: SparkSession, source: Source, suffix: str = ".npy") -> DataFrame:
    """List `file_name` and `dhsid` for files ending in `suffix`, without reading their contents."""
    if (images := _as_image_table(source)) is not None:
        return images.drop("image")
    files = list_files(spark, source).where(F.col("path").endswith(suffix))
    return files.select(
        F.col("path").alias("file_name"), key_from_image_name("path").alias("dhsid")
    )


def open_images(
    spark: SparkSession,
    source: Source,
    decoder: Decoder | None = None,
    suffix: str = ".npy",
) -> DataFrame:
    """Like `read_images`, but decode NPY with native Spark expressions only and preserve each file's pixel layout.

    The image's `column_major` field records that layout. Pixel-processing jobs accept these images without conversion.
    """
    if (images := _as_image_table(source)) is not None:
        return images.withColumn("reason", F.when(F.isnull("image.height"), "no_image"))
    return open_image_files(spark, source, decoder, suffix).drop("modified_at")


def open_image_files(
    spark: SparkSession,
    source: Source,
    decoder: Decoder | None = None,
    suffix: str = ".npy",
) -> DataFrame:
    """Like `open_images` for a directory or file table, but include each file's `modified_at`."""
    file_name = F.col("path").alias("file_name")
    is_missing = F.isnull("content").alias("is_gone")
    files = read_files(spark, source).select(
        file_name, "modified_at", is_missing, "content"
    )
    has_suffix = F.col("file_name").endswith(suffix)
    images = (
        _decode_npy(files, has_suffix)
        if decoder is None
        else _apply_decoder(files, has_suffix, decoder)
    )
    reason = (
        F.when(F.col("is_gone"), FILE_MISSING)
        .when(has_suffix, F.col("reason"))
        .otherwise("wrong_suffix")
        .alias("reason")
    )
    return images.select(
        "file_name",
        key_from_image_name("file_name").alias("dhsid"),
        "modified_at",
        "image",
        reason,
    )


def read_images(
    spark: SparkSession,
    source: Source,
    decoder: Decoder | None = None,
    suffix: str = ".npy",
) -> DataFrame:
    """Return one row per file with `file_name`, `dhsid` and either the decoded `image` or a rejection `reason`.

    For formats other than NPY, pass the `suffix` and a `decoder` that converts bytes to a (height, width, 3)
    array. If decoding fails, the file is marked as unreadable instead of failing the job.
    """
    images = open_images(spark, source, decoder, suffix)
    if "column_major" not in images.schema["image"].dataType.names:
        return images

    def to_row_major(batch: pa.StructArray) -> list[pa.Array]:
        return [to_image_column(to_image_arrays(batch))]

    row_major_images = map_column(
        images,
        F.col("image"),
        to_row_major,
        f"image {IMAGE_TYPE}",
        IMAGES_PER_CALL,
        drop=["image"],
    )
    return row_major_images.select(*images.columns)


def filter_readable(images: DataFrame) -> DataFrame:
    """Filter the output of `read_images` or `open_images` to rows with a valid image."""
    return images.where(F.col("reason").isNull()).drop("reason")


def read_valid_images(spark: SparkSession, source: Source) -> DataFrame:
    """Return `file_name`, `dhsid` and `image` for NPY files that contain a valid image."""
    return filter_readable(read_images(spark, source))


def _parse_little_endian(data: Column, start: int, length: int) -> Column:
    big_endian_bytes = [
        F.substring(data, start + offset, 1) for offset in reversed(range(length))
    ]
    return F.conv(F.hex(F.concat(*big_endian_bytes)), 16, 10).cast("bigint")


def _decode_npy(files: DataFrame, should_decode: Column) -> DataFrame:
    """Decode NPY files: magic bytes, a two-byte header length, the header, then pixel data at offset `start`."""
    content, header, height, width = (
        F.col(name) for name in ("content", "header", "height", "width")
    )
    header_length = _parse_little_endian(content, 9, 2).cast("int")
    files = files.withColumn("start", 10 + header_length)
    files = files.withColumn(
        "header", F.decode(F.substring(content, 11, F.col("start") - 10), "ISO-8859-1")
    )
    files = files.withColumns(
        {
            "height": F.regexp_extract(header, RGB_SHAPE_PATTERN, 1).try_cast("int"),
            "width": F.regexp_extract(header, RGB_SHAPE_PATTERN, 2).try_cast("int"),
            "column_major": F.regexp_extract(header, FORTRAN_ORDER_PATTERN, 1).try_cast(
                "boolean"
            ),
        }
    )
    n_pixel_bytes = 3.0 * height * width
    reason = first_match(
        [
            (~F.startswith(content, F.lit(NPY_MAGIC)), "not_npy"),
            (~F.coalesce(F.length(content) >= F.col("start"), F.lit(False)), "cut_off"),
            (F.col("column_major").isNull(), "not_npy"),
            (~header.rlike(UINT8_DTYPE_PATTERN), "not_bytes"),
            (F.coalesce(n_pixel_bytes, F.lit(0)) == 0, "not_rgb"),
            (F.length(content) < F.col("start") + n_pixel_bytes, "cut_off"),
        ]
    )
    raw_image = make_image(
        height,
        width,
        F.substring(content, F.col("start") + 1, n_pixel_bytes.try_cast("int")),
    )
    image = F.when(
        should_decode & F.col("reason").isNull(),
        raw_image.withField("column_major", F.col("column_major")),
    )
    return files.withColumn("reason", reason).withColumn("image", image)


def _apply_decoder(
    files: DataFrame, should_decode: Column, decoder: Decoder
) -> DataFrame:
    def try_decode(content: bytes) -> tuple[np.ndarray | None, str | None]:
        try:
            image = np.asarray(decoder(content))
        except (ImportError, MemoryError):
            raise
        except Exception as error:
            return None, f"decoder_failed: {type(error).__name__}"
        if image.dtype != np.uint8:
            return None, "not_bytes"
        return (
            (image, None)
            if image.shape[2:] == (3,) and image.size
            else (None, "not_rgb")
        )

    def decode_batch(contents: pa.Array) -> list[pa.Array]:
        image_arrays, reasons = zip(*map(try_decode, contents.to_pylist()))
        return [to_image_column(image_arrays), pa.array(reasons, pa.string())]

    contents = F.when(should_decode, F.col("content"))
    output_schema = f"image {IMAGE_TYPE}, reason string"
    return map_column(
        files, contents, decode_batch, output_schema, IMAGES_PER_CALL, drop=["content"]
    )


def _write_file(system: fs.FileSystem, path: str, content: bytes) -> None:
    with system.open_output_stream(path, compression=None) as stream:
        stream.write(content)


def _write_file_atomically(
    system: fs.FileSystem, path: str, content: bytes, staging: str
) -> None:
    """Write to a temporary file in `staging`, then rename it to `path`.

    The temporary name is derived from `path`, so a rerun overwrites the file left by an interrupted run.
    A superseded task that is still running may use the same name; the size check detects whether it interfered.
    """
    temp_path = posixpath.join(
        staging,
        f"{hashlib.sha256(path.encode()).hexdigest()}-{TaskContext.get().attemptNumber()}",
    )
    _write_file(system, temp_path, content)
    system.move(temp_path, path)
    if system.get_file_info(path).size != len(content):
        raise OSError(f"Another task was writing {path} at the same time")


def write_images(images: DataFrame, folder: str, staging: str) -> DataFrame:
    """Write each `image` as an NPY file at its `out_path` under `folder` when the result is evaluated.

    The result has the remaining columns plus the written `height`, `width` and `pixel_sum`; save it as the
    export manifest. Each file is written to `staging` and renamed, or uploaded atomically to an object
    store, so an interrupted or retried task never leaves a partial file in `folder`.
    """
    uris = [
        Location(images.sparkSession, path).qualified() for path in (folder, staging)
    ]

    def write_batch(batch: pa.StructArray) -> list[pa.Array]:
        (system, root), (_, staging_dir) = map(open_in_task, uris)
        target_paths = [
            posixpath.join(root, name) for name in batch.field("out_path").to_pylist()
        ]
        write_file = _write_file
        if system.type_name in ("local", "hdfs"):
            write_file = partial(_write_file_atomically, staging=staging_dir)
            for parent in {staging_dir, *map(posixpath.dirname, target_paths)}:
                system.create_dir(parent)
        image_arrays = to_image_arrays(batch.field("image"))
        for target_path, image in zip(target_paths, image_arrays):
            buffer = io.BytesIO()
            np.save(buffer, image)
            write_file(system, target_path, buffer.getvalue())
        pixel_sums = pa.array([int(image.sum()) for image in image_arrays], pa.int64())
        return [
            batch.field("image").field("height"),
            batch.field("image").field("width"),
            pixel_sums,
        ]

    is_unsafe_path = F.col("out_path").rlike(r"\A/|(\A|/)\.\.(/|\z)")
    message = F.concat(F.lit("Image path leaves the output folder: "), "out_path")
    out_path = F.when(is_unsafe_path, F.raise_error(message)).otherwise(
        F.col("out_path")
    )
    file_struct = F.struct(out_path.alias("out_path"), "image")
    return map_column(
        images,
        file_struct,
        write_batch,
        "height int, width int, pixel_sum bigint",
        IMAGES_PER_CALL,
        drop=["image"],
    )
