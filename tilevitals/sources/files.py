"""Read directories of raw files as DataFrames.

Every reader takes a `Source`: a directory or file path, a manifest `Listing`, or a file table with one row per file.
A file table has `path` (or `file_name`), `modified_at` and `content`. Compacting millions of small files into one
table avoids listing and opening them in every job.
"""

import warnings
from collections.abc import Callable, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilevitals.functions.keys import file_name, folder_name
from tilevitals.operators.joins import broadcast_if_small
from tilevitals.operators.ordering import with_position
from tilevitals.sources.filesystem import Location, open_in_task
from tilevitals.sources.listing import ENTRY_ARROW_SCHEMA, list_folder
from tilevitals.sources.manifest import Listing, Manifest
from tilevitals.sources.ranges import get_range_bytes
from tilevitals.sources.scratch import stage

Source = str | Listing | DataFrame
# Filters a table of files by metadata only, without using file contents.
FileFilter = Callable[[DataFrame], DataFrame]

# The `reason` that readers assign to a row with null content, which represents a deleted file.
FILE_MISSING = "gone"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Hadoop's default local file system derives checksum-file names and fails on names with a colon.
FOLDER_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# By default a stream skips files more than a week older than the latest file it has seen.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}

# Matches paths that Spark's built-in file sources treat as hidden.
HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:_[^=/]*|\.[^/]*|[^/]*\._COPYING_)(?:/|\z)"


def _relative_path(path: Column, root: Location) -> Column:
    """Return the path relative to `root`, or the file name if `root` is the file itself."""
    return (
        F.substr(path, F.lit(len(root.qualified().rstrip("/")) + 2))
        if root.is_folder()
        else file_name(path)
    )


def _to_utc_ntz(timestamp_col: str) -> Column:
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp_col),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def _from_binary_files(files: DataFrame, root: Location) -> DataFrame:
    return files.select(
        _relative_path(F.col("path"), root).alias("path"),
        _to_utc_ntz("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def to_file_table(files: DataFrame) -> DataFrame:
    """Normalize a batch or streaming file table to `path`, `modified_at`, `size_bytes` and `content`."""
    path = F.col("path" if "path" in files.columns else "file_name")
    size = (
        F.col("size_bytes")
        if "size_bytes" in files.columns
        else F.octet_length("content").cast("bigint")
    )
    return files.select(
        path.alias("path"), "modified_at", size.alias("size_bytes"), "content"
    )


def resolve_source(
    spark: SparkSession, source: Source, folders: Sequence[str] | None = None
) -> Listing | DataFrame:
    """Resolve a source to a reusable form. A path is listed once, on the executors.

    `folders` restricts the listing to those subdirectories. Storage that Arrow cannot open falls back to Spark's
    built-in listing, which skips empty and hidden files.
    """
    if not isinstance(source, str):
        return source
    root = Location(spark, source)
    if not root.exists():
        raise FileNotFoundError(f"There is no file or folder {source}")
    root_uri, subpaths = root.qualified(), [""] if folders is None else folders
    try:
        open_in_task(root_uri)
    except (pa.ArrowException, OSError) as error:
        warnings.warn(
            f"Empty and hidden files cannot be listed on this storage, so they go unreported: {error}"
        )
        existing_paths = [
            location.path
            for location in (root / name for name in subpaths)
            if location.exists()
        ]
        return _from_binary_files(
            spark.read.load(
                existing_paths, "binaryFile", BINARY_FILE_SCHEMA, **FOLDER_READ_OPTIONS
            ),
            root,
        )
    if not root.is_folder():
        root_uri, *subpaths = root_uri.rsplit("/", 1)
    return Listing(root_uri, stage(list_folder(spark, root_uri, subpaths)))


def list_files(
    spark: SparkSession, source: Source, folders: Sequence[str] | None = None
) -> DataFrame:
    """List `path` (relative to the source root), `modified_at` and `size_bytes` for all files or those in `folders`."""
    return _get_file_entries(resolve_source(spark, source, folders), folders).select(
        ENTRY_ARROW_SCHEMA.names
    )


def read_files(
    spark: SparkSession,
    source: Source,
    folders: Sequence[str] | None = None,
    choose: FileFilter | None = None,
    read_large: Callable[[Listing], DataFrame] | None = None,
) -> DataFrame:
    """Like `list_files`, but include `content`. For a directory, only files that pass the `choose` filter are opened.

    For splittable formats, `read_large` reads a directory's large files in chunks. Its rows are unioned with the rest.
    """
    source = resolve_source(spark, source, folders)
    files = (
        choose(_get_file_entries(source, folders))
        if choose
        else _get_file_entries(source, folders)
    )
    if isinstance(source, DataFrame):
        return files
    listing = Listing(source.root, files)
    is_large = F.col("size_bytes") > get_range_bytes(spark)
    if read_large is None or files.where(is_large).isEmpty():
        return listing.read()
    chunks = read_large(
        Listing(
            source.root, stage(files.where(is_large).select(ENTRY_ARROW_SCHEMA.names))
        )
    )
    return listing.where(~is_large).read().unionByName(chunks, allowMissingColumns=True)


def _get_file_entries(
    source: Listing | DataFrame, folders: Sequence[str] | None
) -> DataFrame:
    files = source.files if isinstance(source, Listing) else to_file_table(source)
    return (
        files
        if folders is None
        else files.where(folder_name("path").isin(list(folders)))
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    manifest_path: str,
    min_age: timedelta | None = None,
    with_removals: bool = False,
) -> DataFrame:
    """Read a landing directory as a streaming file table, including empty and hidden files.

    The directory's manifest is refreshed first. Keep it with the stream's checkpoint, whose offsets refer to it.
    For a long-running stream, `arrivals.start_manifest_refresh` keeps it up to date. Set `with_removals` if results
    should mirror the directory; leave it off if files are cleaned up after processing.
    """
    manifest = Manifest(spark, manifest_path, folder)
    manifest.refresh(min_age)
    return manifest.stream(with_removals)


def repartition_chunks(chunks: DataFrame, position_col: str) -> DataFrame:
    """Repartition file chunks by path and position so that large files are parsed in parallel.

    Shuffling a chunk of text is much cheaper than parsing it.
    """
    return chunks.repartition("path", position_col)


def read_lines(
    spark: SparkSession,
    source: Source,
    describe_header: Callable[[Column], Column] = F.length,
) -> DataFrame:
    """Read the non-empty lines after each text file's header as `path`, `modified_at`, `line_no` and `line`.

    Lines end in LF or CRLF and are numbered from 1, header included. `describe_header` is evaluated
    once per file on its first line, and the result is added to every line as `header`. In a directory,
    files starting with `_` or `.` are read only if they end in `.csv`.
    """

    def explode_lines(files: DataFrame) -> DataFrame:
        with_lines = files.withColumn(
            "lines", F.split(F.col("content").cast("string"), "\r?\n")
        )
        with_header = with_lines.withColumn(
            "header", describe_header(F.col("lines")[0])
        )
        return with_header.select(
            "path",
            "modified_at",
            "header",
            F.posexplode_outer("lines").alias("index", "line"),
        )

    if isinstance(source, str):
        resolved = resolve_source(spark, source)
        lines = _read_folder_lines(Location(spark, source), describe_header)
        is_hidden_csv = F.col("path").rlike(HIDDEN_PATH_PATTERN) & F.lower(
            "path"
        ).endswith(".csv")
        if (
            isinstance(resolved, Listing)
            and not resolved.files.where(is_hidden_csv).isEmpty()
        ):
            lines = lines.unionByName(
                explode_lines(resolved.where(is_hidden_csv).read()),
                allowMissingColumns=True,
            )
    else:
        lines = repartition_chunks(explode_lines(read_files(spark, source)), "index")
    data_lines = lines.where((F.col("index") > 0) & (F.col("line") != ""))
    return data_lines.select(
        "path",
        "modified_at",
        (F.col("index") + 1).cast("int").alias("line_no"),
        "line",
        "header",
    )


def with_row_id(lines: DataFrame, source: Source) -> DataFrame:
    """Add a `row_id` ordered by `modified_at`, `path` and `line_no`. Only the file listing is sorted."""
    sort_cols = ["modified_at", "path"]
    file_positions = broadcast_if_small(
        with_position(
            list_files(lines.sparkSession, source).select(*sort_cols), sort_cols
        )
    )
    row_id = F.shiftleft("position", 31) + F.col("line_no")
    return lines.join(file_positions.drop("modified_at"), "path").select(
        row_id.alias("row_id"), *lines.columns
    )


def _read_folder_lines(
    root: Location, describe_header: Callable[[Column], Column]
) -> DataFrame:
    """Read text files in blocks so that a file of any size can be split across tasks.

    Each line gets a monotonically increasing ID, which a per-block offset converts to a line index.
    The lines are staged first because Spark may choose different splits on a second scan if executors
    have been added or removed.
    """
    text = root.spark.read.load(root.path, "text", lineSep="\n", **FOLDER_READ_OPTIONS)
    encoded_uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    line_length = F.length("value") - F.col("value").endswith("\r").cast("int")
    lines = stage(
        text.select(
            _relative_path(F.url_decode(encoded_uri), root).alias("path"),
            _to_utc_ntz("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.left("value", line_length).alias("line"),
        )
    )
    blocks = lines.groupBy("path", "block").agg(
        F.min("serial").alias("first"), F.count("*").alias("n")
    )
    cumulative_window = Window.partitionBy("path").orderBy("block")
    offset = F.sum("n").over(cumulative_window) - F.col("n") - F.col("first")
    with_offsets = lines.join(
        stage(blocks.select("path", "block", offset.alias("shift"))), ["path", "block"]
    )
    headers = (
        lines.where(F.col("block") == 0)
        .groupBy("path")
        .agg(F.min_by("line", "serial").alias("line"))
    )
    headers = stage(
        headers.select("path", describe_header(F.col("line")).alias("header"))
    )
    return with_offsets.join(headers, "path").withColumn(
        "index", F.col("serial") + F.col("shift")
    )
