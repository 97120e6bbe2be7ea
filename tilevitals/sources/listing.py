"""Distributed directory listing, so that no single process has to hold every file name in memory."""

import os
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tilevitals.functions.columns import literal_array
from tilevitals.functions.keys import file_name
from tilevitals.sources.filesystem import open_in_task

# Marker and checksum files that Hadoop writers create alongside the data.
METADATA_FILE_PATTERN = r"(?s)\A(?:_SUCCESS|\..*\.crc)\z"

# A null size means the entry's file status has not been fetched yet; it may be a directory.
ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "size_bytes": pa.int64()}
)
NAMES_PER_BATCH = 10_000


def list_folder(
    spark: SparkSession, root: str, starts: Sequence[str] = ("",)
) -> DataFrame:
    """List `path`, `modified_at` and `size_bytes` of the files at or under `starts`, relative to the URI `root`.

    `root` must be fully qualified. Empty and hidden files are included, except Hadoop's `_SUCCESS` and checksum files.
    One task per start path streams its entry names, which are repartitioned across all tasks to stat the files and
    walk the subdirectories. Every action on the result repeats the listing, so materialize it.
    """

    def expand_entries(
        entries: DataFrame,
        expand_fn: Callable[[fs.FileSystem, str, str], Iterable[dict]],
    ) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            system, base = open_in_task(root)
            expanded_entries = (
                expanded_entry
                for batch in batches
                for entry in batch.to_pylist()
                for expanded_entry in (
                    expand_fn(system, base, entry["path"])
                    if entry.get("size_bytes") is None
                    else [entry]
                )
            )
            for chunk in batched(expanded_entries, NAMES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, ENTRY_ARROW_SCHEMA)

        return entries.mapInArrow(
            expand_partition,
            from_arrow_schema(ENTRY_ARROW_SCHEMA, prefer_timestamp_ntz=True),
        )

    start_indices = spark.range(len(starts), numPartitions=max(1, len(starts)))
    top_level_df = expand_entries(
        start_indices.select(
            literal_array(starts, "string")[F.col("id")].alias("path")
        ),
        iter_entries,
    )
    repartitioned_df = top_level_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "path"
    )
    return expand_entries(repartitioned_df, _walk_files).where(
        ~file_name("path").rlike(METADATA_FILE_PATTERN)
    )


def get_file_state(info: fs.FileInfo) -> dict:
    """Return the modification time (in microseconds) and size that identify a file version, or `{}` for a non-file."""
    return (
        {"modified_at": info.mtime_ns // 1000, "size_bytes": info.size}
        if info.is_file
        else {}
    )


def iter_entries(system: fs.FileSystem, base: str, path: str) -> Iterator[dict]:
    """Yield the entry for `path` if it is a file, or its immediate children if it is a directory.

    Mounted file systems are listed lazily. For other storage, Arrow fetches the whole directory listing at once.
    """
    info = system.get_file_info(posixpath.join(base, path))
    if info.is_file:
        yield {"path": path, **get_file_state(info)}
    elif info.type == fs.FileType.Directory and system.type_name == "local":
        with os.scandir(info.path) as children:
            yield from (
                {"path": posixpath.join(path, child.name)} for child in children
            )
    elif info.type == fs.FileType.Directory:
        for child in system.get_file_info(fs.FileSelector(info.path)):
            yield {
                "path": posixpath.join(path, child.base_name),
                **get_file_state(child),
            }


def _walk_files(system: fs.FileSystem, base: str, path: str) -> Iterator[dict]:
    for entry in iter_entries(system, base, path):
        yield from (
            [entry]
            if "size_bytes" in entry
            else _walk_files(system, base, entry["path"])
        )
