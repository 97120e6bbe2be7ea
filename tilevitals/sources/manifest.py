"""Manifests: persisted file listings that let batch and streaming jobs read a directory without listing it again.

A manifest is a sequence of *segments*. The first lists all files, and each later one lists the files added, modified
or deleted since; a deleted file has a null modification time and size. Segments are immutable, so a stream can always
replay them. The current listing is periodically saved as a snapshot, so that later listings can skip the earlier
segments. Each manifest assumes a single writer at a time.
"""

import math
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.operators.ordering import dedupe_by_key
from tilevitals.sources.filesystem import Location
from tilevitals.sources.listing import ENTRY_ARROW_SCHEMA, list_folder
from tilevitals.sources.manifest_source import get_manifest_format
from tilevitals.sources.scratch import new_scratch_path, stage_temporarily
from tilevitals.sources.store import (
    TableVersion,
    get_current_version,
    has_complete_version,
    create_version,
    version_number_column,
    list_versions,
)

ENTRY_SCHEMA = "path string, modified_at timestamp_ntz, size_bytes bigint"
# Target input size per task, and the estimated cost of opening a file expressed in bytes read.
BYTES_PER_TASK = 128 << 20
FILE_OPEN_COST_BYTES = 64 << 10
# Parts are grouped into `shelf=<number>` partition directories to keep the manifest's own file count low.
PARTS_PER_SHELF = 256
# Small row groups let a task skip to its own part within a `shelf` partition.
SNAPSHOT_WRITE_OPTIONS = {"parquet.block.size": str(256 << 10)}
SEGMENTS_PER_SNAPSHOT = 30


def estimate_task_count(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Return a task count that covers the data volume and uses all cores, capped at the number of files."""
    n_tasks_by_size = math.ceil(
        (n_bytes + n_files * FILE_OPEN_COST_BYTES) / BYTES_PER_TASK
    )
    return max(
        1, min(n_files, max(n_tasks_by_size, spark.sparkContext.defaultParallelism))
    )


@dataclass(frozen=True)
class Listing:
    """The `path`, `modified_at` and `size_bytes` of a set of `files` under the fully qualified URI `root`."""

    root: str
    files: DataFrame

    def where(self, condition: Column) -> "Listing":
        return Listing(self.root, self.files.where(condition))

    def read(self) -> DataFrame:
        """Read only the listed files as a file table, using a temporary manifest in scratch space."""
        spark = self.files.sparkSession
        manifest = Manifest(spark, new_scratch_path(spark, "manifest"), self.root)
        manifest.record(self.files)
        Location(spark, manifest.path).remove_at_exit()
        return manifest.read_segment(0)


@dataclass(frozen=True)
class Manifest:
    """A manifest stored at `path` that tracks the files in `folder`."""

    spark: SparkSession
    path: str
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        return cls(spark, path, get_current_version(spark, path).details()["root"])

    def refresh(self, min_age: timedelta | None = None) -> int:
        """List the directory and `record` the result. Files newer than `min_age` are skipped as still being written."""
        if not Location(self.spark, self.folder).is_folder():
            raise FileNotFoundError(f"There is no folder {self.folder}")
        files = list_folder(self.spark, self._root())
        if min_age is not None:
            cutoff = (datetime.now(UTC) - min_age).replace(tzinfo=None)
            files = files.where(
                F.col("modified_at") <= F.lit(cutoff.isoformat()).cast("timestamp_ntz")
            )
        return self.record(files)

    def record(self, files: DataFrame) -> int:
        """Record a complete file listing, such as an object store inventory, and return the number of changed files.

        The changes are committed atomically as the next segment.
        """
        root = self._root()
        is_first_segment = not has_complete_version(self.spark, self.path)
        files = files.select(
            F.struct(ENTRY_ARROW_SCHEMA.names)
            .cast(f"struct<{ENTRY_SCHEMA}>")
            .alias("file")
        ).select("file.*")
        if not is_first_segment:
            if (recorded_root := Manifest.open(self.spark, self.path).folder) != root:
                raise ValueError(
                    f"{self.path} is the manifest of {recorded_root}, not of {root}"
                )
            file_state = F.struct("modified_at", "size_bytes")
            known_files = self.listing().files.select("path", file_state.alias("known"))
            files = (
                files.join(known_files, "path", "full")
                .where(~file_state.eqNullSafe(F.col("known")))
                .drop("known")
            )
        with stage_temporarily(files) as changes:
            n_files, n_bytes = changes.agg(
                F.count("*"), F.zeroifnull(F.sum("size_bytes"))
            ).first()
            if n_files or is_first_segment:
                self._append(changes, estimate_task_count(self.spark, n_files, n_bytes))
        if n_files and len(self._history()) > SEGMENTS_PER_SNAPSHOT:
            current_files = self.listing().files
            version_number = get_current_version(self.spark, self.path).number
            with create_version(
                self.spark, f"{self.path}/snapshots", {}, version_number
            ) as snapshot_dir:
                current_files.write.parquet(snapshot_dir.path)
        return n_files

    def listing(self) -> Listing:
        """Return the latest recorded listing, which any job accepts in place of the directory."""
        segment_paths = [version.folder.path for version in self._history()]
        entries = self.spark.read.load(
            segment_paths, "parquet", ENTRY_SCHEMA, recursiveFileLookup=True
        )
        if len(segment_paths) > 1:
            entries = dedupe_by_key(
                entries.withColumn("segment", version_number_column()),
                ["path"],
                ["segment"],
            )
        root = Manifest.open(self.spark, self.path).folder
        return Listing(
            root,
            entries.where(F.col("size_bytes").isNotNull()).select(
                ENTRY_ARROW_SCHEMA.names
            ),
        )

    def read_segment(self, number: int) -> DataFrame:
        """Read the files added or modified in one segment as a file table."""
        return self.spark.read.load(
            self._address(), get_manifest_format(self.spark), segment=number
        )

    def stream(self, with_removals: bool = False) -> DataFrame:
        """Return a streaming file table over all existing and future segments. Modified files are emitted again.

        With `with_removals`, deleted files are also emitted, with null modification time, size and content.
        """
        return self.spark.readStream.load(
            self._address(), get_manifest_format(self.spark), removals=with_removals
        )

    def _history(self) -> list[TableVersion]:
        """Return the segments written since the latest snapshot, followed by that snapshot if there is one."""
        segments = list_versions(self.spark, self.path)
        for snapshot in list_versions(self.spark, f"{self.path}/snapshots"):
            return [
                *takewhile(lambda segment: segment.number > snapshot.number, segments),
                snapshot,
            ]
        return list(segments)

    def _root(self) -> str:
        return Location(self.spark, self.folder).qualified()

    def _address(self) -> str:
        return Location(self.spark, self.path).qualified()

    def _append(self, changes: DataFrame, n_parts: int) -> None:
        """Write `changes` as a new segment.

        Empty `shelf` partitions also get a directory, so readers can distinguish an empty partition from a missing one.
        """
        entries = changes.withColumn("part", F.pmod(F.xxhash64("path"), F.lit(n_parts)))
        partitioned_df = entries.withColumn(
            "shelf", F.floor(F.col("part") / PARTS_PER_SHELF)
        ).repartition("shelf")
        metadata = {
            "root": self._root(),
            "n_parts": n_parts,
            "parts_per_shelf": PARTS_PER_SHELF,
        }
        with create_version(self.spark, self.path, metadata) as segment_dir:
            sorted_df = partitioned_df.sortWithinPartitions("shelf", "part", "path")
            sorted_df.write.options(**SNAPSHOT_WRITE_OPTIONS).parquet(
                segment_dir.path, partitionBy="shelf"
            )
            for name in {
                f"shelf={n}" for n in range(math.ceil(n_parts / PARTS_PER_SHELF))
            } - {*segment_dir.names()}:
                (segment_dir / name).make_folder()
