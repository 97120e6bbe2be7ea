"""A Python data source that reads the files listed in a manifest, including their contents.

Each manifest segment is split into numbered *parts*, one per task. Planning needs only the part count, and each task
looks up the paths in its own part, so neither depends on the total number of files. A batch query reads one
`segment`, by default the first. The streaming offset is the number of segments read so far. With the `removals`
option, the stream also emits a row for each deleted file, with every column null except the path.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, groupby
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from tilevitals.sources.filesystem import open_in_task
from tilevitals.sources.listing import ENTRY_ARROW_SCHEMA, get_file_state
from tilevitals.sources.store import DETAILS_FILE, COMMIT_MARKER, VERSION_NAME_PATTERN

FILE_ARROW_SCHEMA = ENTRY_ARROW_SCHEMA.append(pa.field("content", pa.binary()))
NULL_FILE_STATE = {"modified_at": None, "size_bytes": None}
BYTES_PER_BATCH = 16 << 20
MAX_CONCURRENT_READS = 8
ENTRIES_PER_READ = 2048

_formats_by_session = WeakKeyDictionary()


def get_manifest_format(spark: SparkSession) -> str:
    """Return the data source's format name for this session, registering it on first use.

    Each session gets a unique name because Spark rejects a name already registered in the active session.
    """
    if spark not in _formats_by_session:
        format_name = f"file_manifest_{uuid.uuid4().hex}"

        class SessionManifestSource(ManifestSource):
            @classmethod
            def name(cls) -> str:
                return format_name

        spark.dataSource.register(SessionManifestSource)
        _formats_by_session[spark] = format_name
    return _formats_by_session[spark]


class ManifestSource(DataSource):
    def schema(self) -> str:
        return (
            "path string, modified_at timestamp_ntz, size_bytes bigint, content binary"
        )

    def reader(self, schema) -> DataSourceReader:
        return _ManifestBatchReader(
            _SegmentIndex(self.options["path"]), int(self.options.get("segment", 0))
        )

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ManifestStreamReader(
            _SegmentIndex(self.options["path"]), self.options.get("removals") == "true"
        )


class _SegmentIndex:
    """A cache of the directory and metadata of each committed segment. Cached segments are not read again."""

    def __init__(self, manifest_uri: str) -> None:
        self._address = manifest_uri.rstrip("/")
        self._known = []

    def count(self) -> int:
        filesystem, root = open_in_task(self._address)
        for name in sorted(
            info.base_name for info in filesystem.get_file_info(fs.FileSelector(root))
        ):
            match = VERSION_NAME_PATTERN.fullmatch(name)
            if (
                match
                and int(match[1]) == len(self._known)
                and filesystem.get_file_info(f"{root}/{name}/{COMMIT_MARKER}").is_file
            ):
                metadata = json.loads(
                    _read_content(filesystem, f"{root}/{name}/{DETAILS_FILE}")
                )
                self._known.append((f"{self._address}/{name}", metadata))
        return len(self._known)

    def parts(self, start: int, end: int) -> list[InputPartition]:
        if end > len(self._known) and end > self.count() or start > end:
            raise ValueError(
                f"The manifest {self._address} has fewer than {max(start, end)} segments"
            )
        return [
            InputPartition(
                (
                    metadata["root"],
                    f"{segment_dir}/shelf={part_id // metadata['parts_per_shelf']}",
                    part_id,
                )
            )
            for segment_dir, metadata in self._known[start:end]
            for part_id in range(metadata["n_parts"])
        ]


class _ManifestBatchReader(DataSourceReader):
    """Batch reader for one segment. Like Spark's built-in sources, it fails if a listed file has been deleted."""

    def __init__(self, segments: _SegmentIndex, number: int) -> None:
        self._segments, self._number = segments, number

    def partitions(self) -> Sequence[InputPartition]:
        return self._segments.parts(self._number, self._number + 1)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        root, partition_uri, part_id = partition.value
        return _read_files(
            root,
            _read_entries(partition_uri, part_id, with_removals=False),
            only_unchanged=False,
        )


class _ManifestStreamReader(DataSourceStreamReader):
    """Stream reader that skips files modified or deleted since they were listed; a later listing reports the change."""

    def __init__(self, segments: _SegmentIndex, with_removals: bool) -> None:
        self._segments = segments
        self._with_removals = with_removals

    def initialOffset(self) -> dict:
        return {"segments": 0}

    def latestOffset(self) -> dict:
        return {"segments": self._segments.count()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return self._segments.parts(start["segments"], end["segments"])

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        root, partition_uri, part_id = partition.value
        return _read_files(
            root,
            _read_entries(partition_uri, part_id, self._with_removals),
            only_unchanged=True,
        )


def _read_content(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()


def _read_entries(partition_uri: str, part_id: int, with_removals: bool) -> list[dict]:
    entries = []
    for batch in _iter_candidate_batches(partition_uri, part_id):
        part_entries = batch.filter(pc.equal(batch["part"], part_id)).select(
            ENTRY_ARROW_SCHEMA.names
        )
        part_entries = (
            part_entries
            if with_removals
            else part_entries.filter(pc.greater_equal(part_entries["size_bytes"], 0))
        )
        entries += part_entries.set_column(
            1, "modified_at", part_entries["modified_at"].cast(pa.int64())
        ).to_pylist()
    return entries


def _iter_candidate_batches(partition_uri: str, part_id: int) -> Iterator[pa.Table]:
    """Yield small batches from the row groups whose min/max statistics do not rule out `part_id`.

    Pruning row groups saves each task from decoding an entire `shelf` partition.
    """
    filesystem, partition_dir = open_in_task(partition_uri)
    for path in sorted(
        info.path for info in filesystem.get_file_info(fs.FileSelector(partition_dir))
    ):
        if not path.endswith(".parquet"):
            continue
        with filesystem.open_input_file(path) as stream:
            file = pq.ParquetFile(stream)
            column_index = file.schema.names.index("part")
            row_group_stats = [
                file.metadata.row_group(i).column(column_index).statistics
                for i in range(file.num_row_groups)
            ]
            row_groups = [
                i
                for i, stats in enumerate(row_group_stats)
                if stats is None or stats.min <= part_id <= stats.max
            ]
            for batch in (
                file.iter_batches(ENTRIES_PER_READ, row_groups, use_threads=False)
                if row_groups
                else ()
            ):
                yield pa.Table.from_batches([batch])


def _read_files(
    root: str, entries: list[dict], only_unchanged: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, base = open_in_task(root)

    def fetch_file(entry: dict) -> dict | None:
        path = f"{base}/{entry['path']}"
        if only_unchanged and entry != entry | (
            get_file_state(filesystem.get_file_info(path)) or NULL_FILE_STATE
        ):
            return None
        return (
            entry
            if entry["size_bytes"] is None
            else entry | {"content": _read_content(filesystem, path)}
        )

    cumulative_bytes = accumulate(entry["size_bytes"] or 0 for entry in entries)
    with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
        for _, batch in groupby(
            zip(cumulative_bytes, entries), lambda pair: pair[0] // BYTES_PER_BATCH
        ):
            files = pool.map(fetch_file, [entry for _, entry in batch])
            yield pa.RecordBatch.from_pylist(
                list(filter(None, files)), FILE_ARROW_SCHEMA
            )
