"""A keyed table with one row per key that supports upserts without a full rewrite (merge-on-read).

Each merge appends its rows without repartitioning them. Compaction hash-partitions the uncompacted merges into
*buckets* by key, adding one *part* to each affected bucket. Existing parts of that bucket are rewritten only if they
are not much larger than the new data, which keeps both the number of parts per bucket and write amplification low.
A key lookup reads the uncompacted merges and only the buckets of the requested keys.

A delete is written as a *tombstone*, a key-only row that masks earlier versions. Compaction drops the tombstone
along with those versions once its bucket has no older parts left.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilevitals.functions.columns import literal_array
from tilevitals.operators.joins import (
    broadcast_if_small,
    anti_join,
    semi_join,
    bloom_prefilter,
    lookup_join,
)
from tilevitals.operators.ordering import dedupe_by_key
from tilevitals.sources.filesystem import Location
from tilevitals.sources.scratch import checkpoint
from tilevitals.sources.store import (
    has_complete_version,
    create_version,
    version_number_column,
    list_versions,
)

BUCKET_COLUMN = "_bucket"
TOMBSTONE_COLUMN = "_tombstone"
# Marker file created before the first tombstone is written. If it is absent, no key has ever been deleted.
DELETIONS_MARKER = "_HAS_DELETIONS"
DEFAULT_BUCKETS = 256
# Compaction skips a part that has more than this many times the rows that would be merged into it.
PART_GROWTH_FACTOR = 2
# A merge that needs a key lookup first compacts the key index once this many merges are uncompacted.
MAX_LOOSE_MERGES = 16


class _Part(NamedTuple):
    bucket: int
    compaction: str
    n_rows: int


class _Layout(NamedTuple):
    """The directories of the merges since the last compaction of a `kind`, and the active parts, oldest first."""

    kind: str
    changes: list[str]
    parts: list[_Part]

    def has_unique_keys(self) -> bool:
        if self.parts:
            return not self.changes and len(
                {part.bucket for part in self.parts}
            ) == len(self.parts)
        return len(self.changes) <= 1


@dataclass(frozen=True)
class KeyedTable:
    """A table where each merge atomically writes only the changed rows, and reads return the latest row per key.

    Keys must not be null. With `precedence` columns, a row replaces an existing one only if it ranks higher
    on those columns, so the result is independent of arrival order. `n_buckets` is fixed by the first
    compaction; set it to several times the number of keys in a small batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    precedence: Sequence[str] = ()
    n_buckets: int = DEFAULT_BUCKETS

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table, which must have at least one committed merge."""
        for version in list_versions(spark, f"{path}/changes"):
            metadata = version.details()
            return cls(
                spark,
                path,
                **metadata | {"schema": StructType.fromJson(metadata["schema"])},
            )
        raise FileNotFoundError(f"No keyed table is stored at {path}")

    def last_merge(self) -> int:
        """Return the version number of the latest merge, or -1 if there is none."""
        return next(
            (
                version.number
                for version in list_versions(self.spark, f"{self.path}/changes")
            ),
            -1,
        )

    def read(self) -> DataFrame:
        """Return the current rows. Superseded rows are identified by key alone, then filtered out of the scan."""
        return self._current(self._layout("snapshots"))

    def get(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys."""
        lookup_keys = broadcast_if_small(keys.select(*self.key))
        return semi_join(
            self._current(self._layout("snapshots", lookup_keys)), lookup_keys, self.key
        )

    def upsert(
        self,
        df: DataFrame,
        number: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Insert or replace rows. `df` must be unique on the combination of key and precedence columns.

        Keys in `withdrawn` are deleted in the same merge and must not appear in `df`. Streaming callers pass their
        batch ID as `number`, so that an already committed batch is skipped.
        """
        last_version = self.last_merge()
        if number is not None and number <= last_version:
            return
        df = (self._prevailing(df) if self.precedence else df).select(
            *self.schema.names
        )
        if withdrawn is not None and last_version >= 0:
            df = self._with_tombstones(df, withdrawn)
        metadata = {"schema": self.schema.jsonValue(), "n_buckets": self.n_buckets}
        metadata |= {"key": list(self.key), "precedence": list(self.precedence)}
        with create_version(
            self.spark,
            f"{self.path}/changes",
            metadata,
            last_version + 1 if number is None else number,
        ) as version_dir:
            df.write.parquet(version_dir.path)

    def delete(self, keys: DataFrame, number: int | None = None) -> None:
        """Delete the given keys, ignoring unknown ones. A deleted key can be reinserted with any precedence."""
        self.upsert(self._scan(_Layout("snapshots", [], [])), number, withdrawn=keys)

    def merge(self, df: DataFrame, matched: str = "updated") -> DataFrame:
        """Upsert `df` and return the table with an `action` column.

        The action is "inserted" for new keys, the value of `matched` for keys on both sides, and "kept" otherwise.
        """
        key_cols = list(self.key)
        existing_keys = self._rivals(df)
        self.upsert(df)
        tagged_keys = df.select(*key_cols, F.lit(True).alias("new")).union(
            existing_keys.select(*key_cols, F.lit(False))
        )
        key_flags = tagged_keys.groupBy(*key_cols).agg(
            F.bool_or("new").alias("offered"), F.bool_and("new").alias("new")
        )
        action = F.when(F.col("new"), "inserted").otherwise(matched).alias("action")
        actions_df = broadcast_if_small(
            key_flags.where("offered").select(*key_cols, action)
        )
        return self.read().join(actions_df, key_cols, "left").fillna("kept", ["action"])

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows whose key does not exist yet, leaving existing rows unchanged."""
        self.upsert(
            anti_join(df, self._rivals(df), self.key) if self.last_merge() >= 0 else df
        )

    def compact(self) -> None:
        """Compact recent merges into their buckets. Run periodically to keep reads and merges cheap."""
        self._compact("snapshots", self.schema.names)

    def compact_keys(self) -> None:
        """Compact only the key and precedence columns, which keeps merges cheap without rewriting wide rows."""
        self._compact("keys", [*self.key, *self.precedence])

    def stored_keys(self, near: DataFrame | None = None) -> DataFrame:
        """Return the key and precedence columns of all current rows, and possibly of some superseded ones.

        Deleted keys are never included. If `near` is given, buckets that none of its keys hash to are pruned.
        """
        layout = self._layout(self._key_index(), near)
        df = (
            self._current(layout)
            if self._deletions_marker().exists()
            else self._scan(layout)
        )
        return df.select(*self.key, *self.precedence)

    def _deletions_marker(self) -> Location:
        return Location(self.spark, self.path) / DELETIONS_MARKER

    def _with_tombstones(self, df: DataFrame, withdrawn: DataFrame) -> DataFrame:
        """Append tombstones for the `withdrawn` keys that exist in the table, so unknown keys add no rows."""
        keys = broadcast_if_small(withdrawn.select(*self.key))
        existing_keys = checkpoint(
            semi_join(self._rivals(keys), keys, self.key).select(*self.key).distinct()
        )
        if existing_keys.isEmpty():
            return df
        if not self._deletions_marker().exists():
            self._deletions_marker().create()
        return df.unionByName(
            existing_keys.withColumn(TOMBSTONE_COLUMN, F.lit(True)),
            allowMissingColumns=True,
        )

    def _key_index(self) -> str:
        return (
            "keys"
            if has_complete_version(self.spark, f"{self.path}/keys")
            else "snapshots"
        )

    def _rivals(self, df: DataFrame) -> DataFrame:
        if len(self._layout(self._key_index()).changes) >= MAX_LOOSE_MERGES:
            self.compact_keys()
        return self.stored_keys(near=df)

    def _bucket(self) -> Column:
        key_hash = F.xxhash64(
            F.lit(BUCKET_COLUMN),
            *(F.col(name).cast(self.schema[name].dataType) for name in self.key),
        )
        return F.pmod(key_hash, F.lit(self.n_buckets)).alias(BUCKET_COLUMN)

    def _bucket_sizes(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._bucket()).count().collect())

    def _layout(self, kind: str, near: DataFrame | None = None) -> _Layout:
        changes, parts = list_versions(self.spark, f"{self.path}/changes"), []
        if compaction := next(list_versions(self.spark, f"{self.path}/{kind}"), None):
            details = compaction.details()
            if details["n_buckets"] != self.n_buckets:
                raise ValueError(
                    f"The table at {self.path} has {details['n_buckets']} buckets, not {self.n_buckets}"
                )
            changes = takewhile(
                lambda change: change.number > compaction.number, changes
            )
            selected_buckets = (
                range(self.n_buckets) if near is None else self._bucket_sizes(near)
            )
            parts = [
                part
                for part in map(_Part._make, details["parts"])
                if part.bucket in selected_buckets
            ]
        return _Layout(kind, [change.folder.path for change in changes], parts)

    def _scan(self, layout: _Layout) -> DataFrame:
        part_paths = [
            f"{self.path}/{layout.kind}/{part.compaction}/{BUCKET_COLUMN}={part.bucket}"
            for part in layout.parts
        ]
        schema = StructType([*self.schema]).add(TOMBSTONE_COLUMN, "boolean")
        if not (paths := [*layout.changes, *part_paths]):
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def _current(self, layout: _Layout) -> DataFrame:
        return (
            self._newest(layout)
            .where(F.isnull(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )

    def _newest(self, layout: _Layout) -> DataFrame:
        if layout.has_unique_keys():
            return self._scan(layout)
        df = self._scan(layout).withColumn("_merge", version_number_column())
        key_stats = df.groupBy(*self.key).agg(
            F.max("_merge").alias("_newest"), F.count("*").alias("_copies")
        )
        joined_df = lookup_join(
            df, key_stats.where(F.col("_copies") > 1).drop("_copies"), self.key
        )
        return joined_df.where(F.col("_merge") == F.coalesce("_newest", "_merge")).drop(
            "_merge", "_newest"
        )

    def _prevailing(self, df: DataFrame) -> DataFrame:
        """Return the incoming rows that outrank all other incoming and existing rows with the same key.

        Deduplication runs on the key and precedence columns only, not on the full rows.
        """
        key_cols = list(self.key)
        rank = F.struct(*self.precedence).alias("_rank")
        incoming_keys = df.select(*key_cols, rank, F.lit(False).alias("stored"))
        existing_keys = bloom_prefilter(self._rivals(df), df, key_cols).select(
            *key_cols, rank, F.lit(True)
        )
        top_ranked = dedupe_by_key(
            incoming_keys.union(existing_keys), key_cols, ["_rank", "stored"]
        )
        upsert_keys = broadcast_if_small(top_ranked.where(~F.col("stored")))
        return semi_join(df.select("*", rank), upsert_keys, [*key_cols, "_rank"])

    def _compact(self, kind: str, columns: Sequence[str]) -> None:
        layout = self._layout(kind)
        if not layout.changes:
            return
        new_part_sizes = self._bucket_sizes(self._scan(layout._replace(parts=[])))
        parts_to_rewrite = set()
        for part in reversed(layout.parts):
            if part.n_rows <= PART_GROWTH_FACTOR * new_part_sizes.get(part.bucket, 0):
                new_part_sizes[part.bucket] += part.n_rows
                parts_to_rewrite.add(part)
            else:
                # Rewriting anything older than a retained part would make superseded rows look newer than that part.
                new_part_sizes.pop(part.bucket, None)
        metadata = {
            "n_buckets": self.n_buckets,
            "parts": [part for part in layout.parts if part not in parts_to_rewrite],
        }
        buckets_with_older_parts = literal_array(
            sorted({part.bucket for part in metadata["parts"]}), "bigint"
        )
        df = self._newest(layout._replace(parts=sorted(parts_to_rewrite))).select(
            *columns, TOMBSTONE_COLUMN, self._bucket()
        )
        df = df.where(
            F.isnull(TOMBSTONE_COLUMN)
            | F.array_contains(buckets_with_older_parts, F.col(BUCKET_COLUMN))
        )
        with create_version(
            self.spark, f"{self.path}/{kind}", metadata, self.last_merge()
        ) as version_dir:
            sorted_df = df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
                BUCKET_COLUMN, *self.key
            )
            sorted_df.write.parquet(version_dir.path, partitionBy=BUCKET_COLUMN)
            bucket_sizes = (
                self.spark.read.schema(df.schema)
                .parquet(version_dir.path)
                .groupBy(BUCKET_COLUMN)
                .count()
                .collect()
            )
            metadata["parts"] += [
                _Part(bucket, version_dir.path.rpartition("/")[2], n_rows)
                for bucket, n_rows in sorted(bucket_sizes)
            ]
