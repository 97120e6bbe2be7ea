"""A ledger of processed inputs that lets a long-running job commit in batches and resume after an interruption.

For a directory, each file is an input. For a table, each data file is an input, with large files split into row ranges;
a batch then opens only its own data files. An input is pending again when its `digest` changes: for a file, when its
size or modification time changes, and for a row range, when the names or modification times in it change.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.columns import literal_array
from tilevitals.operators.ordering import dedupe_by_key
from tilevitals.sources.files import Source, resolve_source
from tilevitals.sources.manifest import Listing
from tilevitals.sources.scratch import stage
from tilevitals.sources.store import (
    create_version,
    version_number_column,
    list_versions,
)

INPUT_SCHEMA = "input string, range bigint, digest bigint, n_files bigint"
INPUT_KEY = ["input", "range", "digest", "n_files"]


class FileBatch(NamedTuple):
    """A subset of a source's files as a standalone `source`, with the corresponding ledger `inputs`."""

    source: Source
    inputs: DataFrame


class Backlog(NamedTuple):
    """All pending files, both as a single `source` and split into batches (`parts`)."""

    source: Source
    parts: list[FileBatch]


@dataclass(frozen=True)
class ProgressLedger:
    spark: SparkSession
    path: str

    def finished(self) -> DataFrame:
        """Return the latest ledger record per input. An input reverted to an earlier state is therefore pending."""
        if not (
            entry_paths := [
                version.folder.path for version in list_versions(self.spark, self.path)
            ]
        ):
            return self.spark.createDataFrame([], INPUT_SCHEMA)
        ledger_df = self.spark.read.load(
            entry_paths, "parquet", INPUT_SCHEMA
        ).withColumn("entry", version_number_column())
        return dedupe_by_key(ledger_df, ["input", "range"], ["entry"]).drop("entry")

    def finish(self, batch: FileBatch) -> None:
        """Atomically mark a batch as processed. Call this after the batch's results have been written."""
        with create_version(self.spark, self.path, {}) as version_dir:
            batch.inputs.select(INPUT_KEY).coalesce(1).write.parquet(version_dir.path)

    def backlog(self, source: Source, files_per_batch: int) -> Backlog:
        """Return the pending files in batches of about `files_per_batch`, without reading their contents."""
        source = resolve_source(self.spark, source)
        plan_backlog = (
            self._of_folder if isinstance(source, Listing) else self._of_table
        )
        return plan_backlog(source, files_per_batch)

    def _unfinished(self, inputs: DataFrame) -> DataFrame:
        return (
            inputs.join(self.finished(), INPUT_KEY, "left_anti")
            if any(list_versions(self.spark, self.path))
            else inputs
        )

    def _of_folder(self, listing: Listing, files_per_batch: int) -> Backlog:
        zero = F.lit(0).cast("bigint")
        digest = F.xxhash64("modified_at", "size_bytes")
        input_key_cols = {
            "input": F.col("path"),
            "range": zero,
            "digest": digest,
            "n_files": zero + 1,
        }
        files = self._unfinished(listing.files.withColumns(input_key_cols))
        n_batches = math.ceil(files.count() / files_per_batch)
        batched_df = files.withColumn(
            "part", F.pmod(F.hash("path"), F.lit(max(1, n_batches)))
        )
        files = stage(batched_df.repartition("part"), "part")
        batches = [
            files.where(F.col("part") == batch_id) for batch_id in range(n_batches)
        ]
        return Backlog(
            Listing(listing.root, files),
            [FileBatch(Listing(listing.root, batch), batch) for batch in batches],
        )

    def _of_table(self, table: DataFrame, files_per_batch: int) -> Backlog:
        """Plan the backlog of a table.

        Collects one row per data file or row range, comparable to the file list Spark already holds to plan the scan.
        """
        name_col = F.col(
            next(
                column
                for column in ("path", "file_name", "dhsid")
                if column in table.columns
            )
        )
        data_file, range_id = _origin(table, name_col, files_per_batch)
        row_hash = F.xxhash64(name_col, *{"modified_at"} & {*table.columns})
        hashed_df = table.select(
            data_file.alias("input"), range_id.alias("range"), row_hash.alias("hash")
        )
        agg_exprs = F.bit_xor("hash").alias("digest"), F.count("*").alias("n_files")
        inputs = stage(
            self._unfinished(hashed_df.groupBy("input", "range").agg(*agg_exprs))
        )
        batches = [
            FileBatch(
                table.where(_build_input_filter(batch, data_file, range_id)),
                inputs.where(_build_input_filter(batch, inputs.input, inputs.range)),
            )
            for batch in _pack_into_batches(sorted(inputs.collect()), files_per_batch)
        ]
        pending_origins = inputs.select(F.struct("input", "range").alias("_origin"))
        tagged_df = table.withColumn(
            "_origin", F.struct(data_file.alias("input"), range_id.alias("range"))
        )
        return Backlog(
            tagged_df.join(pending_origins, "_origin", "left_semi").drop("_origin"),
            batches,
        )


def _pack_into_batches(inputs: list[Row], files_per_batch: int) -> list[list[Row]]:
    batches, remaining_capacity = [], 0
    for row in inputs:
        if row.n_files > remaining_capacity:
            batches.append([])
            remaining_capacity = files_per_batch
        batches[-1].append(row)
        remaining_capacity -= row.n_files
    return batches


def _build_input_filter(
    inputs: list[Row], data_file: Column, range_id: Column
) -> Column:
    """Build a predicate that matches `inputs`. Its first condition lets Spark prune the other data files."""
    file_paths = literal_array(sorted({row.input for row in inputs}), "string")
    range_keys = literal_array([f"{row.range} {row.input}" for row in inputs], "string")
    return F.array_contains(file_paths, data_file) & F.array_contains(
        range_keys, F.concat_ws(" ", range_id, data_file)
    )


def _origin(
    table: DataFrame, name_col: Column, files_per_batch: int
) -> tuple[Column, Column]:
    """Return each row's data file and row range ID. A table not backed by Parquet files is split by hash instead."""
    try:
        metadata = table.metadataColumn("_metadata")
        origin_cols = metadata["file_path"], F.floor(
            metadata["row_index"] / files_per_batch
        )
        table.select(*origin_cols)
        return origin_cols
    except AnalysisException:
        return F.lit(""), F.pmod(
            F.xxhash64(name_col),
            F.lit(max(1, math.ceil(table.count() / files_per_batch))),
        )
