"""Convert and score incoming files. `files_df` is a streaming DataFrame of files, such as from `stream_files`.

These streams are stateless, so no pixel data enters a state store. Each micro-batch is decoded once and staged,
and both the results and the quarantine entries are read from the staged data. Narrow tables are compacted
periodically. For images, only the keys are compacted, so each batch reads few parts and pixels are written once.

A quarantine table lists only currently invalid files. An entry is deleted when its file is redelivered in a valid
state or reported as removed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tilevitals.defaults import TILE_SIZE
from tilevitals.models.network import Model
from tilevitals.models.scoring import score
from tilevitals.operators.ordering import last_n
from tilevitals.plans.tiles import RECORD_ORDER, summarize_files
from tilevitals.sources.files import FILE_MISSING
from tilevitals.sources.images import open_image_files
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.sources.manifest import Manifest
from tilevitals.sources.scratch import new_scratch_path, stage_temporarily
from tilevitals.sources.tiles import read_tile_images
from tilevitals.streaming.live import (
    AVAILABLE_NOW_TRIGGER,
    LiveTable,
    Trigger,
    is_compaction_due,
    start,
)


def start_manifest_refresh(
    manifest: Manifest,
    interval: str = "1 minute",
    min_age: timedelta | None = timedelta(minutes=1),
) -> StreamingQuery:
    """Refresh a manifest periodically until the query is stopped. All streams that read it share one listing.

    `min_age` prevents files that are still being written from being quarantined.
    """
    ticks_df = manifest.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = ticks_df.writeStream.option(
        "checkpointLocation", new_scratch_path(manifest.spark, "listing")
    )
    return (
        writer.trigger(processingTime=interval)
        .foreachBatch(lambda *_: manifest.refresh(min_age))
        .start()
    )


def _open_quarantine_table(
    files_df: DataFrame, out: str, key_column: str
) -> KeyedTable:
    schema = StructType.fromDDL(f"{key_column} string, reason string")
    return KeyedTable(files_df.sparkSession, f"{out}/quarantine", schema, [key_column])


def _update_quarantine(
    quarantine: KeyedTable, file_status_df: DataFrame, batch_id: int
) -> None:
    is_invalid = F.coalesce(F.col("reason") != FILE_MISSING, F.lit(False))
    quarantine.upsert(
        file_status_df.where(is_invalid),
        batch_id,
        withdrawn=file_status_df.where(~is_invalid),
    )


@contextmanager
def _stage_deduplicated_batch(batch: DataFrame, *key: str) -> Iterator[DataFrame]:
    """Stage a micro-batch and yield the latest row for each key.

    A file redelivered while the stream is lagging appears twice in one batch. Full rows are shuffled only if there
    are duplicates.
    """
    with stage_temporarily(batch) as staged_df:
        has_duplicates = (
            not staged_df.groupBy(*key).count().where("count > 1").isEmpty()
        )
        yield (
            last_n(staged_df, ["modified_at"], 1, key).select(*staged_df.columns)
            if has_duplicates
            else staged_df
        )


def convert_tile_stream(
    files_df: DataFrame,
    out: str,
    tile_size: int = TILE_SIZE,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> LiveTable:
    """Upsert each cluster's latest image into `images`, even if tiles arrive out of order.

    An image is retained until a newer one replaces it, even if its source file is removed or corrupted. Files without
    a usable record go to `quarantine`.
    """
    records_df = read_tile_images(files_df, tile_size).select(
        "dhsid", *RECORD_ORDER, "image", "reason"
    )
    images = KeyedTable(
        files_df.sparkSession,
        f"{out}/images",
        records_df.drop("reason").schema,
        ["dhsid"],
        RECORD_ORDER,
    )
    quarantine = _open_quarantine_table(files_df, out, "path")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _stage_deduplicated_batch(batch_df, "path", "record_no") as staged_df:
            reason = F.when(F.col("n_usable") == 0, F.col("status"))
            _update_quarantine(
                quarantine,
                summarize_files(staged_df).withColumn("reason", reason),
                batch_id,
            )
            images.upsert(
                staged_df.where(F.col("reason").isNull()).drop("reason"), batch_id
            )
        if is_compaction_due(batch_id):
            images.compact_keys()
            quarantine.compact()

    return start(records_df, images, out, trigger, write_batch)


def score_image_stream(
    files_df: DataFrame,
    model: Model,
    out: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> LiveTable:
    """Upsert each readable image's `logits` and `prediction` into `predictions`. Unreadable files go to `quarantine`.

    A redelivered file is rescored. Its prediction is deleted if the file is now unreadable or has been removed.
    """
    scored_df = score(open_image_files(files_df.sparkSession, files_df), model)
    schema = scored_df.drop("modified_at", "reason").schema
    predictions = KeyedTable(
        files_df.sparkSession, f"{out}/predictions", schema, ["file_name"]
    )
    quarantine = _open_quarantine_table(files_df, out, "file_name")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _stage_deduplicated_batch(batch_df, "file_name") as staged_df:
            _update_quarantine(quarantine, staged_df, batch_id)
            predictions.upsert(
                staged_df.where(F.isnull("reason")),
                batch_id,
                withdrawn=staged_df.where(F.isnotnull("reason")),
            )
        if is_compaction_due(batch_id):
            predictions.compact()
            quarantine.compact()

    return start(scored_df, predictions, out, trigger, write_batch)
