"""Write a stream to a keyed table with exactly-once semantics.

Spark replays an unfinished micro-batch with the same batch ID, and the table skips IDs it has already committed.
The stream's checkpoint and the table are both stored in the job's output directory and must be kept together.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tilevitals.session import SMALL_BATCH_SETTINGS, create_job_session, bind_to_session
from tilevitals.sources.keyed_table import KeyedTable

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

BATCHES_PER_COMPACTION = 200

# Use RocksDB because state that tracks every ID outgrows the heap. Changelog checkpointing uploads only the changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Without this, `availableNow` on a Python data source stops after one batch, even if it only replayed an unfinished one.
SOURCE_SETTINGS = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}


@dataclass(frozen=True)
class LiveTable:
    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream_df: DataFrame,
    table: KeyedTable,
    out: str,
    trigger: Trigger,
    write_batch: Callable[[DataFrame, int], None],
) -> LiveTable:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch`.

    The query runs in a separate session. The small-batch, state and source settings apply as defaults where the
    caller's session leaves them unset.
    """
    bound_df = bind_to_session(
        create_job_session(
            stream_df.sparkSession,
            defaults=STATE_SETTINGS | SOURCE_SETTINGS | SMALL_BATCH_SETTINGS,
        ),
        stream_df,
    )
    writer = bound_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{out}/checkpoint"
    )
    return LiveTable(writer.trigger(**trigger).foreachBatch(write_batch).start(), table)


def is_compaction_due(batch_id: int) -> bool:
    return (batch_id + 1) % BATCHES_PER_COMPACTION == 0


def start_upsert_stream(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    out: str,
    table_name: str,
    trigger: Trigger,
) -> LiveTable:
    """Upsert a streaming aggregate into the keyed table `table_name`. Each micro-batch writes only changed rows."""
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{out}/{table_name}",
        aggregated_df.schema,
        key_columns,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_merge():
            # A replayed batch must still be computed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)
        if is_compaction_due(batch_id):
            table.compact()

    return start(aggregated_df, table, out, trigger, write_batch)
