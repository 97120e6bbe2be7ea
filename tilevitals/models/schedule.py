"""Assign samples to shards and stage them for data-parallel training.

An epoch's batches are split into synchronisation rounds (*laps*), and the replicas are averaged after each one.
A *shard* is one replica's data for one lap: a contiguous hash range of samples aligned to batch boundaries.
The shard is derived from the file name, so a single shuffle both joins contents to labels and partitions them.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.defaults import BATCH_SIZE, EPOCHS, SEED
from tilevitals.functions.columns import literal_array, find_range_index
from tilevitals.operators.ordering import with_position
from tilevitals.operators.splits import TRAIN
from tilevitals.session import create_job_session, bind_to_session
from tilevitals.sources.scratch import scratch_folder

JOIN_KEY = "file_name"

# Reuse the shard partitioning for the join, and write one file per shard.
SHARD_WRITE_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.files.maxRecordsPerFile": "0",
}
# Prevent Spark from splitting or combining files, so each shard is read by its own task.
ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for Adam with decoupled weight decay (AdamW) and a learning rate that decays linearly to zero.

    `replicas` tasks train in parallel and are averaged after at most `sync_every` steps each. The replica count
    affects the resulting model, so it is set explicitly and not derived from the data or cluster size; increase it
    for large training sets. Validation runs after every step whose index within the epoch is a
    multiple of `validate_every`, or after each epoch if that is None.

    Each epoch reorders the samples within their shards. With `reshuffle`, samples are also reassigned across
    shards, at the cost of one shuffle per epoch.
    """

    epochs: int = EPOCHS
    batch_size: int = BATCH_SIZE
    learning_rate: float = 1e-3
    epsilon: float = 1e-8
    weight_decay: float = 0.0
    replicas: int = 4
    sync_every: int = 200
    validate_every: int | None = None
    reshuffle: bool = False

    def __post_init__(self) -> None:
        counts = (
            self.epochs,
            self.batch_size,
            self.replicas,
            self.sync_every,
            self.validate_every,
        )
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(f"The counts of {self} must be at least 1")

    def laps(self, n_rows: int) -> list[range]:
        """Return the step range of each synchronisation round in an epoch. Replica `r` runs `steps[r::replicas]`."""
        n_steps = math.ceil(n_rows / self.batch_size)
        max_lap_steps = self.replicas * self.sync_every
        boundaries = sorted(
            {
                0,
                n_steps,
                *(
                    range(1, n_steps, self.validate_every)
                    if self.validate_every
                    else ()
                ),
            }
        )
        starts = [
            start
            for first, end in pairwise(boundaries)
            for start in range(first, end, max_lap_steps)
        ]
        return [
            range(start, end) for start, end in pairwise([*(starts or [0]), n_steps])
        ]


class _ShardStore:
    """Temporary shard storage with dedicated writer and reader sessions. Validation runs in the caller's session."""

    def __init__(self, spark: SparkSession, replicas: int) -> None:
        self._spark, self._replicas = spark, replicas
        self._writer = create_job_session(spark, SHARD_WRITE_CONF)
        self._reader = create_job_session(spark, ONE_TASK_PER_FILE_CONF)

    @contextmanager
    def stored(self, df: DataFrame) -> Iterator[list[DataFrame]]:
        """Stage `df` and yield two DataFrames over it: one read normally and one read with a task per shard."""
        with_lap_df = df.withColumn("lap", F.floor(F.col("shard") / self._replicas))
        with scratch_folder(self._spark) as folder:
            bind_to_session(self._writer, with_lap_df).write.parquet(
                folder.path, partitionBy=["split", "lap"]
            )
            yield [
                session.read.schema(with_lap_df.schema).parquet(folder.path)
                for session in (self._spark, self._reader)
            ]


@dataclass(frozen=True)
class ShardedSamples:
    """Staged `rows` with `shard` and `lap` columns, plus the `file_name` and `label` of each training sample."""

    rows: DataFrame
    shards: DataFrame
    training_names: DataFrame
    n_train: int
    training: TrainingConfig
    seed: int
    store: _ShardStore

    @contextmanager
    def of_epoch(self, epoch: int) -> Iterator[DataFrame]:
        """Yield the training rows sharded for the given epoch, with one task per shard."""
        is_train = F.col("split") == TRAIN
        if epoch and self.training.reshuffle:
            shard, n_shards = _build_shard_column(
                self.training_names, self.n_train, self.training, self.seed, epoch
            )
            resharded_df = (
                self.rows.where(is_train)
                .withColumn("shard", shard)
                .repartitionById(n_shards, "shard")
            )
            with self.store.stored(resharded_df) as (_, shards):
                yield shards
        else:
            yield self.shards.where(is_train)


@contextmanager
def shard_samples(
    contents: DataFrame, names: DataFrame, training: TrainingConfig, seed: int = SEED
) -> Iterator[ShardedSamples]:
    """Join `contents` to `names` (with `label` and `split`) on `file_name`, and stage the shards until exit.

    The contents, including held-out samples, are shuffled once and written once.
    """
    training_names = names.where(F.col("split") == TRAIN).select(JOIN_KEY, "label")
    n_train = training_names.count()
    store = _ShardStore(contents.sparkSession, training.replicas)
    shard, n_shards = _build_shard_column(
        training_names, n_train, training, seed, epoch=0
    )
    contents_df, labels_df = (
        df.withColumn("shard", shard).repartitionById(n_shards, "shard")
        for df in (contents, names)
    )
    with store.stored(
        contents_df.join(labels_df.hint("shuffle_hash"), ["shard", JOIN_KEY])
    ) as (staged_df, shards):
        yield ShardedSamples(
            staged_df, shards, training_names, n_train, training, seed, store
        )


def _build_shard_column(
    names: DataFrame, n_rows: int, training: TrainingConfig, seed: int, epoch: int
) -> tuple[Column, int]:
    """Return a column mapping any file name to its shard, and the shard count. Only boundary hashes are collected."""
    shard_by_offset = {}
    offset = 0
    laps = training.laps(n_rows)
    for lap_index, steps in enumerate(laps):
        for replica in range(min(training.replicas, len(steps))):
            local_steps = steps[replica :: training.replicas]
            shard_by_offset[offset] = lap_index * training.replicas + replica
            offset += len(local_steps) * training.batch_size - max(
                0, (local_steps[-1] + 1) * training.batch_size - n_rows
            )
    key_hash = F.xxhash64(F.lit("shard"), F.lit(seed), F.lit(epoch), JOIN_KEY)
    ranked_df = with_position(names.select(key_hash.alias("draw")), ["draw"])
    bounds = sorted(
        row.draw
        for row in ranked_df.where(
            F.col("position").isin(list(shard_by_offset))
        ).collect()
    )
    return (
        literal_array(shard_by_offset.values() or [0], "int")[
            find_range_index(key_hash, bounds)
        ],
        len(laps) * training.replicas,
    )
