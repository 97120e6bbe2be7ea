"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tilevitals.sources.filesystem import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on one machine may go without the setting. It gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if scratch_root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="tilevitals-")
        Location(spark, scratch_root).remove_at_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance narrow rows into reasonably sized partitions.

    Each task reads only about a hundred images, so derived data would otherwise be written as many small files.
    """
    return df.hint("rebalance")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage, preserving partitions and their row order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that downstream reads get column and partition pruning.

    The staging directory is deleted when the application exits.
    """
    staging_dir = Location(df.sparkSession, new_scratch_path(df.sparkSession, "stage"))
    staged_df = _materialize_to_parquet(df, staging_dir, partition_by)
    staging_dir.remove_at_exit()
    return staged_df


@contextmanager
def stage_temporarily(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like `stage`, but delete the staging directory when the context exits. Intended for long-running streams."""
    with scratch_folder(df.sparkSession) as staging_dir:
        yield _materialize_to_parquet(df, staging_dir, partition_by)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a unique location under the scratch root and delete it when the context exits."""
    scratch_dir = Location(spark, new_scratch_path(spark, "stage"))
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def _materialize_to_parquet(
    df: DataFrame, staging_dir: Location, partition_by: tuple[str, ...]
) -> DataFrame:
    df.write.parquet(staging_dir.path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir.path)
