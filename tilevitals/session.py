"""Spark session setup tuned for rows that contain whole images, plus isolated per-job sessions.

Jobs never modify the caller's session configuration. A job that needs different settings gets its own session, so
any number of jobs can run concurrently.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Settings = Mapping[str, str]

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A raw tile is 3 MB, so the default of 4,096 rows per read batch would need 12 GB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # By default Parquet buffers 100 rows before its first page size check; check earlier.
    "parquet.page.size.row.check.min": "4",
    # The default open cost of 4 MB per file limits a task to about two dozen images.
    "spark.sql.files.openCostInBytes": "512k",
    # Write accepted and quarantined rows concurrently to avoid sorting images by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # By default Spark leaves a skewed join key in one task if splitting it would add a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# By default Spark sends Arrow batches of up to 64 MB to Python. Each worker copies a batch several times and retains
# the memory, and a task uses one worker per Python operator.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def build_session(
    master: str | None = None, settings: Settings | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit; its `--conf` values override `SQL_DEFAULTS`."""
    builder = SparkSession.builder.appName("tilevitals").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


def create_job_session(
    spark: SparkSession,
    settings: Settings | None = None,
    defaults: Settings | None = None,
) -> SparkSession:
    """Create an isolated session that shares the caller's executors.

    `settings` override the caller's current configuration, which overrides `defaults`. Later changes to either
    session do not affect the other.
    """
    job_session = spark.newSession()
    base_settings = {**(defaults or {}), **spark.conf.getAll}
    for key, value in base_settings.items() - job_session.conf.getAll.items():
        # Spark rejects changes to application-wide settings, which both sessions already share.
        with suppress(AnalysisException):
            job_session.conf.set(key, value)
    for key, value in (settings or {}).items():
        job_session.conf.set(key, value)
    return job_session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a batch or streaming DataFrame to another session for planning and execution.

    No data is computed or copied. File splits are still determined by the session that opened the files.
    """
    view_name = f"moved_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so a no-op filter keeps it distinct from the caller's plan.
    df.where(F.lit(True)).createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_small_batches(df: DataFrame) -> DataFrame:
    """Bind `df` to a session with small Arrow batches for wide rows, unless the caller has already set a limit."""
    if all(df.sparkSession.conf.get(key, None) for key in SMALL_BATCH_SETTINGS):
        return df
    return bind_to_session(
        create_job_session(df.sparkSession, defaults=SMALL_BATCH_SETTINGS), df
    )


def run_concurrently[Result](
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently to keep the cluster busy while a step is blocked."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
