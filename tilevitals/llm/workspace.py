"""Staging of a multi-step job's intermediate tables in shared storage, with cleanup once they are no longer needed."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tilevitals.session import create_job_session, bind_to_session
from tilevitals.sources.scratch import stage, stage_temporarily

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ExitStack):
    """Context manager that stages each step, so losing an executor recomputes part of one step, not the whole job.

    A step's shuffle files are not read once its output is staged, so steps run in a separate session with eager
    shuffle cleanup, unless the caller's session overrides that setting. Intermediate tables are deleted on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self._caller = spark
        self._session = create_job_session(
            spark, defaults={SHUFFLE_CLEANUP_SETTING: "true"}
        )

    def own(self, df: DataFrame) -> DataFrame:
        return (
            df
            if df.sparkSession is self._session
            else bind_to_session(self._session, df)
        )

    def store(self, df: DataFrame) -> DataFrame:
        return self.enter_context(stage_temporarily(self.own(df)))

    def result(self, df: DataFrame) -> DataFrame:
        """Stage a table that outlives the workspace and bind it to the caller's session."""
        return bind_to_session(self._caller, stage(self.own(df)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
