"""Tests for per-job Spark config isolation, which lets jobs run concurrently."""

from dataclasses import replace

import pytest
from pyspark.sql.conf import RuntimeConfig

from tests.support.compare import rows
from tilevitals.queries.tables import table, read_table_stream
from tilevitals.session import create_job_session, bind_to_session
from tilevitals.streaming.monitors import track_labels

PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def changes(spark, monkeypatch) -> list[str]:
    """Record every config key set or unset on the shared session during a test, even temporarily."""
    changed_keys = []

    def spy_on(original_method):
        def wrapper(conf, key, *args):
            if conf._jconf.equals(spark.conf._jconf):
                changed_keys.append(key)
            original_method(conf, key, *args)

        return wrapper

    for method_name in ("set", "unset"):
        monkeypatch.setattr(
            RuntimeConfig, method_name, spy_on(getattr(RuntimeConfig, method_name))
        )
    return changed_keys


def test_job_session_gets_isolated_copy_of_caller_config(spark, configured):
    with configured(
        {"spark.tilevitals.kept": "caller", "spark.tilevitals.replaced": "caller"}
    ):
        defaults = {
            "spark.tilevitals.kept": "default",
            "spark.tilevitals.filled": "default",
        }
        job_session = create_job_session(
            spark, {"spark.tilevitals.replaced": "job"}, defaults
        )
        assert spark.conf.get("spark.tilevitals.replaced") == "caller"
    actual = [
        job_session.conf.get(f"spark.tilevitals.{name}")
        for name in ("kept", "replaced", "filled")
    ]
    assert (
        actual == ["caller", "job", "default"]
        and spark.conf.get("spark.tilevitals.filled", None) is None
    )
    with pytest.raises(Exception, match="spark.sql.warehouse.dir"):
        create_job_session(spark, {"spark.sql.warehouse.dir": "elsewhere"})


def test_bind_to_session_uses_new_config_and_preserves_cache(spark):
    cached_df = spark.range(100).cache()
    bound_df = bind_to_session(
        create_job_session(
            spark, {PARTITIONS: "3", "spark.sql.adaptive.enabled": "false"}
        ),
        cached_df,
    )
    assert (
        bound_df.repartition("id").rdd.getNumPartitions() == 3
        and bound_df.count() == 100
    )
    assert cached_df.storageLevel.useMemory and not spark.catalog.listTables(
        "global_temp"
    )
    cached_df.unpersist()


def test_stream_uses_rocksdb_state_store_without_changing_caller_config(
    spark, changes, awkward_dir, out
):
    live_table = track_labels(
        read_table_stream(spark, awkward_dir, "survey_clusters"), out
    )
    assert live_table.result().count() and not changes
    assert any(
        name.startswith("rocksdb")
        for name in live_table.query.lastProgress["stateOperators"][0]["customMetrics"]
    )
