"""Check that stored outputs stay consistent across reruns and failures. All failures are simulated."""

import math
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, count_versions_read
from tilevitals.sources import scratch
from tilevitals.sources.filesystem import Location
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.sources.store import (
    has_complete_version,
    probe_complete_version,
    read_table,
    write_with_quarantine,
    write_table,
)

KEY_VALUE_SCHEMA = "key string, value int"


def with_failing_row(df):
    """Return a copy of `df` that raises an error when the row with key `stop` is evaluated."""
    value_expr = F.when(
        F.col("key") == "stop", F.raise_error("made-up stop")
    ).otherwise(F.col("value"))
    return df.repartition(2).withColumn("value", value_expr)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_table_overwrites_atomically(spark, out, file_format):
    assert not has_complete_version(spark, out)
    write_table(frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]), out, file_format)
    write_table(frame(spark, KEY_VALUE_SCHEMA, [("c", 3)]), out, file_format)
    with pytest.raises(Exception, match="made-up stop"):
        write_table(
            with_failing_row(frame(spark, KEY_VALUE_SCHEMA, [("d", 4), ("stop", 5)])),
            out,
            file_format,
        )
    assert_rows_equal(read_table(spark, out), [("c", 3)])
    assert_rows_equal(
        write_table(frame(spark, KEY_VALUE_SCHEMA, []), out, file_format), []
    )


def test_write_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        assert_rows_equal(
            write_table(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), str(tmp_path)),
            [("a", 1)],
        )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_probe_distinguishes_table_from_raw_directory_without_full_listing(
    spark, monkeypatch, tmp_path, out
):
    write_table(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), out, "csv")
    assert probe_complete_version(spark, out)
    monkeypatch.delattr(Location, "names")
    assert not any(
        probe_complete_version(spark, path)
        for path in (str(tmp_path), f"{out}/_CURRENT", f"{out}/absent")
    )


def test_csv_round_trip_is_lossless(spark, out):
    texts = [
        " a ",
        "",
        None,
        '"',
        'a,"b"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "Ø",
        "\t",
    ]
    numbers = [
        0.1 + 0.2,
        -0.0,
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e-320,
        1e22,
        0.001,
        1.0,
        2.0,
    ]
    data = list(zip(texts, numbers))
    assert_rows_equal(
        write_table(frame(spark, "text string, x double", data), out, "csv"),
        data,
        tolerance=0,
    )


@pytest.mark.parametrize("reasons", [[None, "bad"], [None], ["bad"], []])
def test_write_with_quarantine_handles_empty_valid_or_rejected_output(
    spark, out, reasons
):
    df = frame(
        spark,
        "key string, reason string",
        [(f"k{reason}", reason) for reason in reasons],
    )
    assert_rows_equal(
        write_with_quarantine(df, f"{out}/t", ["key"], f"{out}/q", ["key"]),
        [("kNone",)] * (None in reasons),
    )
    assert_rows_equal(
        read_table(spark, f"{out}/q"), [("kbad", "bad")] * ("bad" in reasons)
    )


def test_merges_are_atomic_and_survive_compaction(spark, out):
    table = KeyedTable(spark, out, frame(spark, KEY_VALUE_SCHEMA, []).schema, ["key"])
    assert_rows_equal(table.read(), [])
    assert_rows_equal(
        table.merge(frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1)])),
        [("a", 1, "inserted"), ("b", 1, "inserted")],
    )
    merged_df = table.merge(frame(spark, KEY_VALUE_SCHEMA, [("b", None), ("c", 2)]))
    assert_rows_equal(
        merged_df, [("a", 1, "kept"), ("b", None, "updated"), ("c", 2, "inserted")]
    )
    with pytest.raises(Exception, match="made-up stop"):
        table.upsert(
            with_failing_row(frame(spark, KEY_VALUE_SCHEMA, [("a", 9), ("stop", 9)]))
        )
    table.insert_missing(frame(spark, KEY_VALUE_SCHEMA, [("b", 9), ("d", 3)]))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("c", 4)]))
    assert_rows_equal(table.read(), [("a", 1), ("b", None), ("c", 4), ("d", 3)])
    table.compact()
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("d", 5)]))
    reopened_df = KeyedTable.open(spark, out).read()
    assert_rows_equal(reopened_df, [("a", 1), ("b", None), ("c", 4), ("d", 5)])
    assert count_versions_read(reopened_df) == 2


def test_upsert_uses_precedence_over_arrival_order_and_skips_replays(spark, out):
    table = KeyedTable(
        spark, out, frame(spark, KEY_VALUE_SCHEMA, []).schema, ["key"], ["value"]
    )
    table.upsert(
        frame(spark, KEY_VALUE_SCHEMA, [("a", 5), ("a", 3), ("b", None)]), number=0
    )
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("a", 4), ("b", 1)]), number=1)
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("a", 9)]), number=1)
    assert_rows_equal(table.read(), [("a", 5), ("b", 1)])
    table.compact_keys()
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("a", 4), ("b", 2)]), number=2)
    assert_rows_equal(table.read(), [("a", 5), ("b", 2)])


def make_key_value_df(spark, n_rows: int):
    return spark.range(n_rows).select(
        F.col("id").cast("string").alias("key"), F.lit(0).alias("value")
    )


@pytest.mark.parametrize(
    ("kind", "compact"),
    [("snapshots", KeyedTable.compact), ("keys", KeyedTable.compact_keys)],
)
def test_small_batch_uses_bucket_pruning_and_incremental_compaction(
    spark, out, kind, compact
):
    table = KeyedTable(
        spark,
        out,
        frame(spark, KEY_VALUE_SCHEMA, []).schema,
        ["key"],
        ["value"],
        n_buckets=16,
    )
    table.upsert(make_key_value_df(spark, 1600))
    compact(table)
    batch_df = frame(spark, KEY_VALUE_SCHEMA, [("7", 1), ("8", -1), ("new", 1)])
    scanned_files = {
        Path(file.removeprefix("file:"))
        for file in table.stored_keys(near=batch_df).inputFiles()
    }
    pruned_files = {
        file: file.read_bytes()
        for file in Path(out).rglob("*.parquet")
        if file not in scanned_files
    }
    assert len(scanned_files) <= 3
    for file in pruned_files:
        file.write_bytes(b"made-up damage, which any reader would notice")
    table.upsert(batch_df)
    compact(table)
    for file, content in pruned_files.items():
        file.write_bytes(content)
    assert spark.read.parquet(str(max(Path(out, kind).iterdir()))).count() == 2
    assert_rows_equal(table.read().where("value != 0"), [("7", 1), ("new", 1)])
    assert_rows_equal(
        KeyedTable.open(spark, out).get(batch_df), [("7", 1), ("8", 0), ("new", 1)]
    )
    with pytest.raises(ValueError, match="has 16 buckets"):
        replace(table, n_buckets=8).stored_keys()


def test_merges_with_key_lookups_auto_compact_keys(spark, monkeypatch, out):
    monkeypatch.setattr("tilevitals.sources.keyed_table.MAX_LOOSE_MERGES", 2)
    table = KeyedTable(
        spark, out, frame(spark, KEY_VALUE_SCHEMA, []).schema, ["key"], n_buckets=8
    )
    for n_keys in (800, 801, 802):
        table.insert_missing(make_key_value_df(spark, n_keys))
    assert table.read().count() == table.stored_keys().count() == 802
    assert table.stored_keys(near=make_key_value_df(spark, 1)).count() < 150


def test_compaction_bounds_parts_per_bucket_and_keeps_latest_row_per_key(spark, out):
    table = KeyedTable(
        spark, out, frame(spark, KEY_VALUE_SCHEMA, []).schema, ["key"], n_buckets=2
    )
    rng = random.Random(0)
    expected = {}
    for batch_id, batch_size in enumerate([200, 3, 40, 3, 3, 3, 150]):
        changes = {str(key): batch_id for key in rng.sample(range(250), batch_size)}
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, list(changes.items())))
        table.compact()
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
        assert (
            len({Path(file).parent for file in table.stored_keys().inputFiles()})
            <= 2 * 4
        )
    assert table.stored_keys().count() == len(expected)


def test_deleted_key_is_hidden_from_reads_and_can_be_reinserted_with_lower_precedence(
    spark, out
):
    table = KeyedTable(
        spark,
        out,
        frame(spark, KEY_VALUE_SCHEMA, []).schema,
        ["key"],
        ["value"],
        n_buckets=2,
    )
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("a", 5), ("b", 5), ("c", 5)]))
    keys_df = frame(
        spark, "key string", [("a",), ("a",), ("b",), ("unknown",), (None,)]
    )
    table.delete(keys_df)
    assert spark.read.parquet(str(max(Path(out, "changes").iterdir()))).count() == 2
    assert_rows_equal(KeyedTable.open(spark, out).get(keys_df), [])
    table.compact_keys()
    assert_rows_equal(table.stored_keys(), [("c", 5)])
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("c", 1)]))
    table.delete(keys_df, number=1)
    assert_rows_equal(table.read(), [("a", 1), ("c", 5)])


def test_tombstone_commits_with_merge_and_is_retained_until_row_is_purged(spark, out):
    def compact_and_count_rows() -> int:
        table.compact()
        return spark.read.parquet(str(max(Path(out, "snapshots").iterdir()))).count()

    table = KeyedTable(
        spark, out, frame(spark, KEY_VALUE_SCHEMA, []).schema, ["key"], n_buckets=1
    )
    is_deleted_key = F.col("key") == "7"
    table.upsert(initial_df := make_key_value_df(spark, 50))
    assert compact_and_count_rows() == 50
    with pytest.raises(Exception, match="made-up stop"):
        table.upsert(
            with_failing_row(frame(spark, KEY_VALUE_SCHEMA, [("stop", 1)])),
            withdrawn=initial_df,
        )
    table.delete(initial_df.where(is_deleted_key))
    assert compact_and_count_rows() == 1
    assert_rows_equal(table.read(), [(str(key), 0) for key in range(50) if key != 7])
    table.upsert(initial_df.where(~is_deleted_key))
    assert compact_and_count_rows() == table.read().count() == 49


def test_csv_current_pointer_references_latest_version(spark, out):
    for value in (1, 2):
        write_table(frame(spark, KEY_VALUE_SCHEMA, [("a", value)]), out, "csv")
    assert_rows_equal(
        spark.read.csv(f"{out}/{Path(out, '_CURRENT').read_text()}", header=True),
        [("a", "2")],
    )


def test_staging_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in scratch.stage(spark.range(3)).inputFiles()
    )
    with scratch.stage_temporarily(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
        assert staged_df.count() == 3
    assert not staging_dir.exists() and Path(checkpoint_dir).exists()


@pytest.mark.parametrize("master", ["yarn", "spark://cluster:7077"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(unconfigured_spark)
