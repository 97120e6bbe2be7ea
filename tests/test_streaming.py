"""Check that streaming jobs produce the same table regardless of input order, batching and restarts."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import brute_force as plain
from tests.support.awkward_tables import key
from tests.support.builders import day, frame, tile
from tests.support.compare import assert_rows_equal, records, rows
from tilevitals.queries.tables import (
    LINEAR,
    SCHEMAS,
    TILE_SIDE,
    load_stored_model,
    read_table_stream,
)
from tilevitals.sources.files import stream_files
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.streaming import arrivals, monitors


def convert_tiles(files, out):
    return arrivals.convert_tile_stream(files, out, TILE_SIDE)


def run_in_micro_batches(spark, data_dir: str, table_name: str, job, work_dir: Path):
    """Stream a shuffled table in three micro-batches, simulating a crash between the second batch's write and commit."""
    source_table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    input_dir = work_dir / "feed"
    out = work_dir / "pieces"
    input_dir.mkdir()
    stream_df = (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    for batch_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(source_table)), 3)
    ):
        if batch_id == 2:
            job(stream_df, str(out)).result()
            for commit_file in [
                *out.glob("checkpoint/commits/1"),
                *out.glob("checkpoint/commits/.1.crc"),
            ]:
                commit_file.unlink()
        pq.write_table(
            source_table.take(row_indices), input_dir / f"{batch_id}.parquet"
        )
    live_table = job(stream_df, str(out))
    result_df = live_table.result()
    assert [progress["batchId"] for progress in live_table.query.recentProgress] == [
        1,
        2,
    ]
    return result_df


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("survey_clusters", monitors.track_labels),
        ("run_predictions", monitors.track_confusion_counts),
        ("run_predictions", monitors.track_hourly_accuracy),
        ("train_steps", monitors.track_epoch_metrics),
        ("run_logs", monitors.track_leaderboard),
        ("tile_files", convert_tiles),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, monkeypatch, awkward_dir, tmp_path, out, name, job
):
    monkeypatch.setattr("tilevitals.streaming.live.BATCHES_PER_COMPACTION", 2)
    expected = rows(job(read_table_stream(spark, awkward_dir, name), out).result())
    assert_rows_equal(
        run_in_micro_batches(spark, awkward_dir, name, job, tmp_path), expected
    )


def test_each_image_is_scored_or_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    def score_images(files, out):
        return arrivals.score_image_stream(
            files, load_stored_model(spark, awkward_dir, LINEAR), out
        )

    scored_df = run_in_micro_batches(
        spark, awkward_dir, "image_files", score_images, tmp_path
    )
    readable_images = plain.load_images(awkward_dir)
    assert_rows_equal(
        scored_df.select("file_name"), [(name,) for name in readable_images]
    )
    expected_quarantined = [
        (file["file_name"],)
        for file in records(awkward_dir, "image_files")
        if file["file_name"] not in readable_images
    ]
    assert_rows_equal(
        KeyedTable.open(spark, str(tmp_path / "pieces" / "quarantine"))
        .read()
        .select("file_name"),
        expected_quarantined,
    )


def test_tiles_are_ingested_regardless_of_modification_time(spark, tmp_path, out):
    tile_dir = tmp_path / "tiles" / "XA2016_2016"
    tile_dir.mkdir(parents=True)
    assert_rows_equal(
        convert_tiles(
            stream_files(spark, str(tile_dir.parent), f"{out}/manifest"), out
        ).result(),
        [],
    )
    (tile_dir / "XA2016_2016_2.tfrecord").write_bytes(tile(key(2), RED=None))
    convert_tiles(
        stream_files(spark, str(tile_dir.parent), f"{out}/manifest"), out
    ).result()
    (tile_dir / "XA2016_2016_1.tfrecord").write_bytes(tile(key(1)))
    os.utime(tile_dir / "XA2016_2016_1.tfrecord", (0, day(1).timestamp()))
    images_df = convert_tiles(
        stream_files(spark, str(tile_dir.parent), f"{out}/manifest"), out
    ).result()
    assert_rows_equal(
        images_df.select("dhsid", "path"),
        [(key(1), "XA2016_2016/XA2016_2016_1.tfrecord")],
    )
    quarantine_df = KeyedTable.open(spark, f"{out}/quarantine").read()
    assert_rows_equal(
        quarantine_df, [("XA2016_2016/XA2016_2016_2.tfrecord", "bad_band")]
    )


def test_tile_stream_compacts_keys_without_rewriting_images(
    spark, monkeypatch, tmp_path, out
):
    monkeypatch.setattr("tilevitals.streaming.live.BATCHES_PER_COMPACTION", 2)
    (tmp_path / "feed").mkdir()
    for batch_id in range(5):
        batch_df = frame(
            spark,
            "tile_files",
            [(f"XA2016_2016_{batch_id}.tfrecord", day(1), tile(key(batch_id)))],
        )
        batch_df = batch_df.union(
            frame(spark, "tile_files", [(f"{batch_id}.txt", day(1), b"")])
        )
        pq.write_table(batch_df.toArrow(), tmp_path / "feed" / f"{batch_id}.parquet")
    stream_reader = spark.readStream.schema(SCHEMAS["tile_files"]).option(
        "maxFilesPerTrigger", 1
    )
    live_table = convert_tiles(stream_reader.parquet(str(tmp_path / "feed")), out)
    assert (
        live_table.result().count() == 5
        and not Path(out, "images", "snapshots").exists()
    )
    lookup_keys_df = frame(spark, "dhsid string, path string", [(key(0), "0.txt")])
    for table in (live_table.table, KeyedTable.open(spark, f"{out}/quarantine")):
        assert (
            len(
                {
                    Path(file).parent
                    for file in table.stored_keys(near=lookup_keys_df).inputFiles()
                }
            )
            == 2
        )
