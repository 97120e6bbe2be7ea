"""Tests that folders are listed once into manifests, which drive batch and streaming reads. All files are synthetic."""

import os
import time
from datetime import timedelta
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from tests.support.awkward_tables import key
from tests.support.builders import day, frame, npy, make_random_image, tile, write_files
from tests.support.compare import (
    assert_rows_equal,
    capture_executed_plans,
    records,
    rows,
    count_versions_read,
)
from tilevitals.plans.inference import score_images
from tilevitals.queries.tables import (
    LINEAR,
    TILE_SIDE,
    load_stored_model,
    read_table_stream,
)
from tilevitals.session import create_job_session
from tilevitals.sources import files, listing, manifest
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.sources.manifest import ENTRY_SCHEMA, Manifest
from tilevitals.streaming import arrivals


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "files + more").mkdir()
    return tmp_path / "files + more"


def test_flat_folder_is_listed_once_in_batches_and_read_in_parallel(
    spark, monkeypatch, tmp_path, folder, out
):
    expected = [(f"{i}.npy", day(2), len(str(i)), str(i).encode()) for i in range(300)]
    write_files(
        [(name, mtime, content) for name, mtime, _, content in expected], folder
    )

    class ScandirSpy:
        @staticmethod
        def scandir(path):
            with (tmp_path / "listings").open("a") as call_log:
                call_log.write("|")
            return os.scandir(path)

    monkeypatch.setattr(listing, "os", ScandirSpy)
    monkeypatch.setattr(listing, "NAMES_PER_BATCH", 7)
    monkeypatch.setattr(manifest, "BYTES_PER_TASK", 20 * manifest.FILE_OPEN_COST_BYTES)
    monkeypatch.setattr(manifest, "PARTS_PER_SHELF", 4)
    file_manifest = Manifest(spark, out, str(folder))
    assert (
        file_manifest.refresh() == 300 and len(list(Path(out).glob("*/shelf=*"))) >= 4
    )
    partition_sizes = rows(
        file_manifest.read_segment(0)
        .groupBy(F.spark_partition_id())
        .count()
        .select("count")
    )
    assert (
        len(partition_sizes) >= 15
        and sum(n for n, in partition_sizes) == 300
        and max(partition_sizes) < (40,)
    )
    assert_rows_equal(
        files.read_files(spark, Manifest.open(spark, out).listing()), expected
    )
    assert (tmp_path / "listings").read_text() == "|"


def test_iter_entries_yields_lazily(monkeypatch, folder):
    class InfiniteScandir:
        name = "another.npy"

        def __enter__(self):
            return iter(lambda: self, None)

        def __exit__(self, *_):
            pass

    monkeypatch.setattr(
        listing, "os", type("Folders", (), {"scandir": lambda _: InfiniteScandir()})
    )
    assert (
        len(
            list(islice(listing.iter_entries(fs.LocalFileSystem(), str(folder), ""), 5))
        )
        == 5
    )


def test_non_local_filesystem_is_listed_with_arrow(folder):
    write_files([("a", day(2), b"12"), ("in/b", day(2), b"")], folder)
    entries = listing.iter_entries(
        fs.SubTreeFileSystem(str(folder.parent), fs.LocalFileSystem()), folder.name, ""
    )
    assert {entry["path"]: entry.get("size_bytes") for entry in entries} == {
        "a": 2,
        "in": None,
    }


def test_falls_back_to_spark_when_arrow_cannot_open_filesystem(
    spark, monkeypatch, folder
):
    def raise_unknown_filesystem(uri):
        raise pa.ArrowInvalid("made-up unknown file system")

    write_files([("in/a", day(2), b"12"), ("other/b", day(2), b"3")], folder)
    monkeypatch.setattr(files, "open_in_task", raise_unknown_filesystem)
    with pytest.warns(UserWarning, match="cannot be listed"):
        assert_rows_equal(
            files.read_files(spark, str(folder), ["in", "absent"]),
            [("in/a", day(2), 2, b"12")],
        )


def test_refresh_records_only_added_modified_and_deleted_files(
    spark, monkeypatch, tmp_path, folder, out
):
    monkeypatch.setattr(manifest, "SEGMENTS_PER_SNAPSHOT", 2)
    write_files(
        [("same", day(1), b"1"), ("in/changed", day(1), b""), ("gone", day(1), b"3")],
        folder,
    )
    file_manifest = Manifest(spark, out, str(folder))
    assert (file_manifest.refresh(), file_manifest.refresh()) == (3, 0)
    write_files([("in/changed", day(2), b"22"), ("new", day(2), b"4")], folder)
    (folder / "gone").unlink()
    (folder / "on its way").write_bytes(b"5")
    assert file_manifest.refresh(timedelta(hours=1)) == 3
    assert_rows_equal(
        file_manifest.read_segment(1).select("path", "content"),
        [("in/changed", b"22"), ("new", b"4")],
    )
    current_entries = [
        ("same", day(1), 1),
        ("in/changed", day(2), 2),
        ("new", day(2), 1),
    ]
    assert_rows_equal(files.list_files(spark, file_manifest.listing()), current_entries)
    assert (
        file_manifest.record(
            frame(spark, ENTRY_SCHEMA, [*current_entries, ("gone", day(1), 1)])
        )
        == 1
    )
    with pytest.raises(Exception, match="gone"):
        file_manifest.listing().read().collect()
    assert (
        file_manifest.refresh(timedelta(hours=1)) == 1
        and count_versions_read(file_manifest.listing().files) == 2
    )
    assert_rows_equal(files.list_files(spark, file_manifest.listing()), current_entries)
    with pytest.raises(ValueError, match="is the manifest of"):
        Manifest(spark, out, str(tmp_path)).refresh()


def test_filtered_out_files_are_not_opened_and_reads_work_in_any_session(spark, folder):
    write_files([("wanted", day(1), b"1"), ("other", day(1), b"2")], folder)
    source = files.resolve_source(spark, str(folder))
    (folder / "other").unlink()
    assert "Python" not in "".join(
        capture_executed_plans(spark, lambda: files.list_files(spark, source).collect())
    )
    selected_df = files.read_files(
        spark, source, choose=lambda entries: entries.where("path = 'wanted'")
    )
    assert_rows_equal(selected_df.select("content"), [(b"1",)])
    assert_rows_equal(
        files.read_files(create_job_session(spark), str(folder)), rows(selected_df)
    )


@pytest.mark.parametrize("name", ["image_files", "tile_files"])
def test_folder_stream_matches_table_stream_after_crash_recovery(
    spark, awkward_dir, tmp_path, folder, out, name
):
    def start_job(stream, path):
        if name == "tile_files":
            return arrivals.convert_tile_stream(stream, path, TILE_SIDE)
        return arrivals.score_image_stream(
            stream, load_stored_model(spark, awkward_dir, LINEAR), path
        )

    input_files = [tuple(file.values()) for file in records(awkward_dir, name)]
    path, mtime, content = input_files[0]
    edge_cases = [
        (f"_{path}", content),
        (f".{path}", content),
        (f"_empty/{path}", b""),
        (f"empty/{path}", b""),
    ]
    input_files += [
        (file_path, mtime, file_content) for file_path, file_content in edge_cases
    ]
    frame(spark, name, input_files).write.parquet(f"{tmp_path}/{name}.parquet")
    table_results = rows(
        start_job(
            read_table_stream(spark, str(tmp_path), name), f"{out}/table"
        ).result()
    )

    write_files(input_files[::2], folder)
    start_job(files.stream_files(spark, str(folder), f"{out}/manifest"), out).result()
    # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
    for commit_file in Path(out).glob("checkpoint/commits/*0*"):
        commit_file.unlink()
    write_files(input_files[1::2], folder)
    restarted_job = start_job(
        files.stream_files(spark, str(folder), f"{out}/manifest"), out
    )
    assert_rows_equal(restarted_job.result(), table_results)
    assert [progress["batchId"] for progress in restarted_job.query.recentProgress] == [
        0,
        1,
    ]
    quarantine_df, expected_df = (
        KeyedTable.open(spark, f"{path}/quarantine").read()
        for path in (out, f"{out}/table")
    )
    assert_rows_equal(quarantine_df, rows(expected_df))
    assert {edge_cases[2][0], edge_cases[3][0]} < {
        path for path, _ in rows(quarantine_df)
    }


def test_scores_and_quarantine_stay_in_sync_with_file_changes(
    spark, awkward_dir, folder, out
):
    def process_available_files():
        stream = files.stream_files(
            spark, str(folder), f"{out}/manifest", with_removals=True
        )
        return arrivals.score_image_stream(stream, model, out).result()

    model = load_stored_model(spark, awkward_dir, LINEAR)
    image_a = npy(make_random_image(1))
    image_b = npy(make_random_image(2))
    before = {
        "mended.npy": image_a[:200],
        "spoilt.npy": image_a,
        "redone.npy": image_a,
        "removed.npy": image_a,
        "late.npy.tmp": image_b,
    }
    write_files([(name, day(1), content) for name, content in before.items()], folder)
    assert process_available_files().count() == 3
    after = {
        "mended.npy": image_a,
        "spoilt.npy": image_a[:200],
        "redone.npy": image_b,
        "late.npy": image_b,
    }
    write_files(
        updated_files := [(name, day(2), content) for name, content in after.items()],
        folder,
    )
    for name in before.keys() - after.keys():
        (folder / name).unlink()
    assert_rows_equal(
        process_available_files(),
        rows(
            score_images(
                spark, frame(spark, "image_files", updated_files), model, f"{out}/batch"
            )
        ),
    )
    assert_rows_equal(
        KeyedTable.open(spark, f"{out}/quarantine").read(), [("spoilt.npy", "cut_off")]
    )


def test_repaired_and_removed_tiles_leave_quarantine_and_redelivered_tile_is_deduplicated(
    spark, folder, out
):
    def process_available_files():
        return arrivals.convert_tile_stream(
            file_manifest.stream(with_removals=True), out, TILE_SIDE
        ).result()

    repaired, removed, invalid, redelivered = (
        f"XA2016_2016_{i}.tfrecord" for i in range(4)
    )
    file_manifest = Manifest(spark, f"{out}/manifest", str(folder))
    write_files([(name, day(1), b"") for name in (repaired, removed, invalid)], folder)
    file_manifest.refresh()
    assert process_available_files().isEmpty()
    current_files = [
        (invalid, day(1), b""),
        (repaired, day(2), tile(key(0))),
        (redelivered, day(2), tile(key(3))),
    ]
    write_files(current_files, folder)
    (folder / removed).unlink()
    for inventory in (current_files, current_files[:-1], current_files):
        file_manifest.record(
            frame(
                spark,
                ENTRY_SCHEMA,
                [(name, mtime, len(content)) for name, mtime, content in inventory],
            )
        )
    assert_rows_equal(
        process_available_files().select("dhsid", "path"),
        [(key(0), repaired), (key(3), redelivered)],
    )
    assert_rows_equal(
        KeyedTable.open(spark, f"{out}/quarantine").read(), [(invalid, "empty")]
    )


def test_running_stream_picks_up_manifest_refresh(spark, folder, out):
    write_files([("renamed.tmp", day(1), b"1"), ("grown", day(1), b"")], folder)
    stream = files.stream_files(spark, str(folder), f"{out}/manifest")
    received = []
    (folder / "renamed.tmp").rename(folder / "renamed")
    write_files([("grown", day(2), b"22")], folder)
    writer = stream.writeStream.option(
        "checkpointLocation", f"{out}/checkpoint"
    ).trigger(processingTime="1 second")
    queries = [
        writer.foreachBatch(
            lambda batch_df, _: received.extend(
                rows(batch_df.select("path", "content"))
            )
        ).start(),
        arrivals.start_manifest_refresh(
            Manifest.open(spark, f"{out}/manifest"), "1 hour"
        ),
    ]
    deadline = time.monotonic() + 180
    while (
        len(received) < 2
        and time.monotonic() < deadline
        and all(query.isActive for query in queries)
    ):
        time.sleep(0.2)
    for query in queries:
        query.stop()
    assert sorted(received) == [("grown", b"22"), ("renamed", b"1")]
