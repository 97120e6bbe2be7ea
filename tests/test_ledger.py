"""Tests that embedding commits incrementally and reads only unprocessed input, using simulated crashes and corruption."""

import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import brute_force as plain
from tests.support.builders import day, frame, npy, make_random_image, write_files
from tests.support.compare import (
    assert_rows_equal,
    capture_executed_plans,
    records,
    rows,
)
from tilevitals.models.scoring import embed
from tilevitals.operators import joins
from tilevitals.plans import inference
from tilevitals.queries.inference import capture_backbone_outputs, embed_images_backbone
from tilevitals.queries.tables import CNN, load_stored_model
from tilevitals.sources.files import list_files, resolve_source
from tilevitals.sources.images import filter_readable, read_valid_images
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.sources.ledger import ProgressLedger

IMAGE_ROWS = [(f"{i}.npy", day(1), npy(make_random_image(i))) for i in range(12)]
IMAGE_NAME_ROWS = [(name,) for name, _, _ in IMAGE_ROWS]


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return load_stored_model(spark, awkward_dir, CNN)


def inject_failure(monkeypatch, target: object, name: str, fail_on_call: int) -> list:
    """Patch a function to raise on its nth call (never if 0). Return a live list of call args, None for that call."""
    calls, original = [], getattr(target, name)

    def wrapper(*args):
        calls.append(None if len(calls) + 1 == fail_on_call else args)
        if calls[-1] is None:
            raise RuntimeError("made-up stop")
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def corrupt_content_column(data_file: Path) -> None:
    """Overwrite the `content` column of a Parquet file so that reading that column fails."""
    column_chunk = pq.read_metadata(data_file).row_group(0).column(2)
    with data_file.open("r+b") as file:
        file.seek(column_chunk.dictionary_page_offset or column_chunk.data_page_offset)
        file.write(b"\xff" * column_chunk.total_compressed_size)


def test_pixels_are_not_shuffled_or_written_and_restart_skips_completed_files(
    spark, monkeypatch, configured, model, tmp_path, out
):
    (tmp_path / "table").mkdir()
    for i in range(4):
        pq.write_table(
            frame(spark, "image_files", IMAGE_ROWS[i::4]).toArrow(),
            tmp_path / f"table/{i}.parquet",
        )
    job_args = spark, spark.read.parquet(str(tmp_path / "table")), model, out, 6
    inject_failure(monkeypatch, inference, "embed", 2)

    def run_until_failure():
        with pytest.raises(RuntimeError, match="made-up stop"):
            inference.embed_images(*job_args)

    with configured(
        {joins.BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plans = capture_executed_plans(spark, run_until_failure)
        assert KeyedTable.open(spark, f"{out}/embeddings").read().count() == 6
        completed_files = [
            Path(row.input).name
            for row in ProgressLedger(spark, f"{out}/ledger").finished().collect()
        ]
        for name in completed_files:
            corrupt_content_column(tmp_path / "table" / name)
        plans += capture_executed_plans(
            spark,
            lambda: assert_rows_equal(
                inference.embed_images(*job_args).select("file_name"), IMAGE_NAME_ROWS
            ),
        )
    assert (
        len(completed_files) == 2
        and not ProgressLedger(spark, f"{out}/ledger").backlog(job_args[1], 6).parts
    )
    assert not re.search(
        r"\) (?:Exchange|WriteFiles)\nInput .*\b(?:image|content)#", "\n".join(plans)
    )


def test_crash_between_table_and_ledger_commits_does_not_reembed_images(
    spark, monkeypatch, model, out
):
    job_args = spark, frame(spark, "image_files", IMAGE_ROWS), model, out, 5
    inject_failure(monkeypatch, ProgressLedger, "finish", 1)
    embed_calls = inject_failure(monkeypatch, inference, "embed", 0)
    with pytest.raises(RuntimeError, match="made-up stop"):
        inference.embed_images(*job_args)
    assert_rows_equal(
        inference.embed_images(*job_args).select("file_name"), IMAGE_NAME_ROWS
    )
    assert sorted(
        name for df, _ in embed_calls for name in rows(df.select("file_name"))
    ) == sorted(IMAGE_NAME_ROWS)


def test_folder_rerun_reads_only_new_and_modified_files(spark, model, tmp_path, out):
    folder = tmp_path / "images"
    write_files(
        [
            *IMAGE_ROWS[:8],
            (IMAGE_ROWS[8][0], day(1), b"half"),
            ("notes.txt", day(1), b""),
        ],
        folder,
    )
    assert inference.embed_images(spark, str(folder), model, out, 6).count() == 8
    write_files(IMAGE_ROWS[8:], folder)
    source = resolve_source(spark, str(folder))
    assert_rows_equal(
        list_files(
            spark, ProgressLedger(spark, f"{out}/ledger").backlog(source, 6).source
        ).select("path"),
        IMAGE_NAME_ROWS[8:],
    )
    for name, _, _ in IMAGE_ROWS[:8]:
        os.remove(folder / name)
    assert_rows_equal(
        inference.embed_images(spark, source, model, out, 6).select("file_name"),
        IMAGE_NAME_ROWS,
    )


def test_embeddings_update_when_images_are_replaced_corrupted_or_restored(
    spark, monkeypatch, model, out
):
    def assert_up_to_date(image_rows: list[tuple]) -> None:
        files_df = frame(spark, "image_files", image_rows)
        assert_rows_equal(
            inference.embed_images(spark, files_df, model, out),
            rows(embed(read_valid_images(spark, files_df), model)),
        )

    touched, replaced, corrupted = (name for name, _, _ in IMAGE_ROWS[:3])
    assert_up_to_date(IMAGE_ROWS[:3])
    embed_calls = inject_failure(monkeypatch, inference, "embed", 0)
    assert_up_to_date(
        [
            (touched, day(2), IMAGE_ROWS[0][2]),
            (replaced, day(2), IMAGE_ROWS[5][2]),
            (corrupted, day(2), b"half"),
        ]
    )
    assert_rows_equal(
        filter_readable(embed_calls[0][0]).select("file_name"), [(replaced,)]
    )
    assert_up_to_date(IMAGE_ROWS[:3])


def test_large_data_file_is_split_into_ranges(spark, awkward_dir, out):
    parts = (
        ProgressLedger(spark, out)
        .backlog(spark.read.parquet(f"{awkward_dir}/image_files.parquet"), 10)
        .parts
    )
    names = [rows(part.source.select("file_name")) for part in parts]
    assert max(map(len, names)) == 10
    assert sorted(sum(names, [])) == sorted(
        (file["file_name"],) for file in records(awkward_dir, "image_files")
    )


def test_backbone_embeddings_match_captured_outputs(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual_df = embed_images_backbone(spark, data_dir)
    assert_rows_equal(
        actual_df,
        rows(capture_backbone_outputs(spark, data_dir).select(*actual_df.columns)),
        1e-6,
    )
    assert actual_df.count() == len(plain.load_images(data_dir))
