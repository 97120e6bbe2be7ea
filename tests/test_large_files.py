"""Tests that byte-range reads of large tile files and logs match whole-file reads. All files are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.awkward_tables import key
from tests.support.builders import day, frame, record, tile, write_files
from tests.support.compare import assert_rows_equal, records, rows
from tests.test_worked_examples import CLASSIFICATION_LOG, REGRESSION_LOG
from tilevitals.kernels.tfrecord import MaskedCrc32c, payloads, iter_record_splits
from tilevitals.plans import log_reports
from tilevitals.plans.tiles import audit_tiles
from tilevitals.queries.tables import TILE_SIDE
from tilevitals.sources import run_logs
from tilevitals.sources.files import resolve_source
from tilevitals.sources.ranges import RANGE_BYTES_SETTING
from tilevitals.sources.tiles import load_tile_files, read_tiles

CHECKSUM = MaskedCrc32c()
LOG_FRAGMENTS = [
    run_logs.MATRIX_MARKER,
    "[[1. 2.]",
    "\n",
    "\n",
    " [3. 4.]]",
    "]",
    "*",
    "é ",
    "Epoch: 1, Step: 2",
]


def enumerate_payloads(content: bytes, first_index: int = 0) -> list[tuple]:
    return [
        (i, data and bytes(data))
        for i, data in enumerate(payloads(memoryview(content), CHECKSUM), first_index)
    ]


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=30), max_size=12),
    st.integers(1, 150),
    st.integers(0, 900),
    st.integers(0, 900),
)
def test_splits_match_full_read_of_corrupt_or_truncated_file(
    bodies, split_bytes, corrupt_at, truncate_at
):
    content = bytearray(b"".join(record(record(body)) for body in bodies)[:truncate_at])
    content[corrupt_at : corrupt_at + 1] = bytes(
        value ^ 1 for value in content[corrupt_at : corrupt_at + 1]
    )
    actual = []
    for start, length, first_index in iter_record_splits(
        pa.BufferReader(content).read_at, len(content), split_bytes, CHECKSUM
    ):
        assert length < split_bytes + 62
        if not actual or actual[-1][1] is not None:
            actual += enumerate_payloads(content[start : start + length], first_index)
    assert actual == enumerate_payloads(content)


def test_large_tile_file_is_decoded_in_parallel_with_same_record_numbers(
    spark, configured, tmp_path
):
    tiles = [
        tile(key(i), i, NOTE=[tile(key(0))] if i % 7 == 0 else None) for i in range(40)
    ]
    shards = {
        "whole": b"".join(tiles),
        "bad_payload": b"".join(
            [*tiles[:17], tiles[17][:-9] + b"corrupted", *tiles[18:]]
        ),
        "bad_header": b"".join([*tiles[:30], b"\xff" + tiles[30][1:], *tiles[31:]]),
        "cut": b"".join(tiles)[:-1],
        "foreign": b"no records at all" * 1000,
        "small": tiles[0],
    }
    input_files = [
        (f"XA2016_2016/{name}.tfrecord", day(1), content)
        for name, content in shards.items()
    ]
    write_files(input_files, tmp_path)
    table = frame(spark, "tile_files", input_files)
    folder = resolve_source(spark, str(tmp_path))
    with configured({RANGE_BYTES_SETTING: "8000"}):
        actual_df = read_tiles(load_tile_files(spark, folder))
        audit_df = audit_tiles(spark, folder, TILE_SIDE)
    assert_rows_equal(actual_df, rows(read_tiles(load_tile_files(spark, table))))
    assert count_nonempty_partitions(
        actual_df.where(F.col("path").contains("whole"))
    ) >= min(4, spark.sparkContext.defaultParallelism)
    assert sorted(
        row.n_intact for row in audit_df.where("status = 'damaged'").collect()
    ) == [0, 17, 30, 39]


@given(
    st.lists(st.sampled_from(LOG_FRAGMENTS), min_size=1, max_size=40),
    st.integers(1, 60),
)
def test_blocks_contain_each_logged_matrix_exactly_once(fragments, block_bytes):
    def find_matrices(text: bytes) -> list[bytes]:
        return re.findall(
            re.escape(run_logs.MATRIX_MARKER.encode()) + rb"\s*+(\[\[[^*]*?\]\])?", text
        )

    log = "".join(fragments).encode()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(run_logs, "SEARCH_BYTES", 3)
        blocks = [
            run_logs.read_block(pa.BufferReader(log), start, block_bytes)
            for start in range(0, len(log), block_bytes)
        ]
    assert sum(map(find_matrices, blocks), []) == find_matrices(log)


@pytest.mark.parametrize("block_bytes", [13, 700])
def test_large_log_is_parsed_in_parallel_with_same_reports(
    spark, configured, awkward_dir, tmp_path, out, block_bytes
):
    long_log = "\n".join(
        CLASSIFICATION_LOG.replace("0.50", f"0.{50 + i % 9}") + " é" for i in range(12)
    )
    input_files = [tuple(file.values()) for file in records(awkward_dir, "run_logs")]
    input_files += [
        ("results/vit/long.txt", day(1), long_log),
        ("results/cnn/losses.txt", day(1), REGRESSION_LOG),
    ]
    write_files(input_files, tmp_path / "logs")
    table = frame(spark, "run_logs", input_files)
    folder = resolve_source(spark, str(tmp_path / "logs"))
    with configured({RANGE_BYTES_SETTING: str(block_bytes)}):
        blocks_df, full_logs_df = (
            run_logs.read_run_logs(spark, source) for source in (folder, table)
        )
        assert_rows_equal(
            log_reports.get_best_accuracies(spark, folder),
            rows(log_reports.get_best_accuracies(spark, table)),
        )
        assert_rows_equal(
            log_reports.leaderboard(spark, folder, out),
            rows(log_reports.leaderboard(spark, table, out)),
        )
    assert count_nonempty_partitions(
        blocks_df.where(F.col("path").contains("long"))
    ) >= min(4, spark.sparkContext.defaultParallelism)
    for parse in (
        run_logs.parse_logged_accuracy,
        run_logs.parse_confusion_matrices,
        run_logs.parse_logged_losses,
    ):
        assert_rows_equal(parse(blocks_df), rows(parse(full_logs_df)))
