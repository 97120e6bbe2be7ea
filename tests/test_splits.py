"""Check that splits and batches have exact sizes and depend only on the seed and the set of keys."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force as plain
from tests.support.builders import day, frame
from tests.support.compare import assert_rows_equal, records, rows
from tilevitals.operators.splits import holdout_split, saved_split
from tilevitals.plans.datasets import get_or_create_split
from tilevitals.queries import datasets
from tilevitals.sources.store import read_table


def keys(spark, n):
    return spark.range(n).select(
        F.format_string("X%d-%08d", F.col("id") % 5, "id").alias("key")
    )


@pytest.mark.parametrize(
    ("n", "held_out"), [(0, 0), (6, 0), (7, 1), (20, 3), (7230, 1084)]
)
def test_split_holds_out_last_positions(spark, n, held_out):
    actual = sorted(row[1:] for row in rows(holdout_split(keys(spark, n), "key")))
    assert actual == [
        (position, "train" if position < n - held_out else "validation")
        for position in range(n)
    ]


def test_split_supports_custom_fraction_and_rounding(spark):
    assert (
        holdout_split(keys(spark, 9), "key", 0.25, 0, math.ceil, "test")
        .where("split = 'test'")
        .count()
        == 3
    )


def test_split_depends_only_on_seed_and_keys(spark, configured):
    baseline = sorted(rows(holdout_split(keys(spark, 4000), "key")))
    with configured({"spark.sql.shuffle.partitions": "37"}):
        assert (
            sorted(rows(holdout_split(keys(spark, 4000).orderBy(F.desc("key")), "key")))
            == baseline
        )
    assert sorted(rows(holdout_split(keys(spark, 4000), "key", seed=232))) != baseline
    holdout_counts = Counter(
        key[:2] for key, _, split in baseline if split == "validation"
    )
    assert all(0.1 < holdout_counts[f"X{group}"] / 800 < 0.2 for group in range(5))


def test_partially_written_split_is_not_reused(spark, out):
    saved_split(keys(spark, 20), "key", out)
    (marker,) = Path(out).glob("*/_COMPLETE")
    marker.unlink()
    split_counts = Counter(
        split for _, split in rows(saved_split(keys(spark, 40), "key", out))
    )
    assert split_counts == {"train": 34, "validation": 6}


def test_saved_split_is_unchanged_by_new_files_and_seeds(spark, data_dir):
    files = [
        file
        for file in records(data_dir, "image_files")
        if file["file_name"].endswith(".npy")
    ]
    is_new = {
        file["file_name"]: file["modified_at"] >= datetime(2024, 3, 1) for file in files
    }
    actual = rows(datasets.reuse_saved_split(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(is_new.items())
    n_new = sum(is_new.values())
    n_old = len(files) - n_new
    n_held_out = (len(files) - n_new) * 15 // 100
    assert Counter(row[1:] for row in actual) == {
        (False, "train", "train"): n_old - n_held_out,
        (False, "validation", "validation"): n_held_out,
        (True, None, "unassigned"): n_new,
    }


def test_files_added_after_split_are_reported_as_unassigned(spark, out):
    files_df = frame(
        spark, "image_files", [(f"{i}.npy", day(1), b"") for i in range(9)]
    )
    get_or_create_split(spark, files_df.where("file_name < '8'"), out)
    original_paths = sorted(Path(out, "split").rglob("*"))
    get_or_create_split(spark, files_df, out, seed=1)
    assert_rows_equal(read_table(spark, f"{out}/unassigned"), [("8.npy",)])
    assert sorted(Path(out, "split").rglob("*")) == original_paths


def test_epochs_reshuffle_training_files_only(spark, data_dir):
    assignments = sorted(
        rows(datasets.holdout_split(spark, data_dir)), key=lambda row: row[1]
    )
    file_order = defaultdict(list)
    for epoch, name, split, step, slot in sorted(
        rows(datasets.epoch_batches(spark, data_dir)), key=lambda row: row[3:]
    ):
        assert (step, slot) == divmod(len(file_order[split, epoch]), 16)
        file_order[split, epoch].append(name)
    for epoch in range(10):
        assert file_order["validation", epoch] == [
            name for name, _, split in assignments if split == "validation"
        ]
        assert sorted(file_order["train", epoch]) == sorted(
            name for name, _, split in assignments if split == "train"
        )
    assert (
        len(file_order) == 20
        and len({tuple(file_order["train", epoch]) for epoch in range(10)}) == 10
    )


def test_feature_rows_inherit_split_from_images(spark, data_dir):
    splits_by_key = defaultdict(set)
    for name, _, split in rows(datasets.holdout_split(spark, data_dir)):
        splits_by_key[plain.image_key(name)].add(split)
    expected = [
        (
            row["row_id"],
            row["dhsid"],
            row["dhsid"] in splits_by_key,
            min(splits_by_key.get(row["dhsid"], {"validation"})),
        )
        for row in records(data_dir, "location_features")
    ]
    assert_rows_equal(datasets.baseline_feature_sets(spark, data_dir), expected)
