"""Deterministic shuffling for exact-size splits and per-epoch batches.

Rows are ordered by a hash of the seed and key, so for a given seed the order depends only on the set of keys.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilevitals.defaults import BATCH_SIZE, EPOCHS, SEED, VALIDATION_FRACTION
from tilevitals.functions.columns import literal_array
from tilevitals.sources.store import has_complete_version, read_table, write_table

TRAIN = "train"
VALIDATION = "validation"
UNASSIGNED = "unassigned"
BUCKETS_PER_PARTITION = 16
MAX_BUCKET_BITS = 16


def _rank_by_hash(
    df: DataFrame, key: str, row_hash: Column, group_id: Column, n_groups: int
) -> tuple[DataFrame, list[int]]:
    """Add each row's 0-based `position` within its group, in hash order. Also return the group sizes.

    Hashes are uniformly distributed, so their leading bits give balanced range buckets without sampling.
    Each bucket is ranked in its own window and offset by the total size of the preceding buckets. There
    are a few buckets per shuffle partition, up to 65,536 per group; the count does not affect the result.
    """
    target_buckets = BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_bits = min(
        MAX_BUCKET_BITS, math.ceil(target_buckets / n_groups).bit_length()
    )
    n_buckets = 1 << bucket_bits
    bucket_id = (
        group_id * n_buckets
        + F.shiftright("_draw", 64 - bucket_bits).cast("int")
        + n_buckets // 2
    )
    bucketed = df.withColumn("_draw", row_hash).withColumn("_bucket", bucket_id)
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = [
        list(
            accumulate(
                (bucket_sizes.get(first_bucket + i, 0) for i in range(n_buckets)),
                initial=0,
            )
        )
        for first_bucket in range(0, n_groups * n_buckets, n_buckets)
    ]
    bucket_starts = literal_array(
        chain.from_iterable(group_offsets[:-1] for group_offsets in offsets), "bigint"
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("_bucket").orderBy("_draw", key)) - 1
    )
    ranked = bucketed.withColumn(
        "position", bucket_starts[F.col("_bucket")] + rank_in_bucket
    ).drop("_draw", "_bucket")
    return ranked, [group_offsets[-1] for group_offsets in offsets]


def holdout_split(
    df: DataFrame,
    key: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
    rounding: Callable[[Fraction], int] = math.floor,
    held_out: str = VALIDATION,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Shuffle the keys, which must be unique, and hold out exactly the last `rounding(fraction * n)`.

    Returns only the key, the narrow columns listed in `keep`, `position` and `split`, to avoid shuffling wide rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The held-out fraction must lie between 0 and 1, not {fraction}"
        )
    ranked, (n,) = _rank_by_hash(
        df.select(key, *keep), key, F.xxhash64(F.lit(seed), key), F.lit(0), 1
    )
    n_train = n - rounding(Fraction(str(fraction)) * n)
    return ranked.withColumn(
        "split", F.when(F.col("position") < n_train, TRAIN).otherwise(held_out)
    )


def assign_folds(df: DataFrame, key: str, n_folds: int, seed: int = SEED) -> DataFrame:
    """Assign each distinct key a 0-based `fold`. Fold sizes differ by at most one key."""
    if n_folds < 2:
        raise ValueError(f"It takes at least two folds to hold one out, not {n_folds}")
    shuffled = holdout_split(df.select(key).distinct(), key, seed=seed)
    return shuffled.select(key, (F.col("position") % n_folds).cast("int").alias("fold"))


def saved_split(
    df: DataFrame,
    key: str,
    path: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add the `split` stored at `path`, creating and saving it first if no complete version exists.

    A stored split is never modified. Keys missing from it are marked `unassigned`, so no row moves between splits.
    """
    spark = df.sparkSession
    if not has_complete_version(spark, path):
        write_table(holdout_split(df, key, fraction, seed).select(key, "split"), path)
    return df.join(read_table(spark, path), key, "left").fillna(UNASSIGNED, ["split"])


def assign_batches(
    splits: DataFrame,
    key: str,
    batch_size: int = BATCH_SIZE,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each key a batch (`step`) and an index within that batch (`slot`) for every `epoch`.

    The final partial batch is kept. Training keys are reshuffled each epoch. Held-out keys keep the order
    that `holdout_split` produces with the same seed.
    """
    epoch_keys = splits.select(
        F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"), key, "split"
    )
    is_train = F.col("split") == TRAIN
    row_hash = F.when(is_train, F.xxhash64(F.lit(seed), "epoch", key)).otherwise(
        F.xxhash64(F.lit(seed), key)
    )
    ranked, _ = _rank_by_hash(
        epoch_keys, key, row_hash, 2 * F.col("epoch") + is_train.cast("int"), 2 * epochs
    )
    step = F.expr(f"position div {batch_size:d}")
    slot = (F.col("position") % batch_size).cast("int")
    return ranked.withColumns({"step": step, "slot": slot}).drop("position")
