"""Joins on cluster keys, which may be heavily skewed.

The narrow side is broadcast only after checking its row count. If it is too large, both sides are shuffled
and adaptive query execution, as configured by `build_session`, splits skewed partitions across tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.functions.columns import ColumnOrName, as_column
from tilevitals.functions.vectors import category_index, is_valid_vector
from tilevitals.operators.ordering import dedupe_by_key, with_position
from tilevitals.operators.profiles import largest_group
from tilevitals.sources.scratch import checkpoint

BROADCAST_SETTING = "spark.tilevitals.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_CATEGORIES = 10_000
ON_MISSING_MODES = ("keep", "drop", "error")

# This many bits per key gives a Bloom filter false positive rate of about 1%. The largest filter takes 256 MB
# and maintains that rate up to 134 million keys; at 335 million keys the rate is 6%.
FILTER_BITS_PER_KEY = 16
MAX_FILTER_WORDS = 1 << 25
WORDS_PER_BLOCK = 64


def fits_broadcast(keys: DataFrame) -> bool:
    """Return whether a narrow, checkpointed DataFrame is within the broadcast row limit."""
    return keys.count() <= int(
        keys.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it is within the row limit.

    Without this, Spark learns the size of a derived table only after it has started shuffling the other
    side. It also cannot apply skew join optimization against a table that is still partitioned by its own
    aggregation; the checkpoint discards that partitioning.
    """
    keys = checkpoint(keys)
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in `keys`."""
    return df.join(keys.select(*on), list(on), "left_semi").select(*df.columns)


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows whose join key is in `keys`, plus a few false positives, without shuffling `df`.

    Use this to prune wide rows before an exact join. The Bloom filter is sized by counting the keys, and
    each key sets three bits in a single 64-bit word. The filter is broadcast in blocks of words.
    """
    n_words = min(
        MAX_FILTER_WORDS, max(1, math.ceil(keys.count() * FILTER_BITS_PER_KEY / 64))
    )
    key_hash = F.xxhash64(*on)
    word_index = F.shiftrightunsigned(key_hash, 18) % n_words
    block = F.floor(word_index / WORDS_PER_BLOCK)
    slot = (word_index % WORDS_PER_BLOCK).cast("int")
    bit_offsets = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    words = keys.groupBy(block.alias("_block"), slot.alias("slot")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    sparse = words.groupBy("_block").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("words")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(WORDS_PER_BLOCK - 1)),
        lambda i: F.try_element_at("words", i),
    )
    might_contain = (block == F.col("_block")) & (
        bitmask.bitwiseAND(F.col("_words")[slot]) == bitmask
    )
    return df.join(
        F.broadcast(sparse.select("_block", dense.alias("_words"))),
        might_contain,
        "left_semi",
    )


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in `keys`."""
    return df.join(keys.select(*on), list(on), "left_anti").select(*df.columns)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    on_missing: str = "keep",
    found: str | None = None,
) -> DataFrame:
    """Join a narrow lookup table with one row per key, optionally adding a match flag named by `found`.

    `on_missing` controls whether to `keep` unmatched rows, `drop` them or raise an `error`.
    """
    if on_missing not in ON_MISSING_MODES:
        raise ValueError(
            f"on_missing must be one of {ON_MISSING_MODES}, not {on_missing!r}"
        )
    join_keys = [key] if isinstance(key, str) else list(key)
    value_columns = [name for name in lookup_df.columns if name not in join_keys]
    lookup_df = broadcast_if_small(lookup_df).withColumn("_found", F.lit(True))
    joined = df.join(lookup_df, join_keys, "inner" if on_missing == "drop" else "left")
    if on_missing == "error":
        message = F.concat_ws(
            " ", F.lit(f"No {', '.join(value_columns)} for"), *join_keys
        )
        joined = joined.where(F.assert_true(F.isnotnull("_found"), message).isNull())
    return joined.select(
        *df.columns,
        *value_columns,
        *([F.isnotnull("_found").alias(found)] if found else []),
    )


def get_latest_survey_rows(survey: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest survey row per cluster. Missing values are not filled from earlier rows."""
    return dedupe_by_key(
        survey.select("row_id", "dhsid", *columns), ["dhsid"], ["row_id"]
    ).drop("row_id")


def attach_labels(
    df: DataFrame, survey: DataFrame, columns: Sequence[str], on_missing: str = "keep"
) -> DataFrame:
    """Join survey columns on `dhsid`, using the latest survey row per cluster."""
    return lookup_join(df, get_latest_survey_rows(survey, columns), "dhsid", on_missing)


def first_feature_rows(features: DataFrame, n_features: int | None = None) -> DataFrame:
    """Return the `dhsid` and `feature_row_id` of each cluster's first feature row, with no fallback to later rows.

    If `n_features` is set, only clusters whose first vector has that many finite values are returned.
    """
    is_valid = (
        F.lit(True) if n_features is None else is_valid_vector("features", n_features)
    )
    candidates = features.select(
        "dhsid", F.col("row_id").alias("feature_row_id"), is_valid.alias("usable")
    )
    return (
        dedupe_by_key(candidates, ["dhsid"], ["feature_row_id"], keep="first")
        .where("usable")
        .drop("usable")
    )


def fetch_features(df: DataFrame, features: DataFrame) -> DataFrame:
    """Join the `features` vector for each row's `feature_row_id`.

    Vectors are wide, so all other logic runs on `first_feature_rows` and they are shuffled only here.
    The join key includes the cluster to avoid skew from rows with a null `feature_row_id`.
    """
    vectors = features.select(
        F.col("row_id").alias("feature_row_id"), "dhsid", "features"
    )
    return df.join(vectors, ["feature_row_id", "dhsid"], "left").select(
        *df.columns, "features"
    )


def attach_features(
    df: DataFrame,
    features: DataFrame,
    n_features: int | None = None,
    on_missing: str = "keep",
) -> DataFrame:
    """Join `feature_row_id` and `features` on `dhsid`. If `n_features` is set, invalid vectors count as missing."""
    return fetch_features(
        lookup_join(df, first_feature_rows(features, n_features), "dhsid", on_missing),
        features,
    )


def keep_largest_group(df: DataFrame, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Keep the rows of the largest `group` within each `by`, such as each country's year with the most rows."""
    return semi_join(df, broadcast_if_small(largest_group(df, group, by)), [*by, group])


def align_by_rank(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Sort both tables and join their rows on `position`, padding the shorter one with nulls."""
    return with_position(left, left_order).join(
        with_position(right, right_order), "position", "full"
    )


def vocabulary(
    df: DataFrame, category: ColumnOrName, max_size: int = MAX_CATEGORIES
) -> tuple[str, ...]:
    """Return a category's distinct non-null values in code point order. Raise if there are more than `max_size`."""
    values = (
        df.select(as_column(category).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    rows = values.orderBy("value").limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise ValueError(
            f"{category} has more than {max_size} distinct values; number them with with_position"
        )
    return tuple(row.value for row in rows)


def index_category(
    df: DataFrame, category: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Add `<category>_index`, the value's position in `values` (default: the column's vocabulary)."""
    values = vocabulary(df, category) if values is None else values
    return df.withColumn(f"{category}_index", category_index(category, values))
