"""Order-dependent transformations that avoid sorting an entire table or skewed group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilevitals.functions.columns import ColumnOrName, literal_array
from tilevitals.operators.filters import drop_missing
from tilevitals.sources.scratch import checkpoint

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID in the high bits.
ROW_BITS = 33
BLOCK_POSITIONS = 1024


def dedupe_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], keep: str = "last"
) -> DataFrame:
    """Deduplicate to one row per non-null key, keeping the `last` or `first` by `order`.

    Rows are partially aggregated before the shuffle, so a hot key sends one row per task. If `order`
    has only one column, it must not contain nulls.
    """
    agg_fn = {"last": F.max_by, "first": F.min_by}[keep]
    sort_key = F.struct(*order) if len(order) > 1 else order[0]
    aggregates = [
        agg_fn(name, sort_key).alias(name) for name in df.columns if name not in key
    ]
    return drop_missing(df, key).groupBy(*key).agg(*aggregates).select(*df.columns)


def distinct_within(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate like `distinct`, but partition on `by` so per-group aggregations need no further shuffle.

    Each group, duplicates included, is sorted by the other columns. Exclude hot keys with `profiles.is_skewed`.
    """
    window = Window.partitionBy(*by).orderBy(
        *[name for name in df.columns if name not in by]
    )
    # Duplicates share a rank, which equals the row number of their first occurrence.
    return (
        df.withColumn("_first", F.rank().over(window) == F.row_number().over(window))
        .where("_first")
        .drop("_first")
    )


def sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range partition by `order` and sort within each partition, ascending with nulls last."""
    sort_keys = [F.col(name).asc_nulls_last() for name in order]
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def with_position(
    df: DataFrame, order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row index, ascending by `order` with nulls last.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions (one count
    per partition). Range boundaries are sampled, so the data is checkpointed before counting. End `order`
    with a unique column to break ties deterministically and let a hot key span partitions.
    """
    indexed = checkpoint(
        sort_rows(df, order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    row_offset = F.col(name).bitwiseAND((1 << ROW_BITS) - 1)
    return indexed.withColumn(
        name, literal_array(partition_offsets, "bigint")[partition_id] + row_offset
    )


def first_n(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    n: int,
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per group, ranked from 1. Each task keeps only its local first `n` per group."""
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.where(F.col(name) <= n)


def last_n(
    df: DataFrame,
    order: Sequence[str],
    n: int,
    by: Sequence[str] = (),
    name: str = "from_end",
) -> DataFrame:
    """Return the last `n` rows per group, with the last row ranked 1."""
    return first_n(df, [F.desc(column) for column in order], n, by, name)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    position: str,
    agg_fn: Callable[[str], Column],
    columns: dict[str, str],
    inclusive: bool = True,
    block: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Add running aggregates per group, ordered by an integer `position` that is unique within the group.

    `columns` maps each output name to the column aggregated by `agg_fn` (`F.sum`, `F.max` or `F.min`).
    Large groups are split into blocks of positions. Each block is a separate window partition, seeded
    with a carry row that aggregates the preceding blocks. The input is read twice.
    """
    input_columns = sorted(set(columns.values()))
    block_df = df.withColumn("_block", F.floor(F.col(position) / block))
    block_totals = block_df.groupBy(*by, "_block").agg(
        *[agg_fn(column).alias(column) for column in input_columns]
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = block_totals.withColumns(
        {column: agg_fn(column).over(preceding_window) for column in input_columns}
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(
        F.col(position).asc_nulls_first()
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    running_df = block_df.unionByName(carry_df, allowMissingColumns=True).withColumns(
        {name: agg_fn(column).over(running_window) for name, column in columns.items()}
    )
    return running_df.where(F.col(position).isNotNull()).drop("_block")
