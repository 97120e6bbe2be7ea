"""Equal-frequency binning using exact or approximate quantiles."""

import math
import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilevitals.functions.numeric import bin_by_thresholds, is_present
from tilevitals.operators.ordering import sort_rows
from tilevitals.operators.profiles import count_by
from tilevitals.sources.scratch import checkpoint

# The relative rank error of an approximate quantile is at most 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 2_000


def _interpolate(low: float, high: float, fraction: Fraction) -> float:
    """Interpolate linearly, handling infinities and never rounding up to `high`."""
    if low == high or math.isinf(low):
        return low
    return min(low + (high - low) * float(fraction), math.nextafter(high, low))


def quantile_edges(
    df: DataFrame, columns: Sequence[str], q: int
) -> dict[str, list[float]]:
    """Compute the exact, linearly interpolated quantiles 0, 1/q, ..., 1 of each column.

    A column with no values maps to an empty list.

    Spark's `percentile` gathers all distinct values in one task. To avoid that, the value counts are
    range-partitioned and sorted. Per-partition totals identify the partitions that contain the target
    ranks, and only those are scanned.
    """
    values = df.select(*[F.col(name).cast("double") for name in columns]).unpivot(
        [], columns, "column", "value"
    )
    counts = sort_rows(count_by(values, ["column", "value"]), ["column", "value"])
    counts = checkpoint(counts.withColumn("part", F.spark_partition_id()))
    partition_sizes = sorted(counts.groupBy("column", "part").agg(F.sum("n")).collect())

    positions, rank_locations = {}, {}
    for column in {name for name, _, _ in partition_sizes}:
        column_partitions = [
            (partition_id, size)
            for name, partition_id, size in partition_sizes
            if name == column
        ]
        total = sum(size for _, size in column_partitions)
        positions[column] = [Fraction((total - 1) * k, q) for k in range(q + 1)]
        for rank in {
            round_fn(position)
            for position in positions[column]
            for round_fn in (math.floor, math.ceil)
        }:
            rank_locations[column, rank] = (
                column,
                *_locate_rank(rank, column_partitions),
            )
    rank_values = dict(
        zip(rank_locations, _get_values_at_ranks(counts, list(rank_locations.values())))
    )
    return {
        column: [
            _interpolate(
                rank_values[column, math.floor(position)],
                rank_values[column, math.ceil(position)],
                position % 1,
            )
            for position in positions.get(column, [])
        ]
        for column in columns
    }


def _locate_rank(
    rank: int, partition_sizes: Sequence[tuple[int, int]]
) -> tuple[int, int]:
    """Convert a global rank to (partition ID, rank within the partition)."""
    for partition_id, size in partition_sizes:
        if rank < size:
            return partition_id, rank
        rank -= size
    raise IndexError("rank beyond the last range")


def _get_values_at_ranks(
    counts: DataFrame, rank_locations: Sequence[tuple[str, int, int]]
) -> list[float]:
    """Return the value at each (column, partition ID, rank within the partition)."""
    if not rank_locations:
        return []
    filtered_counts = counts.where(
        F.col("part").isin(sorted({part for _, part, _ in rank_locations}))
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("column", "part").orderBy("value")
    )
    rank_ranges = filtered_counts.withColumn("end", cumulative_count).withColumn(
        "start", F.col("end") - F.col("n")
    )
    predicates = [
        F.expr(f"part = {part} AND start <= {rank} AND {rank} < end")
        for _, part, rank in rank_locations
    ]
    matches = rank_ranges.where(reduce(operator.or_, predicates)).collect()
    return [
        next(
            row.value
            for row in matches
            if (row.column, row.part) == (column, part) and row.start <= rank < row.end
        )
        for column, part, rank in rank_locations
    ]


def add_quantile_bins(
    df: DataFrame, columns: Mapping[str, str], q: int = 5
) -> DataFrame:
    """Add equal-frequency bins numbered 0 to q - 1. `columns` maps each output column to its input column.

    Bins are right-closed and equal values share a bin. Duplicate edges would leave a bin empty, so they
    raise a ValueError.
    """
    edges = quantile_edges(df, sorted(set(columns.values())), q)
    for column, column_edges in edges.items():
        if any(low == high for low, high in pairwise(column_edges)):
            raise ValueError(
                f"Cannot cut {column} into {q} classes: its quantile edges {column_edges} are not distinct"
            )
    return df.withColumns(
        {
            name: bin_by_thresholds(column, edges[column][1:-1])
            for name, column in columns.items()
        }
    )


def approx_quantile_edges(
    df: DataFrame, column: str, q: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the interior quantiles in a single pass using a mergeable sketch.

    Returns the 1-based `edge_no`, the exact count `n` and the `edge` value for each group and quantile.
    """
    edges = F.percentile_approx(column, [k / q for k in range(1, q)], APPROX_ACCURACY)
    aggregated = (
        df.where(is_present(column))
        .groupBy(*by)
        .agg(F.count("*").alias("n"), edges.alias("edges"))
    )
    exploded = aggregated.select(*by, "n", F.posexplode("edges").alias("index", "edge"))
    return exploded.select(*by, (F.col("index") + 1).alias("edge_no"), "n", "edge")
