"""Summary tables for histograms, density plots and maps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.functions.columns import literal_array
from tilevitals.functions.numeric import (
    equal_width_bin,
    finite_or_null,
    grid_cell,
    is_finite,
    is_valid_coordinate,
)
from tilevitals.operators.filters import filter_in
from tilevitals.operators.profiles import count_by

Bounds = tuple[float, float]
MARGINAL_BIN = -1


def data_bounds(df: DataFrame, columns: Sequence[str]) -> list[Bounds]:
    """Return each column's finite (min, max), padded by 0.5 on each side if equal, or (0, 1) if there are none."""
    min_max = df.agg(
        *[
            F.array(F.min(finite_or_null(name)), F.max(finite_or_null(name)))
            for name in columns
        ]
    )
    return [
        (
            (0.0, 1.0)
            if low is None
            else (low - 0.5, high + 0.5) if low == high else (low, high)
        )
        for low, high in min_max.first()
    ]


def _densify_bins(
    counts: DataFrame, groups: DataFrame, bins: int, bounds: Bounds
) -> DataFrame:
    """Return every bin for every group, filling empty bins with 0. Each group collects at most `bins` counts."""
    (low, high), by = bounds, groups.columns
    entry = F.when(F.col("bin").isNotNull(), F.struct("bin", "n"))
    grouped = counts.unionByName(groups, allowMissingColumns=True).groupBy(*by)
    grouped = grouped.agg(
        F.map_from_entries(F.collect_list(entry)).alias("counts"),
        F.max("n").alias("tallest"),
    )
    n = F.coalesce(F.try_element_at("counts", "bin"), F.lit(0))
    return grouped.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *by,
        "bin",
        (low + F.col("bin") * float(high - low) / bins).alias("bin_low"),
        n.alias("n"),
        (n / F.col("tallest")).alias("relative_height"),
    )


def histogram(
    df: DataFrame, column: str, bins: int, bounds: Bounds | None = None
) -> DataFrame:
    """Count values in equal-width bins over `bounds` (default: the data range). Out-of-range values are dropped."""
    bounds = bounds or data_bounds(df, [column])[0]
    counts = count_by(
        df.select(equal_width_bin(column, *bounds, bins).alias("bin")), ["bin"]
    )
    return _densify_bins(counts, df.sparkSession.range(0).select(), bins, bounds)


def grouped_histogram(
    df: DataFrame,
    column: str,
    group: str,
    values: Sequence[str],
    bins: int,
    bounds: Bounds,
) -> DataFrame:
    """Compute a histogram for each `group` value in `values`, using the same bins."""
    binned = filter_in(df, group, values).select(
        group, equal_width_bin(column, *bounds, bins).alias("bin")
    )
    groups = df.sparkSession.tvf.explode(literal_array(values, "string")).toDF(group)
    return _densify_bins(count_by(binned, [group, "bin"]), groups, bins, bounds)


def joint_histogram(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Count rows by `x_bin` and `y_bin` where both values are finite. Marginal counts use bin -1."""
    finite_df = df.where(is_finite(x) & is_finite(y))
    x_bounds, y_bounds = data_bounds(finite_df, [x, y])
    binned = finite_df.select(
        equal_width_bin(x, *x_bounds, bins).alias("x_bin"),
        equal_width_bin(y, *y_bounds, bins).alias("y_bin"),
    )
    joint_counts = count_by(binned, ["x_bin", "y_bin"])
    grouped = joint_counts.groupingSets(
        [["x_bin", "y_bin"], ["x_bin"], ["y_bin"]], "x_bin", "y_bin"
    )
    return grouped.agg(F.sum("n").alias("n")).fillna(MARGINAL_BIN, ["x_bin", "y_bin"])


def geo_points(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Keep rows with finite coordinates and rename the coordinate columns to `lon` and `lat`."""
    return df.where(is_finite(lon) & is_finite(lat)).withColumnsRenamed(
        {lon: "lon", lat: "lat"}
    )


def geo_grid(
    df: DataFrame,
    lon: str,
    lat: str,
    means: Mapping[str, Column],
    cell_size: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count `n` and `means` (ignoring nulls) per non-empty grid cell of `cell_size` degrees."""
    cells = [
        grid_cell(lon, cell_size).alias("cell_x"),
        grid_cell(lat, cell_size).alias("cell_y"),
    ]
    averages = [F.avg(value).alias(name) for name, value in means.items()]
    return (
        df.where(is_valid_coordinate(lon, lat))
        .groupBy(*by, *cells)
        .agg(F.count("*").alias("n"), *averages)
    )
