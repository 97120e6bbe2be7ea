"""Row and column selection."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.defaults import TILE_SIZE
from tilevitals.functions.keys import (
    country_from_key,
    alpha_prefix_from_key,
    year_from_key,
)
from tilevitals.functions.numeric import is_present, nan_to_null
from tilevitals.functions.vectors import is_valid_vector


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`. Unlike `dropna`, this supports predicate pushdown."""
    float_cols = _float_columns(df)
    return df.where(
        _all_of(
            is_present(name) if name in float_cols else F.col(name).isNotNull()
            for name in columns
        )
    )


def filter_in(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Keep rows where `column` is in `values`, or all rows if `values` is None."""
    return df if values is None else df.where(F.col(column).isin(list(values)))


def filter_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows where `column` is strictly greater than `threshold`, excluding null and NaN."""
    return df.where(is_present(column) & (F.col(column) > threshold))


def drop_zero_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a zero in any of `columns`. Missing values do not count as zero."""
    return df.where(_all_of(~F.col(name).eqNullSafe(0) for name in columns))


def filter_valid_tiles(
    tiles: DataFrame, bands: Sequence[str], side: int = TILE_SIZE
) -> DataFrame:
    """Keep tiles whose bands each contain exactly `side`^2 finite values."""
    return tiles.where(_all_of(is_valid_vector(band, side * side) for band in bands))


def select_for_export(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns for export, converting NaN to null."""
    float_cols = _float_columns(df)
    return df.select(
        *[
            nan_to_null(name).alias(name) if name in float_cols else name
            for name in columns
        ]
    )


def with_key_parts(df: DataFrame, key: str = "dhsid") -> DataFrame:
    """Add `country`, `prefix` and `year` columns parsed from the key."""
    return df.withColumns(
        {
            "country": country_from_key(key),
            "prefix": alpha_prefix_from_key(key),
            "year": year_from_key(key),
        }
    )
