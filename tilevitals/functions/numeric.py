"""Null- and NaN-safe numeric column expressions.

Spark orders NaN above every number, so `NaN > 35` is true. These expressions treat NaN as missing.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilevitals.functions.columns import ColumnOrName, as_column, first_match

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_present(value: ColumnOrName) -> Column:
    """Check that the value is neither null nor NaN."""
    return as_column(value).isNotNull() & ~F.isnan(value)


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is not null, NaN or infinite. The comparisons support Parquet predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def nan_to_null(value: ColumnOrName) -> Column:
    return F.when(~F.isnan(value), as_column(value))


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(F.abs(value) < math.inf, as_column(value))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal with an optional exponent, returning null for invalid input.

    This is stricter than a cast, which also accepts ` 1`, `1d` and `inf`.
    """
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def parse_decimals(text: ColumnOrName, separator: str) -> Column:
    """Parse a delimited string into doubles. The array passes `all_finite` only if all items are finite decimals."""
    # Restricted to these characters, a cast only accepts decimal numbers.
    has_valid_chars = as_column(text).rlike(rf"\A[0-9eE+.{separator}-]*+\z")
    return F.when(has_valid_chars, F.split(text, separator).try_cast("array<double>"))


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round the scaled double to match NumPy. `F.bround` uses the decimal representation and can differ."""
    scale = 10.0**digits
    return F.rint(nan_to_null(value) * scale) / scale


def clip_upper(value: ColumnOrName, upper: float) -> Column:
    """Cap the value at `upper`, returning null for missing values."""
    return F.when(is_present(value), F.least(value, F.lit(float(upper))))


def bin_by_rules(value: ColumnOrName, rules: Sequence[Column]) -> Column:
    """Return the index of the first matching rule, `len(rules)` if none match, or null if `value` is missing."""
    cases = [(rule, index) for index, rule in enumerate(rules)]
    return first_match([(~is_present(value), None), *cases], default=len(rules))


def bin_by_thresholds(value: ColumnOrName, thresholds: Sequence[float]) -> Column:
    """Return the right-closed bin index: the number of ascending `thresholds` strictly below the value."""
    return bin_by_rules(
        value, [as_column(value) <= threshold for threshold in thresholds]
    )


def as_label(value: ColumnOrName, n_classes: int | None) -> Column:
    """Cast a pre-encoded class label in [0, `n_classes`) to int, returning null if it is invalid.

    If `n_classes` is None, return any finite value untruncated as a regression target.
    """
    value = finite_or_null(as_column(value).cast("double"))
    if n_classes is None:
        return value
    return F.when(
        value.between(0, n_classes - 1) & (value == F.rint(value)), value.cast("int")
    )


def equal_width_bin(
    value: ColumnOrName, low: float, high: float, n_bins: int
) -> Column:
    """Return the zero-based bin index, or null for values outside [low, high]. The last bin includes `high`."""
    value = as_column(value)
    bin_index = F.floor(((value - low) * n_bins) / (high - low))
    return F.when(
        value.between(low, high), F.least(bin_index, F.lit(n_bins - 1)).cast("int")
    )


def is_valid_coordinate(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    return as_column(lon).between(-180, 180) & as_column(lat).between(-90, 90)


def grid_cell(degrees: ColumnOrName, cell_size: float) -> Column:
    return F.floor(as_column(degrees) / cell_size).cast("int")
