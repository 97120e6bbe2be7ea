"""Shared helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single plan node regardless of length and keeps its type when empty."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside an array lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def find_range_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending `starts` for the index of the last entry <= `value`, or 0 if there is none."""
    bounds = literal_array(starts, "bigint")
    steps = literal_array(
        [1 << power for power in reversed(range(len(starts).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the result of the first matching (condition, result) rule, or `default` if none matches."""
    (condition, result), *remaining_rules = rules
    case_expr = F.when(condition, result)
    for condition, result in remaining_rules:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)
