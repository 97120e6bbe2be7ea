"""Column expressions for numeric arrays: bands, feature vectors and logits."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilevitals.functions.columns import ColumnOrName, as_column, let, literal_array


def all_finite(values: ColumnOrName) -> Column:
    """Check that an array is non-empty and contains no null, NaN or infinite values. Never returns null.

    Avoids higher-order functions, which would disable whole-stage code generation. Instead, it relies on
    `array_max` returning NaN if any element is NaN, and on `array_contains` returning null if there is no
    match and any element is null.
    """
    is_bounded = (F.array_min(values) > -math.inf) & (F.array_max(values) < math.inf)
    has_no_nulls = ~F.array_contains(values, F.lit(math.inf).cast("float"))
    return F.coalesce(is_bounded & has_no_nulls, F.lit(False))


def is_valid_vector(values: ColumnOrName, length: int) -> Column:
    """Check that an array contains exactly `length` values, all finite. Never returns null."""
    return (F.size(values) == length) & all_finite(values)


def array_argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum. For logits, this is the predicted class."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _shifted_exp_sum(logits: ColumnOrName) -> Column:
    """Compute sum(exp(logit - max_logit)). Subtracting the maximum prevents overflow."""
    return let(
        F.array_max(logits),
        lambda max_logit: F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        ),
    )


def class_probability(logits: ColumnOrName, label: Column | int) -> Column:
    """Compute the softmax probability of the given class."""
    return F.exp(F.get(logits, label) - F.array_max(logits)) / _shifted_exp_sum(logits)


def log_loss(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute the softmax cross-entropy loss. Numerically stable for large logits."""
    return (F.array_max(logits) - F.get(logits, as_column(label))) + F.log(
        _shifted_exp_sum(logits)
    )


def expand_logits(n_classes: int, logits: ColumnOrName = "logits") -> list[Column]:
    """Expand a logits array into one column per class: `logit_0`, `logit_1` and so on."""
    return [F.get(logits, index).alias(f"logit_{index}") for index in range(n_classes)]


def category_index(value: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Return the zero-based index of a string in the vocabulary, or null if it is not found."""
    position = F.array_position(literal_array(vocabulary, "string"), as_column(value))
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def one_hot(value: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """One-hot encode a value, returning null if it is not in the vocabulary."""
    index = category_index(value, vocabulary)
    zero = F.lit(0.0)
    leading_zeros = F.array_repeat(zero, index)
    trailing_zeros = F.array_repeat(zero, len(vocabulary) - 1 - index)
    return F.concat(leading_zeros, F.array(F.lit(1.0)), trailing_zeros)


def assemble_features(*vectors: ColumnOrName) -> Column:
    """Concatenate vectors into one array of doubles, returning null if any vector is null."""
    return F.concat(*[as_column(vector).cast("array<double>") for vector in vectors])
