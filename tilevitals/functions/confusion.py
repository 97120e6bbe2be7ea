"""Metrics for a confusion matrix stored as a K x K nested array of counts, with one row per true class.

Matrices aggregated from predictions and matrices parsed from logs share this format, so every metric is a
projection and needs no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilevitals.functions.columns import ColumnOrName, as_column


def _array_sum(values: Column) -> Column:
    """Sum an array, returning null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def total_count(matrix: ColumnOrName) -> Column:
    return _array_sum(F.flatten(matrix))


def correct_count(matrix: ColumnOrName) -> Column:
    return _array_sum(F.transform(matrix, lambda row, label: row[label]))


def support(matrix: ColumnOrName, label: Column) -> Column:
    """Return the number of samples whose true class is `label`."""
    return _array_sum(as_column(matrix)[label])


def accuracy(matrix: ColumnOrName) -> Column:
    return F.try_divide(correct_count(matrix), total_count(matrix))


def balanced_accuracy(matrix: ColumnOrName) -> Column:
    """Return the unweighted mean of per-class recall, or null if any class has no samples."""
    recalls = F.transform(
        matrix, lambda row, label: F.try_divide(row[label], _array_sum(row))
    )
    return F.try_divide(_array_sum(recalls), F.size(matrix))


def false_positive_rate(matrix: ColumnOrName, label: Column) -> Column:
    """Return the fraction of samples from other classes that were predicted as `label`."""
    predicted_positives = _array_sum(F.transform(matrix, lambda row: row[label]))
    false_positives = predicted_positives - as_column(matrix)[label][label]
    return F.try_divide(false_positives, total_count(matrix) - support(matrix, label))
