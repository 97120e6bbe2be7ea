"""Counts, ranges and class distributions. All aggregate before shuffling, so skewed groups add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.functions.numeric import nan_to_null
from tilevitals.operators.filters import drop_missing

ALL_SCOPE = "all"

# A sketch retains 2^14 hashes: it is exact up to that many distinct values, with a 0.8% standard error above that.
SKETCH_BITS = 14
SKETCH_SALTS = 64

BUCKETS_PER_PARTITION = 16
# A single task easily handles this many rows, even if they are a large share of a small table.
MIN_SKEWED_ROWS = 10_000


def explode_scopes(country: Column) -> Column:
    """Explode each row into one row per `scope`: its country, if not null, and `all`."""
    scopes = F.when(country.isNotNull(), F.array(country, F.lit(ALL_SCOPE)))
    return F.explode(scopes.otherwise(F.array(F.lit(ALL_SCOPE)))).alias("scope")


def count_by(
    df: DataFrame, columns: Sequence[str], count: str | None = None
) -> DataFrame:
    """Count rows as `n` per combination of non-missing values, or sum the pre-aggregated `count` column if given."""
    n = F.count("*") if count is None else F.sum(count)
    return drop_missing(df, columns).groupBy(*columns).agg(n.alias("n"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`, excluding those with missing values."""
    return drop_missing(df.select(*columns), columns).distinct()


def largest_group(df: DataFrame, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent value of `group` within each `by`, breaking ties by the smallest value."""
    counts = count_by(df, [*by, group])
    return counts.groupBy(*by).agg(
        F.min_by(group, F.struct(-F.col("n"), group)).alias(group)
    )


def is_skewed(df: DataFrame, by: Sequence[str]) -> Column:
    """Flag rows whose `by` group may be too large for one task. The flag is never null and is constant per group.

    Groups are hashed into a few buckets per shuffle partition, and only buckets are counted, so the number of counts
    is bounded regardless of key cardinality. A bucket is skewed if it has more than twice the average row count.
    """
    n_buckets = BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.hash(*by), F.lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(MIN_SKEWED_ROWS, 2 * sum(bucket_sizes.values()) / n_buckets)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def value_range(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute a column's `n_present`, `n_missing`, `min_value` and `max_value`. Null and NaN count as missing."""
    value = nan_to_null(column)
    return df.groupBy(*by).agg(
        F.count(value).alias("n_present"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def _count_classes(
    df: DataFrame, label: str, by: Sequence[str], count: str | None = None
) -> DataFrame:
    """Return each class's `n` with its group's `n_classes` and `total`. Each group collects one count per class."""
    grouped = count_by(df, [*by, label], count).groupBy(*by)
    class_counts = grouped.agg(
        F.collect_list(F.struct(label, "n")).alias("classes"), F.sum("n").alias("total")
    )
    return class_counts.select(
        *by, F.inline("classes"), F.size("classes").alias("n_classes"), "total"
    )


def label_distribution(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count `n` and `share` of each observed class."""
    return _count_classes(df, label, by).select(
        *by, label, "n", (F.col("n") / F.col("total")).alias("share")
    )


def class_weights(
    df: DataFrame, label: str, by: Sequence[str] = (), count: str | None = None
) -> DataFrame:
    """Compute class imbalance weights: `complement_weight` = 1 - share, `balanced_weight` = 1 / (n_classes * share)."""
    n, total = F.col("n"), F.col("total")
    weights = {
        "complement_weight": 1 - n / total,
        "balanced_weight": total / (F.col("n_classes") * n),
    }
    return _count_classes(df, label, by, count).withColumns(weights).drop("total")


def approx_distinct_by_scope(
    df: DataFrame, column: str, country: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the distinct count `n_distinct` per country and overall in a single pass.

    A merged theta sketch retains the smallest hashes of the set, so duplicates and row order do not affect it.
    Every task emits a sketch per group, so salting is used to merge them in two stages rather than in one task.
    """
    salted = df.withColumn("salt", F.spark_partition_id() % SKETCH_SALTS)
    sketches = salted.groupBy(*by, country, "salt").agg(
        F.theta_sketch_agg(column, SKETCH_BITS).alias("sketch")
    )
    scoped = sketches.select(*by, explode_scopes(F.col(country)), "sketch")
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return scoped.groupBy(*by, "scope").agg(estimate.alias("n_distinct"))
