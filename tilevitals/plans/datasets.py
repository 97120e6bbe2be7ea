"""Build datasets by joining images or embeddings with labels, location features and split assignments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilevitals.defaults import (
    BATCH_SIZE,
    BMI_COLUMN,
    CLASS_THRESHOLDS,
    EMBEDDING_WIDTH,
    EPOCHS,
    N_FEATURES,
    OUTCOME_COLUMNS,
    SEED,
)
from tilevitals.functions.columns import first_match
from tilevitals.functions.keys import (
    country_from_key,
    key_from_image_name,
    raw_country_from_key,
)
from tilevitals.functions.numeric import as_label, bin_by_thresholds, finite_or_null
from tilevitals.functions.vectors import assemble_features, is_valid_vector, one_hot
from tilevitals.operators.joins import (
    attach_features,
    get_latest_survey_rows,
    lookup_join,
    vocabulary,
)
from tilevitals.operators.profiles import count_by
from tilevitals.operators.quantiles import add_quantile_bins
from tilevitals.operators.splits import (
    TRAIN,
    UNASSIGNED,
    VALIDATION,
    assign_batches,
    holdout_split,
    saved_split,
)
from tilevitals.sources.files import Source
from tilevitals.sources.images import list_images, open_images
from tilevitals.sources.scratch import checkpoint, compact_partitions
from tilevitals.sources.store import write_table

LABELLED = "labelled"


@dataclass(frozen=True)
class TargetSpec:
    """The prediction target: a survey column with `n_classes` classes, or None for regression.

    The column is binned by the thresholds in `limits`, if given. Otherwise, standard outcome columns use
    their default thresholds if those yield `n_classes` bins, and quantile bins if not. Any other column
    is assumed to contain class labels already.
    """

    outcome: str = BMI_COLUMN
    n_classes: int | None = 3
    limits: tuple[float, ...] | None = None

    def __post_init__(self) -> None:
        if self.n_classes is not None and self.n_classes < 2:
            raise ValueError(
                "A classifier needs at least two classes; use None for regression"
            )
        if self.limits and (
            len(self.limits) + 1 != self.n_classes
            or list(self.limits) != sorted(self.limits)
        ):
            raise ValueError(
                f"The limits {self.limits} must ascend and make {self.n_classes} classes"
            )

    def labels(self, survey: DataFrame) -> DataFrame:
        """Return `dhsid`, the outcome and `label` from each cluster's latest survey row.

        The outcome and label are both null if the outcome is not finite.
        """
        is_prelabelled = self.outcome not in OUTCOME_COLUMNS and not self.limits
        clusters = get_latest_survey_rows(survey, [self.outcome]).withColumn(
            self.outcome, finite_or_null(self.outcome)
        )
        if self.n_classes is None or is_prelabelled:
            return clusters.withColumn("label", as_label(self.outcome, self.n_classes))
        thresholds = self.limits or CLASS_THRESHOLDS.get(self.outcome, ())
        if len(thresholds) + 1 == self.n_classes:
            return clusters.withColumn(
                "label", bin_by_thresholds(self.outcome, thresholds)
            )
        return add_quantile_bins(clusters, {"label": self.outcome}, self.n_classes)


def label_inputs(
    inputs: DataFrame,
    survey: DataFrame,
    target: TargetSpec = TargetSpec(),
    strict: bool = False,
) -> DataFrame:
    """Join labels onto `inputs`, which must have `dhsid` and `reason` (null for valid rows) columns.

    Rejected rows keep their existing reason or get `no_cluster` or `no_outcome`, and have a null outcome
    and label. With `strict`, a valid input without a matching survey row raises an error.
    """
    joined = lookup_join(inputs, target.labels(survey), "dhsid", found="_surveyed")
    if strict:
        is_matched_or_rejected = F.col("_surveyed") | F.col("reason").isNotNull()
        joined = joined.where(
            F.assert_true(
                is_matched_or_rejected,
                F.concat(F.lit("No survey row for "), "file_name"),
            ).isNull()
        )
    unlabelled_reason = first_match(
        [(~F.col("_surveyed"), "no_cluster"), (F.col("label").isNull(), "no_outcome")]
    )
    masked_columns = {
        name: F.when(F.col("reason").isNull(), F.col(name))
        for name in (target.outcome, "label")
    }
    return (
        joined.withColumn("reason", F.coalesce("reason", unlabelled_reason))
        .withColumns(masked_columns)
        .drop("_surveyed")
    )


def label_images(
    survey: DataFrame,
    images: Source,
    target: TargetSpec = TargetSpec(),
    strict: bool = False,
) -> DataFrame:
    """Return each file's `status`, plus the outcome and `label` if `labelled`. Pixels are dropped before the join."""
    files = open_images(survey.sparkSession, images)
    files = files.select(
        "file_name",
        "dhsid",
        F.when(F.col("reason").isNotNull(), "unreadable").alias("reason"),
    )
    labelled = label_inputs(files, survey, target, strict)
    return labelled.withColumnRenamed("reason", "status").fillna(LABELLED, ["status"])


def validate_embeddings(
    embeddings: DataFrame, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Add each embedding's `dhsid`, and set `reason` to `bad_embedding` if the vector is invalid."""
    reason = F.when(~is_valid_vector("embedding", width), "bad_embedding").alias(
        "reason"
    )
    return embeddings.select(
        "file_name",
        key_from_image_name("file_name").alias("dhsid"),
        "embedding",
        reason,
    )


def join_image_features(
    images: Source,
    features: DataFrame,
    n_features: int = N_FEATURES,
    strict: bool = False,
) -> DataFrame:
    """Join each image to its location features, with a `status` of `ok`, `broken` or `missing`.

    With `strict`, an image without a matching feature row raises an error.
    """
    files = list_images(features.sparkSession, images)
    joined = attach_features(files, features, on_missing="error" if strict else "keep")
    is_valid = is_valid_vector("features", n_features)
    status = first_match(
        [(F.col("feature_row_id").isNull(), "missing"), (is_valid, "ok")],
        default="broken",
    )
    vector = F.when(is_valid, F.col("features")).alias("features")
    return joined.select(
        "file_name", "dhsid", status.alias("status"), "feature_row_id", vector
    )


def build_fusion_inputs(
    embeddings: DataFrame,
    survey: DataFrame,
    features: DataFrame,
    width: int = EMBEDDING_WIDTH,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Concatenate each valid embedding with its one-hot country and, separately, with its location features."""
    countries = vocabulary(survey, country_from_key("dhsid"))
    valid_embeddings = validate_embeddings(embeddings, width).where(
        F.col("reason").isNull()
    )
    return attach_features(valid_embeddings, features, n_features).select(
        "file_name",
        "dhsid",
        assemble_features(
            "embedding", one_hot(raw_country_from_key("dhsid"), countries)
        ).alias("with_country"),
        assemble_features("embedding", "features").alias("with_location"),
    )


def split_images(spark: SparkSession, images: Source, seed: int = SEED) -> DataFrame:
    """Return a deterministic train/validation split of the images, using only their file names."""
    return holdout_split(list_images(spark, images), "file_name", seed=seed)


def get_or_create_split(
    spark: SparkSession, images: Source, out: str, seed: int = SEED
) -> DataFrame:
    """Return each image's `split` from the `split` table, which the first run writes and later runs only read.

    Images added after the first run are marked `unassigned` and written to the `unassigned` table.
    """
    assigned = saved_split(
        list_images(spark, images).select("file_name"),
        "file_name",
        f"{out}/split",
        seed=seed,
    )
    write_table(
        assigned.where(F.col("split") == UNASSIGNED).select("file_name"),
        f"{out}/unassigned",
    )
    return assigned


def plan_epoch_batches(
    spark: SparkSession,
    images: Source,
    batch_size: int = BATCH_SIZE,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each image to a batch for every epoch."""
    return assign_batches(
        checkpoint(split_images(spark, images, seed)),
        "file_name",
        batch_size,
        epochs,
        seed,
    )


def compute_split_distribution(
    survey: DataFrame,
    images: Source,
    target: TargetSpec = TargetSpec(),
    seed: int = SEED,
) -> DataFrame:
    """Compute each class's count and share in the train and validation splits, including empty classes."""
    samples = checkpoint(
        compact_partitions(
            label_images(survey, images, target).select("file_name", "label")
        )
    ).dropna()
    counts = count_by(
        holdout_split(samples, "file_name", seed=seed, keep=["label"]),
        ["split", "label"],
    )
    splits = F.explode(F.array(F.lit(TRAIN), F.lit(VALIDATION)))
    zero_counts = survey.sparkSession.range(0, target.n_classes, 1, 1).select(
        splits, F.col("id").cast("int"), F.lit(0)
    )
    n = F.col("n")
    split_total, label_total = (
        F.sum(n).over(Window.partitionBy(name)) for name in ("split", "label")
    )
    return count_by(counts.union(zero_counts), ["split", "label"], count="n").select(
        "split",
        "label",
        n.alias("n_samples"),
        F.try_divide(n, split_total).alias("share"),
        split_total.alias("split_total"),
        label_total.alias("label_total"),
    )


def split_features_by_image_split(
    features: DataFrame, images: Source, seed: int = SEED
) -> DataFrame:
    """Assign each feature row the `split` of its cluster's images, so that baselines train on the same clusters.

    A cluster is in the training set if any of its images is. All other clusters, including those where
    `has_image` is false, are in the validation set.
    """
    files = split_images(features.sparkSession, images, seed)
    clusters = files.groupBy(key_from_image_name("file_name").alias("dhsid")).agg(
        F.bool_or(F.col("split") == TRAIN).alias("trains")
    )
    joined = lookup_join(features, clusters, "dhsid", found="has_image")
    return joined.withColumn(
        "split", F.when(F.col("trains"), TRAIN).otherwise(VALIDATION)
    ).drop("trains")
