"""Batch inference with trained models. Load a model with `read_checkpoint` or `load_model`."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilevitals.defaults import BMI_COLUMN, BMI_THRESHOLDS, TILE_SIZE
from tilevitals.functions.numeric import bin_by_thresholds, nan_to_null
from tilevitals.functions.vectors import class_probability, array_argmax, log_loss
from tilevitals.models.backbones import Backbone, run_backbone
from tilevitals.models.network import Model
from tilevitals.models.scoring import embed, score, score_models
from tilevitals.operators.evaluation import (
    confusion_matrix,
    cross_entropy,
    select_best_name,
    with_accuracy,
)
from tilevitals.operators.joins import (
    attach_features,
    attach_labels,
    broadcast_if_small,
    anti_join,
    semi_join,
)
from tilevitals.plans.datasets import TargetSpec, label_inputs, validate_embeddings
from tilevitals.plans.tiles import RECORD_ORDER, get_latest_per_cluster
from tilevitals.sources.files import Source
from tilevitals.sources.images import list_images, open_images, filter_readable
from tilevitals.sources.keyed_table import KeyedTable
from tilevitals.sources.ledger import ProgressLedger
from tilevitals.sources.scratch import (
    checkpoint,
    compact_partitions,
    stage,
    stage_temporarily,
)
from tilevitals.sources.store import write_with_quarantine, write_table
from tilevitals.sources.tiles import load_tile_files, read_tile_images

EMBEDDING_SCHEMA = (
    "file_name string, dhsid string, embedding array<double>, image_digest bigint"
)
IMAGES_PER_COMMIT = 250_000


def score_inputs(
    inputs: DataFrame, model: Model, features: DataFrame | None
) -> DataFrame:
    """Score images or embeddings, first joining location features if the model requires them."""
    if not model.network.n_features:
        return score(inputs, model)
    if features is None:
        raise ValueError(f"{model.network.name} also reads location features")
    return score(attach_features(inputs, features).drop("feature_row_id"), model)


def score_images(
    spark: SparkSession,
    images: Source,
    model: Model,
    out: str,
    features: DataFrame | None = None,
) -> DataFrame:
    """Write each image's `logits` and `prediction` to `predictions`, and unscored files to `quarantine`."""
    scored = compact_partitions(
        score_inputs(open_images(spark, images), model, features)
    )
    columns = ["file_name", "dhsid", "logits", "prediction"]
    return write_with_quarantine(
        scored, f"{out}/predictions", columns, f"{out}/quarantine", ["file_name"]
    )


def embed_images(
    spark: SparkSession,
    images: Source,
    model: Model,
    out: str,
    images_per_commit: int = IMAGES_PER_COMMIT,
) -> DataFrame:
    """Upsert embeddings for new and changed images into the keyed table `embeddings`, and return its rows.

    Use one output directory per model. Images are embedded directly from the source and committed in batches of about
    `images_per_commit`. The `ledger` records each completed batch, so an interruption loses at most one batch and a
    rerun reads only unfinished, new or changed inputs. An image is re-embedded only if its pixels have changed.
    An embedding is deleted if its image becomes unreadable, but retained if the image is removed from the source.
    """
    return _update_embeddings(
        spark, images, lambda pending: embed(pending, model), out, images_per_commit
    )


def embed_with_backbone(
    spark: SparkSession,
    images: Source,
    backbone: Backbone,
    out: str,
    images_per_commit: int = IMAGES_PER_COMMIT,
) -> DataFrame:
    """Like `embed_images`, but use a pretrained backbone's pooled embedding. Attention outputs are not fetched."""

    def compute_pooled_embeddings(pending: DataFrame) -> DataFrame:
        outputs = run_backbone(pending, replace(backbone, attention=None))
        return outputs.withColumn("embedding", F.col("embedding").cast("array<double>"))

    return _update_embeddings(
        spark, images, compute_pooled_embeddings, out, images_per_commit
    )


def _update_embeddings(
    spark: SparkSession,
    images: Source,
    derive: Callable[[DataFrame], DataFrame],
    out: str,
    images_per_commit: int,
) -> DataFrame:
    """Embed and upsert the ledger's backlog, skipping images whose digest is unchanged.

    The backlog can include already embedded images if a run stopped between the table commit and the ledger
    commit, or if the source was rewritten.
    """
    key = ["file_name"]
    ledger = ProgressLedger(spark, f"{out}/ledger")
    table = KeyedTable(
        spark, f"{out}/embeddings", StructType.fromDDL(EMBEDDING_SCHEMA), key
    )
    backlog, batches = ledger.backlog(images, images_per_commit)
    stored_digests = None
    if batches and table.last_merge() >= 0:
        stored_digests = checkpoint(
            table.get(list_images(spark, backlog)).select(*key, "image_digest")
        )
        stored_digests = None if stored_digests.isEmpty() else stored_digests
    for batch in batches:
        pending = open_images(spark, batch.source).withColumn(
            "image_digest", F.xxhash64("image")
        )
        if stored_digests is None:
            table.upsert(derive(filter_readable(pending)))
        else:
            batch_digests = broadcast_if_small(
                semi_join(stored_digests, list_images(spark, batch.source), key)
            )
            with stage_temporarily(
                derive(anti_join(pending, batch_digests, batch_digests.columns))
            ) as changed:
                table.upsert(
                    filter_readable(changed),
                    withdrawn=changed.where(F.isnotnull("reason")),
                )
        ledger.finish(batch)
    return table.read().drop("image_digest")


def score_embeddings(
    embeddings: DataFrame, features: DataFrame, heads: Sequence[Model], out: str
) -> DataFrame:
    """Score embeddings with each fusion head and write one row per file and `model` to `predictions`.

    Unscored rows are quarantined in `left_out` with reason `bad_embedding`, `unknown_country` or `no_features`.
    """

    def score_with_head(head: Model) -> DataFrame:
        validated = validate_embeddings(embeddings, head.network.embedding_width)
        return score_inputs(validated, head, features).withColumn(
            "model", F.lit(head.network.name)
        )

    results = reduce(DataFrame.unionByName, map(score_with_head, heads))
    columns = ["file_name", "model", "logits", "prediction"]
    return write_with_quarantine(
        results,
        f"{out}/predictions",
        columns,
        f"{out}/left_out",
        ["file_name", "model"],
    )


def validate_models(
    images: Source,
    survey: DataFrame,
    models: Mapping[str, Model],
    out: str,
    target: TargetSpec = TargetSpec(),
) -> DataFrame:
    """Compare classifiers on all labelled images by accuracy, balanced accuracy and class-weighted `loss`.

    `is_best` marks the first model with the best balanced accuracy. The confusion matrices are written to
    `evaluations`. Images are scored before the label join, so only logits are shuffled.
    """
    scored = compact_partitions(
        score_models(open_images(survey.sparkSession, images), models)
    )
    samples = label_inputs(scored, survey, target).where(F.col("reason").isNull())
    samples = checkpoint(
        samples.select(
            "model", "label", "prediction", log_loss("logits", "label").alias("loss")
        )
    )
    totals = cross_entropy(samples, by=["model"], weigh_by=["model"])
    losses = totals.select(
        "model", F.try_divide("weighted_loss", "weight").alias("loss")
    )
    matrices = with_accuracy(confusion_matrix(samples, target.n_classes, by=["model"]))
    evaluations = write_table(matrices.join(losses, "model"), f"{out}/evaluations")
    scores = dict.fromkeys(models) | dict(
        evaluations.select("model", "balanced_accuracy").collect()
    )
    return evaluations.withColumn("is_best", F.col("model") == select_best_name(scores))


def predict_from_tiles(
    tiles: Source,
    survey: DataFrame,
    model: Model,
    out: str,
    side: int = TILE_SIZE,
    outcome: str = BMI_COLUMN,
    thresholds: Sequence[float] = BMI_THRESHOLDS,
) -> DataFrame:
    """Predict a class for every cluster with a valid tile, surveyed or not, and write it to `predictions` for mapping.

    Files that produce no prediction are written to `skipped`. Tiles are decoded, converted and scored in the
    task that reads them, so pixel data is never persisted or shuffled.
    """
    records = read_tile_images(load_tile_files(survey.sparkSession, tiles), side)
    scored = stage(
        compact_partitions(
            score(records.select("dhsid", *RECORD_ORDER, "reason", "image"), model)
        )
    )
    with_coords = attach_labels(
        get_latest_per_cluster(scored, f"{out}/skipped"),
        survey,
        ["latnum", "longnum", outcome],
    )
    predictions = with_coords.select(
        "dhsid",
        "prediction",
        class_probability("logits", F.col("prediction")).alias("confidence"),
        nan_to_null("latnum").alias("lat"),
        nan_to_null("longnum").alias("lon"),
        bin_by_thresholds(outcome, thresholds).alias("label"),
    )
    return write_table(predictions, f"{out}/predictions")


def extract_backbone_outputs(
    spark: SparkSession, images: Source, backbone: Backbone, out: str
) -> DataFrame:
    """Run a pretrained backbone once per image and write the results to `outputs` for downstream jobs.

    Fusion experiments use `file_name` and `embedding`; attention rollout uses `explode_attention(outputs)`.
    Unreadable files are written to `quarantine`.
    """
    outputs = run_backbone(open_images(spark, images), backbone).withColumn(
        "prediction", array_argmax("logits")
    )
    columns = ["file_name", "dhsid", "logits", "prediction", "embedding", "attention"]
    return write_with_quarantine(
        outputs, f"{out}/outputs", columns, f"{out}/quarantine", ["file_name"]
    )


def explode_attention(outputs: DataFrame) -> DataFrame:
    """Explode `attention` into one row of `weights` per image, `layer` and `head`."""
    layers = outputs.select(
        "file_name", F.posexplode("attention").alias("layer", "heads")
    )
    return layers.select(
        "file_name", "layer", F.posexplode("heads").alias("head", "weights")
    )
