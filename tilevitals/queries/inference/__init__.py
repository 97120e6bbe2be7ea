"""Batch inference with the checkpoints in `model_weights` and the transformer in `backbone_files`."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.vectors import expand_logits
from tilevitals.models.checkpoints import checkpoint_countries
from tilevitals.models.network import FUSION_HIDDEN, Network
from tilevitals.plans import inference
from tilevitals.queries.tables import (
    CNN,
    EMBEDDING_WIDTH,
    LINEAR,
    N_FEATURES,
    TILE_SIDE,
    load_stored_backbone,
    load_stored_model,
    table,
)
from tilevitals.sources.scratch import new_scratch_path

COUNTRY_HEAD = Network(
    "country_head", embedding_width=EMBEDDING_WIDTH, hidden=FUSION_HIDDEN
)
LOCATION_HEAD = Network(
    "location_head",
    embedding_width=EMBEDDING_WIDTH,
    n_features=N_FEATURES,
    hidden=FUSION_HIDDEN,
)


def score_images_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CNN's logits and predicted class for every readable image."""
    files = table(spark, data_dir, "image_files")
    model = load_stored_model(spark, data_dir, CNN)
    predictions = inference.score_images(
        spark, files, model, new_scratch_path(spark, "scores")
    )
    return predictions.select("file_name", *expand_logits(CNN.n_outputs), "prediction")


def embed_images_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every readable image using the CNN's frozen convolutional blocks."""
    files = table(spark, data_dir, "image_files")
    model = load_stored_model(spark, data_dir, CNN)
    return inference.embed_images(
        spark, files, model, new_scratch_path(spark, "embeddings")
    )


def score_fusion_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logits and predicted class from the country and location heads for every embedding."""
    countries = checkpoint_countries(
        table(spark, data_dir, "model_weights"), COUNTRY_HEAD.name
    )
    networks = replace(COUNTRY_HEAD, countries=countries), LOCATION_HEAD
    heads = [load_stored_model(spark, data_dir, network) for network in networks]
    embeddings = table(spark, data_dir, "image_embeddings")
    features = table(spark, data_dir, "location_features")
    predictions = inference.score_embeddings(
        embeddings, features, heads, new_scratch_path(spark, "fusion-scores")
    )
    return predictions.select(
        "file_name", "model", *expand_logits(LOCATION_HEAD.n_outputs), "prediction"
    )


def validate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the CNN and linear model checkpoints on all labelled images."""
    models = {
        network.name: load_stored_model(spark, data_dir, network)
        for network in (CNN, LINEAR)
    }
    files = table(spark, data_dir, "image_files")
    survey = table(spark, data_dir, "survey_clusters")
    results = inference.validate_models(
        files, survey, models, new_scratch_path(spark, "validation")
    )
    return results.select(
        "model", "n", "accuracy", "balanced_accuracy", "loss", "is_best"
    )


def predict_from_raw_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the BMI class of every cluster with a usable tile, for plotting on a map."""
    tiles = table(spark, data_dir, "tile_files")
    survey = table(spark, data_dir, "survey_clusters")
    model = load_stored_model(spark, data_dir, CNN)
    return inference.predict_from_tiles(
        tiles, survey, model, new_scratch_path(spark, "tile-predictions"), TILE_SIDE
    )


def capture_backbone_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pretrained vision transformer's logits, pooled embedding and attention for every readable image.

    Attention is flattened to a single vector in (layer, head, row, column) order.
    """
    files = table(spark, data_dir, "image_files")
    backbone = load_stored_backbone(spark, data_dir)
    outputs = inference.extract_backbone_outputs(
        spark, files, backbone, new_scratch_path(spark, "backbone")
    )
    return outputs.withColumn("attention", F.flatten(F.flatten("attention")))


def embed_images_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backbone's pooled embedding of every readable image to a table that later runs keep up to date."""
    files = table(spark, data_dir, "image_files")
    backbone = load_stored_backbone(spark, data_dir)
    return inference.embed_with_backbone(
        spark, files, backbone, new_scratch_path(spark, "backbone-embeddings")
    )
