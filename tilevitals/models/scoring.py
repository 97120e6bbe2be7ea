"""Batch inference: narrow transformations that preprocess each row's inputs and apply broadcast weights.

Every function drops the large input columns. Rows with invalid inputs get null results, and their
`reason` column is populated if the DataFrame has one.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.vectors import array_argmax
from tilevitals.kernels.arrays import to_lists
from tilevitals.kernels.layers import GradientTape
from tilevitals.models.network import CHANNELS, MAX_PARAMETERS, Model, Network
from tilevitals.operators.batches import map_column, rows_per_call

LARGE_INPUT_COLUMNS = ("image", "embedding", "features")


def _map_inputs(
    df: DataFrame,
    network: Network,
    batch_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    output_ddl: str,
) -> DataFrame:
    def process_batch(source: pa.Array) -> list[pa.Array]:
        return [to_lists(result) for result in batch_fn(network.inputs(source))]

    if "reason" in df.columns:
        df = df.withColumn("reason", F.coalesce("reason", network.fault()))
    return map_column(
        df,
        network.source(),
        process_batch,
        output_ddl,
        rows_per_call(sum(network.input_widths)),
        LARGE_INPUT_COLUMNS,
    )


def with_inputs(df: DataFrame, network: Network) -> DataFrame:
    """Add the network's `inputs` as a single vector for MLlib. Only image inputs require a Python worker."""
    if network.image is None:
        return df.withColumn("inputs", network.vector()).drop(*LARGE_INPUT_COLUMNS)
    return _map_inputs(df, network, lambda inputs: [inputs], "inputs array<double>")


def with_prediction(df: DataFrame, network: Network) -> DataFrame:
    return df.withColumn(
        "prediction",
        F.get("logits", 0) if network.n_outputs == 1 else array_argmax("logits"),
    )


def make_logits_fn(
    spark: SparkSession, model: Model
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that tasks can call to compute logits from an input matrix.

    Feature maps are several times the size of the images, so convolutional networks run in chunks that fit the CPU cache.
    """
    network = model.network
    weights = spark.sparkContext.broadcast(model.weights)

    def compute_logits(inputs: np.ndarray) -> np.ndarray:
        return network.forward(inputs, GradientTape(weights.value))

    if not network.convolutional:
        return compute_logits
    n_rows = rows_per_call(CHANNELS[1] * network.image.side**2)
    return lambda inputs: np.vstack(
        [
            compute_logits(chunk)
            for chunk in np.split(inputs, range(n_rows, len(inputs), n_rows))
        ]
    )


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add `logits` and `prediction`: the most likely class, or the single output of a regressor."""
    network = model.network
    logits_fn = make_logits_fn(df.sparkSession, model)
    return with_prediction(
        _map_inputs(
            df, network, lambda inputs: [logits_fn(inputs)], "logits array<double>"
        ),
        network,
    )


def score_models(
    df: DataFrame, models: Mapping[str | int, Model], name: str = "model"
) -> DataFrame:
    """Like `score`, but return one row per input row and model. The shared inputs are preprocessed once."""
    networks = [model.network for model in models.values()]
    if (
        len(
            {
                (net.image, net.input_widths, net.countries, net.n_outputs == 1)
                for net in networks
            }
        )
        != 1
    ):
        raise ValueError(
            "Models that are scored together must read the same inputs and solve one kind of task"
        )
    if sum(network.n_parameters for network in networks) > MAX_PARAMETERS:
        raise ValueError(
            "These models are too large for one broadcast; score them in turns"
        )
    bc_weights = df.sparkSession.sparkContext.broadcast(
        [model.weights for model in models.values()]
    )

    def compute_logits(inputs: np.ndarray) -> list[np.ndarray]:
        return [
            network.forward(inputs, GradientTape(weights))
            for network, weights in zip(networks, bc_weights.value)
        ]

    columns = [f"_logits_{i}" for i in range(len(models))]
    wide_df = _map_inputs(
        df,
        networks[0],
        compute_logits,
        ", ".join(f"{column} array<double>" for column in columns),
    )
    pairs = [
        F.struct(F.lit(key).alias(name), F.col(column).alias("logits"))
        for key, column in zip(models, columns)
    ]
    return with_prediction(
        wide_df.select("*", F.inline(F.array(*pairs))).drop(*columns), networks[0]
    )


def embed(df: DataFrame, model: Model) -> DataFrame:
    """Add `embedding`, the input to the model's dense layers."""
    network = model.network
    weights = df.sparkSession.sparkContext.broadcast(model.weights)

    def compute_embeddings(inputs: np.ndarray) -> list[np.ndarray]:
        return [network.embed(inputs, GradientTape(weights.value))]

    return _map_inputs(df, network, compute_embeddings, "embedding array<double>")


def input_saliency(df: DataFrame, model: Model) -> DataFrame:
    """Add a `prediction` and a `saliency` map, flattened in row-major order.

    A pixel's saliency is the maximum absolute gradient of the top logit across the pixel's channels.
    """
    network = model.network
    weights = df.sparkSession.sparkContext.broadcast(model.weights)
    if network.image is None:
        raise ValueError(f"{network.name} does not read images")

    def compute_saliency(inputs: np.ndarray) -> list[np.ndarray]:
        tape = GradientTape(weights.value)
        predictions = network.forward(inputs, tape).argmax(axis=1)
        gradients = tape.backward(np.eye(network.n_outputs)[predictions])
        return [predictions, np.abs(gradients).reshape(len(inputs), 3, -1).max(axis=1)]

    return _map_inputs(
        df, network, compute_saliency, "prediction int, saliency array<double>"
    )
