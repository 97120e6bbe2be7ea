"""Model checkpoints, stored as tables with one row per tensor: `tensor_name`, `shape` and flattened `weights`."""

import math
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.columns import literal_array
from tilevitals.functions.vectors import category_index
from tilevitals.kernels.arrays import to_ragged_lists
from tilevitals.models.network import COUNTRY_WIDTH, Model, Network
from tilevitals.operators.joins import vocabulary
from tilevitals.operators.tensors import PreprocessConfig
from tilevitals.sources.store import get_current_version, create_version, put_parquet

CHECKPOINT_SCHEMA = "tensor_name string, shape array<int>, weights array<double>"


class CheckpointError(ValueError):
    """Raised when a checkpoint is incompatible with the target network."""


def _country_tensor_names(network: Network) -> list[str]:
    """Return one tensor name per country embedding, so the vocabulary can be recovered from a checkpoint."""
    return [f"country.{country}" for country in network.countries]


def checkpoint_countries(checkpoint: DataFrame, name: str) -> tuple[str, ...]:
    """Return the countries that have an embedding in the checkpoint for the named network."""
    prefix = f"{name}.country."
    country_df = checkpoint.where(F.col("tensor_name").startswith(prefix))
    countries = vocabulary(country_df, F.substr("tensor_name", F.lit(len(prefix) + 1)))
    if not countries:
        raise CheckpointError(f"The checkpoint lacks the tensors {prefix}*")
    return countries


def read_checkpoint(checkpoint: DataFrame, network: Network) -> Model:
    """Load and validate a network's tensors. Only weights of the expected size are collected to the driver."""
    shapes = {
        name: shape for name, shape in network.shapes().items() if name != "country"
    }
    shapes |= dict.fromkeys(_country_tensor_names(network), (COUNTRY_WIDTH,))
    expected_shapes = {
        f"{network.name}.{name}": shape for name, shape in shapes.items()
    }
    index = category_index("tensor_name", list(expected_shapes))
    expected_size = literal_array(map(math.prod, expected_shapes.values()), "int")[
        index
    ]
    values = F.when(
        F.size("weights") == expected_size, F.col("weights").cast("array<double>")
    )
    tensors_df = checkpoint.where(index.isNotNull()).select(
        "tensor_name", "shape", values.alias("weights")
    )
    tensors = {}
    for name, shape, tensor in zip(
        *tensors_df.limit(len(expected_shapes) + 1).toArrow().columns
    ):
        name, shape = name.as_py(), tuple(shape.as_py() or ())
        if name in tensors:
            raise CheckpointError(f"The checkpoint holds tensor {name} twice")
        if shape != expected_shapes[name]:
            raise CheckpointError(
                f"Tensor {name} has the shape {shape} instead of {expected_shapes[name]}"
            )
        if not tensor.is_valid:
            raise CheckpointError(
                f"Tensor {name} does not hold the {math.prod(shape)} values of its shape"
            )
        tensors[name] = tensor.values.to_numpy(zero_copy_only=False).reshape(shape)
    if missing := sorted(expected_shapes.keys() - tensors.keys()):
        raise CheckpointError(f"The checkpoint lacks the tensors {', '.join(missing)}")
    weights = {name: tensors[f"{network.name}.{name}"] for name in shapes}
    if network.countries:
        weights["country"] = np.stack(
            [weights.pop(name) for name in _country_tensor_names(network)]
        )
    return Model(network, weights)


def to_checkpoint(model: Model) -> pa.Table:
    tensors = dict(model.weights)
    tensors |= zip(_country_tensor_names(model.network), tensors.pop("country", ()))
    columns = {
        "tensor_name": [f"{model.network.name}.{name}" for name in tensors],
        "shape": pa.array(
            [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
        ),
        "weights": to_ragged_lists(
            [tensor.astype(np.float64) for tensor in tensors.values()]
        ),
    }
    return pa.table(columns)


def save_model(spark: SparkSession, model: Model, path: str, **notes: object) -> None:
    """Save a model with metadata such as its score. The previous version stays current until the write completes."""
    with create_version(
        spark, path, {"network": asdict(model.network), "notes": notes}
    ) as folder:
        put_parquet(folder, to_checkpoint(model))


def load_model(spark: SparkSession, path: str) -> Model:
    version = get_current_version(spark, path)
    fields = version.details()["network"]
    fields |= {
        "image": fields["image"] and PreprocessConfig(**fields["image"]),
        "countries": tuple(fields["countries"]),
        "hidden": tuple(fields["hidden"]),
    }
    return read_checkpoint(
        spark.read.schema(CHECKPOINT_SCHEMA).parquet(version.folder.path),
        Network(**fields),
    )


def load_model_metadata(spark: SparkSession, path: str) -> dict:
    """Return the metadata that `save_model` stored with the current model version."""
    return get_current_version(spark, path).details()["notes"]
