"""Schemas, readers and scaled-down dimensions for the `<name>.parquet` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.models.backbones import Backbone
from tilevitals.models.checkpoints import read_checkpoint
from tilevitals.models.network import Model, Network
from tilevitals.operators.tensors import PreprocessConfig
from tilevitals.sources.files import LATE_FILE_OPTIONS
from tilevitals.sources.filesystem import Location
from tilevitals.sources.survey import SURVEY_TYPES

TILE_SIDE = 15
INPUT_SIDE = 8
N_FEATURES = 127
EMBEDDING_WIDTH = 32
N_BUCKETS = 16

RESIZE_PREPROCESS = PreprocessConfig(INPUT_SIDE)
CENTER_CROP_PREPROCESS = PreprocessConfig(INPUT_SIDE, cropped=True)
CNN = Network("cnn", image=RESIZE_PREPROCESS, convolutional=True)
LINEAR = Network("linear", image=RESIZE_PREPROCESS)
TRANSFORMER_FILE = "backbones/vit.onnx"

MICRO_BATCH_BYTES = 256 << 30

SCHEMAS = {
    "survey_clusters": "row_id bigint, "
    + ", ".join(f"{name} {data_type}" for name, data_type in SURVEY_TYPES.items()),
    "location_features": "row_id bigint, dhsid string, features array<double>",
    "csv_files": "path string, modified_at timestamp_ntz, content string",
    "tile_files": "path string, modified_at timestamp_ntz, content binary",
    "image_files": "file_name string, modified_at timestamp_ntz, content binary",
    "image_embeddings": "file_name string, embedding array<float>",
    "attention_maps": "file_name string, layer int, head int, weights array<float>",
    "pixel_gradients": "file_name string, channel int, y int, x int, g float",
    "run_predictions": (
        "prediction_id bigint, run string, eval_no int, batch_no int, dhsid string, label bigint, target double, "
        "logits array<double>, scored_at timestamp_ntz"
    ),
    "train_steps": "run string, epoch int, step int, loss double, correct bigint, n bigint, logged_at timestamp_ntz",
    "run_logs": "path string, modified_at timestamp_ntz, content string",
    "model_weights": "tensor_name string, shape array<int>, weights array<float>",
    "backbone_files": "path string, modified_at timestamp_ntz, content binary",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Spark requires a directory or glob, so a single file is passed as a glob."""
    path = f"{data_dir}/{name}.parquet"
    source = (
        path if Location(spark, path).is_folder() else f"{data_dir}/{{{name}}}.parquet"
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=MICRO_BATCH_BYTES, **LATE_FILE_OPTIONS
    )
    return reader.schema(SCHEMAS[name]).parquet(source)


def load_csv_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Load the file table for the `surveys` or `features` deliveries."""
    return table(spark, data_dir, "csv_files").where(
        F.col("path").startswith(f"{folder}/")
    )


def load_stored_model(spark: SparkSession, data_dir: str, network: Network) -> Model:
    return read_checkpoint(table(spark, data_dir, "model_weights"), network)


def load_stored_backbone(spark: SparkSession, data_dir: str) -> Backbone:
    return Backbone(
        table(spark, data_dir, "backbone_files").where(
            F.col("path") == TRANSFORMER_FILE
        ),
        RESIZE_PREPROCESS,
    )
