"""Inference with frozen pretrained backbones, such as vision transformers, loaded from ONNX files."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.kernels.arrays import to_lists
from tilevitals.operators.batches import map_column, rows_per_call
from tilevitals.operators.tensors import PreprocessConfig
from tilevitals.sources.files import Source, read_files

# Large enough for a base-size vision transformer (350 MB).
MAX_BACKBONE_BYTES = 500_000_000
MIN_BATCH = 8


@dataclass(frozen=True)
class Backbone:
    """An ONNX model that maps a batch of (3, side, side) tensors to named outputs.

    `source` is the model file, or a single-row file table containing it. Each output prefixed with `attention`
    holds (heads, tokens, tokens) attention maps for one or more layers, lowest layer first. Models without
    attention outputs, such as CNNs, are supported. Set `attention` to None to skip fetching these outputs.
    """

    source: Source
    preparation: PreprocessConfig = PreprocessConfig()
    logits: str = "logits"
    embedding: str = "pooler_output"
    attention: str | None = "attention"


def run_backbone(images: DataFrame, backbone: Backbone) -> DataFrame:
    """Run inference, replacing `image` with `logits`, the pooled `embedding` and `attention` per layer and head."""
    spark = images.sparkSession
    within_size_limit = F.col("size_bytes") <= MAX_BACKBONE_BYTES
    files = read_files(
        spark, backbone.source, choose=lambda df: df.where(within_size_limit)
    ).take(2)
    if len(files) != 1:
        raise ValueError(
            f"A backbone must be one ONNX file of at most {MAX_BACKBONE_BYTES} bytes"
        )
    _validate_graph_io(_create_onnx_session(bytes(files[0].content)), backbone)
    broadcast_model = spark.sparkContext.broadcast(bytes(files[0].content))
    preprocess = backbone.preparation
    session_cache = {}
    vector_names = [backbone.logits, backbone.embedding]
    attention_prefixes = () if backbone.attention is None else (backbone.attention,)

    def infer(image_batch: pa.StructArray) -> list[pa.Array]:
        if not session_cache:
            session_cache["session"] = _create_onnx_session(broadcast_model.value)
        session = session_cache["session"]
        layer_names = [
            output.name
            for output in session.get_outputs()
            if output.name.startswith(attention_prefixes)
        ]
        batch = (
            preprocess.tensors(image_batch)
            .astype(np.float32)
            .reshape(-1, 3, preprocess.side, preprocess.side)
        )
        output_names = [*vector_names, *layer_names]
        input_feed = {session.get_inputs()[0].name: batch}
        logits, embedding, *attention = session.run(output_names, input_feed)
        vectors = [
            to_lists(values.reshape(len(batch), -1)) for values in (logits, embedding)
        ]
        if not attention:
            return [*vectors, pa.nulls(len(batch))]
        stacked = np.hstack(
            [maps.reshape(len(batch), -1, *maps.shape[-3:]) for maps in attention]
        )
        return [*vectors, to_lists(stacked.reshape(*stacked.shape[:3], -1))]

    output_schema = "logits array<float>, embedding array<float>, attention array<array<array<float>>>"
    max_rows = max(MIN_BATCH, rows_per_call(preprocess.width))
    return map_column(
        images, preprocess.source(), infer, output_schema, max_rows, drop=["image"]
    )


def _validate_graph_io(session, backbone: Backbone) -> None:
    """Check the graph's inputs and outputs against the backbone config, to fail before any image is read."""
    inputs = session.get_inputs()
    outputs = [node.name for node in session.get_outputs()]
    if missing := [
        name for name in (backbone.logits, backbone.embedding) if name not in outputs
    ]:
        raise ValueError(f"The backbone lacks the outputs {missing}; it has {outputs}")
    expected = (3, backbone.preparation.side, backbone.preparation.side)
    actual = [node.shape for node in inputs]
    if len(inputs) != 1 or any(
        isinstance(dim, int) and dim != size
        for dim, size in zip(actual[0][1:], expected)
    ):
        raise ValueError(
            f"The backbone must take one batch of {expected} tensors, but its inputs are {actual}"
        )


def _create_onnx_session(model_bytes: bytes):
    """Create a single-threaded ONNX session, since Spark already runs one task per core."""
    try:
        import onnxruntime
    except ImportError as error:
        raise ImportError(
            "Running a backbone needs onnxruntime on the driver and the executors"
        ) from error
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    has_cuda = "CUDAExecutionProvider" in onnxruntime.get_available_providers()
    providers = (
        ["CUDAExecutionProvider", "CPUExecutionProvider"]
        if has_cuda
        else ["CPUExecutionProvider"]
    )
    return onnxruntime.InferenceSession(model_bytes, options, providers)
