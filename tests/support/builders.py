"""Builders for synthetic tile and image files, independent of the library's readers."""

import io
import os
import struct
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilevitals.queries.tables import SCHEMAS, TILE_SIDE


def _crc_of_byte(value: int) -> int:
    for _ in range(8):
        value = (value >> 1) ^ (0x82F63B78 if value & 1 else 0)
    return value


CRC_TABLE = [_crc_of_byte(value) for value in range(256)]


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame using a DDL schema or a known table's name. Missing trailing values become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def write_files(files: Iterable[Iterable], output_dir: Path) -> None:
    """Write each (path, modified_at, content) row as a file under `output_dir`."""
    for path, modified_at, content in files:
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        os.utime(output_dir / path, (0, modified_at.replace(tzinfo=UTC).timestamp()))


def masked_crc(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc = CRC_TABLE[(crc ^ byte) & 255] ^ (crc >> 8)
    crc ^= 0xFFFFFFFF
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(field_number: int, value: bytes | str | int) -> bytes:
    """Encode a single protobuf field."""
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    value = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def encode_example(features: dict) -> bytes:
    """Encode an `Example` from byte string lists and float arrays. Raw bytes are treated as a pre-encoded feature."""

    def encode_feature(values) -> bytes:
        if isinstance(values, bytes):
            return values
        if isinstance(values, list) and values and isinstance(values[0], bytes):
            return field(1, b"".join(field(1, value) for value in values))
        return field(2, field(1, np.asarray(values, "<f4").tobytes()))

    entries = [
        field(1, name) + field(2, encode_feature(values))
        for name, values in features.items()
        if values is not None
    ]
    return field(1, b"".join(field(1, entry) for entry in entries))


def record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return (
        length
        + struct.pack("<I", masked_crc(length))
        + payload
        + struct.pack("<I", masked_crc(payload))
    )


def tile(dhsid: str, seed: int = 0, side: int = TILE_SIDE, **overrides) -> bytes:
    """Build a valid TFRecord with random bands. `overrides` add or replace features; None omits a feature."""
    red, green, blue = np.random.default_rng(seed).random((3, side * side))
    scalars = {
        "Mean_BMI": [21.5],
        "Median_BMI": [21.0],
        "Under5_Mortality_Rate": [12.25],
    }
    return record(
        encode_example(
            {
                "BLUE": blue,
                "DHSID": [dhsid.encode()],
                **scalars,
                "RED": red,
                "GREEN": green,
                **overrides,
            }
        )
    )


def make_random_image(
    seed: int, height: int = TILE_SIDE, width: int = TILE_SIDE
) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, (height, width, 3), np.uint8)


def npy(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def npy_with_header(header: str, data: bytes) -> bytes:
    return (
        b"\x93NUMPY\x01\x00" + struct.pack("<H", len(header)) + header.encode() + data
    )


def make_toy_backbone(with_attention: bool = True) -> bytes:
    """Build an ONNX model: channel means as logits, flattened input as embedding, per-channel softmax as attention."""

    def encode_value_info(name: str) -> bytes:
        return field(1, name) + field(2, field(1, field(1, 1)))

    outputs = {"logits": "GlobalAveragePool", "pooler_output": "Flatten"}
    outputs |= {"attentions.0": "Softmax"} if with_attention else {}
    nodes = [
        field(1, field(1, "x") + field(2, name) + field(4, op_type))
        for name, op_type in outputs.items()
    ]
    io_fields = [
        field(11, encode_value_info("x")),
        *(field(12, encode_value_info(name)) for name in outputs),
    ]
    return (
        field(1, 8)
        + field(7, b"".join([*nodes, field(2, "toy"), *io_fields]))
        + field(8, field(2, 17))
    )
