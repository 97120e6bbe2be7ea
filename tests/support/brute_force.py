"""Naive single-machine reference implementations of jobs that SQL cannot express, independent of the library."""

import csv
import io
import math
import re
import struct
from collections import defaultdict

import numpy as np
from google.protobuf import descriptor_pb2, message_factory, text_format
from google.protobuf.message import DecodeError

from tests.support.builders import masked_crc
from tests.support.compare import records

SURVEY_HEADERS = (
    "DHSID DHSYEAR LATNUM LONGNUM URBAN_RURA Mean_BMI Median_BMI Under5_Mortality_Rate Fully_Vaccinated_Children_Rate"
).split()

EXAMPLE_PROTO_DESCRIPTOR = """
name: "example.proto"
message_type { name: "Bytes" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "Floats" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type {
  name: "Feature"
  field { name: "bytes" number: 1 label: LABEL_OPTIONAL type: TYPE_MESSAGE type_name: ".Bytes" }
  field { name: "floats" number: 2 label: LABEL_OPTIONAL type: TYPE_MESSAGE type_name: ".Floats" }
}
message_type {
  name: "Entry"
  field { name: "name" number: 1 label: LABEL_OPTIONAL type: TYPE_STRING }
  field { name: "feature" number: 2 label: LABEL_OPTIONAL type: TYPE_MESSAGE type_name: ".Feature" }
}
message_type {
  name: "Features" field { name: "entry" number: 1 label: LABEL_REPEATED type: TYPE_MESSAGE type_name: ".Entry" }
}
message_type {
  name: "Example" field { name: "features" number: 1 label: LABEL_OPTIONAL type: TYPE_MESSAGE type_name: ".Features" }
}
"""
PROTO_MESSAGES = message_factory.GetMessages(
    [text_format.Parse(EXAMPLE_PROTO_DESCRIPTOR, descriptor_pb2.FileDescriptorProto())]
)


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def nan_to_none(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def complete(vector, length: int) -> bool:
    return vector is not None and len(vector) == length and all(map(is_finite, vector))


def bmi_class(bmi) -> int | None:
    return None if nan_to_none(bmi) is None else (bmi > 19.9) + (bmi > 24.9)


def image_key(file_name: str) -> str:
    return file_name.partition(".")[0]


def load_latest_survey(data_dir: str) -> dict[str, dict]:
    rows = sorted(records(data_dir, "survey_clusters"), key=lambda row: row["row_id"])
    return {row["dhsid"]: row for row in rows if row["dhsid"] is not None}


def load_measured_bmi(data_dir: str) -> dict[str, float]:
    return {
        key: row["mean_bmi"]
        for key, row in load_latest_survey(data_dir).items()
        if is_finite(row["mean_bmi"])
    }


def load_valid_features(data_dir: str) -> dict[str, list[float]]:
    rows = sorted(
        records(data_dir, "location_features"), key=lambda row: -row["row_id"]
    )
    earliest_by_key = {
        row["dhsid"]: row["features"] for row in rows if row["dhsid"] is not None
    }
    return {
        key: vector for key, vector in earliest_by_key.items() if complete(vector, 127)
    }


def load_valid_embeddings(data_dir: str) -> dict[str, list[float]]:
    rows = records(data_dir, "image_embeddings")
    return {
        row["file_name"]: row["embedding"]
        for row in rows
        if complete(row["embedding"], 32)
    }


def cohort(data_dir: str) -> list[dict]:
    surveys = defaultdict(lambda: defaultdict(list))
    for row in records(data_dir, "survey_clusters"):
        match = re.match(r"([A-Za-z]{2}).*?([0-9]{4})", row["dhsid"] or "", re.DOTALL)
        if match and nan_to_none(row["mean_bmi"]) is not None:
            surveys[match[1]][match[2]].append(
                row | {"folder": f"{match[1]}{match[2]}_{match[2]}"}
            )
    return [
        row
        for years in surveys.values()
        for row in max((years[year] for year in sorted(years)), key=len)
    ]


def _parse_survey_value(column: str, text: str):
    if column in ("DHSID", "URBAN_RURA"):
        return text or None
    if text in ("", "NA", "NaN"):
        return None
    allowed_chars = "0123456789" if column == "DHSYEAR" else "0123456789+-.eE"
    if (
        set(text) - set(allowed_chars)
        or not math.isfinite(float(text))
        or (column == "DHSYEAR" and len(text) > 9)
    ):
        raise ValueError(text)
    return int(text) if column == "DHSYEAR" else float(text)


def survey_lines(data_dir: str) -> list[tuple]:
    """Return the modification time, path, line number and nine survey values for each valid CSV line."""
    valid_rows = []
    for file in records(data_dir, "csv_files"):
        header, *lines = file["content"].replace("\r\n", "\n").split("\n")
        columns = next(csv.reader([header]))
        for line_no, line in enumerate(
            lines if file["path"].startswith("surveys/") else [], 2
        ):
            try:
                fields = dict(
                    reversed(
                        list(
                            zip(
                                columns,
                                next(csv.reader([line], strict=True)),
                                strict=True,
                            )
                        )
                    )
                )
                values = [
                    _parse_survey_value(column, fields.get(column, ""))
                    for column in SURVEY_HEADERS
                ]
            except (csv.Error, ValueError):
                continue
            if values[0] is not None:
                valid_rows.append((file["modified_at"], file["path"], line_no, *values))
    return valid_rows


def tile_key(path: str) -> str:
    name = path.rpartition("/")[2]
    return name[:6] + format(re.search(r"([^_.]*)[^_]*\Z", name)[1], "0>8")


def _parse_valid_record(payload: bytes) -> dict | None:
    try:
        features = {
            entry.name: entry.feature
            for entry in PROTO_MESSAGES["Example"].FromString(payload).features.entry
        }
        (key,) = features["DHSID"].bytes.value
        (mean,), (median,), (mortality,) = (
            features[name].floats.value for name in SURVEY_HEADERS[5:8]
        )
        bands = [
            list(features[name].floats.value) if name in features else []
            for name in ("RED", "GREEN", "BLUE")
        ]
        return {
            "key": key.decode(),
            "scalars": [mean, median, mortality],
            "bands": bands,
        }
    except (DecodeError, KeyError, ValueError):
        return None


def parse_tile_records(content: bytes) -> tuple[list[dict | None], bool]:
    """Return the leading records that pass CRC checks (None for invalid payloads) and whether trailing bytes remain."""
    stream = io.BytesIO(content)
    parsed_records = []
    end_offset = 0
    while len(length := stream.read(8)) == 8 and stream.read(4) == struct.pack(
        "<I", masked_crc(length)
    ):
        payload = stream.read(int.from_bytes(length, "little"))
        if stream.read(4) != struct.pack("<I", masked_crc(payload)):
            break
        parsed_records.append(_parse_valid_record(payload))
        end_offset = stream.tell()
    return parsed_records, end_offset < len(content)


def decode_tile_image(record: dict | None) -> np.ndarray | None:
    if record is None or not all(complete(band, 225) for band in record["bands"]):
        return None
    values = [value for pixel in zip(*record["bands"]) for value in pixel]
    low, high = min(values), max(values)
    scaled = [
        0 if low == high else math.floor((255 * (value - low)) / (high - low))
        for value in values
    ]
    return np.array(scaled, np.uint8).reshape(15, 15, 3)


def load_latest_tiles(
    data_dir: str, cohort_only: bool = False
) -> dict[str, tuple[str, np.ndarray]]:
    """Return the path and image of the latest valid tile for each cluster."""
    keys, folders = (
        {row[column] for row in cohort(data_dir)} for column in ("dhsid", "folder")
    )
    latest_tiles = {}
    for file in sorted(
        records(data_dir, "tile_files"),
        key=lambda file: (file["modified_at"], file["path"]),
    ):
        key = tile_key(file["path"])
        folder = f"/{file['path']}".split("/")[-2]
        for image in map(decode_tile_image, parse_tile_records(file["content"])[0]):
            if image is not None and (
                not cohort_only or (key in keys and folder in folders)
            ):
                latest_tiles[key] = file["path"], image
    return latest_tiles


def load_images(data_dir: str) -> dict[str, np.ndarray]:
    images = {}
    for file in records(data_dir, "image_files"):
        try:
            stream = io.BytesIO(file["content"])
            np.lib.format.read_magic(stream)
            shape, _, dtype = np.lib.format.read_array_header_1_0(stream)
            if (
                dtype == np.uint8
                and shape[2:] == (3,)
                and 0 < math.prod(shape) < len(file["content"])
            ):
                images[file["file_name"]] = np.load(io.BytesIO(file["content"]))
        except ValueError:
            continue
    return {name: image for name, image in images.items() if name.endswith(".npy")}


def load_image_samples(data_dir: str) -> dict[str, float]:
    bmi = load_measured_bmi(data_dir)
    return {
        name: bmi[image_key(name)]
        for name in load_images(data_dir)
        if image_key(name) in bmi
    }


def resize(values: np.ndarray, height: int, width: int) -> np.ndarray:
    def get_interpolation_weights(n: int, m: int) -> np.ndarray:
        return np.array(
            [
                np.interp((np.arange(m) + 0.5) * n / m - 0.5, np.arange(n), basis)
                for basis in np.eye(n)
            ]
        )

    height_resized = np.einsum(
        "yi,yx...->ix...",
        get_interpolation_weights(values.shape[0], height),
        values.astype(float),
    )
    return np.einsum(
        "xj,ix...->ij...",
        get_interpolation_weights(values.shape[1], width),
        height_resized,
    )


def to_input_tensor(image: np.ndarray, size: int = 8) -> np.ndarray:
    return ((resize(image, size, size) / 255 - 0.5) / 0.5).transpose(2, 0, 1)


def to_imagenet_tensor(crop: np.ndarray) -> np.ndarray:
    return ((crop / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]).transpose(
        2, 0, 1
    )


def to_centre_crop_tensor(image: np.ndarray, size: int = 8) -> np.ndarray:
    height, width = (
        size * length // min(image.shape[:2]) for length in image.shape[:2]
    )
    top = round((height - size) / 2)
    left = round((width - size) / 2)
    return to_imagenet_tensor(
        resize(image, height, width)[top : top + size, left : left + size]
    )


def tensors(data_dir: str) -> dict[str, np.ndarray]:
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"])
        for row in records(data_dir, "model_weights")
    }


def dense(weights: dict, layer: str, inputs: np.ndarray) -> np.ndarray:
    return weights[f"{layer}.weight"] @ inputs + weights[f"{layer}.bias"]


def apply_conv_blocks(
    weights: dict, tensor: np.ndarray, with_gradients: bool = False
) -> np.ndarray:
    """Return the flattened conv output as row 0; `with_gradients` adds one forward-mode derivative row per input."""
    tangents = np.eye(tensor.size if with_gradients else 0, tensor.size)
    feature_maps = np.concatenate([tensor[None], tangents.reshape(-1, *tensor.shape)])
    for block in "12":
        mean, var, scale, shift = (
            weights[f"cnn.bn{block}.{param}"]
            for param in ("mean", "var", "weight", "bias")
        )
        factor = scale / np.sqrt(var + 1e-5)
        feature_maps = feature_maps * factor[:, None, None]
        feature_maps[0] += (shift - mean * factor)[:, None, None]
        kernels, pooled_size = (
            weights[f"cnn.conv{block}.weight"],
            feature_maps.shape[-1] // 2,
        )
        padded, channels = np.pad(
            feature_maps, [(0, 0), (0, 0), (1, 1), (1, 1)]
        ), np.arange(len(kernels))
        feature_maps = np.zeros(
            (len(feature_maps), len(kernels), pooled_size, pooled_size)
        )
        for y, x in np.ndindex(pooled_size, pooled_size):
            pool_window = [(2 * y + dy, 2 * x + dx) for dy, dx in np.ndindex(2, 2)]
            patches = np.array(
                [padded[:, :, i : i + 3, j : j + 3] for i, j in pool_window]
            )
            activations = np.array(
                [np.tensordot(patch, kernels, [(1, 2, 3)] * 2) for patch in patches]
            )
            activations[:, 0] += weights[f"cnn.conv{block}.bias"]
            activations *= activations[:, :1] > 0
            feature_maps[:, :, y, x] = activations[
                activations[:, 0].argmax(axis=0), :, channels
            ].T
    return feature_maps.reshape(len(feature_maps), -1)


def cnn_logits(weights: dict, image: np.ndarray) -> np.ndarray:
    return dense(
        weights, "cnn.fc", apply_conv_blocks(weights, to_input_tensor(image))[0]
    )


def linear_logits(weights: dict, image: np.ndarray) -> np.ndarray:
    return dense(weights, "linear.fc", to_input_tensor(image).reshape(-1))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def balanced_accuracy(pairs: list[tuple[int, int]], n_classes: int) -> float | None:
    correct_by_class = [
        [prediction == label for label, prediction in pairs if label == c]
        for c in range(n_classes)
    ]
    return (
        float(np.mean([np.mean(correct) for correct in correct_by_class]))
        if all(correct_by_class)
        else None
    )


def solve_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimize L2-regularized multinomial loss by Newton's method; return coefficients (intercepts last) and loss."""
    design = np.c_[inputs, np.ones(len(inputs))]
    one_hot = labels[:, None] == np.unique(labels)
    penalty_mask = np.tile(
        np.arange(design.shape[1]) < inputs.shape[1], (one_hot.shape[1], 1)
    )

    def objective(theta: np.ndarray) -> float:
        return (
            weights @ -np.log(softmax(design @ theta.T)[one_hot])
            + (theta[penalty_mask] ** 2).sum() / 2
        )

    theta, classes = np.zeros(penalty_mask.shape), range(one_hot.shape[1])
    for _ in range(25):
        p = softmax(design @ theta.T)
        gradient = ((p - one_hot) * weights[:, None]).T @ design + theta * penalty_mask
        blocks = [
            [
                design.T * (weights * p[:, a] * ((a == b) - p[:, b])) @ design
                for b in classes
            ]
            for a in classes
        ]
        hessian = np.block(blocks) + np.diag(penalty_mask.reshape(-1) + 1e-9)
        step = np.linalg.solve(hessian, gradient.reshape(-1)).reshape(theta.shape)
        theta = min(
            (theta - step / 2**halvings for halvings in range(6)), key=objective
        )
    return theta, objective(theta)


def masks(data_dir: str) -> dict[str, np.ndarray]:
    attention_by_image = defaultdict(lambda: defaultdict(dict))
    for row in records(data_dir, "attention_maps"):
        attention_by_image[row["file_name"]][row["layer"]][row["head"]] = row["weights"]
    rollout_masks = {}
    for name, layers in attention_by_image.items():
        head_weights = [
            weights for heads in layers.values() for weights in heads.values()
        ]
        for grid_size in range(1, 20):
            n_tokens = grid_size * grid_size + 1
            if all(
                complete(weights, n_tokens**2) and min(weights) >= 0
                for weights in head_weights
            ):
                rollout = np.eye(n_tokens)
                for layer in sorted(layers):
                    attn = np.mean(list(layers[layer].values()), axis=0).reshape(
                        n_tokens, n_tokens
                    ) + np.eye(n_tokens)
                    rollout = np.diag(1 / attn.sum(axis=1)) @ attn @ rollout
                if rollout[0, 1:].max() > 0:
                    rollout_masks[name] = (
                        rollout[0, 1:].reshape(grid_size, grid_size)
                        / rollout[0, 1:].max()
                    )
    return rollout_masks
