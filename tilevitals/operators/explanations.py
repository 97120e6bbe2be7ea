"""Explainability for image models: attention rollout and gradient saliency."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.functions.images import IMAGE_TYPE
from tilevitals.functions.numeric import nan_to_null
from tilevitals.kernels.arrays import (
    to_numpy_views,
    to_image_column,
    to_image_arrays,
    to_ragged_lists,
)
from tilevitals.kernels.pixels import apply_mask
from tilevitals.operators.batches import map_column
from tilevitals.operators.joins import bloom_prefilter

GROUPS_PER_CALL = 256
IMAGES_PER_CALL = 64
# The full attention stack of a base-size transformer takes 22 MB per image.
STACKS_PER_CALL = 8

ArrayResult = tuple[np.ndarray, str | None]


def _error_result(reason: str) -> ArrayResult:
    return np.empty(0), reason


def _unpack_groups(
    lists: pa.ListArray, index_field: str, value_field: str
) -> list[list[np.ndarray]]:
    """Return the arrays in each collected group, sorted by `index_field`."""
    structs = lists.flatten()
    indexed_arrays = list(
        zip(
            structs.field(index_field).to_pylist(),
            to_numpy_views(structs.field(value_field)),
        )
    )
    ends = np.cumsum(lists.value_lengths().to_numpy())
    groups = [dict(indexed_arrays[start:end]) for start, end in zip([0, *ends], ends)]
    return [[group[index] for index in sorted(group)] for group in groups]


def _layer_transition_matrix(heads: Sequence[np.ndarray]) -> ArrayResult:
    """Average a layer's attention heads, add the residual connection and normalize each row to sum to 1."""
    if len({head.size for head in heads}) > 1:
        return _error_result("mixed_sizes")
    n_tokens = math.isqrt(heads[0].size)
    if (
        n_tokens < 2
        or n_tokens**2 != heads[0].size
        or math.isqrt(n_tokens - 1) ** 2 != n_tokens - 1
    ):
        return _error_result("not_a_grid")
    weights = np.stack(heads)
    if not 0 <= weights.min() <= weights.max() < np.inf:
        return _error_result("bad_weight")
    transition = weights.mean(axis=0, dtype=np.float64).reshape(
        n_tokens, n_tokens
    ) + np.eye(n_tokens)
    return transition / transition.sum(axis=1, keepdims=True), None


def _class_token_mask(transitions: Sequence[np.ndarray]) -> ArrayResult:
    """Propagate class token attention down from the top layer. Using only its row avoids matrix-matrix products."""
    if len({transition.size for transition in transitions}) > 1:
        return _error_result("mixed_sizes")
    n_tokens = math.isqrt(transitions[0].size)
    cls_attention = transitions[-1][:n_tokens]
    for transition in reversed(transitions[:-1]):
        cls_attention = cls_attention @ transition.reshape(n_tokens, n_tokens)
    patch_attention = cls_attention[1:]
    return (
        (patch_attention / patch_attention.max(), None)
        if patch_attention.any()
        else _error_result("no_attention")
    )


def _compute_rollout_mask(layers: pa.ListArray) -> ArrayResult:
    """Compute one image's rollout mask from attention weights nested by layer and head."""
    transitions, errors = zip(
        *(_layer_transition_matrix(to_numpy_views(heads.values)) for heads in layers)
    )
    return (
        _error_result(min(filter(None, errors)))
        if any(errors)
        else _class_token_mask([matrix.ravel() for matrix in transitions])
    )


def _results_to_arrow(results: Sequence[ArrayResult]) -> list[pa.Array]:
    values, reasons = zip(*results)
    return [to_ragged_lists(values), pa.array(reasons, pa.string())]


def attention_rollout(attention: DataFrame, key: str = "file_name") -> DataFrame:
    """Return each image's class token attention `mask` over `grid_side`^2 patches, or a failure `reason`.

    Implements attention rollout (Abnar and Zuidema, 2020), scaled to a maximum of 1. The input has one
    row of `weights` per image, `layer` and `head`. Rows are deduplicated map-side before the first shuffle.
    A group holds one layer's heads in the first shuffle and one image's layers in the second, so group
    sizes are bounded by the network architecture rather than the data volume.
    """

    def compute_transitions(layers: pa.ListArray) -> list[pa.Array]:
        return _results_to_arrow(
            [
                _layer_transition_matrix(heads)
                for heads in _unpack_groups(layers, "head", "weights")
            ]
        )

    def compute_masks(images: pa.ListArray) -> list[pa.Array]:
        return _results_to_arrow(
            [
                _class_token_mask(matrices)
                for matrices in _unpack_groups(images, "layer", "flow")
            ]
        )

    layers = attention.groupBy(key, "layer").agg(
        F.collect_set(F.struct("head", "weights")).alias("heads")
    )
    transition_ddl = "flow array<double>, fault string"
    transitions = map_column(
        layers,
        F.col("heads"),
        compute_transitions,
        transition_ddl,
        GROUPS_PER_CALL,
        drop=["heads"],
    )
    images = transitions.groupBy(key).agg(
        F.collect_list(F.struct("layer", "flow")).alias("flows"),
        F.min("fault").alias("fault"),
    )
    valid_transitions = F.when(F.col("fault").isNull(), F.col("flows"))
    masks = map_column(
        images,
        valid_transitions,
        compute_masks,
        "mask array<double>, reason string",
        GROUPS_PER_CALL,
        ["flows"],
    )
    reason = F.coalesce("fault", "reason")
    mask = F.when(reason.isNull(), F.col("mask"))
    grid_side = F.sqrt(F.array_size(mask)).cast("int")
    return masks.select(
        key, grid_side.alias("grid_side"), mask.alias("mask"), reason.alias("reason")
    )


def with_rollout_mask(outputs: DataFrame) -> DataFrame:
    """Replace `attention` (nested by layer and head) with its `mask`, or set `reason` on failure. Needs no shuffle."""

    def compute_masks(stacks: pa.ListArray) -> list[pa.Array]:
        return _results_to_arrow(
            [_compute_rollout_mask(stack.values) for stack in stacks]
        )

    stacks = F.when(F.array_size("attention") > 0, F.col("attention"))
    masks = map_column(
        outputs,
        stacks,
        compute_masks,
        "mask array<double>, fault string",
        STACKS_PER_CALL,
        ["attention"],
    )
    reason = F.coalesce("reason", "fault", F.when(F.isnull("mask"), "no_attention"))
    return masks.withColumns(
        {"mask": F.when(reason.isNull(), F.col("mask")), "reason": reason}
    ).drop("fault")


def apply_masks(
    images: DataFrame, masks: DataFrame, key: str = "file_name"
) -> DataFrame:
    """Inner join images to their masks and dim each `image` by its mask, resized to fit.

    Few images have a mask, so a Bloom filter drops most of the rest before the join. This reads the masks twice.
    """
    masks = masks.select(key, "mask").where(F.col("mask").isNotNull())
    return dim_images(bloom_prefilter(images, masks, [key]).join(masks, key))


def dim_images(df: DataFrame) -> DataFrame:
    """Dim each row's `image` by its `mask`, then drop the mask. The image is null if either input is null."""

    def dim_batch(pairs: pa.StructArray) -> list[pa.Array]:
        grids = [
            mask.reshape(math.isqrt(mask.size), -1)
            for mask in to_numpy_views(pairs.field("mask"))
        ]
        return [
            to_image_column(
                [
                    apply_mask(*pair)
                    for pair in zip(to_image_arrays(pairs.field("image")), grids)
                ]
            )
        ]

    pairs = F.when(
        F.isnotnull("image") & F.isnotnull("mask"), F.struct("image", "mask")
    )
    return map_column(
        df,
        pairs,
        dim_batch,
        f"image {IMAGE_TYPE}",
        IMAGES_PER_CALL,
        drop=["image", "mask"],
    )


def saliency(gradients: DataFrame, key: str = "file_name") -> DataFrame:
    """Return the maximum absolute gradient `g` across channels per image and pixel, ignoring null and NaN."""
    return gradients.groupBy(key, "y", "x").agg(
        F.max(F.abs(nan_to_null("g"))).alias("saliency")
    )
