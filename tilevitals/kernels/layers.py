"""Batched forward and backward passes for the layers of a small neural network."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import product

import numpy as np

Weights = dict[str, np.ndarray]
Strip = tuple[tuple[slice, slice], np.ndarray]

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
# Summation order causes rounding differences between equal sums; max pooling should still treat them as ties.
TIE_TOLERANCE = 1e-12
# im2col patches are nine times the size of the feature maps, so they are built in cache-sized strips.
VALUES_PER_STRIP = 1 << 16
# Patches totalling at most this many values are cached for the backward pass instead of being recomputed.
MAX_KEPT_VALUES = 1 << 20


def _patches(maps: np.ndarray) -> Iterator[Strip]:
    """Yield each strip's slices and im2col matrix, whose rows are the zero-padded 3x3 patches of its pixels."""
    n, height, width, channels = maps.shape
    padded = np.zeros((n, height + 2, width + 2, channels), maps.dtype)
    padded[:, 1:-1, 1:-1] = maps
    strides = padded.strides[:3] + padded.strides[1:]
    windows = np.ndarray(
        (n, height, width, 3, 3, channels), maps.dtype, padded, strides=strides
    )
    rows_per_strip = max(1, VALUES_PER_STRIP // (9 * channels * width))
    images_per_strip = max(1, rows_per_strip // height)
    for image_start, row_start in product(
        range(0, n, images_per_strip), range(0, height, rows_per_strip)
    ):
        strip = np.s_[
            image_start : image_start + images_per_strip,
            row_start : row_start + rows_per_strip,
        ]
        yield strip, windows[strip].reshape(-1, 9 * channels)


def _conv_forward(
    maps: np.ndarray, strips: Iterable[Strip], kernels: np.ndarray
) -> np.ndarray:
    """Cross-correlate the feature map strips with kernels of shape (out_channels, in_channels, 3, 3)."""
    kernel_matrix = kernels.transpose(2, 3, 1, 0).reshape(-1, len(kernels))
    output = np.empty((*maps.shape[:3], len(kernels)), maps.dtype)
    for strip, patches in strips:
        np.matmul(patches, kernel_matrix, out=output[strip].reshape(-1, len(kernels)))
    return output


def _conv_backward(grad: np.ndarray, kernels: np.ndarray) -> np.ndarray:
    """Compute the gradient with respect to the input of a 3x3 convolution.

    Uses a (height, width, batch, channels) layout internally so that sums run over long contiguous memory ranges.
    """
    n, height, width, n_out = grad.shape
    padded = np.zeros((height + 2, width + 2, n, kernels.shape[1]), grad.dtype)
    flat_grad = grad.transpose(1, 2, 0, 3).reshape(-1, n_out)
    taps = np.ascontiguousarray(kernels.transpose(2, 3, 0, 1))
    for y, x in product(range(3), repeat=2):
        padded[y : y + height, x : x + width] += (flat_grad @ taps[y, x]).reshape(
            height, width, n, -1
        )
    return padded[1:-1, 1:-1].transpose(2, 0, 1, 3)


def _apply_per_channel(
    n_images: int, combine: np.ufunc, values: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Apply a binary ufunc to `values` and per-channel `factors`.

    The factors are tiled because NumPy is much faster over a whole image than over a short channel axis.
    """
    if n_images == 1:
        return combine(values, factors)
    images = values.reshape(n_images, -1)
    return combine(
        images, factors[None].repeat(images.shape[1] // len(factors), 0).ravel()
    ).reshape(values.shape)


class GradientTape:
    """Run each layer's forward pass and record its backward function. Feature maps are channels-last.

    Passing a random generator enables training mode: dropout is applied, normalisation uses batch
    statistics, and the backward pass populates `gradients`.
    """

    def __init__(
        self, weights: Weights, rng: np.random.Generator | None = None
    ) -> None:
        self.weights, self.rng = weights, rng
        self.gradients: Weights = {}
        self._way_back: list[Callable[[np.ndarray], np.ndarray]] = []

    def backward(self, grad: np.ndarray) -> np.ndarray:
        """Backpropagate the output gradient and return the gradient with respect to the first layer's input."""
        while self._way_back:
            grad = self._way_back.pop()(grad)
        return grad

    def to_maps(self, tensors: np.ndarray, side: int) -> np.ndarray:
        self._way_back.append(
            lambda grad: grad.transpose(0, 3, 1, 2).reshape(tensors.shape)
        )
        return tensors.reshape(-1, 3, side, side).transpose(0, 2, 3, 1)

    def flatten(self, maps: np.ndarray) -> np.ndarray:
        channels_first = maps.transpose(0, 3, 1, 2)
        self._way_back.append(
            lambda grad: grad.reshape(channels_first.shape).transpose(0, 2, 3, 1)
        )
        return channels_first.reshape(len(maps), -1)

    def normalise(self, maps: np.ndarray, name: str) -> np.ndarray:
        mean, variance, scale, shift = (
            self.weights[f"{name}.{key}"] for key in ("mean", "var", "weight", "bias")
        )
        values = maps.reshape(-1, maps.shape[-1])
        per_channel = partial(_apply_per_channel, len(maps))
        n = len(values)
        gradients = self.gradients
        training = self.rng is not None
        mean = np.einsum("nc->c", values) / n if training else mean
        centred = per_channel(np.subtract, values, mean)
        if training:
            variance = np.einsum("nc->c", np.square(centred)) / n
            for key, batch_stat in (
                ("mean", mean),
                ("var", variance * n / max(1, n - 1)),
            ):
                self.weights[f"{name}.{key}"] += NORM_MOMENTUM * (
                    batch_stat - self.weights[f"{name}.{key}"]
                )
        std = np.sqrt(variance + NORM_EPSILON)
        normalised = per_channel(np.divide, centred, std)

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            grad = grad.reshape(values.shape)
            if training:
                grad_scale = gradients[f"{name}.weight"] = np.einsum(
                    "nc,nc->c", grad, normalised
                )
                grad_shift = gradients[f"{name}.bias"] = np.einsum("nc->c", grad)
                grad = (
                    grad
                    - per_channel(
                        np.add,
                        per_channel(np.multiply, normalised, grad_scale),
                        grad_shift,
                    )
                    / n
                )
            return per_channel(np.multiply, grad, scale / std).reshape(maps.shape)

        self._way_back.append(grad_fn)
        return per_channel(
            np.add, per_channel(np.multiply, normalised, scale), shift
        ).reshape(maps.shape)

    def convolve(self, maps: np.ndarray, name: str) -> np.ndarray:
        kernels = self.weights[f"{name}.weight"]
        gradients = self.gradients
        training = self.rng is not None
        cached_strips = (
            list(_patches(maps))
            if training and 9 * maps.size <= MAX_KEPT_VALUES
            else None
        )

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            if training:
                strips = cached_strips or _patches(maps)
                grad_kernels = sum(
                    grad[strip].reshape(len(patches), -1).T @ patches
                    for strip, patches in strips
                )
                gradients[f"{name}.weight"] = grad_kernels.reshape(
                    len(kernels), 3, 3, -1
                ).transpose(0, 3, 1, 2)
                gradients[f"{name}.bias"] = np.einsum("nyxc->c", grad)
            return _conv_backward(grad, kernels)

        self._way_back.append(grad_fn)
        output = _conv_forward(maps, cached_strips or _patches(maps), kernels)
        output += self.weights[f"{name}.bias"][None].repeat(maps.shape[2], 0)
        return output

    def max_pool(self, maps: np.ndarray) -> np.ndarray:
        """Apply 2x2 max pooling, dropping partial windows. Gradients flow to the first maximum in row-major order."""
        height, width = (length // 2 * 2 for length in maps.shape[1:3])
        corners = [np.s_[:, y:height:2, x:width:2] for y in (0, 1) for x in (0, 1)]
        candidates = [np.ascontiguousarray(maps[corner]) for corner in corners]
        pooled = reduce(np.maximum, candidates)
        shape = maps.shape

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            grad_input = np.zeros(shape, pooled.dtype)
            threshold = pooled - TIE_TOLERANCE * np.abs(pooled)
            for corner, candidate in zip(corners, candidates):
                grad_input[corner] = routed_grad = grad * (candidate >= threshold)
                grad = grad - routed_grad
            return grad_input

        self._way_back.append(grad_fn)
        return pooled

    def relu(self, values: np.ndarray) -> np.ndarray:
        self._way_back.append(lambda grad: grad * (values > 0))
        return np.maximum(values, 0)

    def dropout(self, values: np.ndarray, rate: float) -> np.ndarray:
        if self.rng is None:
            return values
        scaled_mask = ((self.rng.random(values.shape) >= rate) / (1 - rate)).astype(
            values.dtype
        )
        self._way_back.append(lambda grad: grad * scaled_mask)
        return values * scaled_mask

    def fuse(
        self,
        image: np.ndarray,
        embedding: np.ndarray,
        country: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        """Concatenate the inputs, replacing the one-hot country with its learned embedding."""
        country_embedding = (
            country @ self.weights["country"] if country.size else country
        )
        offset = image.shape[1] + embedding.shape[1]
        gradients = self.gradients

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            if country.size:
                gradients["country"] = (
                    country.T @ grad[:, offset : offset + country_embedding.shape[1]]
                )
            return grad[:, : image.shape[1]]

        self._way_back.append(grad_fn)
        return np.hstack([image, embedding, country_embedding, features])

    def dense(self, values: np.ndarray, name: str) -> np.ndarray:
        weight = self.weights[f"{name}.weight"]
        gradients = self.gradients
        training = self.rng is not None

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            if training:
                gradients[f"{name}.weight"], gradients[f"{name}.bias"] = (
                    grad.T @ values,
                    grad.sum(axis=0),
                )
            return grad @ weight

        self._way_back.append(grad_fn)
        return values @ weight.T + self.weights[f"{name}.bias"]
