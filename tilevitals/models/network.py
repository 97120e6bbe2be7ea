"""Model architectures: their inputs, parameter shapes and forward pass."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tilevitals.functions.keys import raw_country_from_key
from tilevitals.functions.vectors import assemble_features, is_valid_vector, one_hot
from tilevitals.kernels.arrays import to_matrix
from tilevitals.kernels.layers import GradientTape, Weights
from tilevitals.operators.tensors import PreprocessConfig

# Input and output channels of the two convolutional blocks, the dropout rate after them, the country embedding
# dimension, and the hidden layer sizes of the fusion head.
CHANNELS = (3, 16, 64)
DROPOUT = 0.8
COUNTRY_WIDTH = 64
FUSION_HIDDEN = (128, 128)

# Cap the parameter count because the weights are broadcast.
MAX_PARAMETERS = 1 << 26


@dataclass(frozen=True)
class Network:
    """Dense layers over any combination of the `image`, `embedding` and `features` columns and the country in `dhsid`.

    With no hidden layers it is a linear model. If `convolutional` is set, the image first passes through two
    blocks of batch normalisation, convolution, ReLU and max pooling. A network with one output is a regressor.
    `name` prefixes its tensor names in a checkpoint.
    """

    name: str
    n_outputs: int = 3
    image: PreprocessConfig | None = None
    convolutional: bool = False
    embedding_width: int = 0
    countries: tuple[str, ...] = ()
    n_features: int = 0
    hidden: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if self.convolutional and (self.image is None or self.image.side < 4):
            raise ValueError(
                "The convolutional blocks need an image with a side of at least 4"
            )
        if self.n_parameters > MAX_PARAMETERS:
            raise ValueError(
                f"{self.name} would have {self.n_parameters} parameters; the limit is {MAX_PARAMETERS}"
            )

    @property
    def input_widths(self) -> tuple[int, int, int, int]:
        return (
            self.image.width if self.image else 0,
            self.embedding_width,
            len(self.countries),
            self.n_features,
        )

    @property
    def dense_layers(self) -> list[str]:
        return (
            [f"fc{index + 1}" for index in range(len(self.hidden) + 1)]
            if self.hidden
            else ["fc"]
        )

    @property
    def n_parameters(self) -> int:
        return sum(map(math.prod, self.shapes().values()))

    def shapes(self) -> dict[str, tuple[int, ...]]:
        shapes, image_width = {}, self.input_widths[0]
        if self.convolutional:
            for block, (n_in, n_out) in enumerate(pairwise(CHANNELS), 1):
                shapes |= {
                    f"bn{block}.{param}": (n_in,)
                    for param in ("mean", "var", "weight", "bias")
                }
                shapes |= {
                    f"conv{block}.weight": (n_out, n_in, 3, 3),
                    f"conv{block}.bias": (n_out,),
                }
            image_width = CHANNELS[-1] * (self.image.side // 4) ** 2
        if self.countries:
            shapes["country"] = (len(self.countries), COUNTRY_WIDTH)
        fused_width = (
            image_width
            + self.embedding_width
            + (COUNTRY_WIDTH if self.countries else 0)
            + self.n_features
        )
        for layer, (n_in, n_out) in zip(
            self.dense_layers, pairwise((fused_width, *self.hidden, self.n_outputs))
        ):
            shapes |= {f"{layer}.weight": (n_out, n_in), f"{layer}.bias": (n_out,)}
        return shapes

    def initial_weights(self, seed: int) -> Weights:
        """Initialise batch normalisation to the identity and other layers uniformly within +/- 1/sqrt(fan_in).

        Country embeddings start with a norm of about 1, since larger ones would dominate the other inputs.
        """
        rng = np.random.default_rng(seed)
        shapes = self.shapes()
        weights = {}
        for name, shape in shapes.items():
            layer, _, param = name.partition(".")
            if layer == "country":
                values = rng.standard_normal(shape) / math.sqrt(COUNTRY_WIDTH)
            elif layer.startswith("bn"):
                values = np.full(shape, param in ("var", "weight"))
            else:
                values = rng.uniform(-1, 1, shape) / math.sqrt(
                    math.prod(shapes[f"{layer}.weight"][1:])
                )
            weights[name] = values.astype(np.float32)
        return weights

    def _vectors(self) -> dict[str, Column]:
        """Return the non-image input vectors, each keyed by the error code to report when it is null."""
        vectors = {}
        if self.embedding_width:
            vectors["bad_embedding"] = F.when(
                is_valid_vector("embedding", self.embedding_width), F.col("embedding")
            )
        if self.countries:
            vectors["unknown_country"] = one_hot(
                raw_country_from_key("dhsid"), self.countries
            )
        if self.n_features:
            vectors["no_features"] = F.when(
                is_valid_vector("features", self.n_features), F.col("features")
            )
        return vectors

    def vector(self) -> Column:
        """Concatenate the non-image inputs into one vector, which is null if `fault` reports an error."""
        return assemble_features(F.array(), *self._vectors().values())

    def fault(self) -> Column:
        """Return the error code of a row's first invalid non-image input, or null if all are valid."""
        error_codes = [
            F.when(vector.isNull(), code) for code, vector in self._vectors().items()
        ]
        return F.coalesce(*error_codes, F.lit(None).cast("string"))

    def source(self, crop_seed: Column | None = None) -> Column:
        """Build the column that `inputs` consumes, null if any input is missing. `crop_seed` selects a random crop."""
        vector = self.vector()
        if self.image is None:
            return vector
        is_complete = F.col("image").isNotNull() & vector.isNotNull()
        return F.when(
            is_complete,
            F.struct(
                self.image.source(crop_seed).alias("viewed"), vector.alias("vector")
            ),
        )

    def inputs(self, source: pa.Array) -> np.ndarray:
        """Build the input matrix, one row per sample. Images are preprocessed here to keep tensors out of the JVM."""
        if self.image is None:
            return to_matrix(source)
        return np.hstack(
            [
                self.image.tensors(source.field("viewed")),
                to_matrix(source.field("vector")),
            ]
        )

    def embed(self, inputs: np.ndarray, tape: GradientTape) -> np.ndarray:
        """Compute the fused features that feed the dense layers."""
        image, *other_inputs = np.split(
            inputs, np.cumsum(self.input_widths[:-1]), axis=1
        )
        if self.convolutional:
            maps = tape.to_maps(image, self.image.side)
            for block in range(1, len(CHANNELS)):
                # Max pooling commutes with ReLU, so pool first and apply ReLU to a quarter of the values.
                maps = tape.relu(
                    tape.max_pool(
                        tape.convolve(
                            tape.normalise(maps, f"bn{block}"), f"conv{block}"
                        )
                    )
                )
            image = tape.flatten(maps)
        return tape.fuse(image, *other_inputs)

    def forward(self, inputs: np.ndarray, tape: GradientTape) -> np.ndarray:
        activations = self.embed(inputs, tape)
        activations = (
            tape.dropout(activations, DROPOUT) if self.convolutional else activations
        )
        *hidden_layers, output_layer = self.dense_layers
        for layer in hidden_layers:
            activations = tape.relu(tape.dense(activations, layer))
        return tape.dense(activations, output_layer)


@dataclass(frozen=True, eq=False)
class Model:
    network: Network
    weights: Weights
