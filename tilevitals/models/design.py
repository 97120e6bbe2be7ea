"""Design matrices: preprocessed sample inputs, stored as tables of packed row blocks.

Fitting a linear model takes many passes over the data. Resizing images on every pass, or serialising individual values
through the JVM, would cost far more than the arithmetic. Inputs are therefore preprocessed once, and each block is
stored as raw matrix bytes that tasks use directly. Training, validation and prediction all read this table.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructType

from tilevitals.kernels.arrays import to_lists, to_matrix
from tilevitals.models.network import Model, Network
from tilevitals.models.scoring import (
    LARGE_INPUT_COLUMNS,
    make_logits_fn,
    with_prediction,
)
from tilevitals.operators.batches import rows_per_call
from tilevitals.session import with_small_batches
from tilevitals.sources.scratch import stage_temporarily
from tilevitals.sources.store import read_table, write_table

# Each pass is a Spark job, and overhead dominates tasks with fewer values than this.
MIN_VALUES_PER_TASK = 1 << 18


@dataclass(frozen=True)
class Design:
    """A design matrix in `blocks`, each with packed `inputs`, the other columns as `rows`, and partition key `part`."""

    blocks: DataFrame

    @property
    def width(self) -> int:
        return self.blocks.schema["inputs"].metadata["width"]

    def only(self, part: object) -> "Design":
        """Filter to one partition, such as the training split. Partition pruning skips the other files."""
        return Design(self.blocks.where(F.col("part") == part))

    def without(self, part: object) -> "Design":
        return Design(self.blocks.where(F.col("part") != part))

    def in_worthwhile_tasks(self, n_rows: int) -> "Design":
        return replace(
            self,
            blocks=self.blocks.coalesce(
                max(1, math.ceil(n_rows * self.width / MIN_VALUES_PER_TASK))
            ),
        )

    def rows(self) -> DataFrame:
        """Return one row per sample without reading the `inputs` column."""
        return self.blocks.select(F.inline("rows"))

    def map(
        self, transform_fn: Callable[[np.ndarray], np.ndarray], output_col: str
    ) -> DataFrame:
        """Apply `transform_fn` to each input matrix and return one row per sample, with its result in `output_col`."""
        width = self.width
        schema = StructType([*self.rows().schema]).add(
            output_col, ArrayType(DoubleType())
        )

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs, rows = unpack_blocks(batch, width)
                yield rows.append_column(output_col, to_lists(transform_fn(inputs)))

        return self.blocks.select("inputs", "rows").mapInArrow(
            transform_batches, schema
        )

    def score(self, model: Model) -> DataFrame:
        """Score the samples like `scoring.score`. The model must use the same preprocessing as this design."""
        return with_prediction(
            self.map(make_logits_fn(self.blocks.sparkSession, model), "logits"),
            model.network,
        )


def unpack_blocks(
    blocks: pa.RecordBatch, width: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the blocks' inputs as a single zero-copy matrix, along with the other sample columns."""
    packed = blocks["inputs"].cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)[
        [0, -1]
    ]
    inputs = np.frombuffer(data[int(start) : int(end)], "<f8").reshape(-1, width)
    return inputs, pa.RecordBatch.from_struct_array(blocks["rows"].flatten())


def write_design(
    samples: DataFrame, network: Network, path: str, by: str | None = None
) -> Design:
    """Preprocess and write a network's inputs, partitioned by the column `by`, which must not contain nulls.

    Samples with invalid inputs are dropped. No shuffle is performed.
    """
    write_table(
        _prepare_blocks(with_small_batches(samples), network, by),
        path,
        partition_by=["part"],
    )
    return read_design(samples.sparkSession, path)


def read_design(spark: SparkSession, path: str) -> Design:
    return Design(read_table(spark, path))


@contextmanager
def staged_design(
    samples: DataFrame, network: Network, by: str | None = None
) -> Iterator[Design]:
    """Like `write_design`, but write to temporary storage that is cleaned up on exit."""
    with stage_temporarily(_prepare_blocks(samples, network, by), "part") as blocks:
        yield Design(blocks)


@contextmanager
def as_design(data: Design | DataFrame, width: int) -> Iterator[Design]:
    """Yield `data` as a design read in small batches, staging it first if it is a DataFrame of `inputs` vectors."""
    if isinstance(data, Design):
        if data.width != width:
            raise ValueError(
                f"The design has {data.width} inputs, but the model reads {width}"
            )
        yield Design(with_small_batches(data.blocks))
    else:
        with stage_temporarily(
            _pack_blocks(
                with_small_batches(data), F.col("inputs"), to_matrix, width, None
            )
        ) as blocks:
            yield Design(blocks)


def _prepare_blocks(samples: DataFrame, network: Network, by: str | None) -> DataFrame:
    return _pack_blocks(
        samples, network.source(), network.inputs, sum(network.input_widths), by
    )


def _pack_blocks(
    samples: DataFrame,
    source: Column,
    preprocess: Callable[[pa.Array], np.ndarray],
    width: int,
    by: str | None,
) -> DataFrame:
    row_struct = F.struct(samples.drop("inputs", *LARGE_INPUT_COLUMNS).columns)
    block_size = rows_per_call(width)
    df = samples.select(
        source.alias("source"),
        row_struct.alias("row"),
        (F.col(by) if by else F.lit(0)).alias("part"),
    )
    schema = StructType().add("inputs", BinaryType(), metadata={"width": width})
    schema = schema.add("rows", ArrayType(df.schema["row"].dataType)).add(
        "part", df.schema["part"].dataType
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch["part"].unique():
                part_rows = batch.filter(
                    pc.and_(pc.equal(batch["part"], part), batch["source"].is_valid())
                )
                for start in range(0, len(part_rows), block_size):
                    block = part_rows.slice(start, block_size)
                    inputs = (
                        preprocess(block["source"])
                        .astype("<f8", copy=False)
                        .reshape(len(block), width)
                    )
                    row_list = pa.ListArray.from_arrays([0, len(block)], block["row"])
                    yield pa.record_batch(
                        [[inputs.tobytes()], row_list, block["part"][:1]], schema.names
                    )

    return df.mapInArrow(pack_batches, schema)
