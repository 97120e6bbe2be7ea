"""Helpers for applying text operators to a DataFrame and adding their results as columns."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilevitals.functions.columns import ColumnOrName, as_column
from tilevitals.llm.arrays import find_run_starts

# Bytes of text a task processes per chunk; a longer text is never split. Working arrays use about 25 times as much.
PIECE_BYTES = 2 << 20


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def document_id() -> Column:
    return F.col("doc_id").cast("bigint")


def unique_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, results: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    struct_col = unique_column_name()
    docs = docs.withColumn(struct_col, results)
    return docs.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in docs.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about `PIECE_BYTES` each, without splitting any text.

    Python workers are reused across tasks, so unused allocator memory from earlier batches is released first.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    bounds = [
        *find_run_starts(
            np.cumsum(pc.binary_length(texts).to_numpy()) // PIECE_BYTES
        ).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def apply_text_udf(
    func: Callable[..., Sequence], fields: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF that returns a struct with the DDL schema `fields`.

    `func` receives a chunk of `text` and `extra_columns`, and returns one array per field. Only these columns are sent
    to Python. The UDF is marked nondeterministic so that filtering on its result does not evaluate it again.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        output_chunks = [pa.array([], pa.struct(arrow_fields))]
        for chunk_slice in pieces(columns[0]):
            results = func(*(column[chunk_slice] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_fields, strict=True)
            ]
            output_chunks.append(
                pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            )
        return pa.concat_arrays(output_chunks)

    return F.arrow_udf(process_batch, schema).asNondeterministic()(text, *extra_columns)


def map_text_batches(
    docs: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of `docs`. It may return any number of rows. The `text` column must have no nulls."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in pieces(batch["text"]):
                yield func(batch[chunk_slice])

    return docs.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size along with its class definitions. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
