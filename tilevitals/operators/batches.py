"""The single entry point for applying NumPy code to a column, using Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

VALUES_PER_CALL = 1 << 16


def rows_per_call(values_per_row: int) -> int:
    """Return a batch size that keeps intermediate arrays small, whether a row has 200 values or 150,000."""
    return max(1, VALUES_PER_CALL // max(1, values_per_row))


def map_column(
    df: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    max_rows: int,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply `batch_fn` to `source`, replacing the `drop` columns with those declared in `output_ddl`.

    `batch_fn` receives at most `max_rows` values per call and no nulls: rows with a null source get null
    outputs. Unlike a scalar UDF, this step is never re-evaluated by a downstream filter on its outputs.
    """
    passthrough_schema = df.drop(*drop).schema
    output_schema = StructType.fromDDL(output_ddl)
    names = passthrough_schema.names + output_schema.names
    types = to_arrow_schema(output_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch["_source"].null_count:
                null_rows = batch.filter(batch["_source"].is_null())
                yield pa.record_batch(
                    [
                        *null_rows.columns[:-1],
                        *(pa.nulls(len(null_rows), dtype) for dtype in types),
                    ],
                    names,
                )
                batch = batch.filter(batch["_source"].is_valid())
            for start in range(0, len(batch), max_rows):
                *passthrough_columns, values = batch.slice(start, max_rows).columns
                results = [
                    result.cast(dtype)
                    for result, dtype in zip(batch_fn(values), types, strict=True)
                ]
                yield pa.record_batch([*passthrough_columns, *results], names)

    input_df = df.select(*passthrough_schema.names, source.alias("_source"))
    return input_df.mapInArrow(
        process_batches,
        StructType(passthrough_schema.fields + output_schema.fields).toNullable(),
    )
