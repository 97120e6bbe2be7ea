"""Batched shuffles for workloads with one small item per word of the corpus.

Shuffling each item as its own row would cost several times its size. Instead, a task packs all items from one text
chunk for a given bucket into a single row (a *parcel*) with one binary column per field. Items are hash-partitioned
by key, and the bucket count scales with the item count, so a bucket always fits in one task.
"""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilevitals.llm.arrays import find_run_starts, mix64
from tilevitals.llm.words import to_flat_bytes, from_flat_bytes
from tilevitals.llm.workspace import get_shuffle_partitions

ITEMS_PER_BUCKET = 3_000_000

ColumnArrays = dict[str, np.ndarray]


def choose_num_buckets(spark: SparkSession, n_items: int) -> int:
    """Return a bucket count large enough for `n_items`, rounded up to a multiple of the shuffle partition count."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(1, math.ceil(n_items / (n_partitions * ITEMS_PER_BUCKET)))


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) >> 32) * np.uint64(n_buckets) >> 32


def combine(
    items: ColumnArrays, key: str, reducers: Mapping[str, np.ufunc]
) -> ColumnArrays:
    """Reduce items by key, returning one item per distinct key."""
    order = np.argsort(items[key])
    keys = items[key][order]
    starts = find_run_starts(keys)
    reduced = {
        name: reducer.reduceat(
            items[name][order], starts, dtype=np.result_type(items[name], np.int64)
        )
        for name, reducer in reducers.items()
    }
    return {key: keys[starts], **reduced}


def concatenate(parts: list[ColumnArrays]) -> ColumnArrays:
    return (
        parts[0]
        if len(parts) == 1
        else {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    )


def fold(
    parts: Iterator[ColumnArrays], key: str, reducers: Mapping[str, np.ufunc]
) -> ColumnArrays:
    """Incrementally `combine` a bucket, so memory scales with the number of distinct keys even when keys are skewed.

    Parts are buffered until they are as large as the running aggregate, to avoid re-sorting it for every small part.
    """
    buffer = [combine(next(parts), key, reducers)]
    for part in parts:
        buffer.append(part)
        if sum(len(items[key]) for items in buffer) >= 2 * len(buffer[0][key]):
            buffer = [combine(concatenate(buffer), key, reducers)]
    return (
        buffer[0] if len(buffer) == 1 else combine(concatenate(buffer), key, reducers)
    )


class BatchCodec:
    """Packs, shuffles and unpacks items with the given field names and NumPy dtypes."""

    def __init__(self, **fields: type) -> None:
        self.fields = fields
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in fields)])

    def pack(self, buckets: np.ndarray, **items: np.ndarray) -> pa.RecordBatch:
        """Pack items into one row per bucket. Order is preserved so that runs of equal values compress well."""
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        buckets = buckets[order]
        starts = find_run_starts(buckets)
        columns = {"bucket": pa.array(buckets[starts].astype(np.int32))}
        for name, dtype in self.fields.items():
            values = items[name].astype(dtype, copy=False)[order]
            offsets = np.append(starts, len(values)) * values.itemsize
            columns[name] = from_flat_bytes(values, offsets, pa.large_binary()).cast(
                pa.binary()
            )
        return pa.record_batch(columns)

    def deliver(
        self,
        packed: DataFrame,
        func: Callable[[int, Iterator[ColumnArrays]], pa.RecordBatch | pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packed rows and call `func` with each bucket's id and its items, in one or more parts."""

        def unpack(batch: pa.RecordBatch) -> ColumnArrays:
            return {
                name: np.frombuffer(to_flat_bytes(batch[name])[0], dtype)
                for name, dtype in self.fields.items()
            }

        def process_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from pa.table(func(key[0].as_py(), map(unpack, batches))).to_batches()

        df = packed.select("bucket", *self.fields)
        repartitioned = df.repartitionById(
            get_shuffle_partitions(df.sparkSession), "bucket"
        )
        return repartitioned.groupBy("bucket").applyInArrow(process_bucket, schema)

    def sum_by_document(self, packed: DataFrame) -> DataFrame:
        """Group by `doc_id` and sum the other fields. The packed rows must be bucketed by `doc_id`."""
        reducers = {name: np.add for name in self.fields if name != "doc_id"}
        types = {
            name: (
                "double" if np.issubdtype(self.fields[name], np.floating) else "bigint"
            )
            for name in reducers
        }
        schema = ", ".join(
            [
                "doc_id bigint",
                *(f"{name} {sql_type}" for name, sql_type in types.items()),
            ]
        )
        return self.deliver(
            packed,
            lambda _, parts: pa.record_batch(fold(parts, "doc_id", reducers)),
            schema,
        )
