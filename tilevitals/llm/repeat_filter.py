"""A Bloom filter of the hashes that may occur more than once in a table.

Each hash sets three bits of one 32-bit word (Putze, Sanders and Singler, 2007). It is inserted into the `seen` filter,
and also into `duplicates` if all its bits were already set. `seen` grows with the table, so it exists only as
task-local shards. `duplicates` is sparse, and folding it into fewer words introduces no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.llm.documents import share
from tilevitals.llm.parcels import ColumnArrays, BatchCodec, choose_num_buckets
from tilevitals.sources.scratch import stage_temporarily

# This density gives a false positive rate of about 1%.
KEYS_PER_WORD = 2
MAX_FILTER_BYTES = 64 << 20
BATCHES_PER_FLUSH = 64

# An insertion is encoded as a word index in the high bits, followed by three bit positions of five bits each.
PATTERN_BITS = 15
INSERTION_CODEC = BatchCodec(word=np.uint32, pattern=np.uint16, twice=np.bool_)


def _encode_insertions(hashes: np.ndarray, n_words: int) -> np.ndarray:
    return hashes % (n_words << PATTERN_BITS)


def _decode_insertions(insertions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(insertions, 1 << PATTERN_BITS)


def _bits(patterns: np.ndarray) -> np.ndarray:
    return (
        1 << (patterns & 31) | 1 << (patterns >> 5 & 31) | 1 << (patterns >> 10)
    ).astype(np.uint32)


@dataclass(frozen=True)
class DuplicateFilter:
    """A Bloom filter of duplicate hashes, folded from its original `n_words` words into `words`."""

    n_words: int
    words: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        word, pattern = _decode_insertions(_encode_insertions(hashes, self.n_words))
        bits = _bits(pattern)
        return self.words[word % len(self.words)] & bits == bits

    def may_repeat(self, spark: SparkSession, hash_col: Column) -> Column:
        """Return true for every duplicate hash, with a few false positives. Only the hashes are sent to Python."""
        broadcast_filter = share(spark, self)

        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(broadcast_filter.value.holds(hashes.to_numpy()))

        return F.arrow_udf(probe, "boolean")(hash_col)


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, n_rows: int, max_bytes: int = MAX_FILTER_BYTES
) -> DuplicateFilter:
    """Build the filter for a non-null 64-bit hash column in a single pass over approximately `n_rows` rows.

    Input rows are not shuffled: each task sends every shard its deduplicated insertions, packed at seven bytes each,
    so hot keys add no cost. The filter is sized by the number of candidate duplicates, up to `max_bytes`. Beyond that
    limit the false positive rate rises, but there are still no false negatives.
    """
    n_words = max(1, math.ceil(n_rows / KEYS_PER_WORD))
    n_shards = choose_num_buckets(df.sparkSession, n_rows)

    def pack_insertions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_PER_FLUSH):
            hashes = np.concatenate([batch["hash"].to_numpy() for batch in batch_group])
            insertions, counts = np.unique(
                _encode_insertions(hashes, n_words), return_counts=True
            )
            word, pattern = _decode_insertions(insertions)
            yield INSERTION_CODEC.pack(
                word % n_shards,
                word=word // n_shards,
                pattern=pattern,
                twice=counts > 1,
            )

    def build_shard(shard: int, parts: Iterator[ColumnArrays]) -> pa.RecordBatch:
        seen, duplicates = np.zeros((2, n_words // n_shards + 1), np.uint32)
        for part in parts:
            encoded = part["word"].astype(np.int64) << PATTERN_BITS | part["pattern"]
            insertions, counts = np.unique(
                np.append(encoded, encoded[part["twice"]]), return_counts=True
            )
            word, pattern = _decode_insertions(insertions)
            bits = _bits(pattern)
            is_duplicate = (counts > 1) | (seen[word] & bits == bits)
            np.bitwise_or.at(duplicates, word[is_duplicate], bits[is_duplicate])
            np.bitwise_or.at(seen, word, bits)
        nonzero = np.flatnonzero(duplicates)
        return pa.record_batch(
            [nonzero * n_shards + shard, duplicates[nonzero].view(np.int32)],
            ["word", "bits"],
        )

    packed = df.select(hash_col.alias("hash")).mapInArrow(
        pack_insertions, INSERTION_CODEC.schema
    )
    with stage_temporarily(
        INSERTION_CODEC.deliver(packed, build_shard, "word bigint, bits int")
    ) as duplicates:
        words = np.zeros(
            max(1, min(duplicates.count() // KEYS_PER_WORD, max_bytes // 4)), np.uint32
        )
        folded_index = (F.col("word") % len(words)).cast("int").alias("place")
        folded = (
            duplicates.groupBy(folded_index)
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
    words[folded["place"].to_numpy()] = folded["bits"].to_numpy().view(np.uint32)
    return DuplicateFilter(n_words, words)
