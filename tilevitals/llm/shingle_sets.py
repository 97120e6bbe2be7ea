"""Convert documents to sets of word shingles, ordered rarest first, as input to the Jaccard join.

A shingle is identified by a 64-bit hash, and a set by a 128-bit digest of its hashes. Documents with equal sets are
deduplicated into one set, whose `set_id` is their smallest `doc_id`. A shingle that occurs in no other set is
*private*. Private shingles are the rarest, so they sort first. They can never match, so only their count is kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.llm.arrays import lengths_to_offsets, find_run_starts, mix64
from tilevitals.llm.documents import (
    map_text_batches,
    apply_text_udf,
    with_struct_fields,
)
from tilevitals.llm.parcels import (
    ColumnArrays,
    BatchCodec,
    assign_buckets,
    choose_num_buckets,
    fold,
)
from tilevitals.llm.words import NOT_SPACE, Words
from tilevitals.llm.workspace import Workspace
from tilevitals.operators.joins import broadcast_if_small

OCCURRENCE_CODEC = BatchCodec(tag=np.uint32, frequency=np.uint32, first_doc=np.int64)
PRIVATE_COUNT_CODEC = BatchCodec(doc_id=np.int64, n_private=np.uint32)

# A token is a shingle's sort key: its log-scaled frequency in the high bits, followed by this many bits of its hash.
HASH_BITS = 56
STEPS_PER_DOUBLING = 3


def _compute_digests(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    sums = np.zeros((len(sizes), 2), "<u8")
    for lane, terms in enumerate((shingles, mix64(shingles))):
        sums[sizes > 0, lane] = np.add.reduceat(
            terms, lengths_to_offsets(sizes)[:-1][sizes > 0]
        )
    return [row.tobytes() for row in sums]


def _slots(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the slot each shingle is counted in: a bucket and a 32-bit tag within that bucket.

    Fewer than one shingle in a thousand has a slot collision. A collision inflates its frequency equally for all
    documents, which can add a candidate but never drop one.
    """
    return (assign_buckets(shingles, n_buckets) << 32 | shingles & 0xFFFFFFFF).view(
        np.int64
    )


def compute_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id` with the `size` and `digest` of its shingle set."""

    def digest_batch(batch: pa.Array) -> list:
        shingles, sizes = Words.of(batch, NOT_SPACE).shingles(width)
        return [sizes, _compute_digests(shingles, sizes)]

    return with_struct_fields(
        texts, apply_text_udf(digest_batch, "size bigint, digest binary", F.col("text"))
    ).drop("text")


def deduplicate_sets(digests: DataFrame) -> DataFrame:
    """Return `digest`, `set_id`, `size`, `copies` and `disputed` for each distinct non-empty set.

    An id is `disputed` if its rows have different sets. It maps to the largest set, with ties broken by the
    greatest digest.
    """
    set_key = F.struct("size", "digest")
    by_id = digests.where("doc_id IS NOT NULL AND size > 0").groupBy("doc_id")
    doc_sets = by_id.agg(
        F.max(set_key).alias("set"),
        (F.min(set_key) != F.max(set_key)).alias("disputed"),
        F.count("*").alias("n_rows"),
    )
    return doc_sets.groupBy("set.digest", "set.size").agg(
        F.min("doc_id").alias("set_id"),
        F.sum(F.when(F.col("disputed"), 1).otherwise(F.col("n_rows"))).alias("copies"),
        F.min_by("disputed", "doc_id").alias("disputed"),
    )


def build_ordered_sets(
    texts: DataFrame,
    sets: DataFrame,
    width: int,
    prefix_length: Column,
    workspace: Workspace,
) -> DataFrame:
    """Return `set_id`, `size` and the sorted shared `tokens` of each set whose prefix is not entirely private.

    Most sets have an entirely private prefix and cannot match any other. They are pruned using the counts alone.
    """
    n_shingles = sets.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    n_buckets = choose_num_buckets(texts.sparkSession, n_shingles)
    texts = texts.where(F.col("doc_id").isNotNull())
    repeated, private_counts = _count_shingles(texts, width, n_buckets, workspace)
    has_shared_prefix = F.coalesce("n_private", F.lit(0)) < prefix_length
    joinable = sets.join(private_counts, ["set_id", "copies"], "left").where(
        has_shared_prefix | F.col("disputed")
    )
    joinable = broadcast_if_small(joinable.select("set_id", "digest", "size", "copies"))

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = Words.of(batch["text"], NOT_SPACE).shingles(width)
        digest_matches = [
            actual == expected
            for actual, expected in zip(
                _compute_digests(shingles, sizes), batch["digest"].to_pylist()
            )
        ]
        columns = {
            name: np.repeat(batch[name].to_numpy(), sizes)
            for name in ("set_id", "copies")
        }
        high_bits = (shingles >> 32 & (1 << HASH_BITS - 32) - 1).astype(np.int32)
        exploded = pa.record_batch(
            {**columns, "slot": _slots(shingles, n_buckets), "rest": high_bits}
        )
        return exploded.filter(np.repeat(digest_matches, sizes))

    joinable_texts = texts.withColumnRenamed("doc_id", "set_id").join(
        joinable, "set_id"
    )
    shingles = map_text_batches(
        joinable_texts,
        explode_shingles,
        "set_id bigint, copies bigint, slot bigint, rest int",
    )
    shared = shingles.join(repeated, "slot").where(F.col("frequency") > F.col("copies"))
    frequency_bits = F.shiftleft(
        F.floor(STEPS_PER_DOUBLING * F.log2("frequency")), HASH_BITS
    )
    token = (
        frequency_bits
        + F.shiftleft(F.col("rest").cast("bigint"), 32)
        + F.col("slot").bitwiseAND(0xFFFFFFFF)
    )
    by_set = (
        shared.select("set_id", token.alias("token"))
        .repartition("set_id")
        .groupBy("set_id")
    )
    tokens = by_set.agg(
        F.array_distinct(F.sort_array(F.collect_list("token"))).alias("tokens")
    )
    return workspace.store(
        tokens.join(joinable, "set_id").select("set_id", "size", "tokens")
    )


def _count_shingles(
    texts: DataFrame, width: int, n_buckets: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Compute the document frequency of each shingle.

    The first DataFrame holds the `slot` and `frequency` of shingles seen more than once. The second holds
    `n_private`, the number of shingles that first occur in `set_id` and occur in `copies` documents in total. These
    shingles are private if the set has exactly that many copies.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = Words.of(batch["text"], NOT_SPACE).shingles(width)
        slots = _slots(shingles, n_buckets)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        order = np.argsort(slots)
        starts = find_run_starts(slots[order])
        frequency = np.zeros(len(slots), np.uint32)
        frequency[order[starts]] = np.diff(starts, append=len(slots))
        doc_ids[order[starts]] = np.minimum.reduceat(doc_ids[order], starts)
        unique_idx = np.flatnonzero(frequency)
        return OCCURRENCE_CODEC.pack(
            slots[unique_idx] >> 32,
            tag=slots[unique_idx],
            frequency=frequency[unique_idx],
            first_doc=doc_ids[unique_idx],
        )

    def merge_counts(bucket: int, parts: Iterator[ColumnArrays]) -> pa.Table:
        totals = fold(parts, "tag", {"frequency": np.add, "first_doc": np.minimum})
        is_repeated = totals["frequency"] > 1
        slots = totals["tag"][is_repeated].astype(np.int64) + (bucket << 32)
        repeated = pa.table(
            {
                "slot": slots,
                "frequency": totals["frequency"][is_repeated],
                "set_id": totals["first_doc"][is_repeated],
            }
        )
        doc_ids, n_singletons = np.unique(
            totals["first_doc"][~is_repeated], return_counts=True
        )
        packed_counts = PRIVATE_COUNT_CODEC.pack(
            assign_buckets(doc_ids, n_buckets), doc_id=doc_ids, n_private=n_singletons
        )
        return pa.concat_tables(
            [repeated, pa.table(packed_counts)], promote_options="default"
        )

    schema = (
        f"slot bigint, frequency bigint, set_id bigint, {PRIVATE_COUNT_CODEC.schema}"
    )
    counts = workspace.store(
        OCCURRENCE_CODEC.deliver(
            map_text_batches(texts, count_batch, OCCURRENCE_CODEC.schema),
            merge_counts,
            schema,
        )
    )
    repeated = counts.where(F.col("slot").isNotNull())
    singleton_counts = PRIVATE_COUNT_CODEC.sum_by_document(
        counts.where(F.col("bucket").isNotNull())
    ).select("doc_id", F.lit(1), "n_private")
    private_counts = (
        repeated.groupBy("set_id", "frequency")
        .count()
        .union(singleton_counts)
        .toDF("set_id", "copies", "n_private")
    )
    return repeated.select("slot", "frequency"), private_counts
