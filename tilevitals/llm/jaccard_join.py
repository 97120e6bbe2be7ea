"""Near-duplicate detection using an exact Jaccard self-join on word shingles (PPJoin+; Xiao et al., 2008).

When tokens are globally ordered by ascending frequency, two similar sets must share a token in their short prefixes.
Sets are joined on those tokens, candidates are pruned by length, positional and suffix filters, and each remaining
pair is verified once. Before a pair's tokens are fetched, bitmap signatures give a lower bound on the difference
between the sets (Sandes, Teodoro and Melo, 2020), which prunes most pairs that only share boilerplate.

A million near duplicates form half a trillion similar pairs, but a million are enough to connect them. Each set is
therefore first compared with the *leaders* (representative sets) of its prefix tokens, and the full join runs only
between sets that are still in different groups. This yields the same connected components as using all similar pairs.
If the pairs themselves are needed, `every_link` runs the full join between all distinct sets.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.kernels.arrays import to_lists
from tilevitals.llm.arrays import lengths_to_segment_ids
from tilevitals.llm.components import connected_components
from tilevitals.llm.documents import document_id, unique_column_name, sanitize_text
from tilevitals.llm.shingle_sets import (
    compute_set_digests,
    deduplicate_sets,
    build_ordered_sets,
)
from tilevitals.llm.workspace import Workspace, get_shuffle_partitions
from tilevitals.operators.joins import broadcast_if_small
from tilevitals.operators.ordering import first_n
from tilevitals.sources.scratch import stage

SUFFIX_FILTER_DEPTH = 2
SIGNATURE_WORDS = 8
# Groups that share a token are joined in blocks, limiting the pairs per task to the square of this value.
GROUPS_PER_BLOCK = 256
JOIN_KEYS = ("token", "block", "partner_block")


@dataclass(frozen=True)
class JaccardThreshold:
    """Two texts are linked if the Jaccard similarity of their `width`-word shingles is at least `percent` percent."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def prefix_length(self, size: Column) -> Column:
        return F.floor(size * (100 - self.percent) / 100) + 1

    def lengths_fit(self, size: Column, other_size: Column) -> Column:
        return 100 * F.least(size, other_size) >= self.percent * F.greatest(
            size, other_size
        )

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def allows(
        self, hamming_distance: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether two sets that differ in `hamming_distance` tokens can still meet the threshold."""
        return (100 + self.percent) * hamming_distance <= (100 - self.percent) * (
            size + other_size
        )

    def needed_overlap(self, total_size: np.ndarray) -> np.ndarray:
        return -(-self.percent * total_size // (100 + self.percent))


class NearDuplicates(NamedTuple):
    """Near-duplicate groups and the verified links that connect them.

    `members` has one row per input row: `doc_id`, `n_shingles`, `set_id` (the smallest `doc_id` with an identical
    shingle set) and `component_id` (the smallest `doc_id` in the connected component). `links` has the verified pairs
    of sets, `one` and `other`, with their `jaccard` similarity; they connect every group.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    every_link: bool = False,
) -> NearDuplicates:
    """Group near-duplicate documents with a similarity self-join. Other input columns are dropped.

    With `every_link`, the links include all similar pairs of distinct sets, not just enough to connect the groups.
    Exact duplicates still add no cost, but the number of pairs is quadratic in the number of near duplicates.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle width yields one
    shingle; a null or blank text yields none and is never linked.

    Rows with a null `doc_id` are excluded from matching and get null ids. Rows that share a `doc_id` are treated as
    one document; if their texts differ, the one with the most shingles is used.
    """
    texts = docs.select(document_id().alias("doc_id"), sanitize_text().alias("text"))
    with Workspace(docs.sparkSession) as work:
        digests = work.store(compute_set_digests(texts, similarity.width))
        sets = work.store(deduplicate_sets(digests))
        records = build_ordered_sets(
            texts, sets, similarity.width, similarity.prefix_length(F.col("size")), work
        )
        roots, links = (_find_all_links if every_link else _find_components)(
            records, similarity, work
        )
        set_groups = _with_group(sets, roots).select("digest", "set_id", "group")
        doc_digests = digests.groupBy("doc_id").agg(
            F.max(F.struct("size", "digest"))["digest"].alias("digest")
        )
        doc_groups = digests.drop("digest").join(
            doc_digests.join(set_groups, "digest"), "doc_id", "left"
        )
        members = doc_groups.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("set_id", "doc_id").alias("set_id"),
            F.coalesce("group", "doc_id").alias("component_id"),
        )
        return NearDuplicates(work.result(members), work.result(links))


def count_links(
    docs: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Return the `members` of `find_near_duplicates` with `n_links`, the number of other similar documents.

    Exact duplicates are counted without being expanded into pairs. Blank texts and rows with a null `doc_id` have no
    links.
    """
    members, links = find_near_duplicates(docs, similarity, every_link=True)
    doc_counts = stage(
        members.groupBy("set_id").agg(F.count_distinct("doc_id").alias("n"))
    )
    symmetric_links = (
        links.select("one", "other")
        .union(links.select("other", "one"))
        .toDF("set_id", "other_set_id")
    )
    neighbours = symmetric_links.join(
        _add_other_prefix(doc_counts), "other_set_id"
    ).select("set_id", "other_n")
    link_counts = doc_counts.withColumn("n", F.col("n") - 1).union(neighbours)
    totals = stage(link_counts.groupBy("set_id").agg(F.sum("n").alias("n_links")))
    return (
        members.join(totals, "set_id", "left")
        .select(*members.columns, "n_links")
        .fillna(0, ["n_links"])
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest `doc_id` in each near-duplicate group.

    If several rows share that id, the one with the longest text is kept. Blank texts and rows with a null id belong to
    no group and are kept. Texts are not shuffled as long as the ids to drop are small enough to broadcast.
    """
    key_col = unique_column_name()
    is_root_col = unique_column_name()
    rank_col = unique_column_name()
    by_id = find_near_duplicates(docs, similarity).members.groupBy(
        F.col("doc_id").alias(key_col)
    )
    id_stats = by_id.agg(
        F.every(F.col("doc_id") == F.col("component_id")).alias(is_root_col),
        F.count("*").alias("n"),
    )
    duplicate_ids = broadcast_if_small(
        id_stats.where(~F.col(is_root_col) | (F.col("n") > 1)).drop("n")
    )
    same_id = document_id() == F.col(key_col)
    unique_docs = docs.join(duplicate_ids, same_id, "left_anti")
    tied_ids = duplicate_ids.where(is_root_col)
    if tied_ids.isEmpty():
        return unique_docs
    ordering = [F.length(sanitize_text()).desc(), F.to_json(F.struct("*"))]
    return unique_docs.union(
        first_n(
            docs.join(tied_ids, same_id, "left_semi"), ordering, 1, ["doc_id"], rank_col
        ).drop(rank_col)
    )


def _find_components(
    records: DataFrame, similarity: JaccardThreshold, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return `node` and `root` for every set connected to one with a smaller id, along with the verified links."""
    postings = _build_prefix_postings(records, similarity)
    leader_pairs = work.store(
        _verify(_find_leader_pairs(postings, similarity, work), records, similarity)
    )
    links = leader_pairs.dropna()
    roots = connected_components(links.drop("jaccard"), work)
    candidates = _find_cross_group_pairs(
        work.store(_with_group(postings, roots)), records, similarity, work
    )
    candidates = work.store(
        candidates.join(leader_pairs, ["one", "other"], "left_anti")
    )
    if candidates.isEmpty():
        return roots, links
    cross_group_links = work.store(_verify(candidates, records, similarity).dropna())
    return connected_components(
        roots.union(cross_group_links.drop("jaccard")), work
    ), links.union(cross_group_links)


def _find_all_links(
    records: DataFrame, similarity: JaccardThreshold, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Like `_find_components`, but find all links by treating each set as its own group."""
    postings = _build_prefix_postings(records, similarity).withColumn(
        "group", F.col("set_id")
    )
    pairs = _find_cross_group_pairs(postings, records, similarity, work)
    links = work.store(_verify(pairs, records, similarity).dropna())
    return connected_components(links.drop("jaccard"), work), links


def _with_group(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("group", F.coalesce("root", "set_id")).drop("root")


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *[name if name in JOIN_KEYS else f"other_{name}" for name in df.columns]
    )


def _build_prefix_postings(
    records: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return `token`, `set_id` and `size` per shared prefix token. `rest` counts that token and those after it."""
    n_shared = F.size("tokens")
    n_in_prefix = F.greatest(
        similarity.prefix_length(F.col("size")) - (F.col("size") - n_shared), F.lit(0)
    )
    prefix = F.posexplode(F.slice("tokens", 1, n_in_prefix.cast("int"))).alias(
        "position", "token"
    )
    exploded = records.select("set_id", "size", n_shared.alias("n_shared"), prefix)
    return exploded.select(
        "token",
        "set_id",
        "size",
        (F.col("n_shared") - F.col("position")).cast("long").alias("rest"),
    )


def _positional_filter(similarity: JaccardThreshold) -> Column:
    """Check the overlap's upper bound: the length of the shorter suffix starting at the first common token."""
    return similarity.is_enough(
        F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
    )


def _candidate_filter(similarity: JaccardThreshold) -> Column:
    return similarity.lengths_fit(
        F.col("size"), F.col("other_size")
    ) & _positional_filter(similarity)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = ("set_id", "other_set_id")
    return pairs.select(
        F.least(*id_cols).alias("one"), F.greatest(*id_cols).alias("other")
    ).distinct()


def _find_leader_pairs(
    postings: DataFrame, similarity: JaccardThreshold, work: Workspace
) -> DataFrame:
    """Pair each set with the leaders of its rarest and most frequent prefix tokens.

    A token's leader is the set with the fewest rarer tokens: among near duplicates, the least edited one.
    """
    leader = F.min_by(
        F.struct("set_id", "size", "rest"),
        F.struct(F.col("size") - F.col("rest"), "set_id"),
    )
    token_stats = postings.groupBy("token").agg(
        leader.alias("leader"), F.count("*").alias("crowd")
    )
    leaders = work.store(
        token_stats.where("crowd > 1").select("token", "leader.*", "crowd")
    )
    candidates = (
        postings.join(_add_other_prefix(leaders), "token")
        .where(_candidate_filter(similarity))
        .where("set_id != other_set_id")
    )
    sort_keys = [
        F.struct(name, F.bitwise_not("other_set_id"))
        for name in ("rest", "other_crowd")
    ]
    selected = candidates.groupBy("set_id").agg(
        F.array([F.max_by("other_set_id", key) for key in sort_keys]).alias("picks")
    )
    return _distinct_pairs(
        selected.select("set_id", F.explode("picks").alias("other_set_id"))
    )


def compute_bitmap_signatures(tokens: pa.Array) -> pa.Array:
    """Compute an XOR bitmap per set. Each token flips one bit, so sets differ in at least as many tokens as bits."""
    word, bit = np.divmod(tokens.flatten().to_numpy() % (64 * SIGNATURE_WORDS), 64)
    words = np.zeros(len(tokens) * SIGNATURE_WORDS, np.int64)
    np.bitwise_xor.at(
        words,
        lengths_to_segment_ids(tokens.value_lengths().to_numpy()) * SIGNATURE_WORDS
        + word,
        1 << bit,
    )
    return to_lists(words.reshape(-1, SIGNATURE_WORDS))


def _count_exclusive_bits(one: str, other: str) -> Column:
    exclusive = (
        F.col(one)[word].bitwiseAND(F.bitwise_not(F.col(other)[word]))
        for word in range(SIGNATURE_WORDS)
    )
    return sum(map(F.bit_count, exclusive))


def _find_cross_group_pairs(
    postings: DataFrame,
    records: DataFrame,
    similarity: JaccardThreshold,
    work: Workspace,
) -> DataFrame:
    """Return cross-group pairs of sets that share a prefix token and pass the length, positional and bitmap filters.

    Pairs of groups are pruned first, using each group's best-case posting and the bitwise AND and OR of its
    signatures. Only the remaining pairs are expanded to their members, starting with the smaller group.
    """
    group_counts = (
        postings.groupBy("token")
        .agg(F.count_distinct("group").alias("n_groups"))
        .where("n_groups > 1")
    )
    signatures = records.select(
        "set_id",
        F.arrow_udf(compute_bitmap_signatures, "array<bigint>")("tokens").alias(
            "signature"
        ),
    )
    postings = work.store(
        postings.join(work.store(group_counts), "token").join(signatures, "set_id")
    )
    words = [F.col("signature")[word] for word in range(SIGNATURE_WORDS)]
    groups = postings.groupBy("token", "n_groups", "group").agg(
        F.min("size").alias("size"),
        F.max("size").alias("largest"),
        F.max("rest").alias("rest"),
        F.count("*").alias("n"),
        F.array(*map(F.bit_and, words)).alias("in_all"),
        F.array(*map(F.bit_or, words)).alias("in_any"),
    )
    is_smaller = F.struct("n", "group") < F.struct(
        F.col("other_n").alias("n"), F.col("other_group").alias("group")
    )
    min_distance = _count_exclusive_bits(
        "in_all", "other_in_any"
    ) + _count_exclusive_bits("other_in_all", "in_any")
    bitmap_filter = similarity.allows(
        min_distance, F.col("largest"), F.col("other_largest")
    )
    group_pairs = _pair_groups_by_token(work.store(groups)).where(
        is_smaller & _positional_filter(similarity) & bitmap_filter
    )
    group_pairs = group_pairs.select(
        "token", "group", "other_group", "other_size", "other_rest"
    )
    probe_postings = group_pairs.join(postings, ["token", "group"]).where(
        _positional_filter(similarity)
    )
    pairs = probe_postings.drop("other_size", "other_rest").join(
        _add_other_prefix(postings), ["token", "other_group"]
    )
    min_distance = _count_exclusive_bits(
        "signature", "other_signature"
    ) + _count_exclusive_bits("other_signature", "signature")
    bitmap_filter = similarity.allows(min_distance, F.col("size"), F.col("other_size"))
    return _distinct_pairs(pairs.where(_candidate_filter(similarity) & bitmap_filter))


def _pair_groups_by_token(groups: DataFrame) -> DataFrame:
    """Self-join groups on token. Repartition explicitly, since input size underestimates the quadratic output."""
    n_blocks = F.ceil(F.col("n_groups") / GROUPS_PER_BLOCK)
    n_partitions = get_shuffle_partitions(groups.sparkSession)
    own_block = F.pmod(F.xxhash64("group"), n_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    left = groups.withColumn("block", own_block).withColumn("partner_block", all_blocks)
    right = _add_other_prefix(
        groups.withColumn("block", all_blocks).withColumn("partner_block", own_block)
    )
    return left.repartition(n_partitions, *JOIN_KEYS).join(
        right.repartition(n_partitions, *JOIN_KEYS), list(JOIN_KEYS)
    )


def hamming_lower_bound(
    one: np.ndarray, other: np.ndarray, depth: int = SUFFIX_FILTER_DEPTH
) -> int:
    """Return the suffix filter's lower bound on the Hamming distance between two ascending token arrays.

    Both arrays are split at a pivot, the middle token of `one`. Tokens can only match on the same side of the pivot.
    """
    if not (depth and len(one) and len(other)):
        return abs(len(one) - len(other))
    middle = len(one) // 2
    split = int(other.searchsorted(one[middle]))
    has_pivot = int(split < len(other) and other[split] == one[middle])
    left_bound = hamming_lower_bound(one[:middle], other[:split], depth - 1)
    return (
        left_bound
        + 1
        - has_pivot
        + hamming_lower_bound(one[middle + 1 :], other[split + has_pivot :], depth - 1)
    )


def _count_overlap(one: np.ndarray, other: np.ndarray, needed: int) -> int:
    """Return the number of common tokens, or 0 if the suffix filter rules out an overlap of `needed`."""
    if hamming_lower_bound(one, other) > len(one) + len(other) - 2 * needed:
        return 0
    return np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)


def _verify(
    pairs: DataFrame, records: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Add the `jaccard` similarity of each (`one`, `other`) pair, or null if it is below the threshold."""

    def split_rows(lists: pa.ListArray) -> list[np.ndarray]:
        return np.split(lists.values.to_numpy(), lists.offsets.to_numpy())[1:-1]

    def compute_jaccard(
        tokens: pa.Array, other_tokens: pa.Array, total_sizes: pa.Array
    ) -> pa.Array:
        min_overlaps = similarity.needed_overlap(total_sizes.to_numpy())
        overlaps = np.fromiter(
            map(
                _count_overlap,
                split_rows(tokens),
                split_rows(other_tokens),
                min_overlaps,
            ),
            np.int64,
        )
        return pa.array(
            overlaps / (total_sizes.to_numpy() - overlaps), mask=overlaps < min_overlaps
        )

    joined = pairs.join(records.withColumnRenamed("set_id", "one"), "one")
    joined = joined.join(
        _add_other_prefix(records).withColumnRenamed("other_set_id", "other"), "other"
    )
    total_size = F.col("size") + F.col("other_size")
    jaccard = F.arrow_udf(compute_jaccard, "double").asNondeterministic()(
        "tokens", "other_tokens", total_size
    )
    return joined.select("one", "other", jaccard.alias("jaccard"))
