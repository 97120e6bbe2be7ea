"""Two-pass exact deduplication using a Bloom filter.

The first pass builds a filter of the hashes that may repeat. In the second, a row whose hash is not in the filter is
guaranteed to be unique and skips the shuffle. Only the remaining *candidates* are shuffled. They are compared by
SHA-256 digest, so false positives from the filter never affect the result.

Texts are compared with A-Z lowercased, and a null text equals an empty one. Among duplicates, the row with the largest
`doc_id` is kept, with null treated as the smallest ID. If several rows have that ID, only one of them is kept.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.llm.documents import document_id, sanitize_text
from tilevitals.llm.repeat_filter import MAX_FILTER_BYTES, build_duplicate_filter
from tilevitals.sources.scratch import stage

# A group is hot if its size exceeds both MIN_HOT_ROWS and total rows / MAX_HOT_GROUPS, which caps the number of hot groups.
MIN_HOT_ROWS = 100
MAX_HOT_GROUPS = 100_000


def _hash_lowercase_text() -> Column:
    return F.unhex(
        F.sha2(F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase), 256)
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the retained row's ID), `group_size`, `kept` and `text_sha256` for each input row.

    Other columns are ignored. Texts of any length are read once, and both passes run over their staged digests.
    Groups are aggregated before the shuffle. Hot groups use a broadcast join, so their rows are never shuffled.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64("digest")
    row_id = F.monotonically_increasing_id().alias("serial")
    digests = stage(
        docs.select(
            document_id().alias("doc_id"),
            _hash_lowercase_text().alias("digest"),
            row_id,
        )
    )
    n_rows = digests.count()
    is_candidate = build_duplicate_filter(
        digests, text_hash, n_rows, max_filter_bytes
    ).may_repeat(spark, text_hash)
    candidates = stage(digests.where(is_candidate))
    row_key = F.struct("doc_id", "serial")

    groups = candidates.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max(row_key).alias("winner")
    )
    groups = stage(groups.where(F.col("group_size") > 1))
    hot_groups = F.broadcast(
        groups.where(F.col("group_size") > max(MIN_HOT_ROWS, n_rows // MAX_HOT_GROUPS))
    )
    non_hot_candidates = candidates.join(hot_groups, "digest", "left_anti").join(
        groups, "digest", "left"
    )
    joined_candidates = candidates.join(hot_groups, "digest").unionByName(
        non_hot_candidates
    )

    retained_key = F.coalesce("winner", row_key)
    return joined_candidates.unionByName(
        digests.where(~is_candidate), allowMissingColumns=True
    ).select(
        "doc_id",
        retained_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (retained_key["serial"] == F.col("serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate documents by text, preserving all columns. Each task shuffles one row per distinct candidate text."""
    text_hash = F.xxhash64(_hash_lowercase_text())
    is_candidate = build_duplicate_filter(
        docs, text_hash, docs.count(), max_filter_bytes
    ).may_repeat(docs.sparkSession, text_hash)
    candidates = docs.where(is_candidate).select(
        _hash_lowercase_text().alias("digest"),
        F.struct(document_id()).alias("rank"),
        F.struct("*").alias("row"),
    )
    deduplicated = candidates.groupBy("digest").agg(
        F.max_by("row", "rank").alias("row")
    )
    return docs.where(~is_candidate).union(deduplicated.select("row.*"))
