"""Measure vocabulary divergence between the sources of a language, and find each source's distinctive terms.

A *group* is the documents with the same `lang` and `source`. Nulls in these columns and in `text` are treated as empty
strings. A term is a run of letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V
terms that meet a minimum document frequency, counting duplicate rows separately. In a group with N occurrences of
vocabulary terms, a term seen `count` times has the smoothed frequency `1 + floor(10^9 * (count + 2) / (N + 2 * V))`.
The same formula applies to the language as a whole. The divergence between frequencies p and q is the triangular
discrimination, `floor((p - q)^2 / (p + q))`. All calculations use exact integer arithmetic.

Two groups are compared by a sparse merge of their sorted (term ID, count) arrays. To bound the work per task
regardless of corpus size, a vocabulary is partitioned into *blocks* and a language's sources into *bands*. Each task
cogroups the arrays of two bands for one block, and merges each unordered pair once.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tilevitals.llm.arrays import lengths_to_segment_ids, find_run_starts
from tilevitals.llm.documents import map_text_batches, sanitize_text
from tilevitals.llm.galloping import intersect_sorted
from tilevitals.llm.words import Words, byte_class
from tilevitals.operators.joins import fits_broadcast
from tilevitals.operators.ordering import first_n
from tilevitals.sources.scratch import stage

LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
FIXED_POINT_SCALE = 1000**3
PSEUDOCOUNT = 2
# Each task holds the arrays of two bands, which limits it to about half a million entries.
TERMS_PER_BLOCK = 1 << 14
SOURCES_PER_BAND = 16

GROUP_COLUMNS = ["lang", "source"]
# Merge statistics: the number of terms in both groups or in only one, and their contributions to the divergence.
SUM_COLUMNS = (
    "n_shared",
    "n_only_source",
    "n_only_other",
    "shared",
    "only_source",
    "only_other",
)
PAIR_STATS_SCHEMA = pa.schema(
    dict.fromkeys((*GROUP_COLUMNS, "other"), pa.string())
    | dict.fromkeys(("n_terms", "absent_price", *SUM_COLUMNS), pa.int64())
)


@dataclass(frozen=True)
class TermCounts:
    """Staged term counts and group statistics.

    `counts` has one row per group and vocabulary `term` occurring in it, with `count`, `term_id` and `lang_count`.
    `groups` has one row per group, with its `total` count of vocabulary terms, its index (`number`) among the
    language's `n_sources`, and the language's `n_terms`, `lang_total` and `n_blocks`.
    """

    counts: DataFrame
    groups: DataFrame

    def with_groups(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(self.groups) if fits_broadcast(self.groups) else self.groups,
            GROUP_COLUMNS,
        )


def count_terms(docs: DataFrame, min_documents: int = 10) -> TermCounts:
    """Count terms over the full text of every document in one pass. Only `text`, `lang` and `source` are read.

    Counts are aggregated before the shuffle, so a skewed source or term emits one row per task for each key. Groups
    with no vocabulary terms are still included.
    """
    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in (*GROUP_COLUMNS, "text"))
    )
    partial_counts = map_text_batches(
        texts,
        _count_batch_terms,
        "lang string, source string, term string, count bigint, n_documents bigint",
    )
    counts = partial_counts.groupBy(*GROUP_COLUMNS, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "n_documents"))
    )
    # Assign IDs after the last shuffle. Otherwise, a task retry could give two terms the same ID.
    counts = counts.repartition("lang", "term")
    term_window = Window.partitionBy("lang", "term")
    counts = counts.withColumn("serial", F.monotonically_increasing_id()).withColumns(
        {
            "n_documents": F.sum("n_documents").over(term_window),
            "lang_count": F.sum("count").over(term_window),
            "term_id": F.min("serial").over(term_window),
        }
    )
    is_first = (F.col("serial") == F.col("term_id")).alias("is_first")
    vocab_counts = counts.where(F.col("n_documents") >= min_documents)
    vocab_counts = stage(
        vocab_counts.select(
            *GROUP_COLUMNS, "term", "term_id", "count", "lang_count", is_first
        )
    )

    group_totals = vocab_counts.unionByName(
        texts.select(GROUP_COLUMNS), allowMissingColumns=True
    ).groupBy(GROUP_COLUMNS)
    group_totals = group_totals.agg(
        F.zeroifnull(F.sum("count")).alias("total"),
        F.count_if("is_first").alias("n_first"),
    )
    lang_window = Window.partitionBy("lang")
    groups = group_totals.select(
        *GROUP_COLUMNS,
        "total",
        (F.row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
        F.count("*").over(lang_window).alias("n_sources"),
        F.sum("n_first").over(lang_window).alias("n_terms"),
        F.sum("total").over(lang_window).alias("lang_total"),
    )
    n_blocks = F.floor(F.col("n_terms") / TERMS_PER_BLOCK) + 1
    return TermCounts(
        vocab_counts.drop("is_first"), stage(groups.withColumn("n_blocks", n_blocks))
    )


def compute_source_divergences(term_counts: TermCounts) -> DataFrame:
    """Return the divergence `value` and `rank` for each group and each `other` source in the same language.

    Ranks start at 1 and follow descending value, with ties broken by `other`. The value is broken down by where the
    terms occur: `shared`, `only_source`, `only_other` or `absent` from both, each with an `n_*` term count. The value
    is 0 for a language with an empty vocabulary.
    """
    band = F.floor(F.col("number") / SOURCES_PER_BAND)
    last_band = F.floor((F.col("n_sources") - 1) / SOURCES_PER_BAND)
    vectors = _build_sparse_vectors(term_counts)
    cogroup_keys = ["lang", "block", "lower", "upper"]
    lower = vectors.withColumn("lower", band).withColumn(
        "upper", F.explode(F.sequence(band, last_band))
    )
    upper = vectors.withColumn(
        "lower", F.explode(F.sequence(F.lit(0), band))
    ).withColumn("upper", band)
    # Re-alias the columns so that Spark does not treat the cogroup as an ambiguous self-join.
    block_stats = lower.groupBy(cogroup_keys).cogroup(
        upper.toDF(*upper.columns).groupBy(cogroup_keys)
    )
    block_stats = block_stats.applyInArrow(
        _compute_pair_stats, from_arrow_schema(PAIR_STATS_SCHEMA)
    )

    pairs = block_stats.groupBy(*GROUP_COLUMNS, "other", "n_terms", "absent_price").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    n_absent = (
        F.col("n_terms")
        - F.col("n_shared")
        - F.col("n_only_source")
        - F.col("n_only_other")
    )
    pairs = pairs.withColumns(
        {"n_absent": n_absent, "absent": n_absent * F.col("absent_price")}
    )
    divergence = (
        F.col("shared") + F.col("only_source") + F.col("only_other") + F.col("absent")
    )

    def orient_pair(one: str, other: str) -> Column:
        roles = {"source": one, "other": other}
        prefixes = ("", "only_", "n_only_")
        return F.struct(
            [
                F.col(prefix + roles[role]).alias(prefix + role)
                for prefix in prefixes
                for role in roles
            ]
        )

    both_directions = F.inline(
        F.array(orient_pair("source", "other"), orient_pair("other", "source"))
    )
    directed_pairs = pairs.select(
        "lang",
        both_directions,
        "shared",
        "n_shared",
        "absent",
        "n_absent",
        divergence.alias("value"),
    )
    return directed_pairs.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(GROUP_COLUMNS).orderBy(F.desc("value"), "other")
        ),
    )


def find_distinctive_terms(term_counts: TermCounts, n_terms: int = 10) -> DataFrame:
    """Return each group's top `n_terms` terms by divergence, among those more frequent in it than in its language.

    Rows have `term`, `value` and a `rank` starting at 1, with ties broken by the byte order of the terms.
    """

    def compute_frequency(count_col: str, total_col: str) -> Column:
        scaled = (F.col(count_col) + PSEUDOCOUNT).cast(
            "decimal(19)"
        ) * FIXED_POINT_SCALE
        return 1 + F.call_function(
            "div", scaled, F.col(total_col) + PSEUDOCOUNT * F.col("n_terms")
        )

    frequencies = {
        "p": compute_frequency("count", "total"),
        "q": compute_frequency("lang_count", "lang_total"),
    }
    overrepresented = (
        term_counts.with_groups(term_counts.counts)
        .withColumns(frequencies)
        .where("p > q")
    )
    scored_terms = overrepresented.select(
        *GROUP_COLUMNS, "term", F.expr("(p - q) * (p - q) div (p + q)").alias("value")
    )
    return first_n(scored_terms, [F.desc("value"), "term"], n_terms, GROUP_COLUMNS)


def audit_sources(
    docs: DataFrame, min_documents: int = 10, n_terms: int = 10
) -> DataFrame:
    """Report source divergences and distinctive terms as `lang`, `source`, `part`, `item`, `value` and `rank`.

    `item` is another source when `part` is `pair`, and a distinctive term when it is `term`. Empty input gives no rows.
    """
    term_counts = count_terms(docs, min_documents)

    def format_report(part_name: str, rows: DataFrame, item_col: str) -> DataFrame:
        return rows.select(
            *GROUP_COLUMNS,
            F.lit(part_name).alias("part"),
            F.col(item_col).alias("item"),
            "value",
            "rank",
        )

    return format_report(
        "pair", compute_source_divergences(term_counts), "other"
    ).union(format_report("term", find_distinctive_terms(term_counts, n_terms), "term"))


def _count_batch_terms(piece: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the occurrence count and document frequency of each term per group within a batch."""
    piece = piece.sort_by([(name, "ascending") for name in GROUP_COLUMNS])
    lang_ids, source_ids = (
        piece[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP_COLUMNS
    )
    group_ids = lang_ids * len(piece) + source_ids
    words = Words.of(piece["text"], LETTERS)
    terms = words.strings().dictionary_encode()
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) * len(
        piece
    ) + lengths_to_segment_ids(words.counts)
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    term_ids, doc_indices = np.divmod(term_doc_keys, len(piece))
    starts = np.union1d(
        find_run_starts(term_ids), find_run_starts(group_ids[doc_indices])
    )
    columns = {name: piece[name].take(doc_indices[starts]) for name in GROUP_COLUMNS}
    columns["term"] = terms.dictionary.take(term_ids[starts]).cast(pa.string())
    return pa.record_batch(
        columns
        | {
            "count": np.add.reduceat(counts, starts),
            "n_documents": np.diff(starts, append=len(counts)),
        }
    )


def _build_sparse_vectors(term_counts: TermCounts) -> DataFrame:
    """Build `term_ids` and `counts` arrays for every group and block, empty if the group has no terms in the block."""
    block = F.pmod(F.xxhash64("term_id"), F.col("n_blocks")).alias("block")
    entries = term_counts.with_groups(term_counts.counts).select(
        *GROUP_COLUMNS, block, F.struct("term_id", "count").alias("entry")
    )
    blocks = term_counts.groups.select(
        *GROUP_COLUMNS,
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"),
    )
    vectors = entries.unionByName(blocks, allowMissingColumns=True).groupBy(
        *GROUP_COLUMNS, "block"
    )
    vectors = term_counts.with_groups(
        vectors.agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    array_columns = F.col("entries.term_id").alias("term_ids"), F.col(
        "entries.count"
    ).alias("counts")
    return stage(
        vectors.select(
            *GROUP_COLUMNS,
            "block",
            "number",
            "n_sources",
            "n_terms",
            "total",
            *array_columns,
        )
    )


def counts_to_frequencies(counts: np.ndarray, denominator: int) -> np.ndarray:
    """Convert counts to smoothed frequencies by base-1000 long division, exact for denominators up to 9 * 10^15."""
    quotients = np.zeros_like(counts)
    remainders = counts + PSEUDOCOUNT
    for _ in range(3):
        digits, remainders = np.divmod(1000 * remainders, denominator)
        quotients = 1000 * quotients + digits
    return 1 + quotients


class _SparseVector(NamedTuple):
    """A group's smoothed term frequencies (`shares`) within a block. Missing terms have the frequency `floor`."""

    number: int
    source: str
    term_ids: np.ndarray
    shares: np.ndarray
    floor: np.int64


def _vectors(table: pa.Table) -> list[_SparseVector]:
    vectors = []
    metadata_rows = table.select(["number", "source", "n_terms", "total"]).to_pylist()
    for row, term_ids, counts in zip(metadata_rows, table["term_ids"], table["counts"]):
        denominator = max(1, row["total"] + PSEUDOCOUNT * row["n_terms"])
        frequencies = counts_to_frequencies(
            np.append(counts.values.to_numpy(), 0), denominator
        )
        vectors.append(
            _SparseVector(
                row["number"],
                row["source"],
                term_ids.values.to_numpy(),
                frequencies[:-1],
                frequencies[-1],
            )
        )
    return vectors


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> int:
    return int(np.sum((p - q) ** 2 // (p + q)))


def _merge(one: _SparseVector, other: _SparseVector) -> tuple[int, ...]:
    """Compute the `SUM_COLUMNS` values for two groups within a block."""
    one_indices, other_indices = intersect_sorted(one.term_ids, other.term_ids)
    only_one = np.delete(one.shares, one_indices)
    only_other = np.delete(other.shares, other_indices)
    unmatched_divergences = _triangular_discrimination(
        only_one, other.floor
    ), _triangular_discrimination(one.floor, only_other)
    return (
        len(one_indices),
        len(only_one),
        len(only_other),
        _triangular_discrimination(
            one.shares[one_indices], other.shares[other_indices]
        ),
        *unmatched_divergences,
    )


def _compute_pair_stats(lower: pa.Table, upper: pa.Table) -> pa.Table:
    lang = lower["lang"][0].as_py()
    n_terms = lower["n_terms"][0].as_py()
    upper_vectors = _vectors(upper)
    rows = [
        (
            lang,
            one.source,
            other.source,
            n_terms,
            _triangular_discrimination(one.floor, other.floor),
            *_merge(one, other),
        )
        for one in _vectors(lower)
        for other in upper_vectors
        if one.number < other.number
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(PAIR_STATS_SCHEMA)))
