"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are indexed in a generalised suffix automaton, which is broadcast. Documents are scanned
map-side, without a shuffle. At each word, the automaton reports the longest match with any item that ends there.

A benchmark too large to broadcast is sharded, and the documents are read twice regardless of the number of shards.
The first pass extracts candidate excerpts and routes each to the shards that share a word window with it. Shard
automata are built on the executors, and the leaks they find are stored by text digest. The second pass joins the leaks
back to the documents and removes the matching spans.
"""

import math
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tilevitals.functions.columns import literal_array
from tilevitals.llm.arrays import KeySet, mix64
from tilevitals.llm.documents import (
    unique_column_name,
    map_text_batches,
    apply_text_udf,
    pieces,
    share,
    sanitize_text,
    with_struct_fields,
)
from tilevitals.llm.suffix_automaton import ROOT, SuffixAutomaton
from tilevitals.llm.window_screen import EXCERPT_SCHEMA, WindowScreen, item_windows
from tilevitals.llm.words import ALPHANUMERIC, Words
from tilevitals.llm.workspace import Workspace
from tilevitals.operators.joins import broadcast_if_small, fits_broadcast
from tilevitals.sources.scratch import stage

# An automaton over this many characters uses about 40 MB per task. Larger benchmarks are sharded.
CHARS_PER_AUTOMATON = 4_000_000
# A shard that receives more excerpt bytes than this is salted across multiple tasks.
EXCERPT_BYTES_PER_TASK = 64 << 20

FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, spans array<struct<start: bigint, end: bigint>>, "
    "item_ids array<string>, clean_text string, still_leaks boolean"
)
EXCERPT_LEAKS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "longest_match": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for counting a match as a leak: `words` consecutive words, or an `item_coverage` fraction of the item."""

    words: int = 10
    item_coverage: float = 1.0

    def window(self, item_length: int) -> int:
        return max(
            1, min(self.words, item_length, math.ceil(self.item_coverage * item_length))
        )


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first.astype(np.uint64) << 32 | second.astype(np.uint64))


class ItemIndex:
    """Suffix automaton over benchmark items. Each window's state has a *mark* that records its width and items."""

    def __init__(
        self, item_ids: Sequence[str], texts: pa.Array, thresholds: LeakThresholds
    ) -> None:
        words = Words.of(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        sequences = [
            token_ids[start:end].tolist()
            for start, end in zip(words.first, words.first[1:])
        ]
        self.item_ids = item_ids
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(sequences)
        self._pairs = KeySet(_hash_pairs(token_ids[:-1], token_ids[1:]))
        widths = np.array(
            [thresholds.window(len(sequence)) for sequence in sequences], np.int64
        )
        self._shortest_window = np.full(len(self.vocabulary), widths.max(initial=0))
        np.minimum.at(self._shortest_window, token_ids, np.repeat(widths, words.counts))

        items_by_mark = defaultdict(list)
        for item, (sequence, width) in enumerate(zip(sequences, widths.tolist())):
            for state in set(self.automaton.windows(sequence, width)):
                items_by_mark[state, width].append(item)
        marks = sorted(items_by_mark)
        n_states = len(self.automaton.link)
        self._first_mark = array(
            "i", np.searchsorted([state for state, _ in marks], np.arange(n_states + 1))
        )
        self._widths = array("i", (width for _, width in marks))
        self._first_item = array(
            "i", accumulate((len(items_by_mark[mark]) for mark in marks), initial=0)
        )
        self._items = array(
            "i", (item for mark in marks for item in items_by_mark[mark])
        )
        self._marked_suffix = array("i", [ROOT]) * n_states
        for state in np.argsort(self.automaton.longest)[1:].tolist():
            link = self.automaton.link[state]
            is_marked = self._first_mark[link] < self._first_mark[link + 1]
            self._marked_suffix[state] = (
                link if is_marked else self._marked_suffix[link]
            )

    def items_of(self, marks: Iterable[int]) -> set[str]:
        item_lists = (
            self._items[self._first_item[mark] : self._first_item[mark + 1]]
            for mark in marks
        )
        return {self.item_ids[item] for items in item_lists for item in items}

    def _stretches(
        self, words: Words, token_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each word range that may contain a window. No match crosses ranges."""
        positions = np.flatnonzero(token_ids >= 0)
        known_ids = token_ids[positions]
        is_run_start = np.ones(len(positions), bool)
        is_text_start = np.zeros(len(token_ids) + 1, bool)
        is_text_start[words.first] = True
        adjacent = np.flatnonzero(
            (np.diff(positions) == 1) & ~is_text_start[positions[1:]]
        )
        is_run_start[
            1
            + adjacent[
                self._pairs.find(
                    _hash_pairs(known_ids[adjacent], known_ids[adjacent + 1])
                )[0]
            ]
        ] = False
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(positions))
        is_candidate = run_lengths >= np.minimum.reduceat(
            self._shortest_window[known_ids], run_starts
        )
        starts = positions[run_starts[is_candidate]]
        return zip(
            words.text_of(starts).tolist(),
            starts.tolist(),
            (starts + run_lengths[is_candidate]).tolist(),
        )

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, start word, end word, mark, current match length) for every occurrence of a window."""
        token_ids = words.numbers_in(self.vocabulary)
        for text_idx, start, stop in self._stretches(words, token_ids):
            matches = self.automaton.stream(token_ids[start:stop].tolist())
            for end, (state, length) in enumerate(
                matches, start - int(words.first[text_idx]) + 1
            ):
                while state != ROOT:
                    for mark in range(
                        self._first_mark[state], self._first_mark[state + 1]
                    ):
                        if self._widths[mark] <= length:
                            yield text_idx, end - self._widths[mark], end, mark, length
                    state = self._marked_suffix[state]


@dataclass(frozen=True)
class _BenchmarkShards:
    """The staged `items` and `windows` of a large benchmark, sharded by the `part` column."""

    items: DataFrame
    windows: DataFrame
    screen: Broadcast[WindowScreen]
    limits: LeakThresholds


@dataclass(frozen=True)
class BenchmarkIndex:
    """A broadcast index of all items. For a sharded benchmark, the index is empty and `parts` holds the shards."""

    index: Broadcast[ItemIndex]
    parts: _BenchmarkShards | None = None


def index_benchmark(
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_chars: int = CHARS_PER_AUTOMATON,
) -> BenchmarkIndex:
    """Index a DataFrame of `item_id` and `text`. Above `max_chars` characters, split it into shards of about that size.

    IDs are cast to strings, and a null ID becomes the empty string. Items without words never match.
    """
    spark = items.sparkSession
    items = items.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 0) / max_chars
    )
    if n_shards <= 1:
        return BenchmarkIndex(share(spark, _index(items.toArrow(), thresholds)))
    items = stage(
        items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)))
    )
    windows = stage(item_windows(items, thresholds.window))
    shards = _BenchmarkShards(
        items, windows, share(spark, WindowScreen.of(windows)), thresholds
    )
    return BenchmarkIndex(
        share(spark, ItemIndex([], pa.array([], pa.string()), thresholds)), shards
    )


def _index(items: pa.Table, thresholds: LeakThresholds) -> ItemIndex:
    return ItemIndex(
        items["item_id"].to_pylist(), items["text"].combine_chunks(), thresholds
    )


def find_leaks(docs: DataFrame, benchmark: BenchmarkIndex) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A null text has no words.

    - `n_words`, `n_hit`: the total and leaked word counts. `contaminated` is true if `n_hit` is positive.
    - `spans`: the leaks as zero-based, end-exclusive word ranges, merged where they overlap or are adjacent.
    - `longest_match`: the longest run of words that a leak shares with a single item, or 0.
    - `item_ids`: the distinct IDs of the leaked items, sorted by code point.
    - `clean_text`: the text with the spans removed, or null if there are none.
    """
    docs, findings_col = _scan(docs, benchmark)
    findings = (
        F.col(findings_col)
        .dropFields("still_leaks")
        .withField("contaminated", F.col(findings_col)["n_hit"] > 0)
    )
    return with_struct_fields(docs, findings).drop(findings_col)


def remove_leaks(
    docs: DataFrame, benchmark: BenchmarkIndex, max_coverage: float = 0.5
) -> DataFrame:
    """Remove leaked spans from `text`, and recompute `n_chars` for the modified rows if that column exists.

    A document is dropped if leaks cover more than `max_coverage` of its words, or if joining the text around a removed
    span creates a new leak. Rows without leaks, including null and blank texts, are unchanged.
    """
    docs, findings_col = _scan(docs, benchmark)
    findings = F.col(findings_col)
    clean_text = F.col(findings_col)["clean_text"]
    filtered_docs = docs.where(
        (findings["n_hit"] <= max_coverage * findings["n_words"])
        & ~findings["still_leaks"]
    )
    # Only a sharded benchmark needs a rescan: a single automaton has already checked the cleaned texts.
    if benchmark.parts:
        filtered_docs = stage(filtered_docs)
        join_key = unique_column_name()
        residual_leaks = _find_leaks_by_digest(
            filtered_docs.select(clean_text.alias("text")).dropna(), benchmark.parts
        )
        leaked_digests = broadcast_if_small(
            residual_leaks.select(F.col("digest").alias(join_key))
        )
        filtered_docs = filtered_docs.join(
            leaked_digests, _hash_text(clean_text) == F.col(join_key), "left_anti"
        )
    updates = {"text": F.coalesce(clean_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(clean_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return filtered_docs.withColumns(updates).drop(findings_col)


def _scan(docs: DataFrame, benchmark: BenchmarkIndex) -> tuple[DataFrame, str]:
    """Add a `FINDINGS_SCHEMA` struct column, and return the DataFrame and the column's name.

    First-pass leaks are broadcast if their total number of spans and item IDs is small enough.
    """
    findings_col = unique_column_name()
    if not benchmark.parts:
        return (
            docs.withColumn(findings_col, _search_index(benchmark.index)),
            findings_col,
        )
    leaks = _find_leaks_by_digest(docs, benchmark.parts)
    join_key = unique_column_name()
    entries = leaks.select(
        F.explode(
            F.array_repeat(F.lit(0), F.size("found.spans") + F.size("found.item_ids"))
        )
    )
    prior_leaks = F.broadcast(leaks) if fits_broadcast(entries) else leaks
    docs = docs.join(
        prior_leaks.toDF(join_key, findings_col),
        _hash_text(sanitize_text()) == F.col(join_key),
        "left",
    ).drop(join_key)
    return (
        docs.withColumn(
            findings_col, _search_index(benchmark.index, F.col(findings_col))
        ),
        findings_col,
    )


def _hash_text(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _search_index(index: Broadcast[ItemIndex], *prior_leaks: Column) -> Column:
    return apply_text_udf(
        lambda *columns: _compute_findings(index.value, *columns),
        FINDINGS_SCHEMA,
        sanitize_text(),
        *prior_leaks,
    )


def _find_leaks_by_digest(docs: DataFrame, shards: _BenchmarkShards) -> DataFrame:
    """Return the `digest` and leaks (`found`) of each distinct contaminated text, deduplicating before the search."""
    prefilter = shards.screen
    excerpt_keys = ["digest", "first_word"]
    texts = docs.select(sanitize_text().alias("text"))
    list_aggs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    leaks_agg = F.struct(*list_aggs, F.max("longest_match").alias("longest_match"))
    with Workspace(docs.sparkSession) as workspace:
        excerpts = map_text_batches(
            texts, lambda batch: prefilter.value.excerpts(batch["text"]), EXCERPT_SCHEMA
        )
        excerpts = workspace.store(excerpts.distinct())
        window_matches = excerpts.select(
            *excerpt_keys, F.explode("hashes").alias("hash")
        ).join(shards.windows, "hash")
        routed = workspace.store(
            excerpts.drop("hashes").join(
                window_matches.select(*excerpt_keys, "part").distinct(), excerpt_keys
            )
        )
        return workspace.result(
            _search_shards(routed, shards)
            .groupBy("digest")
            .agg(leaks_agg.alias("found"))
        )


def _search_shards(excerpts: DataFrame, shards: _BenchmarkShards) -> DataFrame:
    """Cogroup each shard's items with its excerpts and search for leaks. Shards without excerpts are never indexed."""
    thresholds = shards.limits
    bytes_by_shard = dict(
        excerpts.groupBy("part").agg(F.sum(F.octet_length("text"))).collect()
    )
    n_tasks = [
        math.ceil(bytes_by_shard.get(shard, 0) / EXCERPT_BYTES_PER_TASK)
        for shard in range(max(bytes_by_shard, default=0) + 1)
    ]
    n_salts = F.get(literal_array(n_tasks, "int"), F.col("part").cast("int"))
    items = shards.items.where(n_salts > 0).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    excerpts = excerpts.withColumn(
        "salt", F.pmod(F.hash("digest", "first_word"), n_salts)
    )

    def search_shard(shard_items: pa.Table, shard_excerpts: pa.Table) -> pa.Table:
        index, leaks = _index(shard_items, thresholds), []
        for chunk in (
            batch[chunk_slice]
            for batch in shard_excerpts.to_batches()
            for chunk_slice in pieces(batch["text"])
        ):
            _, _, longest_match, spans, item_ids, *_ = _compute_findings(
                index, chunk["text"]
            )
            excerpt_keys = zip(
                chunk["digest"].to_pylist(), chunk["first_word"].to_pylist()
            )
            for (digest, offset), excerpt_spans, *other_fields in zip(
                excerpt_keys, spans, item_ids, longest_match
            ):
                if excerpt_spans:
                    leaks.append(
                        (
                            digest,
                            [
                                (offset + start, offset + end)
                                for start, end in excerpt_spans
                            ],
                            *other_fields,
                        )
                    )
        return pa.Table.from_struct_array(
            pa.array(leaks, pa.struct(EXCERPT_LEAKS_SCHEMA))
        )

    cogrouped = items.groupBy("part", "salt").cogroup(excerpts.groupBy("part", "salt"))
    return cogrouped.applyInArrow(search_shard, from_arrow_schema(EXCERPT_LEAKS_SCHEMA))


def _compute_findings(
    index: ItemIndex, texts: pa.Array, prior_leaks: pa.StructArray | None = None
) -> list:
    words = Words.of(texts, ALPHANUMERIC)
    windows = defaultdict(list)
    marks = defaultdict(set)
    prior_item_ids = defaultdict(set)
    longest_match = [0] * len(texts)
    for text_idx, prior in enumerate(
        [] if prior_leaks is None else prior_leaks.to_pylist()
    ):
        if prior:
            windows[text_idx] = [
                (span["start"], span["end"]) for span in prior["spans"]
            ]
            prior_item_ids[text_idx], longest_match[text_idx] = (
                set(prior["item_ids"]),
                prior["longest_match"],
            )
    for text_idx, start, end, mark, length in index.occurrences(words):
        windows[text_idx].append((start, end))
        marks[text_idx].add(mark)
        longest_match[text_idx] = max(longest_match[text_idx], length)

    n_hit, spans, item_ids, clean_texts = (
        [default] * len(texts) for default in (0, [], [], None)
    )
    for text_idx, text_windows in windows.items():
        spans[text_idx] = _merge_windows(text_windows)
        n_hit[text_idx] = sum(end - start for start, end in spans[text_idx])
        item_ids[text_idx] = sorted(
            prior_item_ids[text_idx] | index.items_of(marks[text_idx])
        )
        clean_texts[text_idx] = _remove_spans(
            texts[text_idx].as_py().encode(), spans[text_idx], words, text_idx
        )
    still_leaks = np.zeros(len(texts), bool)
    for text_idx, *_ in index.occurrences(
        Words.of(pa.array(clean_texts, pa.string()).fill_null(""), ALPHANUMERIC)
    ):
        still_leaks[text_idx] = True
    return [
        words.counts,
        n_hit,
        longest_match,
        spans,
        item_ids,
        clean_texts,
        still_leaks,
    ]


def _merge_windows(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted(windows):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _remove_spans(
    original: bytes, spans: list[tuple[int, int]], words: Words, text_idx: int
) -> str:
    """Return the text with each span removed, from the start of its first word to the end of its last."""
    first_words, last_words = (np.array(spans) + words.first[text_idx] - [0, 1]).T
    byte_offsets = (
        np.column_stack([words.starts[first_words], words.ends[last_words]]).ravel()
        - words.text_starts[text_idx]
    )
    bounds = [0, *byte_offsets.tolist(), len(original)]
    return b"".join(
        original[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).decode()
