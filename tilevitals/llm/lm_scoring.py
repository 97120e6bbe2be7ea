"""Score documents against a target corpus by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are estimated, one on the target documents and one on all documents (the background). Both use the
full corpus vocabulary and the same smoothing (MacKay and Peto, 1995):

    P(w | v) = (count(v, w) + prior * P(w)) / (count(v) + prior)
    P(w) = (count(w) + pseudocount) / (tokens + pseudocount * words)

A boundary token ends each text and is the context of its first word. When a target text is scored, all its own
occurrences are subtracted from each target `count` (leave-one-out), so it gains nothing from being in the target,
however repetitive it is. The background includes all texts equally and leaves out only the token being scored.

The models grow with the corpus and are never collected. Instead, all occurrences of a word are shuffled to one bucket,
where they are both counted and scored. Only hot words and bigrams, which would skew the buckets, are pre-aggregated;
their counts are broadcast and their occurrences spread across all buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.llm.arrays import (
    GOLDEN_GAMMA,
    KeySet,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
    mix64,
)
from tilevitals.llm.documents import document_id, map_text_batches, share, sanitize_text
from tilevitals.llm.parcels import (
    ColumnArrays,
    BatchCodec,
    assign_buckets,
    concatenate,
    choose_num_buckets,
)
from tilevitals.llm.words import NOT_SPACE, Words
from tilevitals.llm.workspace import Workspace

BOUNDARY_KEY = GOLDEN_GAMMA

# An n-gram is hot if its count exceeds both MIN_HOT_COUNT and 1 / MAX_HOT_KEYS of all tokens, so each n-gram order
# has fewer than MAX_HOT_KEYS hot keys.
MIN_HOT_COUNT = 20_000
MAX_HOT_KEYS = 1 << 20

# Each token is shuffled as two 32-bit tags, one for its word and one for its bigram. A tag is the index of a hot
# n-gram, or otherwise a hash of at least MAX_HOT_KEYS. Two rare words in a bucket collide, and so share a count, about
# once in 10,000 words. Each text emits each distinct bigram once, with its own counts of that bigram and word.
TOKEN_CODEC = BatchCodec(
    tags=np.uint64,
    own_pairs=np.uint32,
    own_words=np.uint32,
    in_target=np.uint8,
    doc_id=np.int64,
)
LOSS_CODEC = BatchCodec(
    doc_id=np.int64,
    n_tokens=np.uint32,
    target_bits=np.float32,
    background_bits=np.float32,
)
COUNTS_SCHEMA = "key bigint, background bigint, target bigint"


@dataclass(frozen=True)
class Smoothing:
    prior: float = 100.0
    pseudocount: float = 0.5


@dataclass(frozen=True)
class _HotCounts:
    keys: KeySet
    background: np.ndarray
    target: np.ndarray

    @classmethod
    def collect(cls, counts: DataFrame, threshold: float) -> "_HotCounts":
        table = counts.where(F.col("background") > threshold).toArrow()
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return cls(
            KeySet(keys),
            table["background"].to_numpy()[order],
            table["target"].to_numpy()[order],
        )

    def tags(self, keys: np.ndarray) -> np.ndarray:
        tags = ((keys >> 32) * np.uint64((1 << 32) - MAX_HOT_KEYS) >> 32) + MAX_HOT_KEYS
        positions, hot_indices = self.keys.find(keys)
        tags[positions] = hot_indices
        return tags

    def complete(
        self, tags: np.ndarray, background: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Return corpus-wide background and target counts by replacing the bucket-local counts of hot n-grams."""
        counts = np.array([background, target])
        hot_positions = np.flatnonzero(tags < MAX_HOT_KEYS)
        counts[:, hot_positions] = (
            self.background[tags[hot_positions]],
            self.target[tags[hot_positions]],
        )
        return counts


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus-wide statistics for both models, broadcast to every task."""

    n_words: int
    n_background: int
    n_target: int
    words: _HotCounts
    pairs: _HotCounts


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Return one row per `doc_id` with only `n_tokens`, `target_entropy`, `background_entropy` and `score`.

    Entropies are in bits per token and the score is their difference. Lower scores mean more similar to the documents
    where `in_target` is true (null counts as false). To score against an external corpus, add its rows to `docs`.

    Text is split on ASCII whitespace, so markup and symbols count as words, and A to Z are lowercased. A null or blank
    text consists of just the boundary token. Without target documents the target model is uniform. Rows that share a
    `doc_id` are separate texts with one combined score; rows with a null `doc_id` are dropped.
    """
    texts = docs.select(
        document_id().alias("doc_id"),
        sanitize_text().alias("text"),
        in_target.eqNullSafe(True).alias("in_target"),
    ).where(F.col("doc_id").isNotNull())
    stats = _compute_corpus_stats(texts)
    n_buckets = choose_num_buckets(docs.sparkSession, stats.n_background)
    broadcast_stats = share(docs.sparkSession, stats)

    def partition_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, bigrams, lengths = _hash_tokens(batch["text"])
        text_ids = lengths_to_segment_ids(lengths)
        digests = np.add.reduceat(bigrams, lengths_to_offsets(lengths)[:-1])
        text_keys = mix64(text_ids.view(np.uint64))
        (_, word_freqs), (unique_idx, bigram_freqs) = _count_occurrences(
            words + text_keys
        ), _count_occurrences(bigrams + text_keys)
        words = words[unique_idx]
        bigrams = bigrams[unique_idx]
        text_ids = text_ids[unique_idx]
        word_tags = broadcast_stats.value.words.tags(words)
        bigram_tags = broadcast_stats.value.pairs.tags(bigrams)
        doc_ids = batch["doc_id"].to_numpy()[text_ids]
        salt = digests[text_ids] + doc_ids.view(np.uint64)
        bucket_keys = np.where(
            word_tags >= MAX_HOT_KEYS,
            words,
            np.where(bigram_tags >= MAX_HOT_KEYS, bigrams, salt),
        )
        return TOKEN_CODEC.pack(
            assign_buckets(bucket_keys, n_buckets),
            tags=word_tags << 32 | bigram_tags,
            own_pairs=bigram_freqs[unique_idx],
            own_words=word_freqs[unique_idx],
            in_target=_target_token_mask(batch, lengths)[unique_idx],
            doc_id=doc_ids,
        )

    def score_bucket(_: int, chunks: Iterator[ColumnArrays]) -> pa.RecordBatch:
        losses = _compute_losses(
            concatenate(list(chunks)), broadcast_stats.value, smoothing
        )
        return LOSS_CODEC.pack(assign_buckets(losses["doc_id"], n_buckets), **losses)

    totals = LOSS_CODEC.sum_by_document(
        TOKEN_CODEC.deliver(
            map_text_batches(texts, partition_tokens, TOKEN_CODEC.schema),
            score_bucket,
            LOSS_CODEC.schema,
        )
    )
    target, background = (
        F.col(f"{model}_bits") / F.col("n_tokens") for model in ("target", "background")
    )
    return totals.select(
        "doc_id",
        "n_tokens",
        target.alias("target_entropy"),
        background.alias("background_entropy"),
        (target - background).alias("score"),
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash, the hash of the bigram ending at that token, and the token count per text."""
    tokenized = Words.of(texts, NOT_SPACE)
    words = np.insert(tokenized.hashes(), tokenized.first[1:], BOUNDARY_KEY)
    return words, mix64(np.roll(words, 1) * GOLDEN_GAMMA + words), tokenized.counts + 1


def _count_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one position per distinct key, in ascending order, and the frequency of the key at every position."""
    order = np.argsort(keys)
    counts = np.empty(len(keys), np.uint32)
    starts = find_run_starts(keys[order])
    lengths = np.diff(starts, append=len(keys))
    counts[order] = np.repeat(lengths, lengths)
    return np.sort(order[starts]), counts


def _target_token_mask(batch: pa.RecordBatch, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(batch["in_target"].to_numpy(zero_copy_only=False), lengths)


def _count_keys(keys: np.ndarray, in_target: np.ndarray) -> pa.RecordBatch:
    unique_keys, background = np.unique(keys, return_counts=True)
    target_keys, counts = np.unique(keys[in_target], return_counts=True)
    target = np.zeros_like(background)
    target[unique_keys.searchsorted(target_keys)] = counts
    return pa.record_batch(
        {"key": unique_keys.view(np.int64), "background": background, "target": target}
    )


def _merge_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("key").agg(
        F.sum("background").alias("background"), F.sum("target").alias("target")
    )


def _compute_corpus_stats(texts: DataFrame) -> _CorpusStats:
    """Count all words, then count the bigrams made of two hot words, since no other bigram can be hot."""

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, _, lengths = _hash_tokens(batch["text"])
        return _count_keys(words, _target_token_mask(batch, lengths))

    with Workspace(texts.sparkSession) as work:
        vocabulary = work.store(
            _merge_counts(map_text_batches(texts, count_words, COUNTS_SCHEMA))
        )
        sizes = [
            size or 0
            for size in vocabulary.agg(
                F.count("*"), F.sum("background"), F.sum("target")
            ).first()
        ]
        hot_threshold = max(MIN_HOT_COUNT, sizes[1] / MAX_HOT_KEYS)
        hot_words = _HotCounts.collect(vocabulary, hot_threshold)
        hot_keys = share(texts.sparkSession, hot_words.keys)

        def count_bigrams(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, bigrams, lengths = _hash_tokens(batch["text"])
            is_hot = np.zeros(len(words), bool)
            is_hot[hot_keys.value.find(words)[0]] = True
            both_hot = is_hot & np.roll(is_hot, 1)
            return _count_keys(
                bigrams[both_hot], _target_token_mask(batch, lengths)[both_hot]
            )

        hot_bigrams = _HotCounts.collect(
            _merge_counts(map_text_batches(texts, count_bigrams, COUNTS_SCHEMA)),
            hot_threshold,
        )
        return _CorpusStats(*sizes, hot_words, hot_bigrams)


def _compute_losses(
    tokens: ColumnArrays, stats: _CorpusStats, smoothing: Smoothing
) -> ColumnArrays:
    """Count a bucket's tokens and sum their losses by document.

    Each token's loss combines its own numerator with the next token's denominator, since both depend on its word.
    """
    order = np.argsort(tokens["tags"]).astype(np.int32)
    bigram_starts = find_run_starts(tokens["tags"][order])
    tags = tokens["tags"][order[bigram_starts]]
    bigram_repeats = np.diff(bigram_starts, append=len(order)).astype(np.int32)
    bigram_freqs, word_freqs, is_target = (
        tokens[name][order] for name in ("own_pairs", "own_words", "in_target")
    )
    local_bigram_counts = [
        np.add.reduceat(counts, bigram_starts, dtype=np.int64)
        for counts in (bigram_freqs, bigram_freqs * is_target)
    ]
    word_starts = find_run_starts(tags >> 32)
    local_word_counts = (
        np.add.reduceat(counts, word_starts) for counts in local_bigram_counts
    )
    word_counts = stats.words.complete(tags[word_starts] >> 32, *local_word_counts)
    bigram_counts = stats.pairs.complete(tags.astype(np.uint32), *local_bigram_counts)
    word_repeats = np.diff(bigram_starts[word_starts], append=len(order))
    doc_starts = find_run_starts(tokens["doc_id"])

    def compute_log_loss(
        model: int,
        n_tokens: int,
        held_out_words: np.ndarray | int,
        held_out_bigrams: np.ndarray | int,
    ) -> np.ndarray:
        word_count = (
            np.repeat(word_counts[model], word_repeats) - held_out_words
        ).astype(np.float32)
        bigram_count = (
            np.repeat(bigram_counts[model], bigram_repeats) - held_out_bigrams
        ).astype(np.float32)
        bigram_count += (word_count + smoothing.pseudocount) * (
            smoothing.prior / (n_tokens + smoothing.pseudocount * stats.n_words)
        )
        loss = np.empty_like(bigram_count)
        loss[order] = bigram_freqs.astype(np.float32) * np.log2(
            (word_count + smoothing.prior) / bigram_count
        )
        return np.add.reduceat(loss, doc_starts)

    return {
        "doc_id": tokens["doc_id"][doc_starts],
        "n_tokens": np.add.reduceat(tokens["own_pairs"], doc_starts),
        "background_bits": compute_log_loss(0, stats.n_background, 1, 1),
        "target_bits": compute_log_loss(
            1, stats.n_target, is_target * word_freqs, is_target * bigram_freqs
        ),
    }
