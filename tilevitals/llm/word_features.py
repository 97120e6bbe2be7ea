"""Input features for the toxicity network: a character-level and a word-level embedding for each word.

Frequent words, and the words and character n-grams associated with toxic texts, get dedicated embeddings. All other
words, and all character trigrams, use feature hashing into a shared set of embeddings.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, starmap

import numpy as np
import pyarrow as pa

from tilevitals.llm.arrays import KeySet, lengths_to_offsets, concat_ranges, mix64
from tilevitals.llm.documents import pieces
from tilevitals.llm.parcels import ColumnArrays, fold
from tilevitals.llm.words import ALPHANUMERIC, Words, leading_bytes

# N-gram lengths in bytes, including the boundary markers before and after the word.
GRAM_LENGTHS = (4, 5, 6, 7)
HASHED_LENGTHS = (3,)
GRAMS_PER_STEP = 1 << 18
MIN_EVIDENCE = 2.0
# Smoothing pseudo-count: a feature's odds are shrunk as if it had this many extra observations at the base toxic rate.
PRIOR_COUNT = 4


@dataclass(frozen=True)
class Spellings:
    """Texts dictionary-encoded as indices into their `distinct` words. Text `t` is `tokens[first[t]:first[t + 1]]`."""

    distinct: Words
    tokens: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spellings":
        strings = [pa.array([], pa.large_string())]
        counts = [np.zeros(0, np.int64)]
        for chunk in pieces(texts):
            words = Words.of(texts[chunk], ALPHANUMERIC)
            strings.append(words.strings())
            counts.append(words.counts)
        encoded = pa.concat_arrays(strings).dictionary_encode()
        vocabulary = Words.of(encoded.dictionary, ALPHANUMERIC)
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(np.concatenate(counts)),
        )

    def grams(
        self, lengths: Sequence[int] = GRAM_LENGTHS
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of hash keys and word IDs for all character n-grams of the distinct words."""
        words = self.distinct
        delimited = np.insert(
            np.frombuffer(words.data, np.uint8), words.text_starts, ord(" ")
        ).tobytes()
        byte_to_word = np.repeat(
            np.arange(len(words.starts), dtype=np.int32), words.ends - words.starts + 1
        )
        for batch_start in range(0, len(byte_to_word), GRAMS_PER_STEP):
            word_ids = byte_to_word[batch_start : batch_start + GRAMS_PER_STEP]
            starts = batch_start + np.arange(len(word_ids))
            packed_bytes = leading_bytes(delimited, starts, 8)
            remaining = words.ends[word_ids] + word_ids + 2 - starts
            for length in lengths:
                in_bounds = remaining >= length
                packed_bytes = packed_bytes[in_bounds]
                remaining = remaining[in_bounds]
                word_ids = word_ids[in_bounds]
                yield mix64(packed_bytes << 64 - 8 * length | length), word_ids


@dataclass(frozen=True)
class Inputs:
    """Texts encoded as network inputs.

    Tokens index a vocabulary of size `n_kinds`, where 0 is padding. Token ID `k` has its character input in slot
    `2 * k` and its word input in slot `2 * k + 1`. Slot `slots[i]` has feature `features[i]` with weight `shares[i]`.
    """

    tokens: np.ndarray
    first: np.ndarray
    n_kinds: int
    slots: np.ndarray
    features: np.ndarray
    shares: np.ndarray

    def of_texts(self, text_ids: np.ndarray) -> "Inputs":
        """Select the given texts and reindex the vocabulary to the words they use."""
        lengths = np.diff(self.first)[text_ids]
        tokens = self.tokens[concat_ranges(self.first[text_ids], lengths)]
        is_used = np.zeros(self.n_kinds, bool)
        is_used[tokens] = is_used[0] = True
        new_ids = np.cumsum(is_used) - 1
        selected = np.flatnonzero(np.repeat(is_used, 2)[self.slots])
        slots = 2 * new_ids[self.slots[selected] // 2] + self.slots[selected] % 2
        return Inputs(
            new_ids[tokens],
            lengths_to_offsets(lengths),
            new_ids[-1] + 1,
            slots,
            self.features[selected],
            self.shares[selected],
        )

    def vectors(self, table: np.ndarray) -> np.ndarray:
        """Return each vocabulary entry's pooled character embedding concatenated with its word embedding."""
        return _weighted_scatter_sum(
            table, self.features, self.shares, self.slots, 2 * self.n_kinds
        ).reshape(self.n_kinds, -1)

    def table_gradient(
        self, table: np.ndarray, tokens: np.ndarray, input_grads: np.ndarray
    ) -> np.ndarray:
        vocab_grads = _weighted_scatter_sum(
            input_grads.reshape(tokens.size, -1),
            np.arange(tokens.size),
            1,
            tokens.ravel(),
            self.n_kinds,
        )
        return _weighted_scatter_sum(
            vocab_grads.reshape(2 * self.n_kinds, -1),
            self.slots,
            self.shares,
            self.features,
            len(table),
        )


def _weighted_scatter_sum(
    rows: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray | int,
    targets: np.ndarray,
    n: int,
) -> np.ndarray:
    """Return `n` rows built by adding each `rows[sources[i]] * weights[i]` to output row `targets[i]`."""
    return np.stack(
        [np.bincount(targets, column.take(sources) * weights, n) for column in rows.T],
        1,
        dtype=rows.dtype,
    )


@dataclass(frozen=True)
class Lexicon:
    """The feature vocabulary and each feature's weight of `evidence`: how much it raises the log odds of toxicity.

    Features are ordered as `grams`, `words`, then equally many hash buckets for trigrams and for words. Hash buckets
    have zero evidence.
    """

    grams: KeySet
    words: KeySet
    evidence: np.ndarray

    @classmethod
    def learn(
        cls, texts: Spellings, toxic: np.ndarray, n_frequent: int, n_hashed: int
    ) -> "Lexicon":
        """Select the most frequent words, for context, and all features significantly associated with toxic texts."""
        n_words = len(texts.distinct.starts)
        spans = zip(texts.first, texts.first[1:])
        doc_freq, toxic_doc_freq = np.zeros((2, n_words), np.int64)
        for (start, end), is_toxic in zip(spans, toxic):
            word_ids = np.unique(texts.tokens[start:end])
            doc_freq[word_ids] += 1
            toxic_doc_freq[word_ids] += is_toxic
        base_rate = (toxic_doc_freq.sum() + 1) / (doc_freq.sum() + 2)

        def get_counts(
            keys: np.ndarray, word_indices: np.ndarray | slice
        ) -> ColumnArrays:
            return {
                "key": keys,
                "n": doc_freq[word_indices],
                "hits": toxic_doc_freq[word_indices],
            }

        def select_features(
            batches: Iterable[ColumnArrays], n_frequent: int = 0
        ) -> tuple[np.ndarray, np.ndarray]:
            empty = get_counts(np.zeros(0, np.uint64), slice(0))
            keys, n, n_toxic = fold(
                chain([empty], batches), "key", {"n": np.add, "hits": np.add}
            ).values()
            toxic_rate = (n_toxic + PRIOR_COUNT * base_rate) / (n + PRIOR_COUNT)
            evidence = np.log(
                toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate
            )
            log_likelihood_ratio = n_toxic * np.log(
                np.maximum(n_toxic, 1) / (n * base_rate)
            )
            log_likelihood_ratio += (n - n_toxic) * np.log(
                np.maximum(n - n_toxic, 1) / (n * (1 - base_rate))
            )
            is_selected = (evidence > MIN_EVIDENCE) & (
                log_likelihood_ratio > np.log(len(keys) + 1)
            )
            evidence *= is_selected
            is_selected[np.argsort(-n, kind="stable")[:n_frequent]] = True
            return keys[is_selected], evidence[is_selected]

        grams_by_length = [
            select_features(starmap(get_counts, texts.grams([length])))
            for length in GRAM_LENGTHS
        ]
        grams, gram_evidence = map(np.concatenate, zip(*grams_by_length))
        words, word_evidence = select_features(
            [get_counts(texts.distinct.hashes(), slice(None))], n_frequent
        )
        evidence = np.concatenate(
            [gram_evidence[np.argsort(grams)], word_evidence, np.zeros(2 * n_hashed)]
        )
        return cls(KeySet(grams), KeySet(words), evidence.astype(np.float32))

    def encode(self, texts: Spellings) -> Inputs:
        """Encode texts as weighted word and character features.

        Trigrams are averaged. Known n-grams are pooled separately, so a long word does not dilute a predictive stem.
        """
        hashes = texts.distinct.hashes()
        n_known = len(self.grams) + len(self.words)
        n_hashed = (len(self.evidence) - n_known) // 2
        empty = np.zeros((2, 0), np.int32)
        word_features = np.array(
            [np.arange(len(hashes)), n_known + n_hashed + hashes % n_hashed], np.int32
        )
        word_ids, lexicon_ids = self.words.find(hashes)
        word_features[1, word_ids] = len(self.grams) + lexicon_ids
        known, hashed = [empty], [empty]
        for keys, word_ids in texts.grams():
            matches, lexicon_ids = self.grams.find(keys)
            known.append(np.array([word_ids[matches], lexicon_ids], np.int32))
        hashed += [
            np.array([word_ids, n_known + keys % n_hashed], np.int32)
            for keys, word_ids in texts.grams(HASHED_LENGTHS)
        ]

        parts = []
        for (word_ids, features), channel, power in (
            (word_features, 1, 0),
            (np.hstack(known), 0, -0.5),
            (np.hstack(hashed), 0, -1),
        ):
            weights = np.maximum(np.bincount(word_ids), 1).astype(np.float32) ** power
            parts.append((2 * (word_ids + 1) + channel, features, weights[word_ids]))
        return Inputs(
            texts.tokens + 1,
            texts.first,
            len(hashes) + 1,
            *map(np.concatenate, zip(*parts))
        )
