"""License detection using an exact set-containment join between text blocks and notice templates.

A block matches a template if it contains enough of the template's distinct words, in any order, so notices are found
even when rewrapped, commented out or slightly reworded. A template of up to `n` words, with `n` a power of two, is
compared with blocks of `2n` words at a stride of `n`, so any passage of its length falls within one block.

Words are ordered by ascending corpus frequency. A matching block must contain one of the template's first few words
(its prefix), so blocks are only generated around those words. Length and positional filters prune the candidates and
the rest are verified. The templates are broadcast; no text is shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilevitals.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tilevitals.llm.documents import (
    map_text_batches,
    apply_text_udf,
    share,
    sanitize_text,
    with_struct_fields,
)
from tilevitals.llm.license_templates import LICENSE_PHRASES, TEMPLATES, LicenseTemplate
from tilevitals.llm.words import ALPHANUMERIC, Words

FINDINGS_SCHEMA = (
    "n_words bigint, mentions array<struct<word: bigint, label: string>>, "
    "blocks array<struct<start: bigint, end: bigint, template: int, label: string, containment: double>>, "
    "licenses array<string>, score double"
)


class TemplateMatch(NamedTuple):
    start: int
    end: int
    template: int
    overlap: int


def _split_words(texts: Sequence[str]) -> Words:
    return Words.of(pa.array(texts, pa.string()), ALPHANUMERIC)


def _encode_texts(texts: Sequence[str], vocabulary: pa.Array) -> list[np.ndarray]:
    words = _split_words(texts)
    if not words.counts.all():
        raise ValueError("Every template and phrase needs at least one word")
    return np.split(words.numbers_in(vocabulary), words.first)[1:-1]


def _serialize_ranks(ranks: np.ndarray) -> str:
    """Serialize word ranks to a space-delimited string so that phrases can be matched by substring search."""
    return f" {' '.join(map(str, ranks.tolist()))} "


def sort_vocabulary_by_frequency(docs: DataFrame, vocabulary: pa.Array) -> pa.Array:
    """Sort the vocabulary by ascending corpus frequency, preserving the order of ties."""
    words = vocabulary.to_pylist()

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_ids = Words.of(batch["text"], ALPHANUMERIC).numbers_in(
            pa.array(words, pa.large_string())
        )
        return pa.record_batch(
            list(np.unique(word_ids[word_ids >= 0], return_counts=True)), ["word", "n"]
        )

    partial_counts = map_text_batches(
        docs.select(sanitize_text().alias("text")), count_words, "word int, n bigint"
    )
    counts = dict(partial_counts.groupBy("word").sum("n").collect())
    return vocabulary.take(
        np.argsort([counts.get(word, 0) for word in range(len(words))], kind="stable")
    )


class TemplateIndex:
    """Templates stored as sorted sets of word ranks, with an inverted index of their prefixes per block stride."""

    def __init__(
        self, texts: Sequence[str], vocabulary: pa.Array, percent: int
    ) -> None:
        sequences = _encode_texts(texts, vocabulary)
        sets = [np.unique(sequence) for sequence in sequences]
        self.n_ranks = len(vocabulary)
        self.sizes = np.array([len(ranks) for ranks in sets], np.int64)
        self._needed = -(-percent * self.sizes // 100)
        self._members = np.array(
            [i * self.n_ranks + rank for i, ranks in enumerate(sets) for rank in ranks]
        )
        postings = defaultdict(list)
        for template, (sequence, ranks) in enumerate(zip(sequences, sets)):
            for position, rank in enumerate(
                ranks[: len(ranks) - self._needed[template] + 1]
            ):
                postings[1 << (len(sequence) - 1).bit_length()].append(
                    (rank, template, len(ranks) - position)
                )
        self._postings = {
            stride: np.array(sorted(entries)).T for stride, entries in postings.items()
        }

    def matches(
        self, words: Words, ranks: np.ndarray
    ) -> Iterator[tuple[int, TemplateMatch]]:
        """Yield (text index, match) for every block and template that meet the containment threshold."""
        for stride, postings in self._postings.items():
            in_prefix = np.zeros(self.n_ranks + 1, bool)
            in_prefix[postings[0]] = True
            starts, ends, text_ids = _find_enclosing_blocks(
                words, np.flatnonzero(in_prefix[ranks]), stride
            )
            for block, template, overlap in zip(
                *self._join(ranks, starts, ends, postings)
            ):
                text_id = int(text_ids[block])
                offset = words.first[text_ids[block]]
                yield text_id, TemplateMatch(
                    int(starts[block] - offset),
                    int(ends[block] - offset),
                    int(template),
                    int(overlap),
                )

    def _join(
        self,
        ranks: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        postings: np.ndarray,
    ) -> tuple:
        block_ranks = ranks[concat_ranges(starts, ends - starts)]
        block, rank = np.divmod(
            np.unique(
                (lengths_to_segment_ids(ends - starts) * self.n_ranks + block_ranks)[
                    block_ranks >= 0
                ]
            ),
            self.n_ranks,
        )
        block_sizes = np.bincount(block, minlength=len(starts))
        offsets = lengths_to_offsets(block_sizes)

        low, high = (postings[0].searchsorted(rank, side) for side in ("left", "right"))
        entry, (_, template, suffix_length) = (
            lengths_to_segment_ids(high - low),
            postings[:, concat_ranges(low, high - low)],
        )
        length_mask = block_sizes[block[entry]] >= self._needed[template]
        positional_mask = (
            np.minimum(offsets[block[entry] + 1] - entry, suffix_length)
            >= self._needed[template]
        )
        candidates = np.unique(
            (block[entry] * len(self.sizes) + template)[length_mask & positional_mask]
        )

        block, template = np.divmod(candidates, len(self.sizes))
        pair = lengths_to_segment_ids(block_sizes[block])
        probe_keys = (
            template[pair] * self.n_ranks
            + rank[concat_ranges(offsets[block], block_sizes[block])]
        )
        overlap = np.bincount(
            pair[np.isin(probe_keys, self._members)], minlength=len(block)
        )
        is_match = overlap >= self._needed[template]
        return block[is_match], template[is_match], overlap[is_match]


def _find_enclosing_blocks(
    words: Words, positions: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and text index of each distinct block that contains any of the word positions."""
    offsets = words.first[words.text_of(positions)]
    aligned_starts = positions - (positions - offsets) % stride
    starts = np.unique(
        np.concatenate([aligned_starts, np.maximum(aligned_starts - stride, offsets)])
    )
    text_ids = words.text_of(starts)
    return starts, np.minimum(starts + 2 * stride, words.first[text_ids + 1]), text_ids


def _find_mentions(
    words: Words, ranks: np.ndarray, phrase: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return the text index and starting word position of each exact occurrence of a phrase."""
    rarest = int(phrase.argmin())
    starts = np.flatnonzero(ranks[rarest:] == phrase[rarest])
    starts = starts[starts + len(phrase) <= words.first[words.text_of(starts) + 1]]
    for offset, rank in enumerate(phrase):
        starts = starts[ranks[starts + offset] == rank]
    text_ids = words.text_of(starts)
    return zip(text_ids.tolist(), (starts - words.first[text_ids]).tolist())


def _best_match_labels(
    matches: list[TemplateMatch],
    templates: Sequence[LicenseTemplate],
    sizes: np.ndarray,
) -> set[str]:
    """Return the labels of matches that do not overlap a higher-scoring match from the same family.

    `matches` must be sorted by start position.
    """
    scores = [
        (match.overlap / sizes[match.template], match.overlap) for match in matches
    ]
    suppressed, active = set(), []
    for i, match in enumerate(matches):
        active = [j for j in active if matches[j].end > match.start]
        for j in active:
            same_family = (
                templates[matches[j].template].family
                == templates[match.template].family
            )
            if same_family and scores[j] != scores[i]:
                suppressed.add(min(j, i, key=scores.__getitem__))
        active.append(i)
    return {
        templates[match.template].label
        for i, match in enumerate(matches)
        if i not in suppressed
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Add columns describing the licenses that each text mentions or quotes.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Word positions are zero-based.

    - `n_words`: the word count. A null text has 0 words and all its arrays are empty.
    - `mentions`: the starting word position and label of each occurrence of one of the `phrases`.
    - `blocks`: every block that contains at least `percent` of a template's distinct words; `end` is exclusive.
    - `licenses`: the sorted labels of the mentions and of the best-matching templates among the blocks that also
      contain their template's `names`; all tied templates are included.
    - `score`: the highest containment among those blocks, 1 if there are only mentions, and 0 otherwise.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    template_texts = [t.text for t in templates]
    names = [name for t in templates for name in t.names]
    vocabulary = sort_vocabulary_by_frequency(
        docs, _split_words([*template_texts, *phrases, *names]).strings().unique()
    )
    serialized_names = dict(
        zip(names, map(_serialize_ranks, _encode_texts(names, vocabulary)))
    )
    encoded_phrases = list(
        zip(_encode_texts(list(phrases), vocabulary), phrases.values())
    )
    broadcast_state = share(
        docs.sparkSession,
        (
            vocabulary,
            TemplateIndex(template_texts, vocabulary, percent),
            tuple(templates),
        ),
    )

    def has_required_names(ranks: np.ndarray, match: TemplateMatch) -> bool:
        block = _serialize_ranks(ranks[match.start : match.end])
        return all(
            serialized_names[name] in block for name in templates[match.template].names
        )

    def scan_batch(texts: pa.Array) -> list:
        (vocabulary, index, templates), words = broadcast_state.value, Words.of(
            texts, ALPHANUMERIC
        )
        ranks = words.numbers_in(vocabulary)
        phrase_hits = defaultdict(list)
        template_hits = defaultdict(list)
        for phrase, label in encoded_phrases:
            for text_id, position in _find_mentions(words, ranks, phrase):
                phrase_hits[text_id].append((position, label))
        for text_id, match in index.matches(words, ranks):
            template_hits[text_id].append(match)
        mentions, blocks, licenses, scores = (
            [default] * len(texts) for default in ([], [], [], 0.0)
        )
        for text_id in {*phrase_hits, *template_hits}:
            mentions[text_id], matches = sorted(phrase_hits[text_id]), sorted(
                template_hits[text_id]
            )
            blocks[text_id] = [
                (
                    *m[:3],
                    templates[m.template].label,
                    m.overlap / index.sizes[m.template],
                )
                for m in matches
            ]
            matches = [
                match
                for match in matches
                if has_required_names(ranks[words.first[text_id] :], match)
            ]
            licenses[text_id] = sorted(
                {label for _, label in phrase_hits[text_id]}
                | _best_match_labels(matches, templates, index.sizes)
            )
            scores[text_id] = max(
                (m.overlap / index.sizes[m.template] for m in matches),
                default=float(bool(phrase_hits[text_id])),
            )
        return [words.counts, mentions, blocks, licenses, scores]

    return with_struct_fields(
        docs, apply_text_udf(scan_batch, FINDINGS_SCHEMA, sanitize_text())
    )
