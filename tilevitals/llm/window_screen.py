"""A Bloom prefilter that finds corpus passages which may contain a word window from a benchmark item.

All window hashes go into a Bloom filter of bounded size. Each text is reduced to *excerpts*: the word spans around
windows that hit the filter. A more saturated filter yields more and longer excerpts, but never a false negative.
"""

import hashlib
import math
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.llm.arrays import GOLDEN_GAMMA, lengths_to_segment_ids, mix64
from tilevitals.llm.documents import map_text_batches
from tilevitals.llm.words import ALPHANUMERIC, Words

# Each window sets six bits in one 64-bit word. At this density the false positive rate is about 1 in 2,000.
BIT_SHIFTS = range(0, 36, 6)
WINDOWS_PER_WORD = 2
MAX_FILTER_WORDS = 1 << 24

EXCERPT_SCHEMA = "digest binary, first_word bigint, text string, hashes array<bigint>"


def _hash_windows(
    words: Words, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start word indices and rolling hashes of its windows. Windows never span texts."""
    hashes = words.hashes()
    rolling_hashes = np.zeros_like(hashes)
    remaining = np.repeat(words.first[1:], words.counts) - np.arange(len(hashes))
    for width in range(1, max(widths, default=0) + 1):
        rolling_hashes = (
            rolling_hashes[: max(0, len(hashes) - width + 1)] * GOLDEN_GAMMA
            + hashes[width - 1 :]
        )
        if width in widths:
            starts = np.flatnonzero(remaining >= width)
            yield width, starts, mix64(rolling_hashes[starts] + np.uint64(width)).view(
                np.int64
            )


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce([1 << (hashes >> shift & 63) for shift in BIT_SHIFTS])


def item_windows(items: DataFrame, width_fn: Callable[[int], int]) -> DataFrame:
    """Return the distinct (`hash`, `width`, `part`) windows of `items`, which needs `text` and `part` columns."""

    def extract_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"], ALPHANUMERIC)
        results = [np.zeros((3, 0), np.int64)]
        widths = np.array([width_fn(n) for n in words.counts.tolist()])
        item_ids = lengths_to_segment_ids(words.counts)
        for width, starts, hashes in _hash_windows(words, {*widths.tolist()}):
            windows = np.array(
                [
                    hashes,
                    np.full(len(starts), width),
                    batch["part"].to_numpy()[item_ids[starts]],
                ]
            )
            results.append(windows[:, widths[item_ids[starts]] == width])
        return pa.record_batch(list(np.hstack(results)), ["hash", "width", "part"])

    return map_text_batches(
        items, extract_windows, "hash bigint, width bigint, part bigint"
    ).distinct()


@dataclass(frozen=True)
class WindowScreen:
    widths: frozenset[int]
    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame) -> "WindowScreen":
        """Build the Bloom filter from the materialised output of `item_windows`. Uses at most 128 MB."""
        n_windows, widths = windows.agg(F.count("*"), F.collect_set("width")).first()
        n_words = min(MAX_FILTER_WORDS, max(1, math.ceil(n_windows / WINDOWS_PER_WORD)))
        bucket = (
            F.pmod(F.shiftright("hash", BIT_SHIFTS.stop), F.lit(n_words))
            .cast("int")
            .alias("place")
        )
        bits = F.arrow_udf(lambda hashes: pa.array(_bits(hashes.to_numpy())), "bigint")(
            "hash"
        )
        masks = (
            windows.select(bucket, bits.alias("bits"))
            .groupBy("place")
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        filter_words = np.zeros(n_words, np.int64)
        filter_words[masks["place"].to_numpy()] = masks["bits"].to_numpy()
        return cls(frozenset(widths), filter_words)

    def excerpts(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each excerpt with its text's `digest`, its `first_word` offset and the `hashes` that hit the filter.

        An excerpt starts one window length before its first hit, since a match that ends in a window may start earlier.
        """
        words = Words.of(texts, ALPHANUMERIC)
        candidates = [np.zeros((3, 0), np.int64)]
        for width, positions, hashes in _hash_windows(words, self.widths):
            bits = _bits(hashes)
            hits = np.flatnonzero(
                self.words[(hashes >> BIT_SHIFTS.stop) % len(self.words)] & bits == bits
            )
            candidates.append(
                np.array([positions[hits], positions[hits] + width, hashes[hits]])
            )
        candidates = np.hstack(candidates)
        positions, ends, hashes = candidates[
            :, np.argsort(candidates[0], kind="stable")
        ]
        text_ids, ends = words.text_of(positions), np.maximum.accumulate(ends)
        starts = np.maximum(
            positions - max(self.widths, default=0), words.first[text_ids]
        )
        first_hits = np.flatnonzero(starts >= np.append(0, ends)[:-1])
        offsets = np.append(first_hits, len(positions)).astype(np.int32)
        text_ids, starts, ends = (
            text_ids[first_hits],
            starts[first_hits],
            ends[offsets[1:] - 1],
        )
        digests = {
            text_id: hashlib.sha256(texts[text_id].as_buffer()).digest()
            for text_id in {*text_ids.tolist()}
        }
        byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
        columns = {
            "digest": pa.array(
                [digests[text_id] for text_id in text_ids.tolist()], pa.binary()
            ),
            "first_word": starts - words.first[text_ids],
            "text": pa.array(
                [words.data[start:end] for start, end in byte_ranges], pa.string()
            ),
            "hashes": pa.ListArray.from_arrays(offsets, np.ascontiguousarray(hashes)),
        }
        return pa.record_batch(columns)
