"""Vectorised word tokenisation of text batches. Works on UTF-8 bytes to avoid creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilevitals.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Word byte classes: everything except ASCII whitespace, or ASCII letters and digits plus all non-ASCII bytes.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_flat_bytes(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and the `len(values) + 1` offsets of a string or binary array without nulls."""
    if not len(values):
        return memoryview(b""), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a `large_string` or `large_binary` array from a data buffer and offsets. Inverse of `to_flat_bytes`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def leading_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a uint64. `data` must extend eight bytes past every start."""
    strided_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, with ASCII letters lowercased.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` starts at byte offset `text_starts[t]` and contains the words from
    `first[t]` up to, but excluding, `first[t + 1]`.
    """

    data: bytes
    inside: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        view, text_starts = to_flat_bytes(texts)
        data = bytes(view)
        in_word = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", bool)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_start = next_in_word > prev_in_word
        is_end = prev_in_word > next_in_word
        is_start[text_starts], is_end[text_starts] = (
            next_in_word[text_starts],
            prev_in_word[text_starts],
        )
        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(is_end)
        return cls(
            data.lower() + bytes(8),
            in_word[1:-1],
            text_starts,
            starts,
            ends,
            starts.searchsorted(text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def strings(self) -> pa.Array:
        word_data = np.frombuffer(self.data, np.uint8, len(self.inside))[self.inside]
        return from_flat_bytes(
            word_data, lengths_to_offsets(self.ends - self.starts), pa.large_string()
        )

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`, or -1 for out-of-vocabulary words."""
        return pc.index_in(self.strings(), vocabulary).fill_null(-1).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(leading_bytes(self.data, self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = leading_bytes(
            self.data,
            self.starts[word_indices] + offsets,
            lengths[word_indices] - offsets,
        )
        block_hashes = mix64(mix64(blocks) + offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct `width`-word shingle hashes of each text, sorted within the text, and the count per text.

        A text with fewer than `width` words has one shingle covering all of them. A text without words has none.
        """
        hashes = np.append(self.hashes(), np.zeros(width, np.uint64))
        counts = self.counts
        rolling_hashes = hashes[:-width].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += hashes[shift : shift - width]
        for length in range(1, width):
            starts = self.first[:-1][counts == length]
            rolling_hashes[starts] = hashes[starts]
            for shift in range(1, length):
                rolling_hashes[starts] = (
                    rolling_hashes[starts] * GOLDEN_GAMMA + hashes[starts + shift]
                )
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        shingles = mix64(rolling_hashes[concat_ranges(self.first[:-1], n_shingles)])
        offsets = lengths_to_offsets(n_shingles)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return shingles[unique_indices], np.diff(unique_indices.searchsorted(offsets))
