"""A cache of short byte strings with vectorised reads and writes and no per-entry Python objects."""

import numpy as np
import pyarrow as pa

from tilevitals.llm.arrays import GOLDEN_GAMMA, mix64
from tilevitals.llm.words import to_flat_bytes, from_flat_bytes, leading_bytes

# Each key or value occupies 16 bytes, the last of which stores its length.
MAX_ITEM_BYTES = 15
ENTRY_BYTES = 32


def _pack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each string into two 64-bit words. Oversized strings get a sentinel length that matches no entry."""
    view, offsets = to_flat_bytes(strings)
    data = b"".join((view, bytes(16)))
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    tail = leading_bytes(data, starts + 8, np.clip(lengths - 8, 0, 7))
    return (
        leading_bytes(data, starts, lengths),
        tail | np.minimum(lengths, MAX_ITEM_BYTES + 1).view(np.uint64) << 56,
    )


class ByteCache:
    """A cache for keys of 1 to `MAX_ITEM_BYTES` bytes and values of up to `MAX_ITEM_BYTES` bytes.

    Keys are compared in full, so hash collisions never cause false hits. Each key maps to one slot in each of two
    tables. The primary table never evicts, since frequent keys tend to appear early. The secondary table keeps the
    most recent entry, so the cache adapts when the input language changes.
    """

    def __init__(self, n_slots: int) -> None:
        self._tables = np.zeros((2, n_slots, ENTRY_BYTES // 8), "<u8")

    def _slots(self, head: np.ndarray, tail: np.ndarray) -> list[np.ndarray]:
        hashes = mix64(head + mix64(tail) * GOLDEN_GAMMA)
        n_slots = np.uint64(self._tables.shape[1])
        return [
            (hash32 * n_slots >> 32).view(np.int64)
            for hash32 in (hashes >> 32, hashes & 0xFFFFFFFF)
        ]

    def get(self, keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a boolean mask of cache hits and the values for those hits."""
        (head, tail), (primary, secondary) = _pack_strings(keys), self._tables
        primary_slots, secondary_slots = self._slots(head, tail)
        entries = primary.take(primary_slots, axis=0)
        misses = np.flatnonzero((entries[:, 0] != head) | (entries[:, 1] != tail))
        entries[misses] = secondary.take(secondary_slots[misses], axis=0)
        is_hit = (entries[:, 0] == head) & (entries[:, 1] == tail) & (tail != 0)
        starts = ENTRY_BYTES * np.arange(len(entries)) + ENTRY_BYTES // 2
        offsets = np.append(
            0, np.column_stack([starts, starts + (entries[:, 3] >> 56).view(np.int64)])
        )
        gaps_and_values = from_flat_bytes(
            entries.reshape(-1), offsets, pa.large_binary()
        )
        return is_hit, gaps_and_values.take(2 * np.flatnonzero(is_hit) + 1)

    def put(self, keys: pa.Array, values: pa.Array) -> np.ndarray:
        """Cache entries whose key and value fit within `MAX_ITEM_BYTES`, and return a mask of those that fit."""
        entries, (primary, secondary) = (
            np.column_stack([*_pack_strings(keys), *_pack_strings(values)]),
            self._tables,
        )
        fits = (entries[:, 1::2] >> 56 <= MAX_ITEM_BYTES).all(axis=1)
        primary_idx, secondary_idx = self._slots(entries[:, 0], entries[:, 1])
        is_free = primary[primary_idx, 1] == 0
        for table, slots, mask in (
            (primary, primary_idx, fits & is_free),
            (secondary, secondary_idx, fits & ~is_free),
        ):
            unique_slots, first_indices = np.unique(slots[mask], return_index=True)
            table[unique_slots] = entries[mask][first_indices]
        return fits
