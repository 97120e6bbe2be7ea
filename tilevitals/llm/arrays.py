"""NumPy utilities for ragged arrays and 64-bit keys."""

import numpy as np

# Odd multipliers from the SplitMix64 generator: its increment and its two finaliser constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on all input bits."""
    keys = keys ^ (keys >> 30)
    keys *= MIX_MULTIPLIERS[0]
    keys ^= keys >> 27
    keys *= MIX_MULTIPLIERS[1]
    keys ^= keys >> 31
    return keys


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to one segment ID per element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


class KeySet:
    """A sorted set of uniformly hashed keys. A bitmap prefilter rejects most non-members before the binary search."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self._mask = np.uint64((16 << len(self.keys).bit_length()) - 1)
        self._maybe = np.zeros(int(self._mask) + 1, bool)
        self._maybe[self.keys & self._mask] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching keys in the input and their corresponding indices in the set."""
        candidate_indices = np.flatnonzero(
            self._maybe[(keys & self._mask).view(np.int64)]
        )
        candidates = keys[candidate_indices]
        set_indices = np.minimum(
            np.searchsorted(self.keys, candidates), len(self.keys) - 1
        )
        is_member = self.keys[set_indices] == candidates
        return candidate_indices[is_member], set_indices[is_member]
