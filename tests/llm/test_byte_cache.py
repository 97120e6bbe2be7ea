"""Test that the cache may evict entries but never returns another key's value."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tilevitals.llm.byte_cache import MAX_ITEM_BYTES, ByteCache

KEY_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abcdefg"]), min_size=1, max_size=6
).map(b"".join)


def binary(strings) -> pa.Array:
    return pa.array(list(strings), pa.binary())


@settings(deadline=None)
@given(
    st.dictionaries(KEY_STRATEGY, st.binary(max_size=20)),
    st.lists(KEY_STRATEGY),
    st.sampled_from([1, 4, 1000]),
)
def test_cache_hits_return_correct_values(entries, extra_keys, n_slots):
    cache = ByteCache(n_slots)
    lookup_keys = [b"", *entries, *extra_keys]
    for keys in (list(entries)[::2], list(entries)[1::2]):
        stored = cache.put(binary(keys), binary(map(entries.get, keys)))
        assert stored.tolist() == [
            max(len(key), len(entries[key])) <= MAX_ITEM_BYTES for key in keys
        ]
    hit_mask, values = cache.get(binary(lookup_keys))
    assert values.to_pylist() == [
        entries[key] for key, is_hit in zip(lookup_keys, hit_mask) if is_hit
    ]


def test_full_cache_retains_oldest_and_newest_keys():
    cache = ByteCache(1)
    keys = [b"first", b"second", b"x" * MAX_ITEM_BYTES]
    for key in keys:
        cache.put(binary([key]), binary([key.upper()]))
    hit_mask, values = cache.get(binary(keys))
    assert hit_mask.tolist() == [True, False, True] and values.to_pylist() == [
        b"FIRST",
        b"X" * MAX_ITEM_BYTES,
    ]
