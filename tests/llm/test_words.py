"""Check word splitting and hashing against pure-Python reference implementations on generated texts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tilevitals.llm.arrays import KeySet, lengths_to_offsets, mix64
from tilevitals.llm.words import ALPHANUMERIC, NOT_SPACE, Words

TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([*"aB \n\0.é😀", "abcdefgh", " a a a"]), max_size=24).map(
        "".join
    ),
    max_size=8,
)


def is_one_to_one(keys: list, values: list) -> bool:
    return (
        len(set(keys)) == len(set(values)) == len(set(zip(keys, values, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_match_reference_and_hash_one_to_one(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], ALPHANUMERIC)
    expected = [plain.words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == sum(expected, [])
    assert is_one_to_one(words.hashes().tolist(), sum(expected, []))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, shingle_size):
    hashes, sizes = Words.of(pa.array(texts, pa.string()), NOT_SPACE).shingles(
        shingle_size
    )
    actual = [
        set(doc_hashes.tolist())
        for doc_hashes in np.split(hashes, lengths_to_offsets(sizes))[1:-1]
    ]
    expected = [
        set(plain.runs(plain.split_on_whitespace(text), shingle_size)) for text in texts
    ]
    assert sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_key_set_finds_only_members():
    keys = mix64(np.arange(5000, dtype=np.uint64))
    key_set = KeySet(keys[::7])
    query_indices, member_indices = key_set.find(keys)
    assert (
        query_indices.tolist() == list(range(0, 5000, 7))
        and (key_set.keys[member_indices] == keys[query_indices]).all()
    )
    assert not len(KeySet(keys[:0]).find(keys)[0])
