"""Test near-duplicate clusters against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import plain
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, records, rows
from tilevitals.llm import jaccard_join, parcels, queries
from tilevitals.llm.components import connected_components
from tilevitals.llm.jaccard_join import (
    JaccardThreshold,
    drop_near_duplicates,
    find_near_duplicates,
    hamming_lower_bound,
)
from tilevitals.llm.workspace import SHUFFLE_CLEANUP_SETTING, Workspace

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_query_matches_all_pairs_reference(spark, corpus_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in records(corpus_dir, "documents")]
    assert_rows_equal(
        queries.near_duplicates(spark, corpus_dir).select(*RESULT_COLUMNS),
        plain.near_duplicates(docs),
    )


def test_edge_cases_transitive_matches_and_threshold_boundary(spark, small_pieces):
    boundary_texts = [
        make_numbered_words("e", 0, 14),
        make_numbered_words("E", 0, 12),
        make_numbered_words("f", 0, 104),
        make_numbered_words("f", 0, 83),
    ]
    chained_texts = [
        make_numbered_words("c", start, start + 60) for start in (20, 0, 10, 25, 5, 15)
    ]
    docs = plain.make_edge_case_rows(
        [
            *boundary_texts,
            *chained_texts,
            "same  TEXT\ntwice",
            "",
            "Long text, over and over. " * 3,
        ]
    )
    expected = plain.near_duplicates(docs)
    assert [component for _, _, component in expected[:10]] == [-2, -2, 0, 1, *[2] * 6]
    members_df, links_df = find_near_duplicates(plain.documents(spark, docs))
    assert_rows_equal(members_df.select(*RESULT_COLUMNS), expected)
    assert_rows_equal(
        links_df,
        [
            (-2, -1, 0.8),
            *((*pair, 51 / 61) for pair in [(3, 6), (4, 6), (4, 7), (2, 7), (2, 5)]),
        ],
    )


@pytest.mark.parametrize(
    "similarity", [JaccardThreshold(1, 70), JaccardThreshold(2, 50)]
)
def test_no_false_negatives_with_dense_overlap(
    spark, monkeypatch, configured, similarity
):
    monkeypatch.setattr(parcels, "ITEMS_PER_BUCKET", 100)
    monkeypatch.setattr(jaccard_join, "GROUPS_PER_BLOCK", 5)
    rng = random.Random(similarity.width)
    letters = "abcdefghijklmnopqrst"[: 20 // similarity.width**2 + 1]
    docs = [
        (n, " ".join(rng.choices(letters, k=rng.randint(4, 14)))) for n in range(300)
    ]
    expected = plain.near_duplicates(docs, similarity.width, similarity.percent)
    assert 50 < len({component for _, _, component in expected}) < 290
    with configured(plain.NO_BROADCAST_CONF):
        assert_rows_equal(
            find_near_duplicates(
                plain.documents(spark, docs), similarity
            ).members.select(*RESULT_COLUMNS),
            expected,
        )


def test_returns_all_links_and_link_counts_per_document(spark):
    rng = random.Random(3)
    similarity = JaccardThreshold(1, 70)
    docs = [
        (n, " ".join(rng.choices("abcdefg", k=rng.randint(1, 9)))) for n in range(80)
    ]
    token_sets = {n: set(text.split()) for n, text in docs}
    scores = {
        (a, b): len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b])
        for a, b in permutations(token_sets, 2)
    }
    similar_pairs = [(a, b, score) for (a, b), score in scores.items() if score >= 0.7]
    duplicate_ids = {b for a, b, score in similar_pairs if a < b and score == 1}
    docs_df = plain.documents(
        spark, [*docs, docs[0], (None, docs[0][1]), (100, None), (101, " ")]
    )

    links_df = find_near_duplicates(docs_df, similarity, every_link=True).links
    assert_rows_equal(
        links_df,
        [
            (a, b, score)
            for a, b, score in similar_pairs
            if a < b and not {a, b} & duplicate_ids
        ],
    )
    expected = [
        (n, sum(a == n for a, _, _ in similar_pairs))
        for n in [*token_sets, 0, None, 100, 101]
    ]
    assert_rows_equal(
        jaccard_join.count_links(docs_df, similarity).select("doc_id", "n_links"),
        expected,
    )


@pytest.fixture
def verified(monkeypatch) -> list[tuple]:
    """Record the candidate pairs whose tokens are fetched for verification."""
    recorded_pairs = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs, *args):
        recorded_pairs.extend(rows(pairs))
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return recorded_pairs


def test_prunes_candidates_with_shared_paragraphs_before_verification(
    spark, monkeypatch, verified
):
    monkeypatch.setattr(jaccard_join, "GROUPS_PER_BLOCK", 16)
    variants = np.random.default_rng(0).integers(3, size=(400, 24))
    variants[::40, 1:] = variants[1::40, 1:]
    docs = [
        (
            n,
            "\n".join(
                make_numbered_words(f"p{p}v{v}w", 0, 12)
                for p, v in enumerate(doc_variants)
            ),
        )
        for n, doc_variants in enumerate(variants)
    ]
    expected = plain.near_duplicates(docs)
    assert_rows_equal(
        find_near_duplicates(plain.documents(spark, docs)).members.select(
            *RESULT_COLUMNS
        ),
        expected,
    )
    assert (
        len({component for _, _, component in expected}) == 390
        and len(verified) <= 2 * len(docs) + 10
    )


def test_large_cluster_verifies_few_pairs_and_each_only_once(spark, verified):
    docs = [
        (
            n,
            f"{make_numbered_words('w', 0, n % 150)} edit{n} {make_numbered_words('w', n % 150, 150)}",
        )
        for n in range(1500)
    ]
    assert_rows_equal(
        find_near_duplicates(plain.documents(spark, docs))
        .members.select("component_id")
        .distinct(),
        [(0,)],
    )
    assert len(set(verified)) == len(verified) <= 2 * len(docs)


def test_keeps_one_row_per_cluster(spark):
    text = make_numbered_words("w", 0, 50)
    expected = [
        (1, text),
        (4, None),
        (5, ""),
        (7, "two texts under one id, the longer"),
        (None, text),
        (None, text),
    ]
    docs = plain.documents(
        spark,
        [
            (3, text + " more"),
            *expected,
            (1, text),
            (2, text),
            (4, None),
            (7, "shorter"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert_rows_equal(drop_near_duplicates(plain.documents(spark, [])), [])


def test_connected_components_of_random_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 120)),
        (7, 7),
        (51, 99),
    ]
    expected = plain.components([*path, *range(50, 120)], edges)
    with Workspace(spark) as workspace:
        result_df = connected_components(
            frame(spark, "a bigint, b bigint", edges), workspace
        )
        assert_rows_equal(
            result_df, [(node, root) for node, root in expected.items() if node != root]
        )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)))
def test_suffix_filter_never_overestimates_hamming_distance(left, right):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert (
        hamming_lower_bound(*arrays)
        <= hamming_lower_bound(*arrays, depth=6)
        == len(left ^ right)
    )


@given(st.sets(st.integers(0, 2000)), st.sets(st.integers(0, 2000)))
def test_bitmap_signatures_never_overestimate_hamming_distance(left, right):
    left_signature, right_signature = jaccard_join.compute_bitmap_signatures(
        pa.array([list(left), list(right)], pa.list_(pa.int64()))
    ).to_pylist()
    assert sum(
        ((a ^ b) % 2**64).bit_count() for a, b in zip(left_signature, right_signature)
    ) <= len(left ^ right)
