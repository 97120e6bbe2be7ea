"""Test source divergences against a pure-Python reference that uses dense counts. All texts are synthetic."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support.compare import assert_rows_equal, capture_executed_plans, records
from tilevitals.llm import divergence, queries
from tilevitals.llm.divergence import (
    audit_sources,
    count_terms,
    counts_to_frequencies,
    compute_source_divergences,
)
from tilevitals.llm.galloping import intersect_sorted


def reference_audit(rows: list[tuple], min_documents: int = 10) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for _, text, source, lang in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_frequencies(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = smoothed_frequencies(sum(sources.values(), Counter()), vocab)
        source_freqs = {
            source: smoothed_frequencies(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, p in source_freqs.items():
            pairs = {
                other: sum(term_divergence(p[t], source_freqs[other][t]) for t in vocab)
                for other in sources
                if other != source
            }
            terms = {
                term: term_divergence(p[term], q[term])
                for term in vocab
                if sources[source][term] and p[term] > q[term]
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return results


@given(
    st.sets(st.integers(0, 200), max_size=80),
    st.sets(st.integers(0, 200)),
    st.integers(0, 3000),
)
def test_galloping_intersection_matches_set_intersection(
    left_values, right_values, n_extra
):
    left, right = (
        np.array(sorted(values), np.int64)
        for values in (left_values, right_values | set(range(150, 150 + n_extra)))
    )
    left_indices, right_indices = intersect_sorted(left, right)
    assert (
        left[left_indices].tolist()
        == right[right_indices].tolist()
        == sorted({*left} & {*right})
    )


@given(st.integers(0, 4 * 10**15), st.integers(2, 4 * 10**15))
def test_frequencies_are_exact_for_large_counts(count, rest):
    assert counts_to_frequencies(np.array([count]), count + rest).tolist() == [
        1 + 10**9 * (count + 2) // (count + rest)
    ]


def test_query_matches_sql_and_reference(spark, corpus_dir):
    result_df = queries.source_divergence(spark, corpus_dir)
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    docs = [
        (doc["doc_id"], doc["text"], doc["source"], doc["lang"])
        for doc in records(corpus_dir, "documents")
    ]
    assert_rows_equal(result_df, reference_audit(docs))
    plain.assert_matches_sql(
        result_df, queries.SOURCE_DIVERGENCE_SQL, queries.table(spark, corpus_dir)
    )


def test_pair_divergence_matches_hand_computed_values(spark):
    """Smoothed frequencies of a, b, c and d are 0.3, 0.3, 0.2, 0.2 in `one` and 0.1875, 0.125, 0.5625, 0.125 in `two`."""
    texts = {"one": "a b", "two": "a" + " c" * 7, "three": "d"}
    docs = plain.documents(
        spark, [(1, text, source, "en") for source, text in texts.items()]
    )
    rows_by_pair = {
        (row.source, row.other): row
        for row in compute_source_divergences(count_terms(docs, 1)).collect()
    }
    forward = rows_by_pair["one", "two"]
    reverse = rows_by_pair["two", "one"]
    expected_parts = (25_961_538, 72_058_823, 172_336_065, 17_307_692)
    assert (
        forward.shared,
        forward.only_source,
        forward.only_other,
        forward.absent,
    ) == expected_parts
    assert (
        reverse.shared,
        reverse.only_other,
        reverse.only_source,
        reverse.absent,
    ) == expected_parts
    assert (
        forward.n_shared,
        forward.n_only_source,
        forward.n_only_other,
        forward.n_absent,
    ) == (1, 1, 1, 1)
    assert (
        forward.value == reverse.value == sum(expected_parts)
        and forward.rank == 1
        and len(rows_by_pair) == 6
    )


@pytest.mark.parametrize(
    ("min_documents", "terms", "band"), [(1, 7, 2), (3, 1, 1), (10, 10**6, 16)]
)
def test_edge_cases_across_block_and_band_sizes(
    spark, monkeypatch, configured, small_pieces, min_documents, terms, band
):
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms)
    monkeypatch.setattr(divergence, "SOURCES_PER_BAND", band)
    sources = ["web", None, "", "Web", "é", "😀", "￿"]
    langs = ["en", None, "", "en"]
    texts = plain.make_edge_case_rows(
        ["tie knot 😀 ￿", "Knot tie4x_y", "the the THE end"] * 20
    )
    rows = [(*row, sources[n % 7], langs[n % 4]) for n, row in enumerate(texts)]
    rows += [
        (1, None, "mute", "en"),
        (1, "12", "dumb", "en"),
        (2, "only", "alone", "fr"),
        (3, "x", "a", "de"),
    ]
    rows += [(4, "y", "b", "de"), *[(5, "again and again", "web", "en")] * 10]
    docs = plain.documents(spark, rows).withColumns(
        {name: F.lit(0) for name in ("term", "total", "block", "other")}
    )
    with configured(plain.NO_BROADCAST_CONF):
        result_df = audit_sources(docs, min_documents)
        assert_rows_equal(result_df, reference_audit(rows, min_documents))
    if min_documents == 10:
        plain.assert_matches_sql(result_df, queries.SOURCE_DIVERGENCE_SQL, docs)


def test_empty_input(spark):
    assert audit_sources(plain.documents(spark, [])).collect() == []


def test_plan_scans_text_once_and_cogroups_pairs(spark, corpus_dir):
    plans = capture_executed_plans(
        spark, lambda: queries.source_divergence(spark, corpus_dir).collect()
    )
    assert sum("text:string" in plan for plan in plans) == 1
    assert "FlatMapCoGroupsInArrow" in plans[-1] and not re.search(
        "Cartesian|NestedLoop", "".join(plans)
    )


def test_term_ids_are_unique_and_materialized_before_any_shuffle(spark):
    docs = plain.documents(
        spark, [(n, "a b " + "c" * n, f"source {n % 3}", "en") for n in range(1, 9)]
    ).repartition(4)
    results = []
    plans = "\n".join(
        capture_executed_plans(spark, lambda: results.append(count_terms(docs, 1)))
    )
    assert "serial#" in plans and not re.search(
        r"\) Exchange\nInput .*\bserial#", plans
    )
    ids = results[0].counts.select("term", "term_id").distinct().collect()
    assert (
        len(ids)
        == len({row.term for row in ids})
        == len({row.term_id for row in ids})
        == 10
    )
