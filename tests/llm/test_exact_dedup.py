"""Test exact deduplication against a dict-based reference, regardless of filter false positives.

All texts are synthetic.
"""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support.compare import assert_rows_equal, get_final_plan, records
from tilevitals.llm import parcels, queries
from tilevitals.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tilevitals.llm.repeat_filter import MAX_FILTER_BYTES, build_duplicate_filter

CASE_FOLDING_TEXTS = [
    "Straße",
    "STRAßE",
    "STRASSE",
    "Ärger",
    "ärger",
    "İ",
    "i̇",
    "a b",
    "a  b",
    "A B",
    "W" * 5_000,
]


def reference_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    results = []
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        results += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return results


def count_shuffled_rows(df) -> int:
    """Execute the query and return the total number of shuffle records written."""
    df.collect()

    def count_records_written(node) -> int:
        plan_accessor = {"AdaptiveSparkPlan": "executedPlan"}.get(
            node.nodeName(), "plan" * ("QueryStage" in node.nodeName())
        )
        children = [node.children().apply(i) for i in range(node.children().size())]
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_records + sum(
            map(
                count_records_written,
                [getattr(node, plan_accessor)()] if plan_accessor else children,
            )
        )

    return count_records_written(df._jdf.queryExecution().executedPlan())


def test_query_matches_sql_and_reference(spark, corpus_dir):
    result_df = queries.exact_duplicates(spark, corpus_dir)
    assert_rows_equal(
        result_df,
        reference_duplicates(
            [(doc["doc_id"], doc["text"]) for doc in records(corpus_dir, "documents")]
        ),
    )
    plain.assert_matches_sql(
        result_df, queries.EXACT_DUPLICATES_SQL, queries.table(spark, corpus_dir)
    )


@pytest.mark.parametrize("filter_bytes", [4, MAX_FILTER_BYTES])
def test_edge_cases_with_saturated_and_unsaturated_filter(spark, filter_bytes):
    rows = [
        *plain.make_edge_case_rows(CASE_FOLDING_TEXTS),
        (None, "A ROW without an id"),
        (None, "x"),
        (3, "another text under a used id"),
    ]
    docs = plain.documents(spark, rows).repartition(3)
    expected = reference_duplicates(rows)
    result_df = find_exact_duplicates(docs, filter_bytes)
    assert_rows_equal(result_df, expected)
    plain.assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, docs)

    deduped_df = drop_exact_duplicates(docs, filter_bytes)
    assert deduped_df.columns == docs.columns and not deduped_df.exceptAll(docs).count()
    expected_deduped = [
        (doc_id, doc_id, 1, True, digest)
        for doc_id, _, _, is_kept, digest in expected
        if is_kept
    ]
    assert sorted(
        reference_duplicates(deduped_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected_deduped, key=str)


def test_empty_input(spark):
    docs = plain.documents(spark, [])
    assert (
        find_exact_duplicates(docs).collect()
        == drop_exact_duplicates(docs).collect()
        == []
    )


def test_filter_detects_duplicates_within_and_across_partitions_with_few_false_positives(
    spark, monkeypatch, configured
):
    monkeypatch.setattr(parcels, "ITEMS_PER_BUCKET", 1_000)
    value = F.when(F.col("id") < 2_000, F.floor(F.col("id") / 2)).otherwise(
        F.col("id") % 50_000 + 50_000
    )
    hashes_df = spark.range(53_000, numPartitions=7).select(
        F.xxhash64(value).alias("hash")
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        duplicate_filter = build_duplicate_filter(hashes_df, F.col("hash"), 53_000)
    hashes, counts = np.unique(
        hashes_df.toArrow()["hash"].to_numpy(), return_counts=True
    )
    assert (counts > 1).sum() == 2_000 and duplicate_filter.holds(
        hashes[counts > 1]
    ).all()
    assert (
        duplicate_filter.holds(hashes[counts == 1]).mean() < 0.03
        and duplicate_filter.words.nbytes < 5_000
    )


def test_shuffles_only_candidates_and_avoids_hot_key_skew(spark, configured):
    id_col = F.col("id")
    text = (
        F.when(id_col % 3 == 0, -1)
        .when(id_col < 600, F.floor(id_col / 3))
        .otherwise(id_col)
    )
    docs = spark.range(30_000).select(
        id_col.alias("doc_id"), text.cast("string").alias("text")
    )
    with configured(plain.NO_BROADCAST_CONF):
        result_df = find_exact_duplicates(docs)
        deduped_df = drop_exact_duplicates(docs)
        assert (
            400 <= count_shuffled_rows(result_df) < 1_500
            and 200 < count_shuffled_rows(deduped_df) < 1_000
        )
        assert (
            len(re.findall("Exchange hashpartitioning", get_final_plan(deduped_df)))
            == 1
        )
    assert_rows_equal(result_df, reference_duplicates(docs.collect()))
    assert {row.doc_id for row in deduped_df.collect()} == {
        row.doc_id for row in result_df.where("kept").collect()
    }
