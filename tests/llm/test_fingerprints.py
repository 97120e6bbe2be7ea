"""Test additive fingerprints, computed as sums of paragraph hashes. All texts are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, get_final_plan
from tilevitals.llm import fingerprints
from tilevitals.llm.fingerprints import fingerprint, estimate_similarity


def reference_fingerprint(text: str | None) -> str:
    total = np.zeros(128, int)
    for paragraph in filter(
        None, map(bytes.strip, re.split(b"[\r\n]", (text or "").encode()))
    ):
        total += [
            2 * int(digit, 16) - 15 for digit in hashlib.sha512(paragraph).hexdigest()
        ]
    return "".join(f"{lane % 2**32:08x}" for lane in total)


def make_paragraphs(start: int, end: int) -> str:
    return "\n".join(f"Paragraph {i}." for i in range(start, end))


@pytest.mark.parametrize(
    "docs",
    [[], plain.make_edge_case_rows(["a\nb", "b\r\n\n a ", "line\n" * 5000])],
    ids=["empty", "odd"],
)
def test_edge_cases_match_reference_without_python_udf_or_shuffle(spark, docs):
    result_df = fingerprints.with_fingerprint(
        plain.documents(spark, docs).withColumn("fingerprint", F.lit(1))
    )
    assert_rows_equal(
        result_df.select("doc_id", "fingerprint"),
        [(doc_id, reference_fingerprint(text)) for doc_id, text in docs],
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(result_df))


def test_fingerprint_ignores_order_and_supports_incremental_updates(spark):
    stored_df = frame(spark, "old string", [(reference_fingerprint("a\nb\nb\nc"),)])
    updated = fingerprints.insert_paragraphs(
        fingerprints.delete_paragraphs("old", F.lit("b\na")), F.lit("d")
    )
    result = stored_df.select(
        updated,
        *(fingerprint(F.lit(text)) for text in ("d\nc\nb", "b\nc\nd", "b\nc\nd\nd")),
    ).first()
    assert result[0] == result[1] == result[2] != result[3]


def test_aggregated_fingerprint_matches_concatenated_paragraphs(spark):
    docs = plain.documents(
        spark,
        [
            (1, "a\nb", "x"),
            (2, "c", "x"),
            (3, None, "x"),
            (4, "c\nb\na", None),
            (5, "", "y"),
        ],
    )
    expected = [
        ("x", reference_fingerprint("a\nb\nc")),
        (None, reference_fingerprint("a\nb\nc")),
        ("y", "0" * 1024),
    ]
    assert_rows_equal(fingerprints.aggregate_fingerprints(docs, ["source"]), expected)


def test_similarity_approximates_paragraph_jaccard(spark):
    pairs = [
        (make_paragraphs(200 * n, 200 * n + 60), make_paragraphs(201 * n, 201 * n + 60))
        for n in range(61)
    ]
    pairs_df = frame(spark, "a string, b string", [*pairs, (None, " "), ("", "a")])
    *scores, blank_score, disjoint_score = (
        row[0]
        for row in pairs_df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    )
    errors = np.array(scores) - [(60 - n) / (60 + n) for n in range(61)]
    assert (
        abs(errors.mean()) < 0.02
        and errors.std() < 0.06
        and (scores[0], blank_score, disjoint_score) == (1, 1, 0)
    )


def test_repeated_paragraphs_are_weighted_quadratically_without_overflow(spark):
    pairs = [
        ("x\n" * 5000, "x\n" * 4000),
        ("x\n" * 30 + make_paragraphs(0, 100), "x\n" * 30 + make_paragraphs(100, 200)),
    ]
    pairs_df = frame(spark, "a string, b string", [*pairs, ("x\n" * 65_536, "")])
    scores = [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert scores == [pytest.approx(20 / 21), pytest.approx(900 / 1100, abs=0.06), 0]
