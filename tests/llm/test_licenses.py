"""Test the license template join against a brute-force scan of all blocks. All texts are synthetic."""

import random
import textwrap

import pytest

from tests.llm import plain
from tests.support.compare import assert_rows_equal, records
from tilevitals.llm import queries
from tilevitals.llm.license_templates import LICENSE_PHRASES, TEMPLATES, LicenseTemplate
from tilevitals.llm.licenses import scan_licenses


def mentions(text: str | None) -> list[tuple[int, str]]:
    words = plain.words(text)
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]


def blocks(
    text: str | None, templates: list[LicenseTemplate], percent: int
) -> list[tuple]:
    words, matches = plain.words(text), []
    for template_index, template in enumerate(templates):
        template_words = set(plain.words(template.text))
        stride = next(
            2**power
            for power in range(20)
            if 2**power >= len(plain.words(template.text))
        )
        for start in range(0, len(words), stride):
            block = words[start : start + 2 * stride]
            if 100 * (overlap := len(template_words & set(block))) >= percent * len(
                template_words
            ):
                matches.append(
                    (
                        start,
                        start + len(block),
                        template_index,
                        template.label,
                        overlap / len(template_words),
                    )
                )
    return sorted(matches)


def test_query_reports_all_license_mentions(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.license_labels(spark, corpus_dir).collect()
    }
    for doc in records(corpus_dir, "documents"):
        row, expected_mentions = rows_by_id.pop(doc["doc_id"]), mentions(doc["text"])
        positions = [pos for pos, _ in expected_mentions]
        labels = sorted({label for _, label in expected_mentions})
        first = min(positions, default=None)
        last = max(positions, default=None)
        assert row[1:6] == (
            len(plain.words(doc["text"])),
            len(positions),
            first,
            last,
            ",".join(labels),
        )
        assert {*labels} <= {*row.labels.split(",")} and (row.score > 0) == bool(
            row.labels
        )
    assert not rows_by_id


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, small_pieces, percent):
    rng = random.Random(percent)
    letters = "aaaabbbccdefghijklmnop"
    templates = [
        LicenseTemplate(f"t{n}", "", " ".join(rng.choices(letters, k=n)))
        for n in (1, 2, 3, 5, 8, 9, 16, 30)
    ]
    texts = [
        " ".join(rng.choices(letters + "wxyz", k=rng.randint(0, 90))) for _ in range(60)
    ]
    docs = plain.make_edge_case_rows(
        [*texts, "CC-BY cc cc by MIT", "license gnu general public", "Apache\nLICENSE"]
    )
    results = scan_licenses(
        plain.documents(spark, docs), templates, percent=percent
    ).collect()
    assert [(row.doc_id, row.text) for row in results] == docs
    for row in results:
        assert (row.blocks, row.mentions) == (
            blocks(row.text, templates, percent),
            mentions(row.text),
        )


def test_detects_notices_in_code_comments_and_with_minor_edits(spark):
    def embed_in_code(notice: str) -> str:
        return (
            "import this\n" * 7
            + textwrap.indent(textwrap.fill(notice, 40), " * ")
            + "\nx = 1" * 90
        )

    reworded = (
        next(t.text for t in TEMPLATES if t.label == "mit")
        .replace("software", "font")
        .replace("sell", "rent")
    )
    texts = [
        *(embed_in_code(template.text) for template in TEMPLATES),
        embed_in_code(reworded),
        "A license to fish is free.",
        None,
    ]
    *exact_rows, fuzzy_row, unmatched_row, null_row = scan_licenses(
        plain.documents(spark, list(enumerate(texts)))
    ).collect()
    for template, row in zip(TEMPLATES, exact_rows):
        assert {*row.licenses} == {
            template.label,
            *(label for _, label in mentions(row.text)),
        } and row.score == 1
    assert fuzzy_row.licenses == ["mit"] and 0.8 < fuzzy_row.score < 1
    assert (
        (unmatched_row.licenses, unmatched_row.score)
        == (null_row.licenses, null_row.score)
        == ([], 0)
    )


def test_notice_match_requires_license_name_and_version(spark):
    expected = {
        "Licensed under the Eclipse Public License, Version 2.0": [],
        "licensed under the Mozilla Public License Version 2.0": [],
        "licensed under CC BY-SA 3.0": ["cc-by"],
        "Our pilots are licensed under rules set by regulation 4.0": [],
        "licensed under the GNU Lesser General Public License, version 2": [],
        "licensed under a Creative Commons Attribution-ShareAlike 3.0 International License, see part 4": [],
        "Licensed under the Apache License, Version 1.0": ["apache"],
        "Released under the Apache 2.0 license; licensed as is": ["apache-2.0"],
        "Photo licensed under CC BY-SA 4.0": ["cc-by", "cc-by-sa-4.0"],
    }
    results = scan_licenses(plain.documents(spark, list(enumerate(expected)))).collect()
    assert {row.text: row.licenses for row in results} == expected
    assert all(row.blocks == blocks(row.text, TEMPLATES, 80) != [] for row in results)
    assert all((row.score > 0) == bool(row.licenses) for row in results)


def test_empty_input(spark):
    assert_rows_equal(scan_licenses(plain.documents(spark, [])), [])
