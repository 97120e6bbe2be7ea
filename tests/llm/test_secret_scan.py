"""Tests for secret detection by regex patterns and randomness tests. All keys and passwords are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, get_final_plan, records
from tilevitals.llm import queries
from tilevitals.llm.randomness import (
    FULL_ALPHABET,
    ENCODINGS,
    run_randomness_tests,
    chi_squared_tail,
    normal_tail,
)
from tilevitals.llm.secret_scan import (
    LEVELS_PER_HALVING,
    benjamini_hochberg_threshold,
    find_secrets,
)

NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "donaudampfschifffahrtsgesellschaft",
    "/usr/local/share/applications/editor",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "how-to-bake-bread-in-30-minutes",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "-" * 40,
    "A1" * 20,
    "org/example/AbstractSingletonProxyFactoryBean_test",
]


def reference_p_random(string: str) -> float:
    def normal_sf(z: float) -> float:
        tail = (
            math.exp(-z * z / 2)
            / (0.661 * abs(z) + 0.339 * math.sqrt(z * z + 5.51))
            / math.sqrt(2 * math.pi)
        )
        return 1 - tail if z < 0 else tail

    def uniformity_p_value(categorize) -> float:
        observed = Counter(map(categorize, string))
        category_sizes = Counter(map(categorize, alphabet))
        expected = {
            name: len(string) * size / len(alphabet)
            for name, size in category_sizes.items()
        }
        statistic = sum(
            (observed[name] - expected[name]) ** 2 / expected[name] for name in expected
        )
        dof = len(expected) - 1
        return normal_sf(
            (math.cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / math.sqrt(2 / (9 * dof))
        )

    def independence_p_value(values: np.ndarray) -> float:
        return 2 * normal_sf(abs(values[1:] @ values[:-1]) / math.sqrt(len(values) - 1))

    alphabet = next(
        (
            symbols
            for pattern, symbols in ENCODINGS.values()
            if re.match(pattern[:-2] + "$", string)
        ),
        FULL_ALPHABET,
    )
    all_ranks = np.arange(len(alphabet))
    ranks = np.array([alphabet.index(symbol) for symbol in string])
    ranks = (ranks - all_ranks.mean()) / all_ranks.std()
    p_values = uniformity_p_value(str), uniformity_p_value(
        lambda c: (c.isdigit(), c.isupper(), c.islower())
    )
    return min(
        1,
        4
        * min(
            *p_values, independence_p_value(np.sign(ranks)), independence_p_value(ranks)
        ),
    )


def reference_random_spans(texts: list[str | None]) -> list[list[tuple]]:
    runs = [list(re.finditer("[A-Za-z0-9+/_-]{20,}", text or "")) for text in texts]
    segments = {
        run: list(re.compile("[A-Za-z0-9]{20,}").finditer(run.string, *run.span()))
        for run in sum(runs, [])
    }
    candidates, excluded = {
        match[0]
        for run, run_segments in segments.items()
        for match in (run, *run_segments)
    }, set()
    for bucket in {len(string).bit_length() for string in candidates}:
        p_values = {
            string: max(reference_p_random(string), 2**-64)
            for string in candidates
            if len(string).bit_length() == bucket
        }
        p_values = {
            string: 2 ** (math.ceil(16 * math.log2(p)) / 16)
            for string, p in p_values.items()
        }
        threshold = max(
            (
                p
                for k, p in enumerate(sorted(p_values.values()), 1)
                if p <= 0.01 * k / len(p_values)
            ),
            default=0,
        )
        excluded |= {string for string, p in p_values.items() if p <= threshold}
    excluded |= set(
        filter(re.compile("AKIA[A-Z0-9]{16,}|[0-9a-f]{24,}").fullmatch, candidates)
    )
    selected = [
        [
            match
            for run in doc_runs
            for match in (segments[run] if run[0] in excluded else [run])
        ]
        for doc_runs in runs
    ]
    return [
        [("random", *match.span()) for match in matches if match[0] not in excluded]
        for matches in selected
    ]


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, corpus_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )

    result_df = queries.secret_spans(spark, corpus_dir)
    docs = records(corpus_dir, "documents")
    expected = []
    for doc, random_spans in zip(
        docs, reference_random_spans([doc["text"] for doc in docs])
    ):
        spans = plain.reference_regex_secrets(doc["text"])
        counts = Counter(span[0] for span in spans)
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                format_spans(spans + random_spans),
            )
        )
    assert_rows_equal(result_df, expected)
    assert any(row[-1] for row in expected) and not re.search(
        "Python|Arrow|Pandas|Exchange", get_final_plan(result_df)
    )


def test_spans_use_code_point_offsets_on_edge_case_rows(spark):
    rng = random.Random(0)
    parts = [
        *"\"':= \n😀é-",
        "Token",
        "API_KEY",
        "apikey",
        "paſſword",
        "AKIA",
        "0123456789",
        "ABCDEF",
        "abc",
    ]
    texts = [
        "".join(rng.choices([*parts, "token=", "AKIA0123456789"], k=60))
        for _ in range(150)
    ]
    edge_cases = [
        "token=token: abcdefg",
        "secret=12345 secret=123456",
        "AKIA" + "1" * 15,
        "f" * 23 + " " + "f" * 24,
    ]
    docs = plain.make_edge_case_rows([*texts, *edge_cases, "é passwd:hunter22 " * 5000])
    actual = find_secrets(plain.documents(spark, docs)).collect()
    assert [(row.doc_id, row.text) for row in actual] == docs
    for row in actual:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == plain.reference_regex_secrets(row.text)


def test_flags_random_keys_but_not_ordinary_strings(spark):
    rng = random.Random(1)
    alphabets = [
        ENCODINGS[name][1] for name in ("upper hex", "base32", "base62", "base64")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(24, 99, 3)
    ]
    docs_df = plain.documents(
        spark,
        [(n, f"é {string}.") for n, string in enumerate([*NON_SECRET_STRINGS, *keys])],
    )
    actual = [row.secrets for row in find_secrets(docs_df).collect()]
    assert not any(actual[: len(NON_SECRET_STRINGS)])
    assert (
        np.mean(
            [
                spans == [("random", 2, 2 + len(key))]
                for key, spans in zip(keys, actual[len(NON_SECRET_STRINGS) :])
            ]
        )
        > 0.95
    )


def test_detects_keys_after_prefix_or_path_and_matches_reference(spark):
    rng = random.Random(4)
    prefix_encodings = {
        "key-": "base36",
        "key_live_": "upper hex",
        "https://a.test/hooks/services/new/": "base62",
    }
    keys = [
        (prefix, "".join(rng.choices(ENCODINGS[prefix_encodings[prefix]][1], k=32)))
        for prefix in prefix_encodings
        for _ in range(100)
    ]
    texts = [
        *(f"é {prefix}{key}." for prefix, key in keys),
        "__".join(key for _, key in keys[::60]),
        *NON_SECRET_STRINGS,
    ]
    actual = [
        row.secrets
        for row in find_secrets(
            plain.documents(spark, list(enumerate(texts)))
        ).collect()
    ]
    assert actual == reference_random_spans(texts) and not any(
        actual[-len(NON_SECRET_STRINGS) :]
    )
    hits = [
        any(key in text[span.start : span.end] for span in spans)
        for (_, key), text, spans in zip(keys, texts, actual)
    ]
    assert np.reshape(hits, (3, -1)).mean(axis=1).min() >= 0.95


def test_each_randomness_test_is_calibrated_and_detects_its_target_bias(spark):
    rng = random.Random(2)
    alphabet = ENCODINGS["base62"][1]
    alternating = "".join(
        map("".join, zip(rng.sample(alphabet[:31], 31), rng.sample(alphabet[31:], 31)))
    )
    biased = {
        "symbols": "".join(rng.choices("5BQaz", k=60)),
        "classes": "qzmfkwbxrhdtncyplgvjsu",
        "runs": alternating,
    }
    strings = [
        *biased.values(),
        alphabet,
        *("".join(rng.choices(alphabet, k=64)) for _ in range(1000)),
    ]
    actual = (
        frame(spark, "s string", [(s,) for s in strings])
        .select(run_randomness_tests(F.col("s")).alias("p"))
        .collect()
    )
    assert all(row.p[name] < 1e-4 for name, row in zip([*biased, "serial"], actual))
    assert (np.array([row.p for row in actual[4:]]) < 0.05).mean(
        axis=0
    ) == pytest.approx([0.05] * 4, abs=0.025)


def test_tail_probabilities(spark):
    z_scores = [-3.0, -0.5, 0.0, 1.0, 2.5, 8.0]
    tails = [
        chi_squared_tail(F.lit(30.578), F.lit(15)),
        *(normal_tail(F.lit(z)) for z in z_scores),
    ]
    chi_squared, *normal = spark.range(1).select(*tails).first()
    assert chi_squared == pytest.approx(0.01, rel=0.02)
    assert normal == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores], rel=0.003, abs=0
    )


@given(st.lists(st.integers(0, 200), max_size=30))
def test_threshold_matches_benjamini_hochberg_procedure(levels):
    sorted_p_values = sorted(2.0 ** (-level / LEVELS_PER_HALVING) for level in levels)
    n_rejected = max(
        (k for k, p in enumerate(sorted_p_values, 1) if p <= 0.05 * k / len(levels)),
        default=0,
    )
    threshold = benjamini_hochberg_threshold(Counter(levels), 0.05)
    assert sum(level >= threshold for level in levels) == n_rejected


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_secrets(plain.documents(spark, [])), [])
