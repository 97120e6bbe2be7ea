"""Edge-case documents and single-machine reference implementations of the text operators. All texts are synthetic."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.builders import frame
from tests.support.compare import assert_rows_equal
from tilevitals.operators.joins import BROADCAST_SETTING

NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "...",
    "\0a\0 a\0\0 a",
    "Same text twice",
    "Same text twice",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ straße 😀😀 漢字 é ́ K",
    "no break  em　 \u0085 next\x1c sep\r\n\r\n  indented  \n",
    "it's I'LL they're  'quoted' 1,234.56 a-b/c=d (e)[f]{g}",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>.<|endoftext|><|endoftext|> <|endoftext",
    "w" * 5_000,
    "Long text, over and over. " * 20_000,
]
# Names that collide with the operators' output and intermediate columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "size",
    "count",
    "key",
    "value",
    "group",
    "rank",
    "ticket",
    "cell",
    "n",
    "spans",
    "a.b",
    "x y",
)


def documents(
    spark: SparkSession, rows: list[tuple], with_conflicting_columns: bool = True
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text`, `source` and `lang`, with extra columns that expose name collisions."""
    docs = frame(spark, "doc_id bigint, text string, source string, lang string", rows)
    return docs.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if with_conflicting_columns
        ],
    )


def make_edge_case_rows(texts: list[str | None] = ()) -> list[tuple]:
    """Return (id, text) rows for `texts` and the edge cases, followed by a duplicate row and a row with a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -2))
    return [*rows, rows[-7], (None, "a row without an id")]


def assert_matches_sql(df: DataFrame, sql: str, docs: DataFrame) -> None:
    with duckdb.connect() as connection:
        result = connection.register("documents", docs.toArrow()).sql(sql)
        assert df.columns == result.columns
        assert_rows_equal(df, result.fetchall())


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def runs(sequence: list, width: int) -> list[tuple]:
    width = min(width, len(sequence))
    return (
        [
            tuple(sequence[start : start + width])
            for start in range(len(sequence) - width + 1)
        ]
        if sequence
        else []
    )


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups.update(dict.fromkeys(groups[dst], groups[src]))
    return {node: min(group) for node, group in groups.items()}


def near_duplicates(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingles = {
        doc_id: set(map(hash, runs(split_on_whitespace(text), width)))
        for doc_id, text in rows
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if None not in (id_a, id_b)
        and (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    component_ids = components(list(shingles), edges)
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    ]


def reference_leaks(
    texts: list[str | None], items: list[tuple], window=lambda n: 10
) -> list[tuple[int, set[int], list[str]]]:
    """Return each text's word count, the word positions covered by a benchmark n-gram, and the matching item ids."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in runs(words(text), window(len(words(text)))):
            items_by_ngram[ngram].add("" if item_id is None else str(item_id))
    widths = set(map(len, items_by_ngram))
    results = []
    for tokens in map(words, texts):
        ngrams = [
            (start, tuple(tokens[start : start + n]))
            for n in widths
            for start in range(len(tokens) - n + 1)
        ]
        matches = [(start, ngram) for start, ngram in ngrams if ngram in items_by_ngram]
        leaked_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        results.append(
            (
                len(tokens),
                leaked_positions,
                sorted(
                    {item for _, ngram in matches for item in items_by_ngram[ngram]}
                ),
            )
        )
    return results


def reference_cross_entropies(
    rows: list[tuple], target: set[int], prior: float = 100, pseudocount: float = 0.5
) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [None, *split_on_whitespace(text), None])
        for doc_id, text in rows
        if doc_id is not None
    ]
    vocab_size = len({word for _, tokens in tokenized_docs for word in tokens})
    losses = defaultdict(lambda: ([], []))
    for model_index, training_ids in enumerate(
        (target, {doc_id for doc_id, _ in tokenized_docs})
    ):
        unigrams = Counter(
            word
            for doc_id, tokens in tokenized_docs
            if doc_id in training_ids
            for word in tokens[1:]
        )
        bigrams = Counter(
            bigram
            for doc_id, tokens in tokenized_docs
            if doc_id in training_ids
            for bigram in runs(tokens, 2)
        )
        total = unigrams.total()
        for doc_id, tokens in tokenized_docs:
            hold_out = (
                set if model_index else list if doc_id in target else lambda _: []
            )
            held_out_unigrams = Counter(hold_out(tokens[1:]))
            held_out_bigrams = Counter(hold_out(runs(tokens, 2)))
            for prev_word, word in runs(tokens, 2):
                unigram_prob = (
                    unigrams[word] - held_out_unigrams[word] + pseudocount
                ) / (total + pseudocount * vocab_size)
                bigram_count = (
                    bigrams[prev_word, word] - held_out_bigrams[prev_word, word]
                )
                prob = (bigram_count + prior * unigram_prob) / (
                    unigrams[prev_word] - held_out_unigrams[prev_word] + prior
                )
                losses[doc_id][model_index].append(-math.log2(prob))
    return [
        (doc_id, len(a), sum(a) / len(a), sum(b) / len(b))
        for doc_id, (a, b) in losses.items()
    ]


def reference_regex_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )
