"""Detect credentials in text by pattern matching and randomness tests, using only Spark expressions.

Fixed patterns match assignments, access keys and long hexadecimal strings. In addition, every long run of key
characters is a candidate, and a set of statistical tests tries to show that it is not random (a word, a path or an
identifier). Candidates that cannot be cleared are reported. A prefix or a path would mask a key's encoding, so each
long segment between a run's separators is also a candidate, and is reported only if the whole run is not.

Clearing candidates is a multiple testing problem over the whole corpus, so its false discovery rate (FDR) is
controlled (Benjamini and Hochberg, 1995): the expected fraction of cleared candidates that are actually random is at
most that rate. The tests have far less power on short strings, so each length class has its own threshold.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.functions.columns import let, literal_array
from tilevitals.llm.documents import unique_column_name, sanitize_text
from tilevitals.llm.randomness import randomness_p_value

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"
CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
SEGMENT_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z0-9]{20,}"

SECRET_KINDS = ("assign", "access", "hex", "random")

# P-values are binned in steps of 2 ** (-1 / LEVELS_PER_HALVING). Rounding up keeps them valid.
LEVELS_PER_HALVING = 16
MAX_LEVEL = 64 * LEVELS_PER_HALVING
N_LENGTH_CLASSES = 32


def _length_class(candidate: Column) -> Column:
    """Return the candidate's length class, floor(log2(length))."""
    return F.length(F.bin(F.length(candidate))) - 1


def _p_value_level(candidate: Column) -> Column:
    min_p_value = F.lit(2.0 ** (-MAX_LEVEL / LEVELS_PER_HALVING))
    return F.floor(
        -LEVELS_PER_HALVING
        * F.log2(F.greatest(randomness_p_value(candidate), min_p_value))
    )


def benjamini_hochberg_threshold(counts: Mapping[int, int], fdr: float) -> int:
    """Return the Benjamini-Hochberg threshold given p-value counts by level. Levels at or above it are cleared."""
    total = n_smaller = sum(counts.values())
    for level in sorted(counts):
        if 2.0 ** (-level / LEVELS_PER_HALVING) <= fdr * n_smaller / total:
            return level
        n_smaller -= counts[level]
    return MAX_LEVEL + 1


def _compute_fdr_thresholds(docs: DataFrame, fdr: float) -> list[int]:
    """Compute one threshold per length class from the corpus's distinct candidates. Only a histogram is collected."""
    matches = F.regexp_extract_all(sanitize_text(), F.lit(CANDIDATE_PATTERN), 0)
    candidate = F.col("candidate")
    with_segments = F.array_append(
        F.regexp_extract_all("run", F.lit(SEGMENT_PATTERN), 0), F.col("run")
    )
    runs = docs.select(F.explode_outer(matches).alias("run"))
    candidates = runs.select(
        F.explode_outer(with_segments).alias("candidate")
    ).distinct()
    histogram = candidates.groupBy(
        _length_class(candidate),
        F.when(candidate.isNotNull(), _p_value_level(candidate)),
    )
    counts = defaultdict(dict)
    for length_class, level, n in histogram.count().collect():
        counts[length_class][level] = n
    return [
        benjamini_hochberg_threshold(counts[length_class], fdr)
        for length_class in range(N_LENGTH_CLASSES)
    ]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending to an array would be quadratic on a text full of keys."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(v))) - 1), v, add_shifted
        ),
    )


def _find_matches(
    text: Column, pattern: str, kind: str, offset: Column | int = 0
) -> Column:
    """Return the `start`, kind `rank`, `end` and `value` of each leftmost non-overlapping match of `pattern`."""

    def make_span(value: Column, end: Column) -> Column:
        start = offset + end - F.length(value)
        end = offset + end
        rank = F.lit(SECRET_KINDS.index(kind))
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(values, _prefix_sums(steps), make_span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _extract_secret_spans(text: Column, fdr_thresholds: list[int]) -> Column:
    def meets_min_length(span: Column) -> Column:
        return (
            F.length(F.regexp_extract(span["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_VALUE_LENGTH
        )

    def is_random_secret(span: Column) -> Column:
        looks_random = (
            _p_value_level(span["value"])
            < literal_array(fdr_thresholds, "int")[_length_class(span["value"])]
        )
        return (
            ~span["value"].rlike(rf"\A(?:{ACCESS_KEY_PATTERN}|{HEX_PATTERN})\z")
            & looks_random
        )

    def find_random_spans(run: Column) -> Column:
        segments = _find_matches(run["value"], SEGMENT_PATTERN, "random", run["start"])
        flagged = F.filter(
            F.array_prepend(F.array_remove(segments, run), run), is_random_secret
        )
        return let(
            flagged,
            lambda spans: F.when(F.get(spans, 0) == run, F.array(run)).otherwise(spans),
        )

    def format_span(span: Column) -> Column:
        kind = literal_array(SECRET_KINDS, "string")[span["rank"]]
        return F.struct(
            kind.alias("kind"),
            *(span[name].cast("bigint").alias(name) for name in ("start", "end")),
        )

    matches = F.concat(
        F.filter(_find_matches(text, ASSIGNMENT_PATTERN, "assign"), meets_min_length),
        _find_matches(text, ACCESS_KEY_PATTERN, "access"),
        _find_matches(text, HEX_PATTERN, "hex"),
        F.flatten(
            F.transform(
                _find_matches(text, CANDIDATE_PATTERN, "random"), find_random_spans
            )
        ),
    )
    return F.transform(F.sort_array(matches), format_span)


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add a `secrets` column with each secret's `kind`, `start` and `end` (0-based code points, end exclusive).

    Spans are sorted by start and then by kind, in `SECRET_KINDS` order. Spans of the same kind never overlap, but
    spans of different kinds may; an `assign` span includes the name. A `random` span is omitted if it exactly matches
    an `access` or `hex` span. A null text has no secrets. Texts are read twice and never shuffled.
    """
    text_col = unique_column_name()
    secrets = _extract_secret_spans(
        F.col(text_col), _compute_fdr_thresholds(docs, false_discovery_rate)
    )
    return (
        docs.withColumn(text_col, sanitize_text())
        .withColumn("secrets", secrets)
        .drop(text_col)
    )
