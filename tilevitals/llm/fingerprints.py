"""Spark expressions for fingerprinting a document's multiset of paragraphs (Bellare and Micciancio, 1997).

Each paragraph is hashed with SHA-512 into a vector of 128 small odd integers. A fingerprint is the sum of those
vectors modulo 2 ** 32, encoded as 1,024 hexadecimal digits. Because it is a sum:

- It depends on paragraph counts but not on their order. No text is long enough for repeats to cancel out.
- It can be updated incrementally when paragraphs are inserted or deleted, without reading the rest of the text.
- A group's fingerprints sum to the fingerprint of all its paragraphs, so two copies of a corpus can be compared.
- Vectors of different paragraphs are nearly orthogonal, so dot products estimate paragraph overlap.

The risk of accidental collisions is negligible. The last property requires small vector components, so the fingerprint
is not designed to resist collision attacks. A paragraph is a non-blank line with leading and trailing whitespace
removed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilevitals.functions.columns import ColumnOrName, as_column, let
from tilevitals.llm.documents import sanitize_text

PARAGRAPH_PATTERN = r"\S(?:[^\r\n]*\S)?"
N_LANES = 128
DIGITS_PER_LANE = 8
MODULUS = 16**DIGITS_PER_LANE


def _parse_hex_groups(hex_string: Column, width: int) -> Column:
    """Parse each group of `width` hexadecimal digits into an integer."""
    groups = F.regexp_extract_all(hex_string, F.lit(f".{{{width}}}"), 0)
    return F.transform(groups, lambda group: F.conv(group, 16, 10).cast("bigint"))


def _encode_lanes(lanes: Column) -> Column:
    padded = F.transform(
        lanes,
        lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(MODULUS))), DIGITS_PER_LANE, "0"),
    )
    return F.lower(F.array_join(padded, ""))


def _decode_lanes(fingerprint: ColumnOrName) -> Column:
    """Decode a fingerprint into its lane sums, interpreted as signed 32-bit integers."""
    residues = _parse_hex_groups(as_column(fingerprint), DIGITS_PER_LANE)
    return F.transform(
        residues, lambda lane: (lane + MODULUS // 2) % MODULUS - MODULUS // 2
    )


def _sum_paragraph_vectors(text: ColumnOrName) -> Column:
    """Sum a text's paragraph vectors. Hash digit `d` maps to `2 * d - 15`, so digits are summed, then converted once."""

    def add_digits(sums: Column, paragraph: Column) -> Column:
        def extract_digit(hash_words: Column, lane_idx: Column) -> Column:
            shift = 28 - 4 * lane_idx.bitwiseAND(7)
            return F.call_function(
                "shiftright", F.get(hash_words, F.shiftright(lane_idx, 3)), shift
            ).bitwiseAND(15)

        digest = _parse_hex_groups(F.sha2(paragraph, 512), 8)
        return let(
            digest,
            lambda hash_words: F.transform(
                sums,
                lambda total, lane_idx: total + extract_digit(hash_words, lane_idx),
            ),
        )

    def sum_vectors(paragraphs: Column) -> Column:
        sums = F.aggregate(
            paragraphs, F.array_repeat(F.lit(0).cast("bigint"), N_LANES), add_digits
        )
        return F.transform(
            sums,
            lambda digit_sum: 2 * digit_sum - 15 * F.size(paragraphs).cast("bigint"),
        )

    return let(
        F.regexp_extract_all(sanitize_text(text), F.lit(PARAGRAPH_PATTERN), 0),
        sum_vectors,
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of a text. Null and blank texts produce all zeros."""
    return _encode_lanes(_sum_paragraph_vectors(text))


def insert_paragraphs(old_fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Return `old_fingerprint` with the paragraphs of `text` added."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(old_fingerprint),
            _sum_paragraph_vectors(text),
            lambda lane, added: lane + added,
        )
    )


def delete_paragraphs(old_fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Return `old_fingerprint` with the paragraphs of `text` removed."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(old_fingerprint),
            _sum_paragraph_vectors(text),
            lambda lane, removed: lane - removed,
        )
    )


def estimate_similarity(
    left_fingerprint: ColumnOrName, right_fingerprint: ColumnOrName
) -> Column:
    """Estimate the Tanimoto similarity of two texts from their fingerprints, as a value from 0 to 1.

    For paragraph count vectors a and b, this is `dot(a, b) / (dot(a, a) + dot(b, b) - dot(a, b))`, which equals the
    Jaccard similarity if no paragraph repeats. A repeated paragraph is weighted by the square of its count, so texts
    that mostly repeat the same line score as similar. The standard error is below 0.06. The result is 1 only for equal
    fingerprints, and null if either is null.
    """

    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    def tanimoto(vectors: Column) -> Column:
        dot_product = dot(vectors[0], vectors[1])
        similarity = F.try_divide(
            dot_product,
            dot(vectors[0], vectors[0]) + dot(vectors[1], vectors[1]) - dot_product,
        )
        return F.when(vectors[0] == vectors[1], 1.0).when(
            vectors[0] != vectors[1], F.greatest(similarity, F.lit(0.0))
        )

    return let(
        F.array(_decode_lanes(left_fingerprint), _decode_lanes(right_fingerprint)),
        tanimoto,
    )


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of `text_col` as `output_col`, without a shuffle."""
    return docs.withColumn(output_col, fingerprint(text_col))


def aggregate_fingerprints(docs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `group_cols` and the `fingerprint` of all paragraphs in each group, aggregating before the shuffle."""
    vectors = docs.select(
        F.struct(*group_cols).alias("group"),
        _sum_paragraph_vectors("text").alias("lanes"),
    )
    lane_sums = F.array(
        [F.sum(F.col("lanes")[lane_idx]) for lane_idx in range(N_LANES)]
    )
    group_sums = vectors.groupBy("group").agg(lane_sums.alias("lanes"))
    return group_sums.select(
        "group.*", _encode_lanes(F.col("lanes")).alias("fingerprint")
    )
