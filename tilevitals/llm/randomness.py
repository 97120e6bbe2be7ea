"""Statistical tests of whether a string is random over its encoding's alphabet, implemented as Spark expressions."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilevitals.functions.columns import first_match, let

# Encodings ordered from narrowest to widest, each with its detection pattern and alphabet. Single-case encodings
# require both a digit and a letter, so that long words and numbers are tested as base 62.
BASE62 = digits + ascii_uppercase + ascii_lowercase
_HAS_DIGIT_AND_LETTER = r"\A(?=.*[0-9])(?=.*[A-Za-z])"
ENCODINGS = {
    "hex": (_HAS_DIGIT_AND_LETTER + r"[0-9a-f]+\z", digits + "abcdef"),
    "upper hex": (_HAS_DIGIT_AND_LETTER + r"[0-9A-F]+\z", digits + "ABCDEF"),
    "base32": (_HAS_DIGIT_AND_LETTER + r"[2-7A-Z]+\z", "234567" + ascii_uppercase),
    "base36": (_HAS_DIGIT_AND_LETTER + r"[0-9a-z]+\z", digits + ascii_lowercase),
    "upper base36": (_HAS_DIGIT_AND_LETTER + r"[0-9A-Z]+\z", digits + ascii_uppercase),
    "base62": (r"\A[0-9A-Za-z]+\z", BASE62),
    "base64": (r"\A[0-9A-Za-z+/]+\z", BASE62 + "+/"),
    "base64url": (r"\A[0-9A-Za-z_-]+\z", BASE62 + "-_"),
}
FULL_ALPHABET = BASE62 + "+/-_"
SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal upper tail to 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def approximate_tail(value: Column) -> Column:
        unnormalised = F.exp(-value * value / 2) / (
            0.661 * F.abs(value) + 0.339 * F.sqrt(value * value + 5.51)
        )
        return F.abs((value < 0).cast("double") - unnormalised / math.sqrt(2 * math.pi))

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9.0 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _symbol_uniformity_test(string: Column, alphabet: Column) -> Column:
    n, k = F.length(string), F.length(alphabet)
    squares = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(n - F.length(F.replace(string, symbol)), 2),
    )
    return chi_squared_tail(_array_sum(squares) * k / n - n, k - 1)


def _class_uniformity_test(string: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on character classes, which retains power for strings shorter than their alphabet."""
    n, k = F.length(string), F.length(alphabet)
    class_sizes = [
        F.regexp_count(alphabet, F.lit(pattern)) for pattern in SYMBOL_CLASSES
    ]
    counts = [F.regexp_count(string, F.lit(pattern)) for pattern in SYMBOL_CLASSES]
    squares = sum(
        F.pow(count, 2) / F.greatest(size, F.lit(1))
        for count, size in zip(counts, class_sizes)
    )
    return chi_squared_tail(
        squares * k / n - n, sum(F.signum(size) for size in class_sizes) - 1
    )


def _serial_correlation_test(values: Column) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation of values with mean 0 and variance 1."""
    n_pairs = F.size(values) - 1
    products = F.zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, 2, n_pairs),
        lambda left, right: left * right,
    )
    return F.least(
        2 * normal_tail(F.abs(_array_sum(products)) / F.sqrt(n_pairs)), F.lit(1.0)
    )


def run_randomness_tests(string: Column) -> Column:
    """Return p-values `symbols`, `classes`, `runs` and `serial` for a string of two or more `FULL_ALPHABET` symbols.

    The first two are chi-squared tests of uniformity. The runs test counts transitions between the lower and upper
    halves of the alphabet, and the serial test correlates the alphabet positions of consecutive symbols.
    """

    def compute_p_values(string: Column, alphabet: Column) -> Column:
        k = F.length(alphabet)

        def standardise(symbol: Column) -> Column:
            return (F.position(symbol, alphabet) - (k + 1) / 2) / F.sqrt(
                (k * k - 1) / 12
            )

        return let(
            F.transform(F.split(string, ""), standardise),
            lambda z_scores: F.struct(
                _symbol_uniformity_test(string, alphabet).alias("symbols"),
                _class_uniformity_test(string, alphabet).alias("classes"),
                let(
                    F.transform(z_scores, lambda z: F.signum(z)),
                    _serial_correlation_test,
                ).alias("runs"),
                _serial_correlation_test(z_scores).alias("serial"),
            ),
        )

    inferred = first_match(
        [(string.rlike(pattern), alphabet) for pattern, alphabet in ENCODINGS.values()],
        FULL_ALPHABET,
    )
    return let(inferred, lambda alphabet: compute_p_values(string, alphabet))


def randomness_p_value(string: Column) -> Column:
    """Combine all tests into one Bonferroni-corrected p-value. Small values indicate a non-random string."""
    return let(
        run_randomness_tests(string),
        lambda p: F.least(
            4 * F.least(p.symbols, p.classes, p.runs, p.serial), F.lit(1.0)
        ),
    )
