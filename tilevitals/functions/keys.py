"""Column expressions for parsing cluster keys and converting between keys and file names.

A key such as `XA201600000089` consists of a two-letter country code, the survey year and an eight-digit number.
Keys are never trimmed or case-folded. Components missing from a malformed key are returned as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilevitals.functions.columns import ColumnOrName, as_column

CLUSTER_NUMBER_WIDTH = 8


def file_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(path: ColumnOrName) -> Column:
    """Return the parent directory name, or an empty string if there is none."""
    return F.substring_index(
        F.substring_index(F.concat(F.lit("/"), path), "/", -2), "/", 1
    )


def key_from_tile_name(path: ColumnOrName) -> Column:
    """Build the cluster key from a tile path, e.g. `XA2016_2016_89.tfrecord` -> `XA201600000089`.

    The cluster number is zero-padded but never truncated.
    """
    name = file_name(path)
    cluster_number = F.substring_index(F.substring_index(name, "_", -1), ".", 1)
    padding = F.repeat(F.lit("0"), CLUSTER_NUMBER_WIDTH - F.length(cluster_number))
    return F.concat(F.substring(name, 1, 6), padding, cluster_number)


def key_from_image_name(name: ColumnOrName) -> Column:
    """Extract the cluster key from an image path: the base name up to the first dot."""
    return F.substring_index(file_name(name), ".", 1)


def image_name(key: ColumnOrName) -> Column:
    return F.concat(key, F.lit(".npy"))


def country_from_key(key: ColumnOrName) -> Column:
    """Return the first two characters if both are ASCII letters, else null. This caps cardinality at 52^2."""
    return F.when(as_column(key).rlike("^[A-Za-z]{2}"), raw_country_from_key(key))


def raw_country_from_key(key: ColumnOrName) -> Column:
    """Return the first two characters without validation. Models and run reports use this as the country."""
    return F.substring(key, 1, 2)


def alpha_prefix_from_key(key: ColumnOrName) -> Column:
    """Extract all leading ASCII letters."""
    return F.regexp_substr(key, F.lit("^[A-Za-z]+"))


def year_from_key(key: ColumnOrName) -> Column:
    """Extract the first four consecutive ASCII digits as a string."""
    return F.regexp_substr(key, F.lit("[0-9]{4}"))


def country_code(country: ColumnOrName) -> Column:
    """Encode a country by concatenating the decimal code points of its two letters, e.g. `XA` -> 8865."""
    code_points = [
        F.ascii(F.substring(country, position, 1)).cast("string") for position in (1, 2)
    ]
    return F.concat(*code_points).cast("bigint")


def survey_folder(country: ColumnOrName, year: ColumnOrName) -> Column:
    """Build the name of the input directory for a survey's tiles, e.g. `XA2016_2016`."""
    return F.concat(country, year, F.lit("_"), year)
