"""Parse CSV lines. Fields may be double-quoted, with inner quotes escaped by doubling, and are never trimmed.

Ingestion needs per-file headers and line numbers, and Spark's CSV reader provides neither.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilevitals.functions.columns import ColumnOrName

# Matches a field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes so that `unquote_field` only runs on the fields in use."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def parse_header(line: Column) -> Column:
    return F.transform(split_raw_fields(line), unquote_field)


def has_unclosed_quote(line: ColumnOrName) -> Column:
    return F.regexp_count(line, F.lit('"')) % 2 == 1
