"""Strict parsers for raw text. Spark's own casts are more lenient: they read '12d' as 12 and accept 'NaN'."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

# Possessive quantifiers keep matching linear and non-recursive on text of any length.
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_CSV_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_CSV_LINE = rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z"


def is_blank(text: Column) -> Column:
    """Check whether text is empty or only spaces. Returns null for null input."""
    return trim(text) == ""


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long, ignoring surrounding spaces. Null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, point, exponent and surrounding spaces. Null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(value) < math.inf), value)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields.

    Returns an empty array if the quoting is malformed: a quoted field is never closed, or text follows
    the closing quote. `from_csv` would parse such a line on a best-effort basis instead of reporting it.
    """
    # Fast paths: the two common layouts, no quotes and every field quoted, skip the slower regex.
    inner_text = _strip_enclosing_chars(line)
    is_enclosed = line.startswith('"') & line.endswith('"') & (line != '"')
    has_simple_quoting = is_enclosed & ~replace(inner_text, lit('","')).contains('"')
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_CSV_FIELD})"))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(has_simple_quoting, split(inner_text, '","'))
        .when(line.rlike(_CSV_LINE), transform(raw_fields, _unquote))
        .otherwise(array())
    )


def _unquote(field: Column) -> Column:
    return when(
        field.startswith('"'),
        replace(_strip_enclosing_chars(field), lit('""'), lit('"')),
    ).otherwise(field)


def _strip_enclosing_chars(text: Column) -> Column:
    return text.substr(lit(2), length(text) - 2)
