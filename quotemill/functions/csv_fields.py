"""Strict parsing of CSV records stored one per row.

`from_csv` requires the same column order for all rows and accepts input that a strict load must reject:
unclosed quotes, padded numbers, `Infinity`, `1d`.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName, as_column

# Matches a field and its trailing comma. A quote is special only at the start of a field.
_FIELD = r'\G((?:"(?:[^"]++|"")*+"|(?!"))[^,]*+),'
_UNCLOSED_QUOTE = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'
_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE_OR_TIMESTAMP = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_INT_RANGE = (-(2**31), 2**31 - 1)
_FINITE_RANGE = (-sys.float_info.max, sys.float_info.max)


def split_fields(line: ColumnOrName) -> Column:
    """Split a record into unquoted, untrimmed fields. Return null if it has an unclosed quote."""
    line = as_column(line)
    unquoted = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        ~has_unclosed_quote(line), unquoted
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether `line`, parsed as the start of a record, ends inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE)


def to_decimal(field: Column) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double. Return null if invalid."""
    number = _to_double(field)
    # The condition references `number` twice, so subexpression elimination parses the string only once.
    return F.when(number.between(*_FINITE_RANGE), number)


def to_whole_number(field: Column) -> Column:
    """Parse a 32-bit integer, accepting forms like `12.0`. Return null if invalid."""
    number = _to_double(field)
    return F.when(
        number.between(*_INT_RANGE) & (number == F.rint(number)), number.cast("int")
    )


def to_day(field: Column) -> Column:
    """Parse a calendar date like `2025-01-31`, discarding any time component. Return null if invalid."""
    return F.when(
        field.rlike(_DATE_OR_TIMESTAMP), F.substring(field, 1, 10).try_cast("date")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _to_double(field: Column) -> Column:
    return F.when(field.rlike(_DECIMAL), field.try_cast("double"))
