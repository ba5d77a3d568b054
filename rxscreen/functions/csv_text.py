"""Strict validation and field extraction for CSV text (RFC 4180).

Spark's CSV reader silently repairs bad quoting and parses ``1e3`` or ``" 5"`` as numbers.
Validated ingestion must detect such records, so it uses these expressions instead. All
quantifiers are possessive, so matching takes linear time and cannot overflow the stack on
long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in the source files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Accepted text format for each numeric type.
NUMERIC_PATTERNS = {
    "bigint": r"-?[0-9]++",
    "decimal(18,2)": r"-?[0-9]++(?:\.[0-9]{1,2})?",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
}

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_well_formed(record: Column) -> Column:
    """Check whether the text is a single CSV record with valid quoting."""
    return _full_match(record, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")


def opens_quoted_field(line: Column) -> Column:
    """Check whether the line can start a record and ends inside a quoted field."""
    return _full_match(line, rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}')


def closes_quoted_field(line: Column) -> Column:
    """Check whether the line can continue an open quoted field and complete the record."""
    return _full_match(line, rf'{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?')


def split_fields(record: Column) -> Column:
    """Split a record into fields without their enclosing quotes; null if it is malformed."""
    field = rf'\G"?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)"?+,'
    matches = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(field), 1)
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return F.when(is_plain, F.split(record, ",")).when(is_well_formed(record), matches)


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by :func:`split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def null_if_missing(text: Column) -> Column:
    """Replace any of the ``NULL_TOKENS`` with null."""
    tokens = F.expr(f"array({', '.join(map(repr, NULL_TOKENS))})")
    return F.when(~F.array_contains(tokens, text), text)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``; null if the format is invalid or the value overflows."""
    if data_type == "string":
        return text
    number = text.try_cast(data_type)
    is_valid = _full_match(text, NUMERIC_PATTERNS[data_type])
    if data_type == "double":
        is_valid &= F.abs(number) < float("inf")
    return F.when(is_valid, number)
