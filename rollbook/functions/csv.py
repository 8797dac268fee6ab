"""Expressions that parse CSV text (RFC 4180, LF or CRLF).

Spark's CSV source maps fields by position across all files in a read and does not expose a
record's field count. The feed needs to map each file by its own header and distinguish records
with too few or too many fields, so it is parsed with regular expressions instead. All quantifiers
are possessive, which keeps matching linear and avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote opens a quoted section only at the start of a field, and only if it has a closing quote.
# Any other quote is treated as a literal character.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"(?!\r?\n|\r?\z){_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def records(text: Column) -> Column:
    """Split a file's text into raw records, skipping empty lines."""
    return regexp_extract_all(strip_byte_order_mark(text), lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first raw record of a file's text, or null if there is none."""
    return regexp_substr(strip_byte_order_mark(text), lit(_RECORD))


def fields(record: Column) -> Column:
    """Split a raw record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def ends_inside_quotes(line: Column, begins_inside: bool) -> Column:
    """Check whether a line ends inside a quoted section, assuming a later line closes it."""
    prefixed_line = concat(lit('"'), line) if begins_inside else line
    has_open_quote = prefixed_line.rlike(
        rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
    )
    return when(line.contains('"'), has_open_quote).otherwise(begins_inside)


def closes_quotes(line: Column) -> Column:
    """Check whether a line would close a quoted section opened on an earlier line."""
    return ~line.rlike(rf"\A{_QUOTED_TEXT}\z")


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
