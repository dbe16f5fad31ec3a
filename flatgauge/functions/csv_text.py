"""Expressions for parsing CSV text into records and typed fields.

Spark's CSV reader does not report a record's position or field count, and both are needed to quarantine it.
The patterns use possessive quantifiers, so they never backtrack and can handle fields of any length.

A quote opens a quoted section only at the start of a field; anywhere else it is a literal character. An unterminated
quoted section extends to the end of the file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from flatgauge.functions.stats import finite_or_null
from flatgauge.functions.text import matches_fully

BYTE_ORDER_MARK = chr(0xFEFF)

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = r"-?[0-9]++\.[0-9]++"
DATETIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

_OPEN = r'"(?:[^"]++|"")*+'
_QUOTED = rf'{_OPEN}(?:"|\z)'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\A{BYTE_ORDER_MARK}|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split a file into records, including the header, dropping the BOM, line terminators and blank lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return text.rlike(rf'\A(?:(?:{_OPEN}"|(?!"))[^,]*+,)*+{_OPEN}\z')


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def cast_field(text: Column, type_name: str) -> Column:
    """Cast a field to the given type, returning null unless it matches that type's required format."""
    if type_name == "bigint":
        return when(matches_fully(text, INTEGER_PATTERN), text.try_cast("bigint"))
    if type_name == "double":
        return when(
            matches_fully(text, f"{DECIMAL_PATTERN}|{INTEGER_PATTERN}"),
            finite_or_null(text.try_cast("double")),
        )
    if type_name == "timestamp":
        return when(
            matches_fully(text, DATETIME_PATTERN),
            concat(text, lit("Z")).try_cast("timestamp"),
        )
    if type_name == "string":
        return text
    raise ValueError(f"CSV fields cannot be read as {type_name}")
