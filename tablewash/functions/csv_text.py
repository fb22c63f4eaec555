"""Split CSV text into records and fields using Spark's regex functions.

Fields are comma-delimited and records end at LF, CRLF or end of input. A field that starts with a
quote extends to its closing quote or end of input, and may contain commas, line breaks and doubled
quotes. All other quotes and all backslashes are literal characters. Empty lines are skipped.

All repetition in the patterns is possessive, so matching takes linear time and constant stack
space regardless of field length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_CONTENT}'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n)'
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_LINE_WITHOUT_QUOTES}|{_FIELD}(?:,{_FIELD})*+)"


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark (U+FEFF) from `text`."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split `text` into an array of raw records."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)


def first_record(text: Column) -> Column:
    """Return the first raw record in `text`, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _NEXT_RECORD, 1), F.lit(""))


def has_complete_record(text: str) -> bool:
    """Check whether a file prefix, read on an executor, includes the first record's line terminator."""
    return bool(re.match(rf"(?:\r?\n)*+{_FIELD}(?:,{_FIELD})*+\r?\n", text))


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record ends with an unterminated quoted field."""
    return record.rlike(rf'^(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z')


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields. Empty fields are returned as ''."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def pad_fields(fields: Column, width: Column) -> Column:
    """Return exactly `width` fields, truncating or padding with empty strings as needed."""
    padded = F.concat(fields, F.array_repeat(F.lit(""), width - F.size(fields)))
    return F.when(F.size(fields) == width, fields).otherwise(F.slice(padded, 1, width))


def _unquote(field: Column) -> Column:
    quoted_content = F.regexp_extract(field, rf'^"({_QUOTED_CONTENT})', 1)
    trailing_text = F.regexp_replace(field, rf'^"{_QUOTED_CONTENT}"?', "")
    unquoted = F.concat(
        F.replace(quoted_content, F.lit('""'), F.lit('"')), trailing_text
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
