"""CSV line splitting as Spark column expressions.

A landed line is split into its fields JVM-side, without a Python UDF:
comma separator; a field that starts with a double quote runs to its closing
quote (doubled quotes inside it stand for one quote, and commas inside it do
not separate); the quotes are then removed. Text after a closing quote up to
the next comma stays part of the field, and an unclosed quote runs to the end
of the line. Empty fields are empty strings; nothing is trimmed.

Lines without any double quote take a fast path (a plain split), which keeps
the common case inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by the comma that separates it from the previous one
# (the line gets a leading comma so the first field matches the same way).
_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
_AFTER_CLOSE = r'^"(?:[^"]++|"")*+"(.*)$'


def _unquote(token: Column) -> Column:
    body = F.replace(F.regexp_extract(token, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(token, _AFTER_CLOSE, 1)
    return F.when(token.startswith('"'), F.concat(body, tail)).otherwise(token)


def split_csv(line: Column) -> Column:
    """ARRAY<STRING> of the line's fields, quotes removed, empty fields as ''."""
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), _unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def field_count(line: Column) -> Column:
    """Number of CSV fields of the line (commas inside quotes do not count)."""
    quoted = F.size(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1))
    return F.when(line.contains('"'), quoted).otherwise(F.size(F.split(line, ",", -1)))


def field(fields: Column, position: int) -> Column:
    """The field at 0-based ``position`` with empty text as NULL (missing fields are NULL)."""
    value = F.get(fields, position)
    return F.when(value != "", value)
