"""Strict text-to-type conversion of landed CSV fields.

Each converter returns NULL for text it does not accept, so that a caller can
tell a failed conversion (text present, value NULL) from an empty field. The
accepted forms are deliberately narrow:

- BIGINT: optional sign and decimal digits only, within range.
- DOUBLE: a decimal number with an optional exponent (``1e3``); no NaN or
  Infinity words.
- TIMESTAMP: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ``, read as UTC
  whatever the session time zone.
- BOOLEAN: exactly ``true`` or ``false``.
- STRING: unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPACE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def to_bigint(text: Column) -> Column:
    """BIGINT from optional sign and digits, else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast(T.LongType()))


def to_double(text: Column) -> Column:
    """DOUBLE from a decimal number with optional exponent, else NULL."""
    return F.when(text.rlike(_DECIMAL), text.try_cast(T.DoubleType()))


def to_timestamp_utc(text: Column) -> Column:
    """TIMESTAMP from the two accepted forms read as UTC, else NULL."""
    plain = (F.when(text.rlike(_SPACE_FORM), text)
             .when(text.rlike(_ISO_FORM),
                   F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))))
    return F.try_to_timestamp(F.concat(plain, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def to_boolean(text: Column) -> Column:
    """BOOLEAN from exactly 'true' or 'false', else NULL."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def converter(data_type: T.DataType):
    """The converter for a declared column type."""
    if isinstance(data_type, T.LongType):
        return to_bigint
    if isinstance(data_type, T.DoubleType):
        return to_double
    if isinstance(data_type, T.TimestampType):
        return to_timestamp_utc
    if isinstance(data_type, T.BooleanType):
        return to_boolean
    if isinstance(data_type, T.StringType):
        return lambda text: text
    raise TypeError(f"no converter for {data_type.simpleString()}")
