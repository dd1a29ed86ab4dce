"""Text rules and parsers as JVM-side column expressions.

Every predicate here returns ``False`` rather than null for a null input, so a
caller can negate it safely. Patterns use ``\\A`` and ``\\z`` because Java's
``$`` also matches before a trailing newline.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: an optional minus sign, ASCII digits, optionally ".0".
INTEGER_TEXT = r"\A-?[0-9]+(\.0)?\z"

# ISO 8601 date-time: date, 'T' or one space, time, optional 1-6 digit
# fraction, optional 'Z' or an offset of less than a day, as +HH:MM or -HH:MM.
ISO_DATETIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _safe(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def matches(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (anchor it with \\A...\\z)."""
    return _safe(_col(c).rlike(pattern))


def length_between(c: Column | str, low: int, high: int) -> Column:
    """True when the text has ``low`` to ``high`` code points."""
    return _safe(F.char_length(_col(c)).between(low, high))


def one_of(c: Column | str, values: Iterable[str]) -> Column:
    """Case-sensitive membership."""
    return _safe(_col(c).isin(list(values)))


def integer_text_value(c: Column | str) -> Column:
    """The 32-bit integer written by the text, or null when it is not integer text."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_TEXT), F.substring_index(text, ".", 1).try_cast("int"))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is integer text whose value fits 32 bits."""
    return integer_text_value(c).isNotNull()


def iso_datetime_value(c: Column | str) -> Column:
    """Parse ISO date-time text to TIMESTAMP_NTZ; null when it is not a real instant.

    A value with an offset is moved to UTC and the offset dropped, 'Z' means UTC,
    and a value without an offset is kept as written. The result does not depend
    on the session time zone.
    """
    text = _col(c)
    # Once the shape matches, only an offset puts a sign six characters before the end. The expression
    # stays short because many checks repeat it, and the JVM never compiles a generated method that is too long.
    signed = F.substring(text, -6, 1).isin("+", "-")
    moved = text.substr(F.lit(1), F.length(text) - 6).try_cast("timestamp_ntz") - F.substring(text, -6, 6).cast("interval hour to minute")
    shifted = F.when(signed, moved).otherwise(text.try_cast("timestamp_ntz"))
    return F.when(text.rlike(ISO_DATETIME), shifted)


def is_iso_datetime(c: Column | str) -> Column:
    """True when the text is an ISO date-time naming a real calendar instant."""
    return iso_datetime_value(c).isNotNull()
