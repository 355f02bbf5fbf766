"""Strict conversion of source text to typed values.

Spark's casts are lenient (``'1d'`` is a double, ``'2024-3'`` a date) and ANSI mode fails the job on
any input they reject. Here text converts only if it exactly matches the expected format, and becomes
null otherwise. Timestamps are timezone-naive, and no result depends on the session time zone.
"""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    hour,
    lit,
    regexp_replace,
    timestamp_add,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    TimestampNTZType,
)

# Source datetime patterns: record dates, record timestamps, and commit and delivery timestamps.
DATE_PATTERN = "yyyyMMdd"
RECORD_TIME_PATTERN = "yyMMddHHmm"
AUDIT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_EPOCH = datetime(1970, 1, 1)
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_MANTISSA_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r" *+\z"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?+\d++)?+ *+\z"
# Numbers that round to zero, but whose exponent a decimal cast would reject or take minutes to apply.
_UNDERFLOW_PATTERN = r"\A *[+-]?(?:[0.]+[eE].*|.*[eE]-0*[1-9]\d{4,} *)\z"


def convert(text: Column, dtype: DataType) -> Column:
    """Convert text to ``dtype``, returning null on malformed input or overflow."""
    if isinstance(dtype, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, DecimalType):
        with_exponent = when(
            text.rlike(_NUMBER_PATTERN), regexp_replace(text, _UNDERFLOW_PATTERN, "0")
        )
        return (
            when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
            .otherwise(with_exponent)
            .try_cast(dtype)
        )
    if isinstance(dtype, FractionalType):
        number = when(text.rlike(_NUMBER_PATTERN), text.try_cast(dtype))
        return when(F.abs(number) < float("inf"), number)
    if isinstance(dtype, DateType):
        return parse_date(text)
    if isinstance(dtype, TimestampNTZType):
        return parse_timestamp(text)
    return text.try_cast(dtype)


def to_long(text: Column) -> Column:
    """Convert text to bigint, the type used to compare commit SCNs."""
    return convert(text, LongType())


def parse_date(text: Column, pattern: str = DATE_PATTERN) -> Column:
    """Parse a date using ``pattern``; null if the format does not match or the date is invalid."""
    return try_to_date(_null_if_format_mismatch(text, pattern), pattern)


def parse_timestamp(text: Column, pattern: str = RECORD_TIME_PATTERN) -> Column:
    """Parse a ``timestamp_ntz`` using ``pattern``. Two-digit years map to 2000 through 2099."""
    validated_text = _null_if_format_mismatch(text, pattern)
    if pattern == AUDIT_TIME_PATTERN:
        return validated_text.try_cast("timestamp_ntz")
    utc_timestamp = try_to_timestamp(
        concat(validated_text, lit(" Z")), lit(f"{pattern} X")
    )
    return timestamp_add(
        "MICROSECOND", unix_micros(utc_timestamp), timestamp_ntz_literal(_EPOCH)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, both ``timestamp_ntz``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")


def epoch_micros(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    return micros_between(timestamp_ntz_literal(_EPOCH), time)


def hour_start(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert through the session time zone."""
    return timestamp_add("HOUR", hour(time), time.cast("date").cast("timestamp_ntz"))


def timestamp_ntz_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def _null_if_format_mismatch(text: Column, pattern: str) -> Column:
    """Return null unless the text has a digit for each letter of a fixed-width pattern. Other patterns are not checked."""
    if not re.fullmatch(r"(?:yy|MM(?!M)|dd|HH|mm|ss|S|[-/:. ])+", pattern):
        return text
    year_zero_guard = "(?!0000)" if pattern.startswith("yyyy") else ""
    format_regex = re.sub("[A-Za-z]", r"\\d", re.escape(pattern))
    return when(text.rlike(rf"\A{year_zero_guard}{format_regex}\z"), text)
