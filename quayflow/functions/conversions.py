"""Strict string conversions that return null for invalid input.

A plain cast is too permissive: it parses ``12d`` as a number and ``2024`` as a date. These
functions validate the format before casting. Callers decide how to handle failed conversions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayflow.functions.times import timestamp_ntz_literal

DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
EPOCH_MICROSECONDS_PATTERN = r"\d{16}"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern``. Return null on failure."""
    return F.when(_is_full_match(text, pattern), text.try_cast(data_type))


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double."""
    return cast_if_matches(text, DECIMAL_PATTERN, "double")


def to_whole_number(text: Column) -> Column:
    """Parse a decimal string as ``decimal(38,0)``, rounding half away from zero."""
    return cast_if_matches(text, DECIMAL_PATTERN, "decimal(38,0)")


def _parse_iso_timestamp(text: Column) -> Column:
    return cast_if_matches(
        text, rf"{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?", "timestamp_ntz"
    )


def to_day(text: Column) -> Column:
    """Parse a date from ``yyyy-MM-dd``, optionally followed by a space or ``T`` and a time."""
    return _parse_iso_timestamp(text).cast("date")


def to_time(text: Column) -> Column:
    """Parse a timestamp from a :func:`to_day` format or from 16-digit epoch microseconds."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * text.try_cast("bigint")
    return F.when(
        _is_full_match(text, EPOCH_MICROSECONDS_PATTERN),
        timestamp_ntz_literal("1970-01-01") + since_epoch,
    ).otherwise(_parse_iso_timestamp(text))


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither NaN nor infinite. Return null for null input."""
    return F.abs(number) < float("inf")
