"""Column expressions that turn raw export text into typed values.

Every business column of the exports arrives as text. These helpers are plain
Spark SQL expressions (no Python UDFs), so they run inside whole-stage codegen
and push no work through Python.

The rules are strict on purpose: anything that is not clearly a number or a
calendar time becomes NULL instead of failing the job or guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional point and fraction,
# optional exponent.  'NaN', '4,2', '--', 'n/a' and bucket texts do not match.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A calendar time 'yyyy-MM-dd HH:mm:ss', with a space or 'T' between date and
# time and an optional fraction of a second.
TIME_LAYOUT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"

# Characters counted as outer white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove outer white space (spaces, tabs, line breaks) from a text column."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after stripping outer white space."""
    return F.coalesce(strip_text(c) == F.lit(""), F.lit(True))


def parse_number(c: Column | str) -> Column:
    """Text to DOUBLE under the strict decimal rule; anything else gives NULL."""
    s = strip_text(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_order_time(c: Column | str) -> Column:
    """Text to TIMESTAMP when it is a real calendar time in the order layout.

    The layout is checked first, so only 'yyyy-MM-dd HH:mm:ss' (space or 'T',
    optional fraction) reaches the cast; the cast then rejects impossible
    dates such as 2025-02-30 or hour 24.  Fields are read as UTC, whatever the
    session's time zone is.
    """
    s = strip_text(c)
    return F.when(s.rlike(TIME_LAYOUT_PATTERN), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The calendar date of a TIMESTAMP in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The hour of day (0-23) of a TIMESTAMP in UTC, whatever the session's time zone is."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")
