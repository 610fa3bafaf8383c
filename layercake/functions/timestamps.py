"""Time expressions: reading the raw purchase time, calendar dates and exact durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted purchase-time layout: date, a space or a "T", then the time of day.
PURCHASE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"
# The same with an optional fraction of up to six digits.
TIME_PATTERN = PURCHASE_TIME_PATTERN[:-1] + r"(\.\d{1,6})?\z"


# White space removed from both ends of text: space, tab, line feed, vertical tab, form
# feed, carriage return (the characters of the regular-expression class \s).
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def parse_purchase_time(c: Column | str) -> Column:
    """Read a raw purchase time as a wall-clock ``timestamp_ntz``.

    The text is trimmed, must read ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` before
    the time, and must name a real instant (no 2017-02-30, no hour 25). Anything else,
    blanks and nulls included, gives null. The value is built from its parts, so the
    result never depends on the session time zone.
    """
    return _read_time(c, PURCHASE_TIME_PATTERN)


def parse_time(c: Column | str) -> Column:
    """Like :func:`parse_purchase_time`, with an optional fraction of a second of up to six digits."""
    return _read_time(c, TIME_PATTERN)


def _read_time(c: Column | str, pattern: str) -> Column:
    text = strip_outer_space(c)
    # Once the layout is checked, every part sits at a fixed position.
    part = [F.substring(text, start, length) for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 9))]
    built = F.try_make_timestamp_ntz(
        part[0].try_cast("int"),
        part[1].try_cast("int"),
        part[2].try_cast("int"),
        part[3].try_cast("int"),
        part[4].try_cast("int"),
        part[5].try_cast("decimal(8,6)"),
    )
    return F.when(text.rlike(pattern), built)


def purchase_date(c: Column | str) -> Column:
    """Calendar date of the raw purchase time; null when the time does not parse."""
    return F.to_date(parse_purchase_time(c))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end``, exact to the microsecond (no time-zone shifts)."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                              F.col(end) if isinstance(end, str) else end)
    return micros / F.lit(3_600_000_000.0)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.date_diff(F.to_date(e), F.to_date(s))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def instant_of(wall_clock: Column | str) -> Column:
    """A ``timestamp_ntz`` wall-clock value as the instant it names in UTC.

    Streaming watermarks and time windows need instants (``timestamp``); reading the wall
    clock as UTC keeps windows on calendar days whatever the session time zone is.
    """
    c = F.col(wall_clock) if isinstance(wall_clock, str) else wall_clock
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit(_EPOCH_NTZ)), c))


def wall_clock_of(instant: Column | str) -> Column:
    """The inverse of :func:`instant_of`: an instant as a UTC wall-clock ``timestamp_ntz``."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.to_timestamp_ntz(F.lit(_EPOCH_NTZ)))
